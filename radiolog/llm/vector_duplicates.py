"""Near-duplicate detection for embeddings using p-stable LSH and exact cosine similarity.

For unit vectors, high cosine similarity implies a small Euclidean distance. Each hash table quantizes a few
Gaussian projections into bins, and vectors that share all bins in any table are compared (Datar et al.,
"Locality-sensitive hashing scheme based on p-stable distributions").
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from radiolog.llm.arrays import Ragged, distinct, batch_slices
from radiolog.llm.links import LINK_SUMMARY_SCHEMA, classes, summarize_links
from radiolog.llm.tasks import Columns, map_batches, map_groups
from radiolog.plans.joins import BROADCAST_ROWS, salted_join
from radiolog.plans.scratch import staged

# Target average number of unrelated vectors per bucket. Comparisons are far cheaper than shuffling.
BUCKET_VECTORS = 512
# Buckets larger than this are split into slices, and each pair of slices is compared independently.
SLICE_VECTORS = 1536
MIN_PROJECTIONS = 4
# Bin width, as a multiple of the distance between two vectors at the similarity threshold.
RELATIVE_WIDTH = 4.0
_MAX_VALUES_IN_MEMORY = 1 << 21


@dataclass(frozen=True)
class StableHashes:
    n_tables: int
    n_projections: int
    width: float
    seed: int = 0

    @classmethod
    def tuned(
        cls, n_vectors: int, min_cosine: float, recall: float, seed: int = 0
    ) -> "StableHashes":
        """Choose enough projections to keep buckets small and enough tables to reach `recall` at `min_cosine`."""
        width = RELATIVE_WIDTH * max(math.sqrt(2 - 2 * min_cosine), 1e-3)
        p_near = _collision_probability(RELATIVE_WIDTH)
        p_unrelated = _collision_probability(width / math.sqrt(2))
        n_projections = max(
            math.ceil(math.log(BUCKET_VECTORS / max(n_vectors, 1), p_unrelated)),
            MIN_PROJECTIONS,
        )
        return cls(
            math.ceil(math.log(1 - recall, 1 - p_near**n_projections)),
            n_projections,
            width,
            seed,
        )

    def buckets(self, vectors: Ragged) -> np.ndarray:
        """Return each vector's bucket in each hash table. Vectors of different lengths use separate buckets."""
        buckets = np.zeros((len(vectors), self.n_tables), np.int64)
        shape = (self.n_tables, self.n_projections)
        for dimension in distinct(vectors.lengths):
            rng = np.random.default_rng([self.seed, dimension])
            rows = np.flatnonzero(vectors.lengths == dimension)
            projected = np.tensordot(
                _unit_vectors(vectors.take(rows)),
                rng.normal(size=(dimension, *shape)),
                1,
            )
            bins = np.floor(projected / self.width + rng.random(shape)).astype(np.int64)
            multipliers = rng.integers(1 << 63, size=shape)
            offsets = rng.integers(1 << 63, size=self.n_tables)
            buckets[rows] = (bins * multipliers).sum(axis=2) + offsets
        return buckets


def near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.995,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Return `n_links`, `component_id` and `kept` (true for a component's smallest id) for each `vec_id`.

    Pairs at exactly `min_cosine` are linked with probability `recall`, more similar pairs with higher
    probability, and less similar pairs never. Null, empty and zero vectors and those with null or non-finite
    elements are never linked, nor are pairs of different lengths. Rows with a null id are dropped, and
    duplicate ids are resolved by taking the maximum vector. Empty input returns no rows.
    """
    vectors_df = staged(_select_vectors_with_digest(df, id_col, vector_col))
    valid_df = vectors_df.where(F.col("digest").isNotNull())
    lsh = StableHashes.tuned(valid_df.count(), min_cosine, recall, seed)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sizes = (
                batch["vector"].value_lengths().to_numpy()
                + lsh.n_tables * lsh.n_projections
            )
            for block in (
                batch[row_slice]
                for row_slice in batch_slices(sizes, _MAX_VALUES_IN_MEMORY)
            ):
                buckets = lsh.buckets(Ragged.of_lists(block["vector"]))
                yield *block.columns, Ragged.of_matrix(buckets).to_lists()

    nodes = valid_df.groupBy("digest").agg(
        F.min("id").alias("node"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    schema = nodes.withColumn("buckets", F.lit(None).cast("array<long>")).schema
    nodes = staged(map_batches(nodes, assign_buckets, schema))
    tile_key = ["table", "bucket", "low", "high"]
    summaries = map_groups(
        _assign_tiles(nodes),
        tile_key,
        lambda group: _find_tile_links(group, min_cosine),
        LINK_SUMMARY_SCHEMA,
    )
    return classes(vectors_df.select("id", "digest"), nodes, summaries).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        (F.col("id") == F.col("class_id")).alias("kept"),
    )


def _select_vectors_with_digest(
    df: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    """Return one `vector` per `id` with a 128-bit `digest`, which is null unless the vector is finite and nonzero."""
    is_float32 = df.select(vector_col).schema[0].dataType.elementType == FloatType()
    vector = F.col(vector_col).cast("array<float>" if is_float32 else "array<double>")
    vectors_df = df.select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector")
    ).dropna(subset="id")
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    digest = F.struct(
        F.xxhash64("vector").alias("low"), F.xxhash64(F.lit(1), "vector").alias("high")
    )
    return (
        vectors_df.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn(
            "digest", F.when(is_finite & F.exists("vector", lambda x: x != 0), digest)
        )
    )


def _assign_tiles(nodes: DataFrame) -> DataFrame:
    """Replicate each vector per hash table and per (low, high) pair of bucket slices that contains it."""
    bucketed_df = nodes.select(
        "node",
        "copies",
        "vector",
        "buckets",
        F.posexplode("buckets").alias("table", "bucket"),
    )
    slice_counts = bucketed_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / SLICE_VECTORS).alias("n_slices")
    )
    skewed_buckets = staged(slice_counts.where("n_slices > 1"))
    if skewed_buckets.count() <= BROADCAST_ROWS:
        bucketed_df = bucketed_df.join(F.broadcast(skewed_buckets), "bucket", "left")
    else:
        bucketed_df = salted_join(
            bucketed_df, skewed_buckets, "bucket", spread_by="node", how="left"
        )
    n_slices = F.coalesce("n_slices", F.lit(1))
    replicated_df = bucketed_df.select(
        "*",
        F.pmod(F.xxhash64("node"), n_slices).alias("own"),
        F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("other"),
    )
    return replicated_df.select(
        *("table", "bucket", "own", "node", "copies", "vector"),
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
        F.slice("buckets", 1, F.col("table")).alias("earlier"),
    )


def _find_tile_links(tile: pa.RecordBatch, min_cosine: float) -> Columns | None:
    """Find links between two slices or within one, counting each pair only in the first table where it collides."""
    if len(tile) < 2:
        return None
    slice_ids, low, high = (tile[name].to_numpy() for name in ("own", "low", "high"))
    vectors = _unit_vectors(Ragged.of_lists(tile["vector"]))
    left = np.flatnonzero(slice_ids == low)
    right = np.flatnonzero(slice_ids == high)
    is_similar = vectors[left] @ vectors[right].T >= min_cosine
    left_indices, right_indices = np.divmod(np.flatnonzero(is_similar), len(right))
    is_unique_pair = (left_indices < right_indices) | (low[0] != high[0])
    left = left[left_indices[is_unique_pair]]
    right = right[right_indices[is_unique_pair]]
    for buckets in Ragged.of_lists(tile["earlier"]).values.reshape(len(tile), -1).T:
        no_collision = buckets[left] != buckets[right]
        left = left[no_collision]
        right = right[no_collision]
    return summarize_links(
        tile["node"].to_numpy(), tile["copies"].to_numpy(), left, right
    )


def _unit_vectors(vectors: Ragged) -> np.ndarray:
    matrix = vectors.values.astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(
        axis=1, keepdims=True
    )  # Rescale first to avoid overflow in the norm.
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share a bin whose width is `ratio` times their distance."""
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )
