"""Self-join documents on the Jaccard similarity of their word shingles.

1. Exact duplicates collapse into one node, and nodes with a matching MinHash band share an LSH bucket.
2. Each node is assigned to one *cell*, a hash partition of its largest bucket (its *home* bucket). When
   nodes share a bucket, each pair of cells from their home buckets forms a *tile*. Every candidate pair
   therefore falls in exactly one tile, and tiles stay small regardless of bucket skew.
3. Each tile prunes pairs by signature, using the posterior probability of reaching the threshold.
4. Texts are joined only to tiles where they have a remaining pair, and those pairs are verified exactly.

Pairs are materialized only within a task. Counting the links in a cluster of near-duplicates is still
quadratic in the cluster size, but the work is spread over a proportional number of tiles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.llm.arrays import Ragged, distinct, find_sorted_indices
from radiolog.llm.hashing import mix64
from radiolog.llm.links import LINK_SUMMARY_SCHEMA, classes, summarize_links
from radiolog.llm.minhash import BayesianPruning, hash_shingles, compute_signatures
from radiolog.llm.tasks import Columns, select_texts_with_id, map_groups, map_texts
from radiolog.plans.joins import Salts, broadcast_if_small, salted_join
from radiolog.plans.scratch import staged
from radiolog.session import get_shuffle_partitions

CELL_TEXTS = 1024
CELL_SHINGLES = 500_000
MIN_CELL_FILL_RATIO = 1 / 8
# Above this many pairs per text, one matrix multiplication is cheaper than pairwise intersections.
DENSE_PAIRS_PER_TEXT = 16
_MATRIX_COLUMNS = 2048
_SKETCH_BLOCK_BYTES = 1 << 19


@dataclass(frozen=True)
class JaccardJoin:
    """MinHash LSH self-join. The default false negative rate at the threshold is a few pairs per million."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-7

    def classes(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each `doc_id` with its `class_id` (the smallest id in its connected component) and `n_links`.

        Two documents are linked if their similarity is at least the threshold. Words are split on ASCII
        whitespace. Texts shorter than one shingle link only to their exact duplicates, and null or blank
        texts are never linked. Rows with a null id are skipped. Rows sharing an id are treated as one
        document, using the text with the highest hash. Empty input returns no rows.
        """
        texts = select_texts_with_id(docs, id_col, text_col).withColumn(
            "text_hash", F.xxhash64("text")
        )
        sketches = staged(self._sketches(texts))
        representative = F.min(
            F.struct(F.col("id").alias("node"), "text_hash", "n_shingles", "signature")
        )
        digest_groups = (
            sketches.where("digest IS NOT NULL")
            .groupBy("digest")
            .agg(representative.alias("first"), F.count("*").alias("copies"))
        )
        nodes = staged(digest_groups.select("digest", "copies", "first.*"))

        tile_members = _assign_tiles(nodes, self._shared_buckets(nodes)).join(
            nodes.drop("digest", "n_shingles"), "node"
        )
        schema = "low long, high long, node long, text_hash long, copies long, partners binary"
        candidates = map_groups(tile_members, ["low", "high"], self._prune, schema)
        texts = texts.withColumnRenamed("doc_id", "node").dropDuplicates(
            ["node", "text_hash"]
        )
        link_summaries = map_groups(
            candidates.join(texts, ["node", "text_hash"]),
            ["low", "high"],
            self._verify,
            LINK_SUMMARY_SCHEMA,
        )
        components = classes(sketches.select("id", "digest"), nodes, link_summaries)
        return components.select(F.col("id").alias("doc_id"), "class_id", "n_links")

    def deduplicate(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Deduplicate `docs`, keeping the row with the smallest id in each connected component."""
        components = self.classes(docs, id_col, text_col)
        duplicate_ids = staged(
            components.where("doc_id != class_id").select(F.col("doc_id").alias(id_col))
        )
        deduplicated = docs.join(
            broadcast_if_small(duplicate_ids),
            docs[id_col] == duplicate_ids[id_col],
            "left_anti",
        ).dropna(subset=id_col)
        if deduplicated.groupBy(id_col).count().where("count > 1").isEmpty():
            return deduplicated
        return (
            deduplicated.groupBy(id_col)
            .agg(F.max_by(F.struct("*"), F.xxhash64(text_col)).alias("row"))
            .select("row.*")
        )

    def _sketches(self, texts: DataFrame) -> DataFrame:
        """Compute the shingle `digest` (null if no shingles), shingle count and MinHash signature per `id`."""

        def compute_sketches(batch: pa.Array) -> Columns:
            shingles = hash_shingles(batch, self.shingle_words)
            digest_parts = [
                Ragged(hashes, shingles.offsets).sums(np.uint64)
                for hashes in (shingles.values, mix64(shingles.values))
            ]
            signatures = compute_signatures(shingles, self.n_bands * self.band_values)
            return (
                _to_binary_rows(np.column_stack(digest_parts)),
                shingles.lengths,
                _to_binary_rows(signatures),
            )

        schema = "digest binary, n_shingles long, signature binary"
        sketches = map_texts(
            texts,
            "text",
            compute_sketches,
            schema,
            ["doc_id", "text_hash"],
            _SKETCH_BLOCK_BYTES,
        )
        digest = F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")
        max_hash_sketch = F.max(
            F.struct("text_hash", digest, "n_shingles", "signature")
        ).alias("sketch")
        return (
            sketches.groupBy(F.col("doc_id").alias("id"))
            .agg(max_hash_sketch)
            .select("id", "sketch.*")
        )

    def _shared_buckets(self, nodes: DataFrame) -> DataFrame:
        """Return staged (bucket, node, size) rows for LSH buckets with more than one node."""
        band_bytes = 2 * self.band_values
        bucket_keys = (
            F.xxhash64(
                F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in range(self.n_bands)
        )
        node_buckets = nodes.select(
            "node", F.explode(F.array(*bucket_keys)).alias("bucket")
        )
        shared_buckets = (
            node_buckets.groupBy("bucket")
            .agg(F.count("*").alias("size"))
            .where("size > 1")
        )
        return staged(
            salted_join(node_buckets, shared_buckets, "bucket", spread_by="node")
        )

    def _prune(self, tile: pa.RecordBatch) -> Columns | None:
        """Return nodes with a candidate pair after pruning. `partners` is a bitmap over them, in id order."""
        if len(tile) < 2:
            return None
        tile = tile.sort_by("node")
        cell, low, high = (tile[name].to_numpy() for name in ("cell", "low", "high"))
        is_candidate = np.outer(cell == low, cell == high)
        left, right = np.nonzero(
            np.triu(is_candidate, 1) if low[0] == high[0] else is_candidate
        )
        signatures = (
            Ragged.of_bytes(tile["signature"]).values.view("<u2").reshape(len(tile), -1)
        )
        left, right = BayesianPruning(self.threshold, self.tolerance).survivors(
            signatures, left, right
        )
        if not len(left):
            return None
        pair_mask = np.zeros_like(is_candidate)
        pair_mask[left, right] = True
        has_pair = pair_mask.any(axis=0) | pair_mask.any(axis=1)
        members = tile.select(["low", "high", "node", "text_hash", "copies"]).filter(
            has_pair
        )
        return *members.columns, _to_binary_rows(
            np.packbits(pair_mask[has_pair][:, has_pair], axis=1)
        )

    def _verify(self, tile: pa.RecordBatch) -> Columns | None:
        tile = tile.sort_by("node")
        pair_bitmaps = Ragged.of_bytes(tile["partners"]).values.reshape(len(tile), -1)
        left, right = np.nonzero(np.unpackbits(pair_bitmaps, axis=1))
        shingle_sets = [
            distinct(row)
            for row in hash_shingles(tile["text"].cast(pa.string()), self.shingle_words)
        ]
        shingle_sets = Ragged.of_lengths(
            np.concatenate(shingle_sets), [len(shingles) for shingles in shingle_sets]
        )
        n_shared = _intersection_sizes(shingle_sets, left, right)
        is_linked = (
            n_shared
            / (shingle_sets.lengths[left] + shingle_sets.lengths[right] - n_shared)
            >= self.threshold
        )
        return summarize_links(
            tile["node"].to_numpy(),
            tile["copies"].to_numpy(),
            left[is_linked],
            right[is_linked],
        )


def _homes(nodes: DataFrame, shared_buckets: DataFrame, salts: Salts) -> DataFrame:
    """Return the `home` of each `node` in a shared bucket: its largest bucket and that bucket's cell count."""
    home_buckets = shared_buckets.groupBy("node").agg(
        F.max(F.struct("size", "bucket"))["bucket"].alias("bucket")
    )
    load = F.greatest(F.col("n_shingles") / CELL_SHINGLES, F.lit(1 / CELL_TEXTS))
    home_buckets = staged(
        home_buckets.join(nodes.select("node", load.alias("load")), "node")
    )

    # Underfill cells when a full cell would exceed the average load per shuffle partition.
    partition_load = (
        home_buckets.agg(F.sum("load")).first()[0] or 0
    ) / get_shuffle_partitions(nodes.sparkSession)
    n_slices = F.ceil(F.sum("load") / min(max(partition_load, MIN_CELL_FILL_RATIO), 1))
    joined = salts.join(
        home_buckets,
        home_buckets.groupBy("bucket").agg(n_slices.alias("n_slices")),
        "bucket",
        "node",
    )
    return joined.select("node", F.struct("bucket", "n_slices").alias("home"))


def _assign_tiles(nodes: DataFrame, shared_buckets: DataFrame) -> DataFrame:
    """Return (node, cell, low, high) rows pairing a node's cell with each cell of its candidates' home buckets."""
    salts = Salts.measure(shared_buckets, "bucket")
    node_buckets = staged(
        shared_buckets.select("bucket", "node").join(
            _homes(nodes, shared_buckets, salts), "node"
        )
    )
    homes_by_bucket = node_buckets.select(
        "bucket", F.col("home").alias("other")
    ).distinct()
    home_pairs = (
        salts.join(node_buckets, homes_by_bucket, "bucket", spread_by="node")
        .select("node", "home", "other")
        .distinct()
    )

    cell = F.xxhash64("home.bucket", F.pmod(F.xxhash64("node"), "home.n_slices"))
    other_cell = F.xxhash64("other.bucket", "slice")
    return home_pairs.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("other.n_slices") - 1))
    ).select(
        "node",
        cell.alias("cell"),
        F.least(cell, other_cell).alias("low"),
        F.greatest(cell, other_cell).alias("high"),
    )


def _intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    if len(left) <= DENSE_PAIRS_PER_TEXT * len(sets):
        return np.array(
            [
                np.count_nonzero(find_sorted_indices(sets[a], sets[b]) >= 0)
                for a, b in zip(left, right, strict=True)
            ]
        )

    _, shingle_indices, doc_freqs = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_indices] > 1
    rows = sets.owners[is_shared]
    chunk_ids, columns = np.divmod(
        np.cumsum(doc_freqs > 1)[shingle_indices[is_shared]], _MATRIX_COLUMNS
    )
    sizes = np.zeros(len(left))
    for chunk_id in distinct(chunk_ids):
        incidence_matrix = np.zeros((len(sets), _MATRIX_COLUMNS), np.float32)
        incidence_matrix[
            rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]
        ] = 1
        sizes += (incidence_matrix @ incidence_matrix.T)[left, right]
    return sizes


def _to_binary_rows(matrix: np.ndarray) -> pa.Array:
    return Ragged.of_matrix(matrix).to_binary()
