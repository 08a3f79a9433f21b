"""Detect benchmark contamination in documents, including items that were split up and reordered.

Documents are joined to items on seeds: token n-grams of the minimum tile length. Shared seeds give an
upper bound on item coverage, so greedy string tiling runs only on pairs that could reach the threshold.
Tokens are lowercased alphanumeric runs, so whitespace and punctuation changes do not hide a match.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.llm.arrays import (
    Ragged,
    distinct,
    find_sorted_indices,
    batch_slices,
    run_offsets,
)
from radiolog.llm.hashing import RollingHash, top_bits
from radiolog.llm.tasks import (
    Columns,
    rebatch_by_bytes,
    select_texts_with_id,
    map_batches,
    text_or_empty,
)
from radiolog.llm.tiling import greedy_tiles
from radiolog.llm.words import Words
from radiolog.plans.joins import broadcast_if_small
from radiolog.plans.scratch import staged

MIN_COVERAGE = 0.5
MIN_TILE = 4
# Bytes of benchmark text indexed and broadcast per pass. Larger benchmarks take multiple passes.
INDEX_BYTES = 16 << 20
# Seeds with more benchmark occurrences than this (e.g. question templates) are excluded from the join.
COMMON_SEED = 32
MAX_HITS_IN_MEMORY = 1 << 20

_TILE_SCHEMA = "struct<text_start: int, item_start: int, length: int>"
_LEAKS_SCHEMA = (
    f"doc_id long, item_id long, coverage double, tiles array<{_TILE_SCHEMA}>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_tile: int = MIN_TILE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (doc_id, item_id, coverage, tiles) for pairs whose item token coverage reaches `min_coverage`.

    `benchmark` must have item_id and text columns. Texts and items that are null or shorter than
    `min_tile` tokens never match. Documents with a null id are skipped. Duplicate documents produce
    duplicate rows, while items are deduplicated. The result is empty if either input is empty.
    Documents are not shuffled.
    """
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_tile must be positive, and min_coverage above 0 and at most 1"
        )
    texts = select_texts_with_id(docs, id_col, text_col)
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty("text")
    ).distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    n_shards = math.ceil(n_bytes / INDEX_BYTES)

    def find_shard_leaks(shard: int) -> DataFrame:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _SeedIndex(shard_items, min_coverage, min_tile)
        )
        return map_batches(
            texts,
            lambda batches: map(index.value.leaks, rebatch_by_bytes(batches)),
            _LEAKS_SCHEMA,
        )

    return reduce(DataFrame.union, map(find_shard_leaks, range(n_shards)))


def flag_contaminated_docs(
    docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return each row's `contaminated` flag, matched item count `n_items` and max `coverage` (0 if none)."""
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count_distinct(F.struct("item_id")).alias("n"),
        F.max("coverage").alias("best"),
    )
    return (
        docs.select(F.col(id_col).cast("long").alias("doc_id"))
        .join(leak_stats, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n").isNotNull().alias("contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_items"),
            F.coalesce("best", F.lit(0.0)).alias("coverage"),
        )
    )


def drop_contaminated_docs(
    docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    leaked_ids = staged(leaks.select(F.col("doc_id").alias(id_col)).distinct())
    return docs.join(
        broadcast_if_small(leaked_ids), docs[id_col] == leaked_ids[id_col], "left_anti"
    )


class _SeedIndex:
    """Inverted index from each seed to its start positions in the concatenated item tokens."""

    def __init__(self, items: pa.Table, min_coverage: float, min_tile: int):
        words = Words.folded(items["text"].combine_chunks().cast(pa.string()))
        self._item_ids = items["item_id"].to_pylist()
        self._tokens = words.hashes
        self._min_coverage = min_coverage
        self._min_tile = min_tile
        self._lengths = words.counts

        windows = words.windows(min_tile)
        positions = windows.values
        seeds = RollingHash(words.hashes.values).of(windows.values, min_tile)
        _, seed_indices, seed_counts = np.unique(
            seeds, return_inverse=True, return_counts=True
        )

        # Assume tokens covered by common seeds match, unless that would let an item match with no seed hits.
        is_common = seed_counts[seed_indices] > COMMON_SEED
        common_windows = windows.where(is_common)
        self._assumed = Ragged(
            self._newly_covered(common_windows.values), common_windows.offsets
        ).sums(np.int64)
        self._assumed[self._assumed / self._lengths.clip(1) >= min_coverage] = 0
        indexed = np.flatnonzero(~is_common | (self._assumed[windows.owners] == 0))

        indexed = indexed[np.argsort(seeds[indexed])]
        self._places = Ragged(positions[indexed], run_offsets(seeds[indexed]))
        self._seeds = seeds[indexed[self._places.starts]]
        self._filter_bits = len(self._seeds).bit_length() + 4
        self._filter = np.zeros(1 << self._filter_bits, bool)
        self._filter[top_bits(self._seeds, self._filter_bits)] = True

    def leaks(self, batch: pa.RecordBatch) -> Columns:
        words, rows = Words.folded(batch["text"]), []
        for text_idx, item_idx in self._candidates(words):
            tiles = greedy_tiles(
                words.hashes[text_idx], self._tokens[item_idx], self._min_tile
            )
            coverage = sum(tile.length for tile in tiles) / self._lengths[item_idx]
            if coverage >= self._min_coverage:
                rows.append(
                    (
                        batch["doc_id"][text_idx].as_py(),
                        self._item_ids[item_idx],
                        coverage,
                        tiles,
                    )
                )
        return [list(column) for column in zip(*rows, strict=True)] or [[]] * 4

    def _candidates(self, words: Words) -> Iterator[tuple[int, int]]:
        hits = self._shared_seeds(words)
        n_positions = (
            self._places.offsets[hits.values + 1] - self._places.offsets[hits.values]
        )
        for chunk in batch_slices(
            Ragged(n_positions, hits.offsets).sums(np.int64), MAX_HITS_IN_MEMORY
        ):
            chunk_hits = hits.take(np.arange(chunk.start, chunk.stop))
            positions = self._places.take(chunk_hits.values).joined(chunk_hits.offsets)
            keys = np.sort((positions.owners + chunk.start) << 32 | positions.values)
            text_indices = keys >> 32
            item_indices = (
                np.searchsorted(self._tokens.offsets, keys & 0xFFFFFFFF, "right") - 1
            )
            covered = Ragged(
                self._newly_covered(keys),
                run_offsets(text_indices << 32 | item_indices),
            )
            text_indices = text_indices[covered.starts]
            item_indices = item_indices[covered.starts]
            max_coverage = (
                covered.sums(np.int64) + self._assumed[item_indices]
            ) / self._lengths[item_indices]
            is_candidate = max_coverage >= self._min_coverage
            yield from zip(
                text_indices[is_candidate].tolist(),
                item_indices[is_candidate].tolist(),
                strict=True,
            )

    def _shared_seeds(self, words: Words) -> Ragged:
        """Return the indices into `_seeds` of the distinct seeds found in each text."""
        windows = words.windows(self._min_tile)
        seeds = Ragged(
            RollingHash(words.hashes.values).of(windows.values, self._min_tile),
            windows.offsets,
        )
        candidates = seeds.where(
            np.take(self._filter, top_bits(seeds.values, self._filter_bits))
        )
        seed_indices = find_sorted_indices(self._seeds, candidates.values)
        keys = distinct((candidates.owners << 32 | seed_indices)[seed_indices >= 0])
        return Ragged.of_lengths(
            keys & 0xFFFFFFFF, np.bincount(keys >> 32, minlength=len(seeds))
        )

    def _newly_covered(self, starts: np.ndarray) -> np.ndarray:
        """Count the tokens covered by each seed but not by the next. `starts` must be sorted."""
        return np.diff(starts, append=np.iinfo(np.int64).max).clip(max=self._min_tile)
