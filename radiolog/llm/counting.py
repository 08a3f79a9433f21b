"""Count 64-bit keys, such as word or n-gram hashes, across a corpus."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.llm.arrays import run_offsets
from radiolog.llm.tasks import rebatch_by_bytes, map_batches
from radiolog.plans.scratch import staged

KEYS_IN_MEMORY = 2_000_000
_LEVELS_PER_DOUBLING = 8

KeyCounts = tuple[np.ndarray, np.ndarray]


def count_keys(
    texts: DataFrame, extract_keys: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return a staged DataFrame with the `count` of each `key` that `extract_keys` finds in batches of `texts`.

    Counts are pre-aggregated within each task, so hot keys do not skew the shuffle.
    """
    partial_counts = map_batches(
        texts,
        lambda batches: _aggregate_key_blocks(
            map(extract_keys, rebatch_by_bytes(batches))
        ),
        "key long, n long",
    )
    return staged(partial_counts.groupBy("key").agg(F.sum("n").alias("count")))


def most_frequent(counts: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to `max_rows` top rows of a staged DataFrame, keeping only whole log-scale `count` buckets."""
    count_bucket = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
    n_rows, cutoff = 0, -1
    for bucket, size in sorted(
        counts.groupBy(count_bucket).count().collect(), reverse=True
    ):
        n_rows += size
        if n_rows > max_rows:
            cutoff = bucket
            break
    return counts.where(count_bucket > cutoff).toArrow()


def _aggregate_key_blocks(key_blocks: Iterable[np.ndarray]) -> Iterator[KeyCounts]:
    pending: list[KeyCounts] = []
    for keys in key_blocks:
        pending.append(np.unique(keys.view(np.int64), return_counts=True))
        if sum(len(keys) for keys, _ in pending) > KEYS_IN_MEMORY:
            pending = [_merge_counts(pending)]
            if len(pending[0][0]) > KEYS_IN_MEMORY // 2:
                yield pending.pop()
    if pending:
        yield _merge_counts(pending)


def _merge_counts(partial_counts: list[KeyCounts]) -> KeyCounts:
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(keys, kind="stable")
    starts = run_offsets(keys[order])[:-1]
    return keys[order[starts]], np.add.reduceat(counts[order], starts)
