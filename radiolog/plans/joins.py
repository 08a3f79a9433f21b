"""Salted joins for tables with skewed keys.

Adaptive query execution splits a skewed partition only if both sides of the join come directly from
a shuffle. That does not hold for the typical lookup here, where one side was just aggregated by the
join key.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolog.plans.projections import array_literal
from radiolog.schemas import INT, LONG
from radiolog.session import get_shuffle_partitions

# Maximum number of narrow, fixed-width rows (ids, timestamps) to broadcast: tens of megabytes.
BROADCAST_ROWS = 1_000_000

# Hot keys are detected by sampling. Missing one affects performance, but not correctness.
SAMPLE_FRACTION = 0.01
MIN_SAMPLES_PER_BUCKET = 20
BUCKETS_PER_PARTITION = 4
MIN_ROWS_PER_TASK = 10_000

JoinKey = str | Sequence[str]


@dataclass(frozen=True)
class Salts:
    """Salt bucket counts for hot join keys, indexed by key hash. Other keys use a single bucket."""

    pieces: dict[int, int]
    column: str = "_salt"

    @classmethod
    def measure(cls, df: DataFrame, key: JoinKey, column: str = "_salt") -> "Salts":
        """Sample `df` for values of `key` that would fill a significant part of a shuffle partition."""
        n_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        sample = df.select(*_columns(key)).sample(SAMPLE_FRACTION, seed=0)
        # At most n_buckets keys can each exceed 1 / n_buckets of the total (the rollup's null row).
        key_counts = sample.select(_hash_key(key).alias("hash")).rollup("hash").count()
        counts = dict(key_counts.orderBy(F.desc("count")).take(n_buckets + 1))
        bucket_size = max(counts.pop(None, 0) / n_buckets, MIN_SAMPLES_PER_BUCKET)
        return cls(
            {
                key_hash: math.ceil(n / bucket_size)
                for key_hash, n in counts.items()
                if n > bucket_size
            },
            column,
        )

    def is_frequent(self, key: JoinKey) -> Column:
        return self._n_pieces(key) > 1

    def scatter(
        self, many: DataFrame, key: JoinKey, spread_by: Column | str
    ) -> DataFrame:
        """Add the salt column, hashing `spread_by` to assign each row to one of its key's buckets."""
        return many.withColumn(
            self.column, F.pmod(F.hash(spread_by), self._n_pieces(key))
        )

    def replicate(self, lookup: DataFrame, key: JoinKey) -> DataFrame:
        """Add the salt column, replicating each row across all of its key's buckets."""
        return lookup.withColumn(
            self.column, F.explode(F.sequence(F.lit(0), self._n_pieces(key) - 1))
        )

    def join(
        self,
        many: DataFrame,
        lookup: DataFrame,
        key: JoinKey,
        spread_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        _require_same_types(many, lookup, key)
        if not self.pieces:
            return many.join(lookup, _columns(key), how)
        salted = self.scatter(many, key, spread_by)
        replicated = self.replicate(lookup, key)
        return salted.join(replicated, [*_columns(key), self.column], how).drop(
            self.column
        )

    def _n_pieces(self, key: JoinKey) -> Column:
        if not self.pieces:
            return F.lit(1)
        key_hash = _hash_key(key)
        bucket_counts = F.map_from_arrays(
            array_literal(list(self.pieces), LONG),
            array_literal(list(self.pieces.values()), INT),
        )
        return F.when(key_hash.isin(*self.pieces), bucket_counts[key_hash]).otherwise(1)


def salted_join(
    many: DataFrame,
    lookup: DataFrame,
    key: JoinKey,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed table to a lookup table with few rows per key (inner, left, semi or anti).

    `spread_by` determines the salt, so it should vary within a hot key. `many` is sampled first, so
    it should be a plain scan or a checkpoint.
    """
    return Salts.measure(many, key).join(many, lookup, key, spread_by, how)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most `max_rows` rows.

    This triggers a count, so `df` should be materialized.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: JoinKey,
    left_spread_by: str,
    right_spread_by: str,
) -> DataFrame:
    """Inner join two tables whose keys may be skewed on either or both sides.

    Both sides are sampled first, so they should be plain scans or checkpoints.
    """
    _require_same_types(left, right, key)
    left_salts = Salts.measure(left, key, "_left_salt")
    right_salts = Salts.measure(right, key, "_right_salt")
    left = right_salts.replicate(left_salts.scatter(left, key, left_spread_by), key)
    right = left_salts.replicate(right_salts.scatter(right, key, right_spread_by), key)
    salt_cols = [left_salts.column, right_salts.column]
    return left.join(right, [*_columns(key), *salt_cols]).drop(*salt_cols)


@contextmanager
def repeated_join(
    many: DataFrame, key: JoinKey, spread_by: str
) -> Iterator[Callable[..., DataFrame]]:
    """Yield `join(lookup, how)`, a `salted_join` of `many` that can be reused across iterations.

    `many` is shuffled, sorted and cached once, so each iteration shuffles only the lookup side. It
    should be a checkpoint, from which Spark can rebuild cached partitions if an executor is lost.
    """
    salts = Salts.measure(many, key)
    salted_key = [*_columns(key), salts.column]
    n_partitions = min(
        many.count() // MIN_ROWS_PER_TASK + 1, get_shuffle_partitions(many.sparkSession)
    )
    partitioned = salts.scatter(many, key, spread_by).repartition(
        n_partitions, *salted_key
    )
    partitioned = partitioned.sortWithinPartitions(salted_key).persist()

    def join(lookup: DataFrame, how: str = "inner") -> DataFrame:
        _require_same_types(many, lookup, key)
        return partitioned.join(salts.replicate(lookup, key), salted_key, how).drop(
            salts.column
        )

    try:
        yield join
    finally:
        partitioned.unpersist()


def _require_same_types(left: DataFrame, right: DataFrame, key: JoinKey) -> None:
    for name in _columns(key):
        if left.schema[name].dataType != right.schema[name].dataType:
            raise TypeError(
                f"{name} must have one type on both sides, or it would hash differently"
            )


def _columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _hash_key(key: JoinKey) -> Column:
    return F.xxhash64(*_columns(key))
