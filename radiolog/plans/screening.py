"""Find candidate duplicates with a Bloom filter, without shuffling full rows."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolog.plans.joins import BROADCAST_ROWS
from radiolog.plans.scratch import staged

# Duplicate keys are recorded in a Bloom filter, stored as a table of at most this many 64-bit words.
FILTER_WORDS = BROADCAST_ROWS
BITS_PER_KEY = 3


def split_possible_duplicates(
    df: DataFrame, keys: Collection[list[Column]]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows guaranteed to be unique on each of `keys`, and candidate duplicates.

    The candidates include a few false positives, and more once tens of millions of keys repeat, so
    they still need an exact comparison. `df` is read several times, so it should be materialized.
    """
    key_hashes = [F.xxhash64(*key) for key in keys]
    counts = reduce(
        DataFrame.union,
        (df.groupBy(key_hash.alias("hash")).count() for key_hash in key_hashes),
    )
    duplicates_by_word = counts.where(F.col("count") > 1).groupBy(
        _filter_word_index(F.col("hash")).alias("word")
    )
    bloom_filter = staged(
        duplicates_by_word.agg(F.bit_or(_bits(F.col("hash"))).alias("bits"))
    )

    probed, is_candidate = df, F.lit(False)
    for i, key_hash in enumerate(key_hashes):
        word_col, bits_col = f"_word_{i}", f"_bits_{i}"
        probed = probed.join(
            F.broadcast(bloom_filter.toDF(word_col, bits_col)),
            _filter_word_index(key_hash) == F.col(word_col),
            "left",
        )
        is_candidate |= F.zeroifnull(bits_col).bitwiseAND(_bits(key_hash)) == _bits(
            key_hash
        )
    return probed.where(~is_candidate).select(df.columns), probed.where(
        is_candidate
    ).select(df.columns)


def _filter_word_index(key_hash: Column) -> Column:
    return F.pmod(key_hash, F.lit(FILTER_WORDS))


def _bits(key_hash: Column) -> Column:
    """Build a 64-bit mask, using the leading 6-bit groups of `key_hash` as bit positions."""
    positions = (
        F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
        for position in positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
