"""Approximate aggregations that trade a small, known error for fixed-size state per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiolog.functions.calls import is_valid_id, finite_or_null
from radiolog.functions.talkgroups import with_talkgroup
from radiolog.functions.times import date_of_day, day_number
from radiolog.plans.joins import Salts, many_to_many_join, salted_join
from radiolog.plans.ordered import OrderedGroups
from radiolog.plans.scratch import checkpoint_eagerly

# 2 ** 13 HyperLogLog registers give distinct counts a standard error of 1.1%.
AUDIENCE_SKETCH_BITS = 13
AUDIENCE_WINDOW_DAYS = (1, 7, 28)

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
DURATION_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Theta sketches of 2 ** 10 hashes estimate similarity with a standard error below 0.02, and are exact
# for smaller audiences.
OVERLAP_SKETCH_BITS = 10


def rolling_audience(calls: DataFrame) -> DataFrame:
    """Estimate distinct radios per talkgroup and UTC day over rolling 1-, 7- and 28-day windows.

    Calls are scanned once to build daily HLL sketches, which are merged for the longer windows.
    """
    daily_sketches = (
        with_talkgroup(calls.where(is_valid_id("radio_id")))
        .groupBy("talkgroup", day_number("call_time").alias("day"))
        .agg(
            F.count("*").alias("n_calls"),
            F.hll_sketch_agg("radio_id", AUDIENCE_SKETCH_BITS).alias("radios"),
        )
    )
    talkgroup_window = Window.partitionBy("talkgroup").orderBy("day")
    audience_estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("radios").over(talkgroup_window.rangeBetween(1 - span, 0))
        ).alias(f"radios_{span}d")
        for span in AUDIENCE_WINDOW_DAYS
    ]
    return daily_sketches.select(
        "talkgroup",
        date_of_day(F.col("day")).alias("call_date"),
        "n_calls",
        *audience_estimates,
    )


def duration_quantiles(calls: DataFrame) -> DataFrame:
    """Compute approximate call duration quantiles per talkgroup, in seconds."""
    quantiles = F.percentile_approx(
        "duration", list(DURATION_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_talkgroup(calls.where(finite_or_null("duration") >= 0))
        .groupBy("talkgroup")
        .agg(
            F.count("*").alias("n_calls"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DURATION_QUANTILES)
            ),
            F.max("duration").alias("max_duration"),
        )
    )


def heavy_hitter_radios(calls: DataFrame, k: int = 100) -> DataFrame:
    """Find the radios that account for at least `1 / k` of a bridge's calls.

    At most `k` radios can qualify, so each task emits only its top `k` per bridge. This shuffles no
    more data than a sketch would, and `est_calls` is exact.
    """
    radio_counts = (
        calls.where(is_valid_id("radio_id") & F.isnotnull("cbridge"))
        .groupBy("cbridge", "radio_id")
        .agg(F.count("*").alias("est_calls"))
    )
    bridge_totals = radio_counts.groupBy("cbridge").agg(
        F.sum("est_calls").alias("bridge_calls")
    )
    rank_window = Window.partitionBy("cbridge").orderBy(F.desc("est_calls"), "radio_id")
    return (
        radio_counts.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= k)
        .join(bridge_totals, "cbridge")
        .where(F.col("est_calls") * k >= F.col("bridge_calls"))
        .drop("place")
    )


def audience_overlap(
    calls: DataFrame, threshold: float = 0.2, min_audience: int = 10
) -> DataFrame:
    """Find talkgroup pairs whose radio sets have an estimated Jaccard similarity of at least `threshold`.

    Candidate generation has no false negatives. Similarity is then estimated from one theta sketch
    per talkgroup, so the cost of a comparison does not depend on audience size.
    """
    members = checkpoint_eagerly(
        with_talkgroup(calls.where(is_valid_id("radio_id")))
        .select("talkgroup", "radio_id")
        .distinct()
    )
    audiences = checkpoint_eagerly(
        members.groupBy("talkgroup")
        .agg(
            F.count("*").alias("radios"),
            F.theta_sketch_agg("radio_id", OVERLAP_SKETCH_BITS).alias("sketch"),
        )
        .where(F.col("radios") >= min_audience)
    )
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")),
        "radios_a",
        "radios_b",
    )
    similarity = intersection_size / (
        F.col("radios_a") + F.col("radios_b") - intersection_size
    )
    pairs = candidates = checkpoint_eagerly(
        overlap_candidates(members, threshold, min_audience)
    )
    for side, other in ("ab", "ba"):
        key = f"talkgroup_{side}"
        sketches = audiences.toDF(key, f"radios_{side}", f"sketch_{side}")
        pairs = Salts.measure(candidates, key).join(
            pairs, sketches, key, spread_by=f"talkgroup_{other}"
        )
    estimates = pairs.select(
        "talkgroup_a",
        "talkgroup_b",
        "radios_a",
        "radios_b",
        similarity.alias("similarity"),
    )
    return estimates.where(F.col("similarity") >= threshold)


def overlap_candidates(
    members: DataFrame, threshold: float, min_audience: int
) -> DataFrame:
    """Generate candidate talkgroup pairs using prefix filtering.

    Each audience is sorted by ascending radio frequency (the number of talkgroups a radio uses). Two
    similar audiences must share a radio in their prefixes. A gateway that is on every talkgroup
    always sorts last, so it does not generate pairs.

    See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection".
    """
    frequencies = members.groupBy("radio_id").agg(F.count("*").alias("n_talkgroups"))
    with_frequency = checkpoint_eagerly(
        salted_join(members, frequencies, "radio_id", spread_by="talkgroup")
    )
    size = F.col("group_size")
    remaining = F.col("group_size") - F.col("rank") + 1
    min_similarity = threshold * (1 - 1e-9)
    prefixes = checkpoint_eagerly(
        OrderedGroups(with_frequency, ["talkgroup"], ["n_talkgroups", "radio_id"])
        .with_rank()
        .where(
            (size >= min_audience)
            & (F.col("n_talkgroups") > 1)
            & (remaining >= min_similarity * size)
        )
        .select("radio_id", "talkgroup", size.alias("size"), remaining.alias("left"))
    )

    prefix_matches = many_to_many_join(
        prefixes.toDF("radio_id", "a", "size_a", "left_a"),
        prefixes.toDF("radio_id", "b", "size_b", "left_b"),
        "radio_id",
        left_spread_by="a",
        right_spread_by="b",
    )
    is_canonical_pair = F.struct("size_a", "a") < F.struct("size_b", "b")
    # Any shared radio missed by the join sorts after the last match and lies outside at least one prefix.
    max_unmatched = F.least(
        F.min("left_a") - 1, F.min("left_b") - 1, min_similarity * F.col("size_b")
    )
    min_overlap = (
        min_similarity / (1 + min_similarity) * (F.col("size_a") + F.col("size_b"))
    )
    return (
        prefix_matches.where(
            is_canonical_pair & (F.col("size_a") >= min_similarity * F.col("size_b"))
        )
        .groupBy("a", "b", "size_a", "size_b")
        .agg((F.count("*") + max_unmatched).alias("most_in_common"))
        .where(F.col("most_in_common") >= min_overlap)
        .select(
            F.least("a", "b").alias("talkgroup_a"),
            F.greatest("a", "b").alias("talkgroup_b"),
        )
    )
