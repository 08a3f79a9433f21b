"""Popularity-based talkgroup recommendations.

Radios with the same primary site tend to use the same talkgroups. Talkgroups are therefore ranked per
site by how many of its radios use them, with the network-wide ranking as a fallback when a site has
too few candidates.

For a radio that has used `u` talkgroups, the top `k` unused ones are within the first `u + k` entries
of a ranking. Looking up only those entries gives the same result as scoring every radio-talkgroup
pair, at a cost linear in the input size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiolog.functions.calls import is_valid_id
from radiolog.functions.talkgroups import with_talkgroup
from radiolog.operators.activity.radios import mode_per_radio
from radiolog.plans.joins import salted_join
from radiolog.plans.numbering import with_row_numbers
from radiolog.plans.scratch import checkpoint_eagerly

ENTRIES_PER_BLOCK = 128


def recommend_talkgroups(calls: DataFrame, top_k: int = 5) -> DataFrame:
    """Recommend up to `top_k` unused talkgroups for each valid radio ID, ranked by popularity."""
    calls = with_talkgroup(calls.where(is_valid_id("radio_id")))
    interactions = checkpoint_eagerly(calls.select("radio_id", "talkgroup").distinct())
    radios = checkpoint_eagerly(
        interactions.groupBy("radio_id")
        .agg((F.count("*") + top_k).alias("depth"))
        .join(mode_per_radio(calls, "site", "site"), "radio_id")
    )
    rankings = _build_popularity_rankings(interactions, radios)
    candidates = checkpoint_eagerly(_select_candidate_entries(radios, rankings))

    rank_window = Window.partitionBy("radio_id").orderBy("entry")
    return (
        salted_join(candidates, rankings, "entry", spread_by="radio_id")
        .groupBy("radio_id", "talkgroup")
        .agg(F.min("entry").alias("entry"))
        .join(interactions, ["radio_id", "talkgroup"], "left_anti")
        .select(
            "radio_id", F.row_number().over(rank_window).alias("place"), "talkgroup"
        )
        .where(F.col("place") <= top_k)
    )


def _build_popularity_rankings(interactions: DataFrame, radios: DataFrame) -> DataFrame:
    """Build all talkgroup rankings as one DataFrame with a global row number, `entry`.

    The network-wide ranking has a null site and sorts last.
    """
    radio_counts = (
        salted_join(interactions, radios, "radio_id", spread_by="talkgroup")
        .groupingSets([["site", "talkgroup"], ["talkgroup"]], "site", "talkgroup")
        .count()
    )
    return with_row_numbers(
        radio_counts, [F.asc_nulls_last("site"), F.desc("count"), "talkgroup"], "entry"
    )


def _select_candidate_entries(radios: DataFrame, rankings: DataFrame) -> DataFrame:
    """Select each radio's top `depth` site entries, plus the network's if the site has too few."""
    bounds = rankings.groupBy("site").agg(
        F.min("entry").alias("first"), F.max("entry").alias("last")
    )
    first = F.col("first")
    last = F.col("last")
    depth = F.col("depth")
    site_ranges = salted_join(radios, bounds, "site", spread_by="radio_id")
    _, network_first, network_last = bounds.where(F.isnull("site")).first() or (
        None,
        0,
        0,
    )
    fallback_ranges = site_ranges.where(last - first + 1 < depth).withColumns(
        {"first": F.lit(network_first), "last": F.lit(network_last)}
    )

    # Gateways use nearly every talkgroup, so split long ranges into blocks and repartition to avoid skew.
    return (
        site_ranges.unionByName(fallback_ranges)
        .withColumn("last", F.least(last, first + depth - 1))
        .withColumn(
            "first", F.explode(F.sequence(first, last, F.lit(ENTRIES_PER_BLOCK)))
        )
        .repartition("radio_id", "first")
        .withColumn("last", F.least(last, first + ENTRIES_PER_BLOCK - 1))
        .select("radio_id", F.explode(F.sequence(first, last)).alias("entry"))
    )
