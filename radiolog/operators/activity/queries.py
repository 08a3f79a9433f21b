"""Usage reports over the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from radiolog.operators.activity import estimates, load, peers, radios, talkgroups
from radiolog.sources.tables import TABLES_AS_OF, read_table


def talkgroup_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily call count, caller count and airtime per talkgroup."""
    return talkgroups.compute_daily_usage(read_table(spark, data_dir, "calls"))


def talkgroup_top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten radios by airtime for each talkgroup."""
    return talkgroups.find_top_talkers(
        read_table(spark, data_dir, "calls"),
        read_table(spark, data_dir, "registry_history"),
    )


def talkgroup_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each talkgroup's calls into conversations."""
    return talkgroups.sessionize_conversations(read_table(spark, data_dir, "calls"))


def recurring_nets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weekly nets (on-air meetings) and the radios that lead them."""
    return talkgroups.recurring_nets(read_table(spark, data_dir, "calls"))


def talkgroup_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find talkgroups that are likely spelling variants of a busier talkgroup."""
    return talkgroups.find_alias_candidates(read_table(spark, data_dir, "calls"))


def radio_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a usage profile for each radio."""
    return radios.build_profiles(read_table(spark, data_dir, "calls"))


def radio_weekly_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = TABLES_AS_OF
) -> DataFrame:
    """Compute weekly cohort retention, grouping radios by their first active week."""
    return radios.weekly_retention(read_table(spark, data_dir, "calls"), as_of)


def echoed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate calls: the same transmission stored under slightly different keys."""
    return radios.find_echoes(read_table(spark, data_dir, "calls"))


def network_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent calls per day."""
    return load.peak_concurrency(read_table(spark, data_dir, "calls"))


def peer_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily busy time per repeater."""
    return load.peer_busy_time(read_table(spark, data_dir, "calls"))


def peer_signal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize signal strength and packet loss per repeater."""
    return peers.signal_quality(read_table(spark, data_dir, "calls"))


def peer_signal_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a repeater's received signal strength fell well below its baseline."""
    return peers.signal_drops(read_table(spark, data_dir, "calls"))


def peer_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often radios roam from one repeater to another."""
    return peers.transitions(read_table(spark, data_dir, "calls"))


def approx_rolling_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct radios per talkgroup over rolling 1-, 7- and 28-day windows."""
    return estimates.rolling_audience(read_table(spark, data_dir, "calls"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate call duration quantiles per talkgroup."""
    return estimates.duration_quantiles(read_table(spark, data_dir, "calls"))


def approx_heavy_radios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the radios that account for at least 1% of a bridge's calls."""
    return estimates.heavy_hitter_radios(read_table(spark, data_dir, "calls"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find talkgroup pairs with overlapping audiences by estimated Jaccard similarity."""
    return estimates.audience_overlap(read_table(spark, data_dir, "calls"))
