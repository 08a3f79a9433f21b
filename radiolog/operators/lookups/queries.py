"""Call logs and user lookups over the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from radiolog.functions.look_back import LookBack
from radiolog.functions.talkgroups import with_talkgroup
from radiolog.operators.lookups import bulk, call_log
from radiolog.operators.lookups.call_log import DEFAULT_LIMIT, DEFAULT_LOOKBACK
from radiolog.sources.tables import TABLES_AS_OF, read_table


def normalize_talkgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's normalized talkgroup alongside its raw label."""
    calls = with_talkgroup(read_table(spark, data_dir, "calls"))
    return calls.select("call_id", "dest_group", "talkgroup")


def talkgroup_activity(
    spark: SparkSession,
    data_dir: str,
    since: LookBack = DEFAULT_LOOKBACK,
    as_of: datetime = TABLES_AS_OF,
) -> DataFrame:
    """Return recently active talkgroups with their call count and latest call time."""
    return call_log.talkgroup_activity(
        read_table(spark, data_dir, "calls"), since, as_of
    )


def calls_since(
    spark: SparkSession,
    data_dir: str,
    since: LookBack = DEFAULT_LOOKBACK,
    as_of: datetime = TABLES_AS_OF,
) -> DataFrame:
    """Return the network's recent calls, oldest first."""
    return call_log.calls_since(read_table(spark, data_dir, "calls"), since, as_of)


def calls_by_talkgroup(
    spark: SparkSession,
    data_dir: str,
    talkgroup: str = "oregon",
    since: LookBack = DEFAULT_LOOKBACK,
    as_of: datetime = TABLES_AS_OF,
) -> DataFrame:
    """Return a talkgroup's recent calls, oldest first."""
    return call_log.calls_by_talkgroup(
        read_table(spark, data_dir, "calls"), talkgroup, since, as_of
    )


def latest_calls(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the network's latest calls with each caller's current callsign and name."""
    return call_log.latest_calls(
        read_table(spark, data_dir, "calls"),
        read_table(spark, data_dir, "registry_history"),
        limit,
    )


def calls_by_id(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the latest calls for each requested radio that is registered."""
    return bulk.calls_by_id(
        read_table(spark, data_dir, "lookup_requests"),
        read_table(spark, data_dir, "calls"),
        read_table(spark, data_dir, "registry_history"),
        limit,
    )


def user_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all user lookup requests by radio id."""
    return bulk.lookup_users_by_id(
        read_table(spark, data_dir, "lookup_requests"),
        read_table(spark, data_dir, "registry_history"),
    )


def user_by_callsign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all user lookup requests by callsign."""
    return bulk.lookup_users_by_callsign(
        read_table(spark, data_dir, "lookup_requests"),
        read_table(spark, data_dir, "registry_history"),
    )


def request_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call count and latest call time within each call-log request's time window."""
    return bulk.count_calls_in_windows(
        read_table(spark, data_dir, "lookup_requests"),
        read_table(spark, data_dir, "calls"),
    )
