"""Call log queries: recent calls for the whole network, a single talkgroup or a single radio.

`calls` may be the store's table, with `talkgroup` and `call_date`, or a plain table without them.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolog.functions.look_back import LookBack, cutoff
from radiolog.functions.talkgroups import with_talkgroup
from radiolog.functions.times import timestamp_literal, utc_date
from radiolog.operators.registry.history import get_current_users
from radiolog.plans.joins import BROADCAST_ROWS, Salts
from radiolog.plans.numbering import MAX_SINGLE_TASK_SORT_ROWS, number_and_count_rows
from radiolog.sources.files import list_partition_values

DEFAULT_LOOKBACK = "2 day"
DEFAULT_LIMIT = 100
LOG_COLUMNS = ["call_time", "duration", "source_peer", "talkgroup", "radio_id"]
_SCAN_GROWTH_FACTOR = 4


def filter_recent_calls(
    calls: DataFrame, since: LookBack = DEFAULT_LOOKBACK, as_of: datetime | None = None
) -> DataFrame:
    """Keep calls strictly after `as_of` minus `since`, including any dated later than `as_of`."""
    start = timestamp_literal(cutoff(since, as_of))
    if "call_date" in calls.columns:
        calls = calls.where(F.col("call_date") >= utc_date(start))
    return with_talkgroup(calls.where(F.col("call_time") > start))


def talkgroup_activity(
    calls: DataFrame, since: LookBack = DEFAULT_LOOKBACK, as_of: datetime | None = None
) -> DataFrame:
    """Return recently active talkgroups, most recently heard first."""
    return (
        filter_recent_calls(calls, since, as_of)
        .groupBy("talkgroup")
        .agg(F.max("call_time").alias("last_heard"), F.count("*").alias("n_calls"))
        .select("last_heard", "n_calls", "talkgroup")
        .orderBy(F.desc("last_heard"), "talkgroup")
    )


def calls_since(
    calls: DataFrame, since: LookBack = DEFAULT_LOOKBACK, as_of: datetime | None = None
) -> DataFrame:
    """Return the network's recent calls, oldest first."""
    return (
        filter_recent_calls(calls, since, as_of)
        .select(LOG_COLUMNS)
        .orderBy("call_time")
    )


def calls_by_talkgroup(
    calls: DataFrame,
    talkgroup: str,
    since: LookBack = DEFAULT_LOOKBACK,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return a talkgroup's recent calls, oldest first. The name is case-insensitive but not otherwise normalized."""
    return calls_since(calls, since, as_of).where(
        F.lower("talkgroup") == F.lower(F.lit(talkgroup))
    )


def calls_by_id(
    calls: DataFrame, history: DataFrame, radio_id: int, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return a radio's latest calls, or no rows if it is not registered."""
    matches_radio_id = F.col("radio_id") == radio_id
    registration = history.where(matches_radio_id).select("radio_id").limit(1)
    return (
        _get_latest_calls(calls.where(matches_radio_id), limit)
        .join(F.broadcast(registration), "radio_id", "left_semi")
        .orderBy("call_no")
        .select("call_time", "duration", "source_peer", "dest_group", "radio_id")
    )


def latest_calls(
    calls: DataFrame, history: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the network's latest calls, numbered, with each caller's current callsign and name."""
    latest = with_talkgroup(_get_latest_calls(calls, limit)).select(
        F.col("call_no").cast("int"), "call_id", *LOG_COLUMNS
    )
    callers = latest.select("radio_id").distinct()
    caller_history = history.join(
        F.broadcast(callers) if limit <= BROADCAST_ROWS else callers,
        "radio_id",
        "left_semi",
    )
    salts = (
        Salts.measure(latest, "radio_id")
        if limit > MAX_SINGLE_TASK_SORT_ROWS
        else Salts({})
    )
    return (
        salts.join(
            latest,
            get_current_users(caller_history),
            "radio_id",
            spread_by="call_no",
            how="left",
        )
        .select(*latest.columns, "callsign", "name")
        .orderBy("call_no")
    )


def prune_to_latest_days(calls: DataFrame, min_calls: int) -> DataFrame:
    """Prune a stored table to enough recent date partitions to hold `min_calls` rows, if it has that many."""
    partition_dates = (
        list_partition_values(calls, "call_date")
        if "call_date" in calls.columns
        else []
    )
    n_days = 1
    while n_days < len(partition_dates):
        recent_calls = calls.where(
            F.col("call_date") >= F.lit(partition_dates[-n_days]).cast("date")
        )
        if recent_calls.count() >= min_calls:
            return recent_calls
        n_days *= _SCAN_GROWTH_FACTOR
    return calls


def newest_first_order() -> list[Column]:
    """Return a total order on calls: descending time, with ties broken by the rest of the call key."""
    return [
        F.desc("call_time"),
        F.asc("source_peer"),
        F.asc("source_radio"),
        F.asc("dest_group"),
    ]


def _get_latest_calls(calls: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` calls with `call_no`, using a per-task top-N for small limits and a sort otherwise."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    calls = prune_to_latest_days(calls, limit)
    if limit <= MAX_SINGLE_TASK_SORT_ROWS:
        calls = calls.orderBy(*newest_first_order()).limit(limit)
    numbered_calls, _ = number_and_count_rows(
        calls, newest_first_order(), "call_no", at_most=limit
    )
    return numbered_calls.where(F.col("call_no") <= limit)
