"""Talkgroup usage metrics. Traffic is skewed towards a few network-wide talkgroups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiolog.functions import times
from radiolog.functions.calls import (
    airtime_ms,
    end_micros,
    is_valid_id,
    valid_id_or_null,
    start_micros,
)
from radiolog.functions.talkgroups import with_talkgroup
from radiolog.functions.times import MILLISECOND, NETWORK_ZONE, SECOND
from radiolog.operators.registry.history import get_current_users
from radiolog.plans.joins import salted_join
from radiolog.plans.ordered import OrderedGroups
from radiolog.plans.scratch import checkpoint_eagerly

CONVERSATION_GAP = 60 * SECOND

# A weekly slot is a net if enough radios attend often enough, and it has at least 1/20 of its talkgroup's calls.
NET_MIN_RADIOS = 5
NET_MIN_MEETINGS = 6
NET_SHARE_DIVISOR = 20


def compute_daily_usage(calls: DataFrame) -> DataFrame:
    """Aggregate calls, callers and airtime per talkgroup and UTC day, with zero-filled gaps and a 7-day call total."""
    active_days = (
        with_talkgroup(calls)
        .groupBy("talkgroup", times.day_number("call_time").alias("busy_day"))
        .agg(
            F.count("*").alias("n_calls"),
            F.count_distinct(valid_id_or_null("radio_id")).alias("n_radios"),
            F.sum(airtime_ms()).alias("air_ms"),
        )
    )
    # After aggregation, each window partition has at most one row per day.
    talkgroup_window = Window.partitionBy("talkgroup")
    fill_end_day = F.coalesce(
        F.lead("busy_day").over(talkgroup_window.orderBy("busy_day")) - 1, "busy_day"
    )
    is_active_day = F.col("day") == F.col("busy_day")
    metric_columns = ["n_calls", "n_radios", "air_ms"]
    all_days = (
        active_days.withColumn("until", fill_end_day)
        .withColumn("day", F.explode(F.sequence("busy_day", "until")))
        .withColumns(
            {
                name: F.when(is_active_day, F.col(name)).otherwise(0)
                for name in metric_columns
            }
        )
    )
    return all_days.select(
        "talkgroup",
        times.date_of_day(F.col("day")).alias("call_date"),
        *metric_columns,
        F.sum("n_calls")
        .over(talkgroup_window.orderBy("day").rowsBetween(-6, 0))
        .alias("n_calls_7d"),
    )


def find_top_talkers(
    calls: DataFrame, history: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` radios by airtime on each talkgroup, with their airtime share and callsign."""
    talkers = checkpoint_eagerly(
        with_talkgroup(calls.where(is_valid_id("radio_id")))
        .groupBy("talkgroup", "radio_id")
        .agg(F.count("*").alias("n_calls"), F.sum(airtime_ms()).alias("air_ms"))
    )
    totals = talkers.groupBy("talkgroup").agg(F.sum("air_ms").alias("total_ms"))
    airtime_window = Window.partitionBy("talkgroup").orderBy(
        F.desc("air_ms"), "radio_id"
    )
    top_talkers = checkpoint_eagerly(
        talkers.withColumn("place", F.row_number().over(airtime_window))
        .where(F.col("place") <= top_n)
        .join(totals, "talkgroup")
    )
    callsigns = get_current_users(history).select("radio_id", "callsign")
    return salted_join(
        top_talkers, callsigns, "radio_id", spread_by="talkgroup", how="left"
    ).select(
        "talkgroup",
        "place",
        "radio_id",
        "callsign",
        "n_calls",
        "air_ms",
        F.try_divide("air_ms", "total_ms").alias("air_share"),
    )


def sessionize_conversations(
    calls: DataFrame, max_gap: int = CONVERSATION_GAP
) -> DataFrame:
    """Group each talkgroup's calls into sessions, splitting on inactivity longer than `max_gap`."""
    intervals = with_talkgroup(calls).select(
        "talkgroup",
        "call_id",
        "radio_id",
        start_micros().alias("start"),
        end_micros().alias("end"),
    )
    return (
        OrderedGroups(intervals, ["talkgroup"], ["start", "call_id"])
        .with_sessions("end", max_gap)
        .groupBy(F.col("opener.call_id").alias("first_call_id"), "talkgroup")
        .agg(
            F.timestamp_micros(F.min("start")).alias("started_at"),
            F.timestamp_micros(F.max("end")).alias("ended_at"),
            F.count("*").alias("n_calls"),
            F.count_distinct(valid_id_or_null("radio_id")).alias("n_radios"),
            F.sum(times.floor_div(F.col("end") - F.col("start"), MILLISECOND)).alias(
                "air_ms"
            ),
        )
    )


def recurring_nets(calls: DataFrame, time_zone: str = NETWORK_ZONE) -> DataFrame:
    """Detect weekly nets: local hours of the week in which many radios regularly use a talkgroup."""
    slot_key = ["talkgroup", "local_weekday", "local_hour"]
    hour = F.col("hour")
    attendance = checkpoint_eagerly(
        with_talkgroup(calls.where(is_valid_id("radio_id")))
        .withColumn(
            "hour", times.hour_number(times.to_local_time("call_time", time_zone))
        )
        .groupBy("talkgroup", "hour", "radio_id")
        .agg(F.count("*").alias("n_calls"))
    )
    hourly_usage = attendance.groupBy("talkgroup", "hour").agg(
        (times.days_since_monday(times.floor_div(hour, 24)) + 1)
        .cast("int")
        .alias("local_weekday"),
        F.pmod(hour, F.lit(24)).cast("int").alias("local_hour"),
        F.sum("n_calls").alias("n_calls"),
        F.count("*").alias("n_radios"),
    )

    # These windows run on aggregated data, with one row per talkgroup and hour.
    slot_window = Window.partitionBy(*slot_key)
    meetings = (
        hourly_usage.withColumn(
            "all_calls", F.sum("n_calls").over(Window.partitionBy("talkgroup"))
        )
        .where(F.col("n_radios") >= NET_MIN_RADIOS)
        .withColumn("n_meetings", F.count("*").over(slot_window))
        .withColumn("slot_calls", F.sum("n_calls").over(slot_window))
        .where(F.col("n_meetings") >= NET_MIN_MEETINGS)
        .where(F.col("slot_calls") * NET_SHARE_DIVISOR >= F.col("all_calls"))
        .select(*slot_key, "hour", "n_meetings")
    )
    participants = (
        salted_join(attendance, meetings, ["talkgroup", "hour"], spread_by="radio_id")
        .groupBy(*slot_key, "n_meetings", "radio_id")
        .agg(F.sum("n_calls").alias("n_calls"))
    )
    return participants.groupBy(*slot_key, "n_meetings").agg(
        F.sum("n_calls").alias("n_calls"),
        F.count("*").alias("n_radios"),
        F.max_by("radio_id", F.struct("n_calls", -F.col("radio_id"))).alias(
            "lead_radio_id"
        ),
    )


def find_alias_candidates(calls: DataFrame) -> DataFrame:
    """Find likely spelling variants of busier talkgroups, to help maintain the alias mapping.

    Names match if they differ only in case, spaces, punctuation or a trailing time slot number of
    1 or 2. Each is paired with the matching name that has the most calls, with ties broken by name.
    """
    normalized_name = F.regexp_replace(F.lower("talkgroup"), r" [12] *\z|[ \p{P}]", "")
    talkgroups = checkpoint_eagerly(
        with_talkgroup(calls)
        .groupBy("talkgroup")
        .agg(F.count("*").alias("n_calls"))
        .withColumn("stem", normalized_name)
        .where(F.col("stem") != "")
    )
    canonical = F.min_by(
        F.struct("talkgroup", "n_calls"), F.struct(-F.col("n_calls"), "talkgroup")
    )
    return (
        salted_join(
            talkgroups,
            talkgroups.groupBy("stem").agg(canonical.alias("main")),
            "stem",
            "talkgroup",
        )
        .where(F.col("talkgroup") != F.col("main.talkgroup"))
        .select(
            "talkgroup",
            "n_calls",
            F.col("main.talkgroup").alias("main_talkgroup"),
            F.col("main.n_calls").alias("main_calls"),
        )
    )
