"""Per-radio usage reports. `radio_id` is skewed: one gateway can account for a large share of calls."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolog.functions import times
from radiolog.functions.calls import airtime_ms, is_key_up, is_valid_id, start_micros
from radiolog.functions.talkgroups import with_talkgroup
from radiolog.functions.times import DAY, MILLISECOND, MINUTE
from radiolog.plans.ordered import OrderedGroups

ECHO_WINDOW = 500 * MILLISECOND
SESSION_GAP = 30 * MINUTE


def mode_per_radio(calls: DataFrame, column: str, output_col: str) -> DataFrame:
    """Return the most frequent value of `column` per radio, breaking ties by the smallest value."""
    mode = F.min(F.struct(-F.col("count"), column))[column]
    return (
        calls.groupBy("radio_id", column)
        .count()
        .groupBy("radio_id")
        .agg(mode.alias(output_col))
    )


def build_profiles(calls: DataFrame) -> DataFrame:
    """Summarize each radio's activity, longest daily streak, key-ups, home repeater and top talkgroup."""
    calls = calls.where(is_valid_id("radio_id"))
    daily_activity = calls.groupBy(
        "radio_id", times.day_number("call_time").alias("day")
    ).agg(
        F.min("call_time").alias("first_heard"),
        F.max("call_time").alias("last_heard"),
        F.count("*").alias("n_calls"),
        F.sum(airtime_ms()).alias("air_ms"),
        F.count_if(is_key_up()).alias("n_key_ups"),
    )

    # The window input is pre-aggregated to one row per radio and day.
    radio_window = Window.partitionBy("radio_id").orderBy("day")
    day = F.col("day")
    is_streak_start = ~F.lag(day).over(radio_window).eqNullSafe(day - 1)
    activity = (
        daily_activity.withColumn("streak_start", F.when(is_streak_start, day))
        .withColumn("streak", day - F.max("streak_start").over(radio_window) + 1)
        .groupBy("radio_id")
        .agg(
            F.min("first_heard").alias("first_heard"),
            F.max("last_heard").alias("last_heard"),
            *(F.sum(name).alias(name) for name in ("n_calls", "air_ms", "n_key_ups")),
            F.count("*").alias("n_days"),
            F.max("streak").alias("longest_streak"),
        )
    )
    home_peers = mode_per_radio(
        calls.where(is_valid_id("peer_id")), "peer_id", "home_peer_id"
    )
    top_talkgroups = mode_per_radio(with_talkgroup(calls), "talkgroup", "top_talkgroup")
    return activity.join(home_peers, "radio_id", "left").join(
        top_talkgroups, "radio_id"
    )


def weekly_retention(calls: DataFrame, as_of: datetime) -> DataFrame:
    """Compute weekly cohort retention, grouping radios by their first active week."""

    def truncate_to_week(day: Column) -> Column:
        return day - times.days_since_monday(day)

    active_weeks = (
        calls.where(
            is_valid_id("radio_id")
            & (F.col("call_time") < times.timestamp_literal(as_of))
        )
        .select(
            "radio_id", truncate_to_week(times.day_number("call_time")).alias("week")
        )
        .distinct()
    )
    active_counts = (
        active_weeks.withColumn(
            "cohort", F.min("week").over(Window.partitionBy("radio_id"))
        )
        .groupBy("cohort", "week")
        .agg(F.count("*").alias("n"))
    )
    last_week = truncate_to_week(F.lit((times.epoch_micros(as_of) - 1) // DAY))
    cohorts = active_counts.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("by_week")
    )
    cohort, week = F.col("cohort"), F.col("week")
    cohort_size = F.col("by_week")[cohort]
    n_active = F.zeroifnull(F.col("by_week")[week])
    return cohorts.withColumn(
        "week", F.explode(F.sequence(cohort, last_week, F.lit(7)))
    ).select(
        times.date_of_day(cohort).alias("cohort_week"),
        times.floor_div(week - cohort, 7).cast("int").alias("weeks_later"),
        cohort_size.alias("cohort_size"),
        n_active.alias("n_active"),
        (n_active / cohort_size).alias("retention"),
    )


def find_echoes(calls: DataFrame, max_gap: int = ECHO_WINDOW) -> DataFrame:
    """Find near-duplicate calls: same radio and talkgroup, with consecutive starts within `max_gap`."""
    call_starts = with_talkgroup(calls.where(is_valid_id("radio_id"))).select(
        "call_id", "radio_id", "talkgroup", start_micros().alias("start")
    )
    return (
        OrderedGroups(call_starts, ["radio_id", "talkgroup"], ["start", "call_id"])
        .with_sessions("start", max_gap)
        .where(F.col("call_id") != F.col("opener.call_id"))
        .select(
            "call_id",
            "radio_id",
            "talkgroup",
            F.col("opener.call_id").alias("original_call_id"),
            times.floor_div(F.col("start") - F.col("opener.start"), MILLISECOND).alias(
                "offset_ms"
            ),
        )
    )


def single_call_sessions(calls: DataFrame) -> DataFrame:
    """Convert each call with a valid radio ID into a single-call session for `merge_sessions`."""
    return calls.where(is_valid_id("radio_id")).select(
        "radio_id",
        F.col("call_time").alias("first_call"),
        F.col("call_time").alias("last_call"),
        F.lit(1).cast("long").alias("n_calls"),
        airtime_ms().alias("air_ms"),
    )


def merge_sessions(sessions: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Merge each radio's sessions that are at most `max_gap` apart. The output can be merged again.

    Sessions that start in the same time bucket of width `max_gap` always merge. Pre-aggregating them
    limits the window input to one row per bucket, regardless of the radio's call volume.
    """
    agg_exprs = [
        F.min("first_call").alias("first_call"),
        F.max("last_call").alias("last_call"),
        F.sum("n_calls").alias("n_calls"),
        F.sum("air_ms").alias("air_ms"),
    ]
    time_bucket = times.floor_div(F.unix_micros("first_call"), max_gap).alias("stretch")
    radio_window = Window.partitionBy("radio_id").orderBy("stretch")
    previous_end = F.max("last_call").over(
        radio_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy("radio_id", time_bucket)
        .agg(*agg_exprs)
        .withColumn(
            "opens", F.unix_micros("first_call") - F.unix_micros(previous_end) > max_gap
        )
        .withColumn("session", F.count_if("opens").over(radio_window))
        .groupBy("radio_id", "session")
        .agg(*agg_exprs)
        .drop("session")
    )
