"""Capacity metrics: call concurrency and repeater utilization.

A call is active over the half-open interval [start, end).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiolog.functions.calls import end_micros, is_valid_id, start_micros
from radiolog.functions.times import DAY, SECOND, date_of_day, floor_div
from radiolog.plans.ordered import OrderedGroups

SWEEP_BUCKET_WIDTH = 10 * SECOND


def split_calls_by_day(calls: DataFrame, *columns: str) -> DataFrame:
    """Split call intervals at UTC midnight, returning `day`, `start` and `end` alongside `columns`."""
    start = F.col("start")
    end = F.col("end")
    day = F.col("day")
    return (
        calls.select(*columns, start_micros().alias("start"), end_micros().alias("end"))
        .where(end > start)
        .withColumn(
            "day", F.explode(F.sequence(floor_div(start, DAY), floor_div(end - 1, DAY)))
        )
        .withColumns(
            {
                "start": F.greatest(start, day * DAY),
                "end": F.least(end, (day + 1) * DAY),
            }
        )
    )


def peak_concurrency(calls: DataFrame) -> DataFrame:
    """Return the peak number of concurrent calls per UTC day and when it was first reached.

    Uses a sweep line: start and end events are netted per timestamp, then cumulatively summed within
    short time buckets and across each day's buckets. Both window partitions are bounded by time,
    regardless of traffic volume.
    """
    events = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")),
    )
    deltas = (
        split_calls_by_day(calls)
        .select("day", F.inline(events))
        .groupBy("day", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("stretch", floor_div(F.col("at"), SWEEP_BUCKET_WIDTH))
    )
    peak_level = F.max("level").alias("level")
    first_peak_time = F.max_by("at", F.struct("level", -F.col("at"))).alias("at")

    bucket_window = Window.partitionBy("day", "stretch").orderBy("at")
    buckets = (
        deltas.withColumn("level", F.sum("change").over(bucket_window))
        .groupBy("day", "stretch")
        .agg(F.sum("change").alias("change"), peak_level, first_peak_time)
    )
    preceding_window = (
        Window.partitionBy("day")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "level",
            F.col("level") + F.zeroifnull(F.sum("change").over(preceding_window)),
        )
        .groupBy("day")
        .agg(peak_level, first_peak_time)
        .select(
            date_of_day(F.col("day")).alias("load_date"),
            F.col("level").alias("peak_calls"),
            F.timestamp_micros("at").alias("peak_at"),
        )
    )


def peer_busy_time(calls: DataFrame) -> DataFrame:
    """Compute busy time per repeater and UTC day, merging overlapping or adjacent call intervals."""
    intervals = split_calls_by_day(
        calls.where(is_valid_id("peer_id")), "peer_id", "call_id"
    )
    added_busy_time = F.greatest(F.col("end") - F.greatest("start", "reach"), F.lit(0))
    return (
        OrderedGroups(intervals, ["peer_id", "day"], ["start", "call_id"])
        .with_sessions("end", gap=0)
        .groupBy("peer_id", date_of_day(F.col("day")).alias("busy_date"))
        .agg(
            (F.sum(added_busy_time) / SECOND).alias("busy_seconds"),
            F.count_if(F.col("call_id") == F.col("opener.call_id")).alias(
                "n_stretches"
            ),
            (F.max(F.col("end") - F.col("opener.start")) / SECOND).alias(
                "longest_seconds"
            ),
        )
    )
