"""Repeater reports: received signal quality and roaming between repeaters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiolog.functions.calls import (
    is_valid_id,
    is_lossy,
    valid_id_or_null,
    finite_or_null,
)
from radiolog.functions.times import date_of_day, day_number, floor_div
from radiolog.plans.ordered import OrderedGroups, value_at_quantile
from radiolog.plans.scratch import checkpoint_eagerly

MIN_READINGS_PER_DAY = 5
BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 5
DROP_THRESHOLD_DB = 6.0


def signal_quality(calls: DataFrame) -> DataFrame:
    """Summarize each repeater's latest label, usage, exact RSSI quantiles and packet loss."""
    calls = calls.where(is_valid_id("peer_id"))
    radio_stats = calls.groupBy("peer_id", "radio_id").agg(
        F.count("*").alias("n_calls"),
        F.count(finite_or_null("loss_rate")).alias("n_measured"),
        F.sum(finite_or_null("loss_rate")).alias("loss"),
        F.count_if(is_lossy()).alias("n_lossy"),
        F.max(F.struct("call_time", "call_id", "source_peer")).alias("latest"),
    )
    peer_stats = radio_stats.groupBy("peer_id").agg(
        F.sum("n_calls").alias("n_calls"),
        F.count(valid_id_or_null("radio_id")).alias("n_radios"),
        F.try_divide(F.sum("loss"), F.sum("n_measured")).alias("mean_loss"),
        F.try_divide(F.sum("n_lossy"), F.sum("n_measured")).alias("lossy_share"),
        F.max("latest").alias("latest"),
    )
    rssi_stats = _rssi_quantiles(calls, ["peer_id"])
    return peer_stats.join(rssi_stats, "peer_id", "left").select(
        "peer_id",
        "latest.source_peer",
        F.col("latest.call_time").alias("last_heard"),
        "n_calls",
        "n_radios",
        F.zeroifnull("n_readings").alias("n_rssi"),
        "rssi_p10",
        "rssi_median",
        "mean_loss",
        "lossy_share",
    )


def signal_drops(
    calls: DataFrame, threshold_db: float = DROP_THRESHOLD_DB
) -> DataFrame:
    """Find days when a repeater's median RSSI is at least `threshold_db` below its trailing median."""
    peer_calls = calls.where(is_valid_id("peer_id")).withColumn(
        "day", day_number("call_time")
    )
    daily_rssi = _rssi_quantiles(peer_calls, ["peer_id", "day"]).where(
        F.col("n_readings") >= MIN_READINGS_PER_DAY
    )

    # The window input is pre-aggregated to one row per repeater and day.
    baseline_window = (
        Window.partitionBy("peer_id").orderBy("day").rangeBetween(-BASELINE_DAYS, -1)
    )
    n_days = F.size("levels").cast("long")
    baseline = F.get(F.sort_array("levels"), floor_div(n_days - 1, 2).cast("int"))
    return (
        daily_rssi.withColumn(
            "levels", F.collect_list("rssi_median").over(baseline_window)
        )
        .where(n_days >= MIN_BASELINE_DAYS)
        .select(
            "peer_id",
            date_of_day(F.col("day")).alias("call_date"),
            "n_readings",
            F.col("rssi_median").alias("rssi_level"),
            baseline.alias("rssi_baseline"),
            n_days.alias("n_baseline_days"),
        )
        .where(F.round(F.col("rssi_baseline") - F.col("rssi_level"), 3) >= threshold_db)
    )


def transitions(calls: DataFrame) -> DataFrame:
    """Count repeater-to-repeater transitions between consecutive calls from the same radio."""
    valid_calls = calls.where(is_valid_id("radio_id") & is_valid_id("peer_id")).select(
        "radio_id", "call_time", "call_id", "peer_id"
    )
    return (
        OrderedGroups(valid_calls, ["radio_id"], ["call_time", "call_id"])
        .with_previous("peer_id")
        .where(F.col("previous.peer_id") != F.col("peer_id"))
        .groupBy(
            F.col("previous.peer_id").alias("from_peer_id"),
            F.col("peer_id").alias("to_peer_id"),
        )
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("radio_id").alias("n_radios"),
            F.max("call_time").alias("last_move"),
        )
    )


def _rssi_quantiles(calls: DataFrame, keys: list[str]) -> DataFrame:
    """Compute exact RSSI quantiles per group from a histogram, since RSSI has low cardinality."""
    histogram = checkpoint_eagerly(
        calls.where(finite_or_null("rssi").isNotNull()).groupBy(*keys, "rssi").count()
    )
    return (
        OrderedGroups(histogram, keys, ["rssi"])
        .with_rank(weight="count")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_readings"),
            value_at_quantile("rssi", 1, 10).alias("rssi_p10"),
            value_at_quantile("rssi", 1, 2).alias("rssi_median"),
        )
    )
