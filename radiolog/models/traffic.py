"""Week-ahead forecast of hourly call volume per bridge.

The hour-of-week mean captures a bridge's weekly nets, but is noisy because traffic is bursty. The
hour-of-day mean is more stable. The forecast blends the two with James-Stein shrinkage, favoring the
hour-of-week mean the more they differ beyond sampling noise. Recent weeks are weighted more heavily,
and the period before a bridge's first call is excluded.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from radiolog.functions.calls import start_micros
from radiolog.functions.times import HOUR, epoch_micros, floor_div

WEEK_HOURS = 7 * 24
# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.9


def forecast_week(calls: DataFrame, cutoff: datetime) -> DataFrame:
    """Return forecast and actual call counts per bridge for each of the 168 hours from `cutoff`."""

    def weighted_mean(window: WindowSpec) -> Column:
        return F.try_divide(F.sum("calls").over(window), F.sum("weight").over(window))

    # Window partitions are bounded by the 168 slots per bridge.
    bridge_window = Window.partitionBy("cbridge")
    hour_of_day_window = Window.partitionBy("cbridge", F.col("slot") % 24)
    weekly, daily = F.col("weekly"), F.col("daily")
    means = _weekly_slots(calls, cutoff).withColumns(
        {
            "weekly": F.try_divide("calls", "weight"),
            "daily": F.coalesce(
                weighted_mean(hour_of_day_window), weighted_mean(bridge_window)
            ),
        }
    )

    variance = F.col("squares") / F.col("weight") - weekly**2
    effective_weeks = F.col("weight") ** 2 / _total_weight(WEEKLY_DECAY**2)
    has_multiple_weeks = F.col("n_weeks") > 1
    noise_variance = F.sum(
        F.when(has_multiple_weeks, variance / (effective_weeks - 1))
    ).over(bridge_window)
    sum_squared_diffs = F.sum(F.when(has_multiple_weeks, (weekly - daily) ** 2)).over(
        bridge_window
    )
    shrinkage = F.least(
        F.abs(F.try_divide(noise_variance, sum_squared_diffs)), F.lit(1.0)
    )
    return means.select(
        "cbridge",
        F.timestamp_micros(epoch_micros(cutoff) + F.col("slot") * HOUR).alias(
            "hour_start"
        ),
        "actual_calls",
        (shrinkage * daily + (1 - shrinkage) * F.coalesce(weekly, daily)).alias(
            "forecast_calls"
        ),
    )


def _weekly_slots(calls: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate calls by bridge and `slot`, the hour of the week relative to `cutoff`.

    Only bridges with calls before `cutoff` are included, each with a row for every slot. `calls` and
    `squares` are weighted sums of the slot's `n_weeks` historical counts and of their squares.
    `weight` is the sum of the weights.
    """
    hour = floor_div(start_micros() - epoch_micros(cutoff), HOUR)
    hourly_counts = (
        calls.where(F.isnotnull("cbridge"))
        .groupBy("cbridge", hour.alias("hour"))
        .count()
    )

    weeks_ago = -floor_div(F.col("hour"), WEEK_HOURS)
    count = F.col("count")
    weighted = F.when(weeks_ago > 0, count * F.pow(WEEKLY_DECAY, weeks_ago - 1))
    sums = {
        "calls": weighted,
        "squares": weighted * count,
        "actual_calls": F.when(weeks_ago == 0, count),
    }
    active_slots = hourly_counts.groupBy(
        "cbridge", F.pmod("hour", F.lit(WEEK_HOURS)).alias("slot")
    ).agg(
        F.struct(*(F.sum(term).alias(name) for name, term in sums.items())).alias(
            "sums"
        ),
        F.min("hour").alias("first_hour"),
    )
    bridges = active_slots.groupBy("cbridge").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "sums"))).alias("by_slot"),
        F.min("first_hour").alias("first_hour"),
    )
    return (
        bridges.where(F.col("first_hour") < 0)
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))))
        .withColumns(
            {name: F.zeroifnull(F.col("by_slot")[F.col("slot")][name]) for name in sums}
        )
        .withColumn(
            "n_weeks", floor_div(F.col("slot") - F.col("first_hour"), WEEK_HOURS)
        )
        .withColumn("weight", _total_weight(WEEKLY_DECAY))
    )


def _total_weight(decay: float) -> Column:
    return (1 - F.pow(decay, F.col("n_weeks"))) / (1 - decay)
