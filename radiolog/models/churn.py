"""Churn prediction for recently active radios.

Training examples are generated at historical cutoffs two weeks apart, using only labels known by the
prediction cutoff. A logistic regression predicts churn from recency and frequency features.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.functions.calls import is_valid_id, start_micros
from radiolog.functions.times import DAY, epoch_micros, floor_div, timestamp_literal
from radiolog.models.logistic import fit_log_odds, sigmoid
from radiolog.plans.scratch import checkpoint_eagerly

LOOK_BACK_DAYS = 28
HORIZON_DAYS = 14


def predict_churn(calls: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict churn for each radio active in the lookback window before `cutoff`.

    Returns the churn probability `p_silent` and the observed label `went_silent`.
    """
    examples = checkpoint_eagerly(_build_examples(calls, cutoff))
    features = [
        F.col("days_quiet"),
        *map(
            F.log1p,
            ["days_quiet", "n_days", "n_days_last_week", "n_calls", "days_spanned"],
        ),
    ]
    training_examples = examples.where(F.col("cutoff_day") < 0).withColumns(
        {"n": F.lit(1), "n_true": F.col("went_silent").cast("int")}
    )
    return examples.where(F.col("cutoff_day") == 0).select(
        "radio_id",
        "went_silent",
        sigmoid(fit_log_odds(training_examples, features)).alias("p_silent"),
    )


def _build_examples(calls: DataFrame, cutoff: datetime) -> DataFrame:
    """Build one labeled example per cutoff and recently active radio. Days are relative to `cutoff`."""
    horizon_end = timestamp_literal(cutoff + timedelta(days=HORIZON_DAYS))
    active_days = (
        calls.where(is_valid_id("radio_id") & (F.col("call_time") < horizon_end))
        .groupBy(
            "radio_id",
            floor_div(start_micros() - epoch_micros(cutoff), DAY).alias("day"),
        )
        .count()
    )
    days_before = F.col("cutoff_day") - F.col("day")
    age_days = F.when(days_before > 0, days_before)
    previous_cutoff = F.col("day") - F.pmod("day", HORIZON_DAYS)
    cutoff_days = F.sequence(
        previous_cutoff, F.col("day") + LOOK_BACK_DAYS, F.lit(HORIZON_DAYS)
    )
    return (
        active_days.withColumn("cutoff_day", F.explode(cutoff_days))
        .where(F.col("cutoff_day") <= 0)
        .groupBy("radio_id", "cutoff_day")
        .agg(
            F.min(age_days).alias("days_quiet"),
            (F.max(age_days) - F.min(age_days)).alias("days_spanned"),
            F.count(age_days).alias("n_days"),
            F.count_if(age_days <= 7).alias("n_days_last_week"),
            F.sum(F.when(days_before > 0, F.col("count"))).alias("n_calls"),
            F.bool_and(days_before > 0).alias("went_silent"),
        )
        .where(F.col("n_days") > 0)
    )
