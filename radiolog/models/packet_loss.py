"""Packet loss prediction for individual calls.

Weak signals cause over-the-air packet loss, and some repeaters also have a poor uplink. The log odds
are therefore modeled as a polynomial in RSSI plus per-repeater and per-radio offsets. The offset
tables grow with the network, so they are joined rather than stored in a model object.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolog.functions.calls import is_lossy, finite_or_null
from radiolog.functions.times import timestamp_literal
from radiolog.models.logistic import fit_log_odds, logit, sigmoid
from radiolog.plans.joins import salted_join
from radiolog.plans.scratch import checkpoint_eagerly

WEAKEST_DBM = -130
TYPICAL_DBM = -95
STRONGEST_DBM = -60

# Prior strength: the call count at which a repeater's or radio's observed rate and prior weigh equally.
PRIOR_CALLS = {"repeater": 20, "radio_id": 200}


def predict_loss(calls: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on calls before `cutoff` and return `p_lossy` and the observed label for the rest."""
    labeled = calls.where(is_lossy().isNotNull()).select(
        "call_id",
        "call_time",
        "radio_id",
        _repeater_key().alias("repeater"),
        _rssi_bucket().alias("dbm"),
        is_lossy().alias("is_lossy"),
    )
    is_training = F.col("call_time") < timestamp_literal(cutoff)
    train_counts = checkpoint_eagerly(
        labeled.where(is_training)
        .groupBy(*PRIOR_CALLS, "dbm")
        .agg(F.count("*").alias("n"), F.count_if("is_lossy").alias("n_true"))
    )

    scaled_rssi = F.zeroifnull((F.col("dbm") - TYPICAL_DBM) / 10)
    log_odds = fit_log_odds(
        train_counts, [scaled_rssi, scaled_rssi**2, scaled_rssi**3, F.isnull("dbm")]
    )
    train_counts = train_counts.withColumn("log_odds", log_odds)
    holdout = labeled.where(~is_training).withColumn("log_odds", log_odds)
    for key, prior_calls in PRIOR_CALLS.items():
        offsets = checkpoint_eagerly(_fit_offsets(train_counts, key, prior_calls))
        train_counts = _apply_offsets(
            train_counts, offsets, key, spread_by=F.struct(*PRIOR_CALLS, "dbm")
        )
        holdout = _apply_offsets(holdout, offsets, key, spread_by=F.col("call_id"))
    return holdout.select(
        "call_id", "is_lossy", sigmoid(F.col("log_odds")).alias("p_lossy")
    )


def _repeater_key() -> Column:
    """Return the peer ID, or a hash of `source_peer` for private hotspots, which have no ID."""
    return F.when(F.col("peer_id") > 0, F.col("peer_id")).otherwise(
        F.xxhash64("source_peer")
    )


def _rssi_bucket() -> Column:
    clipped = F.least(F.greatest("rssi", F.lit(WEAKEST_DBM)), F.lit(STRONGEST_DBM))
    return F.when(finite_or_null("rssi").isNotNull(), F.floor(clipped))


def _fit_offsets(train_counts: DataFrame, key: str, prior_calls: int) -> DataFrame:
    """Compute the log-odds offset per `key` between the smoothed observed rate and the predicted rate."""
    expected_rate = F.sum(F.col("n") * sigmoid(F.col("log_odds"))) / F.sum("n")
    smoothed_rate = (F.sum("n_true") + prior_calls * expected_rate) / (
        F.sum("n") + prior_calls
    )
    return train_counts.groupBy(key).agg(
        (logit(smoothed_rate) - logit(expected_rate)).alias("offset")
    )


def _apply_offsets(
    df: DataFrame, offsets: DataFrame, key: str, spread_by: Column
) -> DataFrame:
    return (
        salted_join(df, offsets, key, spread_by, "left")
        .withColumn("log_odds", F.col("log_odds") + F.zeroifnull("offset"))
        .drop("offset")
    )
