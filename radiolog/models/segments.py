"""User segmentation by k-means clustering of radios on call volume, duration and repeater usage."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolog.functions.calls import (
    airtime_ms,
    is_key_up,
    is_valid_id,
    valid_id_or_null,
)
from radiolog.plans.concurrency import run_concurrently
from radiolog.plans.scratch import checkpoint_eagerly

MIN_CALLS = 10
# k-means can converge to a poor local optimum, so keep the best of several initializations.
N_INITIALIZATIONS = 3
# Each run iterates until no centroid moves more than this. k-means is guaranteed to converge.
TOLERANCE = 0.005
_NO_LIMIT = 2**31 - 1


def usage_features(calls: DataFrame, min_calls: int = MIN_CALLS) -> DataFrame:
    """Compute volume, duration, key-up and repeater features for radios with at least `min_calls` calls."""
    return (
        calls.where(is_valid_id("radio_id"))
        .groupBy("radio_id")
        .agg(
            F.count("*").alias("n_calls"),
            (F.avg(airtime_ms()) / 1_000).alias("mean_seconds"),
            F.avg(is_key_up().cast("double")).alias("key_up_share"),
            F.count_distinct(valid_id_or_null("peer_id")).alias("n_peers"),
        )
        .where(F.col("n_calls") >= min_calls)
    )


def usage_segments(calls: DataFrame, n_segments: int = 4) -> DataFrame:
    """Return `usage_features` with each radio's `segment`, numbered by ascending call volume."""
    radios = checkpoint_eagerly(usage_features(calls))
    scaled_features = _standardize_features(radios)
    if not scaled_features:
        return radios.withColumn("segment", F.lit(0))

    dataset = radios.withColumn("features", array_to_vector(F.array(*scaled_features)))
    estimators = (
        KMeans(k=n_segments, seed=seed, maxIter=_NO_LIMIT, tol=TOLERANCE)
        for seed in range(N_INITIALIZATIONS)
    )
    models = run_concurrently(
        calls.sparkSession, *(partial(kmeans.fit, dataset) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    clusters_by_volume = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][0]
    )
    segment = F.array_position(F.lit(clusters_by_volume), F.col("prediction")) - 1
    return best_model.transform(dataset).select(
        *radios.columns, segment.cast("int").alias("segment")
    )


def _standardize_features(radios: DataFrame) -> list[Column]:
    """Scale non-constant features to zero mean and unit variance, log-transforming skewed ones first."""
    features = [
        *map(F.log1p, ["n_calls", "mean_seconds", "n_peers"]),
        F.col("key_up_share"),
    ]
    stats = radios.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats, strict=True)
        if stddev is not None and stddev > 1e-12
    ]
