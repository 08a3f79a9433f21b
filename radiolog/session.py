"""Spark session for the command line and the tests.

Every function of the library also works with an externally created session. In particular, no
result depends on the session time zone.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Loops and long-running streams would otherwise accumulate checkpoints indefinitely.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default, INT96, has no Parquet statistics, so time filters could not prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the call site of every Column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources are left to `spark-submit`."""
    builder = SparkSession.builder.appName("radiolog")
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in get_unset_settings(spark, local_settings(spark)).items():
        spark.conf.set(name, value)
    return spark


def local_settings(spark: SparkSession) -> dict[str, str]:
    """Return overrides for local mode, since Spark's defaults are tuned for a cluster.

    They use one shuffle partition per core and avoid launching a job for partition discovery.
    """
    if not is_local(spark):
        return {}
    return {
        _SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `settings` that are not explicitly set in the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))
