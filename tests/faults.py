"""Fault injection helpers that simulate failures during a job."""

from pyspark.sql import SparkSession


def stop(*_) -> None:
    """Simulate the job being killed at the step that this stub replaces."""
    raise InterruptedError


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as if the executors had been lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)
