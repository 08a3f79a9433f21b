"""Start streaming queries that run indefinitely or until all available input is processed."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from radiolog.session import local_settings, get_unset_settings
from radiolog.sources.files import Location

# With no watermark, state is never evicted, so keep it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


def start(
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint: Location,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each batch's new or updated rows to `write_batch`, which must be idempotent on replay.

    If `every` is a trigger interval, such as "30 seconds", the query runs until it is stopped. If unset,
    the query processes all available input and terminates. Either way it resumes from `checkpoint`.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", str(checkpoint))
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    with _START_LOCK, _temporary_state_settings(rows.sparkSession):
        return writer.start()


@contextmanager
def _temporary_state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply default settings temporarily, since a query copies the session config when it starts."""
    defaults = get_unset_settings(spark, STATE_SETTINGS | local_settings(spark))
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in defaults:
            spark.conf.unset(name)
