"""Input tables: one Parquet file or directory per table, named `<table>.parquet`."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from radiolog import schemas
from radiolog.sources.files import Location
from radiolog.sources.store import Store
from radiolog.sources.streams import stream_parquet

# A data directory is a static dump, so its reports default to a fixed as-of time.
TABLES_AS_OF = datetime(2023, 12, 25, tzinfo=UTC)

SCHEMAS = {
    "calls": schemas.CALLS,
    "feed_payloads": schemas.FEED_PAYLOADS,
    "ingest_log": schemas.INGEST_LOG,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
    "registry_history": schemas.REGISTRY_HISTORY,
    "registry_pages": schemas.REGISTRY_PAGES,
    "registry_signups": schemas.REGISTRY_SIGNUPS,
    "registry_updates": schemas.REGISTRY_PAGES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, which may also be a store that contains the table."""
    location = table_location(spark, data_dir, name)
    stored_df = None if location.exists() else Store(spark, data_dir).table(name)
    return (
        spark.read.schema(SCHEMAS[name]).parquet(str(location))
        if stored_df is None
        else stored_df
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(table_location(spark, data_dir, name), SCHEMAS[name])


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, data_dir) / f"{name}.parquet"
