"""File stream sources that read existing files, oldest first, and then new files as they land."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from radiolog.sources.files import Location


def build_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None = None
) -> DataStreamReader:
    # With the default maxFileAge, Spark skips late-arriving files over a week older than the newest.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    location: Location, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    if not location.exists():
        raise FileNotFoundError(f"there is no table at {location}")
    # The file source requires a directory or a glob, so pass a single file as a glob matching its name.
    source = (
        location if location.is_folder() else location.parent / f"{{{location.name}}}"
    )
    return build_stream_reader(location.spark, schema, files_per_batch).parquet(
        str(source)
    )


def list_batch_files(checkpoint: Location, batch_id: int) -> DataFrame:
    """Return the `path` of each file the checkpoint assigns to a batch, including files with no rows."""

    def read_log_offset(log_batch_id: int) -> int:
        offsets = checkpoint / "offsets" / str(log_batch_id)
        return (
            json.loads(offsets.read_text().splitlines()[-1])["logOffset"]
            if log_batch_id >= 0
            else -1
        )

    start = read_log_offset(batch_id - 1) + 1
    end = read_log_offset(batch_id)
    names = (
        f"{offset}{suffix}"
        for offset in range(start, end + 1)
        for suffix in ("", ".compact")
    )
    log_paths = [
        str(log)
        for name in names
        if (log := checkpoint / "sources" / "0" / name).exists()
    ]
    entries = checkpoint.spark.read.schema("path string, batchId long").json(log_paths)
    return entries.where(F.col("batchId").between(start, end)).select("path")
