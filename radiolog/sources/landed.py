"""Readers for raw input in the landing zone: one file per feed response or registry page.

    <feed directory>/cbridge=<host>/<fetch time>.txt
    <registry directory>/snapshot=<download time>/<page number>.json

Times are in epoch milliseconds. Files must appear atomically, and so must a snapshot's full set of
pages: write under a name that starts with a dot, then rename.

Spark reads no rows from an empty file. However, an empty response must be quarantined, and an empty
page must cause its snapshot to be rejected, so empty files are detected separately.

A path that ends in ".parquet" is read as a `feed_payloads` or `registry_pages` table instead, which
suits archives too large for one file per response.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog.functions.times import MILLISECOND
from radiolog.plans.projections import create_literal_df
from radiolog.plans.scratch import staged
from radiolog.schemas import FEED_PAYLOADS, MISNAMED_FILE, REGISTRY_PAGES, TEXT, schema
from radiolog.sources.files import Location, list_input_files
from radiolog.sources.streams import (
    list_batch_files,
    stream_parquet,
    build_stream_reader,
)

LANDED_FILE_SCHEMA = schema(value=TEXT)
_FEED_PATH_PATTERN = r"/cbridge=([^/]*)/([0-9]{1,14})(?:\.[^/]*)?\z"
_PAGE_PATH_PATTERN = r"/snapshot=([0-9]{1,14})/(?:([0-9]{1,18})(?:\.[^/]*)?|[^/]*)\z"
_WHOLE_FILE_OPTIONS = {"wholetext": True, "recursiveFileLookup": True}

# Converts a DataFrame of files to table rows, given the name of its path column.
_Reader = Callable[[DataFrame, str], DataFrame]


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read landed responses into the columns of the `feed_payloads` table.

    A file whose path has no valid bridge and fetch time becomes a failed poll at the epoch, with its
    path in the extra `misnamed_file` column.
    """
    if _has_suffix(path, ".parquet"):
        return spark.read.schema(FEED_PAYLOADS).parquet(path)
    files = spark.read.schema(LANDED_FILE_SCHEMA).text(path, **_WHOLE_FILE_OPTIONS)
    nonempty_df = _to_payloads(_list_nonempty_files(spark, path))
    return _to_payloads(files).union(
        _build_empty_file_rows(_to_payloads, list_input_files(files), nonempty_df)
    )


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream landed responses in file arrival order. Unlike `read_feed`, this omits empty files."""
    if _has_suffix(path, ".parquet"):
        return stream_parquet(Location(spark, path), FEED_PAYLOADS, files_per_batch)
    return _to_payloads(
        build_stream_reader(spark, LANDED_FILE_SCHEMA, files_per_batch).text(
            path, **_WHOLE_FILE_OPTIONS
        )
    )


def with_empty_responses(
    batch_df: DataFrame, path: str, checkpoint: Location, batch_id: int
) -> DataFrame:
    """Add a row for each empty file in a `stream_feed` micro-batch."""
    return _append_empty_files(batch_df, _to_payloads, path, checkpoint, batch_id)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read landed snapshots into the columns of the `registry_pages` table.

    `path` may also be a single download, timestamped by its modification time: a ".json" document, or
    a ".jsonl" file with one user per line. Only the latter can be read in parallel.
    """
    if _has_suffix(path, ".parquet"):
        return spark.read.schema(REGISTRY_PAGES).parquet(path)
    if (
        _has_suffix(path, ".json", ".jsonl")
        and not (download := Location(spark, path)).size()
    ):
        modified_at = (
            download.fs.getFileStatus(download.path).getModificationTime() * MILLISECOND
        )
        return create_literal_df(spark, [(0, modified_at, "")], REGISTRY_PAGES)
    if _has_suffix(path, ".json"):
        return _download_to_pages(spark.read.text(path, wholetext=True), F.col("value"))
    if _has_suffix(path, ".jsonl"):
        single_user_page = F.concat(F.lit('{"users":['), "value", F.lit("]}"))
        return _download_to_pages(spark.read.text(path), single_user_page)
    files = spark.read.schema(LANDED_FILE_SCHEMA).text(path, **_WHOLE_FILE_OPTIONS)
    return _to_pages(files).union(
        _build_empty_file_rows(
            _to_pages,
            list_input_files(files),
            _to_pages(_list_nonempty_files(spark, path)),
        )
    )


def stream_registry(spark: SparkSession, path: str) -> DataFrame:
    """Stream landed snapshots. Each micro-batch must be passed through `with_empty_pages`.

    Batches have no size limit, since that could split a snapshot across batches.
    """
    if _has_suffix(path, ".parquet"):
        return stream_parquet(Location(spark, path), REGISTRY_PAGES)
    return _to_pages(
        build_stream_reader(spark, LANDED_FILE_SCHEMA).text(path, **_WHOLE_FILE_OPTIONS)
    )


def with_empty_pages(
    batch_df: DataFrame, path: str, checkpoint: Location, batch_id: int
) -> DataFrame:
    """Add a row for each empty file in a `stream_registry` micro-batch."""
    return _append_empty_files(batch_df, _to_pages, path, checkpoint, batch_id)


def _append_empty_files(
    batch_df: DataFrame,
    to_rows: _Reader,
    path: str,
    checkpoint: Location,
    batch_id: int,
) -> DataFrame:
    if _has_suffix(path, ".parquet"):
        return batch_df
    batch_df = staged(batch_df)
    return batch_df.union(
        _build_empty_file_rows(
            to_rows, list_batch_files(checkpoint, batch_id), batch_df
        )
    )


def _list_nonempty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-empty file, without opening any file."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).withColumn(
        "value", F.lit("")
    )


def _build_empty_file_rows(
    to_rows: _Reader, paths_df: DataFrame, nonempty_df: DataFrame
) -> DataFrame:
    """Build a row with empty text for each `path` in `paths_df` that has no match in `nonempty_df`."""
    join_key = F.struct(*nonempty_df.drop("payload", "body").columns).alias("identity")
    expected_df = to_rows(paths_df.withColumn("value", F.lit("")), "path").select(
        "*", join_key
    )
    return expected_df.join(nonempty_df.select(join_key), "identity", "left_anti").drop(
        "identity"
    )


def _has_suffix(path: str, *suffixes: str) -> bool:
    return path.rstrip("/").endswith(suffixes)


def _to_payloads(
    files: DataFrame, uri_column: str = "_metadata.file_path"
) -> DataFrame:
    path = _normalize_path(uri_column)
    millis = F.regexp_extract(path, _FEED_PATH_PATTERN, 2).try_cast("long")
    return files.select(
        _url_decode(F.regexp_extract(path, _FEED_PATH_PATTERN, 1)).alias("cbridge"),
        F.timestamp_millis(F.zeroifnull(millis)).alias("fetched_at"),
        F.when(millis.isNotNull(), F.col("value")).alias("payload"),
        F.when(millis.isNull(), path).alias(MISNAMED_FILE),
    )


def _normalize_path(uri_column: str) -> Column:
    return F.regexp_replace(_url_decode(F.col(uri_column)), r"\A(\w+):///", "$1:/")


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _to_pages(files: DataFrame, uri_column: str = "_metadata.file_path") -> DataFrame:
    """Convert files to registry pages, dropping those that are not directly in a snapshot directory.

    A file without a page number becomes page -1 with a null body, which marks it as unreadable.
    """
    path = _normalize_path(uri_column)
    millis, page_no = (
        F.regexp_extract(path, _PAGE_PATH_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    return files.select(
        F.coalesce(page_no, F.lit(-1)).alias("page_id"),
        F.timestamp_millis(millis).alias("snapshot_ts"),
        F.when(page_no.isNotNull(), F.col("value")).alias("body"),
    ).where(F.isnotnull("snapshot_ts"))


def _download_to_pages(text_df: DataFrame, body: Column) -> DataFrame:
    # Page ids are unique: a line has at least one byte, so its id stays below the next block's offset.
    line_in_block = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return text_df.select(
        (F.col("_metadata.file_block_start") + line_in_block).alias("page_id"),
        F.col("_metadata.file_modification_time").alias("snapshot_ts"),
        body.alias("body"),
    )
