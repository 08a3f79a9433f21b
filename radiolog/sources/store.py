"""The data store: a directory of plain Parquet tables maintained by the jobs.

    calls/edition-N/call_date=.../        deduplicated finished calls with their talkgroups
    archive/edition-N/call_date=.../      calls archived from the calls table
    ingest_log/edition-N/log_date=.../    the cursor of each poll that returned finished calls
    quarantine/edition-N/fetch_date=.../  invalid responses and records
    registry/load-N/                      versions, report and findings of each registry load
    rejected_imports/<table>/             dump rows that violated a constraint
    exports/<time>/                       published contact lists
    checkpoints/                          checkpoints of the ingest streams
    live/                                 reports maintained by streaming queries

Output is written to a staging directory and then renamed into place, so the file system must support
atomic directory renames, as HDFS and POSIX file systems do.
"""

import json
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog import schemas
from radiolog.functions.talkgroups import DEFAULT_ALIASES, Aliases, talkgroup_of
from radiolog.plans.concurrency import run_concurrently
from radiolog.plans.projections import conform_to_schema, create_empty_df
from radiolog.sources.daily_table import DailyTable
from radiolog.sources.files import Location
from radiolog.sources.locks import WriterLock

_ALIASES_FILE = "_aliases.json"
_LOAD_PREFIX = "load-"
_LOAD_SCHEMAS = {
    "versions": schemas.REGISTRY_HISTORY,
    "report": schemas.REGISTRY_REPORTS,
    "findings": schemas.REGISTRY_FINDINGS,
    "pages": schemas.REGISTRY_PAGE_KEYS,
}


class Store:
    """Provides access to the stored tables. Unwritten tables read as empty, with their full schema."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self.root = Location(spark, path)
        self.archive = DailyTable(
            self.root / "archive",
            schemas.STORED_CALLS,
            key=schemas.CALL_KEY,
            time_column="call_time",
            date_column="call_date",
            id_column="call_id",
            lookup_columns=["radio_id"],
        )
        self.calls = replace(
            self.archive, folder=self.root / "calls", archive=self.archive
        )
        self.ingest_log = DailyTable(
            self.root / "ingest_log",
            schemas.INGEST_LOG,
            key=["cbridge", "logged_at"],
            time_column="logged_at",
            date_column="log_date",
            id_column="log_id",
            has_repeats=True,
        )
        self.quarantine = DailyTable(
            self.root / "quarantine",
            schemas.QUARANTINE,
            key=schemas.RECORD_KEY,
            time_column="fetched_at",
            date_column="fetch_date",
        )
        self.registry = RegistryLoads(self.root / "registry")
        self.rejected_imports = self.root / "rejected_imports"
        self.import_lock = WriterLock(self.rejected_imports / "_writers")
        self.exports = self.root / "exports"
        self.checkpoints = self.root / "checkpoints"
        self.live = self.root / "live"

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "Store":
        """Open a store, raising if it is missing so that a mistyped path is not read as an empty store."""
        if not Location(spark, path).exists():
            raise FileNotFoundError(f"there is no store at {path}")
        return cls(spark, path)

    def table(self, name: str) -> DataFrame | None:
        """Return the stored equivalent of an input table, or None if there is none."""
        if name == "registry_history":
            return self.registry.history() if self.registry.exists() else None
        if name == "calls":
            return self.all_calls() if self.calls.exists() else None
        return (
            self.ingest_log.read()
            if name == "ingest_log" and self.ingest_log.exists()
            else None
        )

    def all_calls(self) -> DataFrame:
        """Return the union of live and archived calls, without duplicates."""
        live_df = self.calls.read()
        return (
            live_df.union(self.archived_calls()) if self.archive.exists() else live_df
        )

    def archived_calls(self) -> DataFrame:
        """Return calls found only in the archive, with talkgroups derived from the current aliases."""
        calls = self.archive.read().withColumn(
            "talkgroup", talkgroup_of("dest_group", self.aliases())
        )
        # An interrupted archive run can leave calls in both tables.
        overlap_dates = set(self.archive.dates()) & set(self.calls.dates())
        in_overlap = F.col("call_date").cast("string").isin(overlap_dates)
        moved_df = calls.where(in_overlap).join(
            self.calls.read(overlap_dates), "call_id", "left_anti"
        )
        return calls.where(~in_overlap).unionByName(moved_df)

    def aliases(self) -> Aliases:
        """Return the aliases used to derive the stored talkgroups. New calls must use the same ones."""
        aliases_json = self.calls.note(_ALIASES_FILE)
        return (
            DEFAULT_ALIASES
            if aliases_json is None
            else tuple(map(tuple, json.loads(aliases_json)))
        )

    def publish_calls(
        self, calls: DataFrame, aliases: Aliases, n_removed: int = 0
    ) -> None:
        """Replace the calls table with `calls`, recomputing talkgroups from `aliases`."""
        enriched_df = calls.withColumn("talkgroup", talkgroup_of("dest_group", aliases))
        self.calls.publish(
            enriched_df, {_ALIASES_FILE: json.dumps(list(aliases))}, n_removed
        )


class RegistryLoads:
    """Registry tables. Each load is one directory, so its versions and report are committed atomically."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.lock = WriterLock(folder / "_writers")

    def exists(self) -> bool:
        return bool(self.folder.children(_LOAD_PREFIX))

    def history(self) -> DataFrame:
        return self._read("versions")

    def reports(self) -> DataFrame:
        """Return one row per loaded or rejected snapshot."""
        return self._read("report")

    def findings(self) -> DataFrame:
        """Return snapshot rejection reasons and the pages that arrived too late."""
        return self._read("findings")

    def pages(self) -> DataFrame:
        """Return the keys of the pages processed by previous loads."""
        return self._read("pages")

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically commit a load from its "versions", "report", "findings" and "pages" tables."""
        with self.lock.held(), self.folder.staging() as staging:
            staged_load = staging / "load"

            def write_table(name: str) -> None:
                conform_to_schema(tables[name], _LOAD_SCHEMAS[name]).write.parquet(
                    str(staged_load / name)
                )

            run_concurrently(
                self.folder.spark, *(partial(write_table, name) for name in tables)
            )
            loads = self.folder.children(_LOAD_PREFIX)
            load_id = int(loads[-1].name.removeprefix(_LOAD_PREFIX)) + 1 if loads else 0
            self.lock.confirm()
            staged_load.move_to(self.folder / f"{_LOAD_PREFIX}{load_id:06d}")

    def _read(self, name: str) -> DataFrame:
        table_dirs = [load / name for load in self.folder.children(_LOAD_PREFIX)]
        paths = [str(table_dir) for table_dir in table_dirs if table_dir.exists()]
        spark = self.folder.spark
        schema = _LOAD_SCHEMAS[name]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )
