"""Initialize a store from existing tables, and run maintenance jobs that rewrite its tables."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog.functions.calls import valid_id_or_null
from radiolog.functions.look_back import LookBack, cutoff
from radiolog.functions.talkgroups import DEFAULT_ALIASES, Aliases, talkgroup_of
from radiolog.functions.times import timestamp_literal, utc_date
from radiolog.plans.concurrency import run_concurrently
from radiolog.plans.increments import count_rows_per_date
from radiolog.plans.scratch import create_scratch_dir
from radiolog.sources.daily_table import DailyTable
from radiolog.sources.store import Store
from radiolog.sources.tables import read_table


def import_calls(
    calls: DataFrame, store: Store, aliases: Aliases = DEFAULT_ALIASES
) -> None:
    """Create the call table from `calls`, preserving their ids and deriving their talkgroups."""
    with store.calls.lock.held():
        if store.calls.exists():
            _require_imported(calls, store.all_calls(), ["call_id", *store.calls.key])
        else:
            store.publish_calls(store.calls.in_files(calls), aliases)


def import_ingest_log(log: DataFrame, store: Store) -> None:
    """Create the ingest log from `log`, preserving its ids."""
    with store.ingest_log.lock.held():
        if store.ingest_log.exists():
            _require_imported(
                log, store.ingest_log.read(), ["log_id", *store.ingest_log.key]
            )
        else:
            store.ingest_log.publish(store.ingest_log.in_files(log))


def import_history(history: DataFrame, store: Store) -> None:
    """Create the registry history from `history`, preserving its ids."""
    with store.registry.lock.held():
        if store.registry.exists():
            _require_imported(
                history,
                store.registry.history(),
                ["version_id", "radio_id", "updated_ts"],
            )
        else:
            store.registry.publish({"versions": history})


IMPORTERS = {
    "calls": import_calls,
    "ingest_log": import_ingest_log,
    "registry_history": import_history,
}


def import_tables(
    data_dir: str, store: Store, table_names: Iterable[str] = tuple(IMPORTERS)
) -> None:
    """Initialize a store from tables known to be valid. Use `dump_import.import_dump` for any others."""
    spark = store.spark
    import_tasks = [
        partial(IMPORTERS[name], read_table(spark, data_dir, name), store)
        for name in table_names
    ]
    run_concurrently(spark, *import_tasks)


def create_scratch_store(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Store:
    """Create a store in the shared scratch directory, seeded with the given tables from `data_dir`."""
    store = Store(spark, create_scratch_dir(spark, "store"))
    import_tables(data_dir, store, table_names)
    return store


def daily_summary(store: Store) -> DataFrame:
    """Summarize the call table by day for reconciliation against its source."""
    return (
        store.calls.read()
        .groupBy("call_date")
        .agg(
            F.count("*").alias("n_calls"),
            F.count_distinct("talkgroup").alias("n_talkgroups"),
            F.count_distinct(valid_id_or_null("radio_id")).alias("n_radios"),
            F.min("call_time").alias("first_call"),
            F.max("call_time").alias("last_call"),
        )
    )


def realias(store: Store, aliases: Aliases) -> DataFrame:
    """Recompute all stored talkgroups with new aliases, which also apply to future calls.

    The table is rewritten alongside the old one and swapped in atomically, so an interrupted run
    changes nothing. Returns the calls whose talkgroup changed.
    """
    with store.calls.lock.held():
        old_aliases = store.aliases()
        if tuple(map(tuple, aliases)) != tuple(old_aliases):
            store.publish_calls(store.calls.read(), aliases)
    return (
        store.calls.read()
        .select(
            "call_id",
            "dest_group",
            talkgroup_of("dest_group", old_aliases).alias("old_talkgroup"),
            F.col("talkgroup").alias("new_talkgroup"),
        )
        .where(F.col("old_talkgroup") != F.col("new_talkgroup"))
    )


def compact(store: Store) -> None:
    """Compact the small files that streaming writes leave in the feed tables.

    The file count of a date partition never increases. Other writers block, and streams reading a table fail.
    """
    with store.calls.lock.held():
        if store.calls.dates():
            store.publish_calls(
                _repartition_for_compaction(store.calls), store.aliases()
            )
    for table in (store.ingest_log, store.quarantine):
        with table.lock.held():
            if table.dates():
                table.publish(_repartition_for_compaction(table))


def archive_calls(
    store: Store, retention: LookBack, as_of: datetime | None = None
) -> int:
    """Move calls older than `as_of` minus `retention` to the archive and return their count.

    Calls are first appended to the archive and then removed from the live table atomically, so an
    interrupted run loses no data and can be completed by rerunning it.
    """
    cutoff_ts = timestamp_literal(cutoff(retention, as_of))
    is_expired = (F.col("call_date") <= utc_date(cutoff_ts)) & (
        F.col("call_time") < cutoff_ts
    )
    is_retained = (F.col("call_date") >= utc_date(cutoff_ts)) & (
        F.col("call_time") >= cutoff_ts
    )
    with store.calls.lock.held():
        live = store.calls.read()
        date_counts = count_rows_per_date(live.where(is_expired), "call_time")
        if date_counts:
            store.archive.add_missing(live.where(is_expired), per_date=date_counts)
            store.publish_calls(
                live.where(is_retained),
                store.aliases(),
                n_removed=sum(date_counts.values()),
            )
    return sum(date_counts.values())


def count_live_and_archived_calls(store: Store) -> DataFrame:
    """Return the live and archived call counts and the latest call time for each radio id."""
    live = store.calls.read()
    archived = store.archive.read()
    return (
        live.withColumn("is_live", F.lit(True))
        .union(archived.withColumn("is_live", F.lit(False)))
        .groupBy("radio_id")
        .agg(
            F.count_if("is_live").alias("n_live"),
            F.count_if(~F.col("is_live")).alias("n_archived"),
            F.max("call_time").alias("last_heard"),
        )
    )


def _repartition_for_compaction(table: DailyTable) -> DataFrame:
    file_counts = table.files_per_date().select(
        F.col(table.date_column).cast("string"), "n_files"
    )
    return table.in_files(table.read(), at_most=dict(file_counts.collect()))


def _require_imported(
    source: DataFrame, target: DataFrame, join_keys: list[str]
) -> None:
    """Raise if `target` lacks any `source` key. Reimporting is safe, but ids from two sources cannot be mixed."""
    if not source.join(target, join_keys, "left_anti").isEmpty():
        raise ValueError(
            f"the store has a table with {join_keys[0]} already, and not from these rows"
        )
