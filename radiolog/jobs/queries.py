"""Dry runs of the batch jobs on the tables in a data directory.

Each runs the real job against a new store or file in the shared scratch directory, then reads back
and returns the output. The data directory is never modified.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog.functions.look_back import LookBack
from radiolog.functions.talkgroups import DEFAULT_ALIASES, Aliases
from radiolog.jobs import exports, maintenance
from radiolog.jobs.audit import audit_tables
from radiolog.jobs.feed_ingest import (
    append_calls,
    ingest_feed,
    log_polls,
    quarantine_rejects,
    resume_feed,
)
from radiolog.jobs.maintenance import create_scratch_store
from radiolog.jobs.refresh import preview_contact_changes, refresh
from radiolog.jobs.registry_load import load_registry
from radiolog.operators.roster.queries import heard_roster
from radiolog.plans.concurrency import run_concurrently
from radiolog.plans.joins import salted_join
from radiolog.plans.numbering import with_row_numbers
from radiolog.plans.scratch import create_scratch_dir
from radiolog.schemas import QUARANTINE, STORED_CALLS
from radiolog.sources import contact_files
from radiolog.sources.files import Location
from radiolog.sources.store import Store
from radiolog.sources.tables import TABLES_AS_OF, read_table

REVISED_ALIASES: Aliases = (
    *(alias for alias in DEFAULT_ALIASES if alias[0] != "Idaho 1"),
    ("Longhaul 2", "Longhaul"),
    ("Storm Watch 2", "Storm Watch"),
)


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed feed and return the resulting call table."""
    store = create_scratch_store(spark, data_dir, "calls", "ingest_log")
    ingest_feed(read_table(spark, data_dir, "feed_payloads"), store)
    return store.calls.read().select(STORED_CALLS.names)


def concurrent_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the bridges round-robin between two concurrent ingest jobs and return the call table."""
    store = create_scratch_store(spark, data_dir, "calls", "ingest_log")
    payloads = read_table(spark, data_dir, "feed_payloads")
    bridges = with_row_numbers(
        payloads.select("cbridge").distinct(), ["cbridge"], "bridge_no"
    )
    shards = [
        salted_join(
            payloads,
            bridges.where(F.col("bridge_no") % 2 == shard_id),
            "cbridge",
            "fetched_at",
            "left_semi",
        )
        for shard_id in range(2)
    ]
    run_concurrently(
        spark,
        *(partial(ingest_feed, shard, Store(spark, store.root)) for shard in shards)
    )
    return store.calls.read().select(STORED_CALLS.names)


def feed_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the ingest log and report what was loaded and the final cursor for each bridge."""
    store = create_scratch_store(spark, data_dir, "calls", "ingest_log")
    return resume_feed(read_table(spark, data_dir, "feed_payloads"), store)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed feed and return the quarantine table."""
    store = create_scratch_store(spark, data_dir)
    quarantine_rejects(read_table(spark, data_dir, "feed_payloads"), store)
    return store.quarantine.read().select(QUARANTINE.names)


def ingest_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the landed feed appends to the ingest log."""
    store = create_scratch_store(spark, data_dir, "ingest_log")
    new_entries = log_polls(read_table(spark, data_dir, "feed_payloads"), store)
    first_id = new_entries.agg(F.min("log_id")).first()[0]
    return (
        store.ingest_log.read()
        .where(F.col("log_id") >= first_id)
        .select("cbridge", "logged_at", "update_number")
    )


def registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed snapshots and return the resulting registry history."""
    store = create_scratch_store(spark, data_dir, "registry_history")
    load_registry(read_table(spark, data_dir, "registry_pages"), store)
    return store.registry.history()


def call_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the call table into a store and return its daily summary."""
    return maintenance.daily_summary(create_scratch_store(spark, data_dir, "calls"))


def talkgroup_realias(
    spark: SparkSession, data_dir: str, aliases: Aliases = REVISED_ALIASES
) -> DataFrame:
    """Return the calls whose stored talkgroup changes under a new list of aliases."""
    return maintenance.realias(create_scratch_store(spark, data_dir, "calls"), aliases)


def call_archive(
    spark: SparkSession,
    data_dir: str,
    retention: LookBack = "28 days",
    as_of: datetime = TABLES_AS_OF,
) -> DataFrame:
    """Archive, load the feed and archive again, then return live and archived call counts per radio."""
    store = create_scratch_store(spark, data_dir, "calls")
    maintenance.archive_calls(store, retention, as_of)
    append_calls(read_table(spark, data_dir, "feed_payloads"), store)
    maintenance.archive_calls(store, retention, as_of)
    return maintenance.count_live_and_archived_calls(store)


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each data quality rule in the calls, ingest log and registry history."""
    return audit_tables(
        read_table(spark, data_dir, "calls"),
        read_table(spark, data_dir, "ingest_log"),
        read_table(spark, data_dir, "registry_history"),
    )


def export_tyt_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the contact list for TYT radios and return its records."""
    records = contact_files.read_tyt_csv(_export_to_scratch(spark, data_dir, "tyt_csv"))
    return records.select("record_no", "radio_id", "record")


def export_anytone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the contact list for AnyTone radios and return its records, including the header."""
    records = contact_files.read_anytone_csv(
        _export_to_scratch(spark, data_dir, "anytone_csv")
    )
    return records.select("record_no", "record")


def export_roster_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the JSON roster and return its elements."""
    return contact_files.read_roster_json(
        _export_to_scratch(spark, data_dir, "roster_json")
    )


def export_contact_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three export files as a bundle and return a summary of each."""
    export_dir = exports.next_timestamped_folder(create_scratch_dir(spark, "exports"))
    exports.write_bundle(heard_roster(spark, data_dir), export_dir)
    return exports.describe_bundle(export_dir)


def network_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and the registry, publish the exports and return the roster."""
    store = create_scratch_store(spark, data_dir, *maintenance.IMPORTERS)
    refresh(
        read_table(spark, data_dir, "feed_payloads"),
        read_table(spark, data_dir, "registry_pages"),
        store,
    )
    return exports.read_roster(store)


def contact_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts added, removed or changed by the landed feed, registry snapshots and updates."""
    table_names = (
        "calls",
        "registry_history",
        "feed_payloads",
        "registry_pages",
        "registry_updates",
    )
    return preview_contact_changes(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def _export_to_scratch(
    spark: SparkSession, data_dir: str, file_format: str
) -> Location:
    path = create_scratch_dir(spark, "exports") / exports.FILE_NAMES[file_format]
    exports.write_file(heard_roster(spark, data_dir), file_format, path)
    return path
