"""One-off runs of the streaming jobs against the tables in a data directory.

Each query streams all available files of a table, writes to the shared scratch directory, and returns
the result read back from there.
"""

from pyspark.sql import DataFrame, SparkSession

from radiolog.jobs.maintenance import create_scratch_store
from radiolog.plans.increments import make_calls_date_reader
from radiolog.plans.scratch import create_scratch_dir
from radiolog.schemas import STORED_CALLS
from radiolog.sources.tables import read_table, stream_table, table_location
from radiolog.streaming import ingest, reports


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a new store and return its calls table."""
    store = create_scratch_store(spark, data_dir)
    payloads_path = str(table_location(spark, data_dir, "feed_payloads"))
    ingest.start_feed_ingest(payloads_path, store).awaitTermination()
    return store.calls.read().select(STORED_CALLS.names).drop("call_id")


def stream_registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshots into the registry history and return the load report for each."""
    store = create_scratch_store(spark, data_dir, "registry_history")
    pages_path = str(table_location(spark, data_dir, "registry_pages"))
    ingest.start_registry_load(pages_path, store).awaitTermination()
    return store.registry.reports()


def stream_call_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated feed calls that are missing from the calls table."""
    calls = read_table(spark, data_dir, "calls")
    output = ingest.new_calls_table(spark, create_scratch_dir(spark, "new-calls"))
    payloads = stream_table(spark, data_dir, "feed_payloads")
    ingest.start_call_dedup(
        payloads, make_calls_date_reader(calls), output
    ).awaitTermination()
    return output.read().select(output.schema.names)


def stream_active_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls that are active at the end of the feed."""
    report = reports.ActiveCalls(spark, create_scratch_dir(spark, "active-calls"))
    report.start(stream_table(spark, data_dir, "feed_payloads")).awaitTermination()
    return report.read()


def stream_call_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls observed as active, matched with their finished records."""
    report = reports.CallCompletion(spark, create_scratch_dir(spark, "call-completion"))
    report.start(stream_table(spark, data_dir, "feed_payloads")).awaitTermination()
    return report.read()


def stream_heard_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster of heard radios after streaming all calls."""
    report = reports.HeardRoster(spark, create_scratch_dir(spark, "heard-roster"))
    report.start(stream_table(spark, data_dir, "calls")).awaitTermination()
    return report.read_with_users(read_table(spark, data_dir, "registry_history"))


def stream_talkgroup_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity per talkgroup over two-day windows that slide every six hours."""
    report = reports.TalkgroupActivity(
        spark, create_scratch_dir(spark, "talkgroup-activity")
    )
    report.start(stream_table(spark, data_dir, "calls")).awaitTermination()
    return report.read()


def stream_radio_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each radio's on-air sessions after streaming all calls."""
    report = reports.RadioSessions(spark, create_scratch_dir(spark, "radio-sessions"))
    report.start(stream_table(spark, data_dir, "calls")).awaitTermination()
    return report.read()
