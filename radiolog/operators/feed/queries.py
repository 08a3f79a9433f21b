"""Feed reports over the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession

from radiolog.operators.feed import cursors, decoding, deliveries, on_air, quality
from radiolog.schemas import CALL_KEY, DELIVERY_ORDER, RECORD_KEY
from radiolog.sources.tables import read_table


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every active and finished feed record, split into fields, with its poll's cursor."""
    return _read_records(spark, data_dir).select(*RECORD_KEY, "update_number", "fields")


def extract_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the peer id and radio id from each record's labels."""
    return _select_record_columns(spark, data_dir, decoding.parse_record_ids())


def resolve_call_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record's local time to an absolute timestamp."""
    return _select_record_columns(spark, data_dir, decoding.parse_record_time())


def clean_signal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's duration, signal strength and packet loss as numbers."""
    return _select_record_columns(spark, data_dir, decoding.parse_record_metrics())


def calls_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid record into a typed call."""
    return decoding.decode_records(_read_records(spark, data_dir))


def active_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls in progress as of each bridge's latest usable poll."""
    payloads = read_table(spark, data_dir, "feed_payloads")
    return on_air.decode_active_calls(on_air.get_latest_active_sections(payloads))


def calls_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate calls, returning the first delivery of each with its delivery count."""
    polls = decoding.deduplicate_polls(
        decoding.strip_active_section(read_table(spark, data_dir, "feed_payloads"))
    )
    return deliveries.count_deliveries(decoding.decode_finished_calls(polls))


def assign_call_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to the feed's new calls in arrival order, continuing from the highest stored id."""
    delivered = _read_deliveries(spark, data_dir).select(*CALL_KEY, *DELIVERY_ORDER)
    new_calls = deliveries.assign_new_call_ids(
        delivered, read_table(spark, data_dir, "calls")
    )
    return new_calls.select("call_id", *CALL_KEY)


def feed_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered call is missing from the call table, matches it or differs."""
    return deliveries.reconcile(
        _read_deliveries(spark, data_dir), read_table(spark, data_dir, "calls")
    )


def latest_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursor to use for each bridge's next poll."""
    return cursors.get_latest_cursors(read_table(spark, data_dir, "ingest_log"))


def ingest_interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long gaps and cursor resets in the ingest log."""
    return cursors.find_interruptions(read_table(spark, data_dir, "ingest_log"))


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed polls, rejected records and duplicate deliveries per bridge and day."""
    return quality.compute_daily_health(read_table(spark, data_dir, "feed_payloads"))


def feed_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each bridge takes to report a finished call."""
    return quality.compute_delivery_lag(_read_deliveries(spark, data_dir))


def bridge_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which bridges deliver the same calls, and how often each delivers first."""
    return quality.bridge_overlap(_read_deliveries(spark, data_dir))


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads = read_table(spark, data_dir, "feed_payloads")
    return decoding.extract_feed_records(decoding.deduplicate_polls(payloads))


def _select_record_columns(
    spark: SparkSession, data_dir: str, columns: dict[str, Column]
) -> DataFrame:
    return (
        _read_records(spark, data_dir)
        .withColumns(columns)
        .select(*RECORD_KEY, *columns)
    )


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deliveries without deduplicating polls, for reports that only use first deliveries."""
    return decoding.decode_finished_calls(read_table(spark, data_dir, "feed_payloads"))
