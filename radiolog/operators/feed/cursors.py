"""Ingest log operators: track polls that returned finished calls and each bridge's feed cursor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.functions.times import HOUR
from radiolog.operators.feed.decoding import DONE, misnamed_file, split_polls
from radiolog.plans.joins import salted_join
from radiolog.plans.ordered import OrderedGroups
from radiolog.schemas import POLL_KEY

MAX_POLL_GAP = 6 * HOUR
LOG_ORDER = ["logged_at", "cbridge"]


def build_log_entries(payloads: DataFrame) -> DataFrame:
    """Build a log entry for each poll with a cursor and at least one finished record, valid or not."""
    return to_log_entries(
        split_polls(payloads).where(F.isnotnull("update_number") & (F.size(DONE) > 0))
    )


def to_log_entries(polls: DataFrame) -> DataFrame:
    return polls.select(
        "cbridge", F.col("fetched_at").alias("logged_at"), "update_number"
    ).distinct()


def get_latest_cursors(ingest_log: DataFrame) -> DataFrame:
    """Return each bridge's latest log entry. Cursors can reset, so the latest may not be the largest."""
    latest_entry = F.max(F.struct("logged_at", "log_id", "update_number")).alias(
        "newest"
    )
    return (
        ingest_log.groupBy("cbridge")
        .agg(latest_entry)
        .select("cbridge", "newest.logged_at", "newest.update_number")
    )


def filter_polls_after_cursors(payloads: DataFrame, cursors: DataFrame) -> DataFrame:
    """Keep polls fetched after their bridge's entry in `get_latest_cursors`.

    Misnamed files and polls from bridges without a cursor are always kept.
    """
    has_unknown_position = F.isnull("logged_at") | misnamed_file(payloads).isNotNull()
    return (
        salted_join(payloads, cursors, "cbridge", spread_by="fetched_at", how="left")
        .where(has_unknown_position | (F.col("fetched_at") > F.col("logged_at")))
        .select(payloads.columns)
    )


def build_resume_report(
    cursors: DataFrame, polls: DataFrame, added_calls: DataFrame
) -> DataFrame:
    """Report each bridge's resume point, poll count, added call count and next cursor."""
    cursors_before = cursors.select(
        "cbridge",
        F.col("logged_at").alias("resumed_after"),
        F.col("update_number").alias("cursor_before"),
    )
    poll_counts = (
        polls.select(POLL_KEY)
        .distinct()
        .groupBy("cbridge")
        .agg(F.count("*").alias("n_polls"))
    )
    added_counts = added_calls.groupBy("cbridge").agg(F.count("*").alias("n_added"))
    cursors_after = (
        build_log_entries(polls)
        .groupBy("cbridge")
        .agg(F.max_by("update_number", "logged_at").alias("cursor_after"))
    )
    return (
        cursors_before.join(
            poll_counts.join(added_counts, "cbridge", "left").join(
                cursors_after, "cbridge", "left"
            ),
            "cbridge",
            "full",
        )
        .withColumn("cursor_after", F.coalesce("cursor_after", "cursor_before"))
        .fillna(0, ["n_polls", "n_added"])
    )


def find_interruptions(ingest_log: DataFrame, max_gap: int = MAX_POLL_GAP) -> DataFrame:
    """Find log entries that follow a cursor reset or a gap over `max_gap`, where calls may have been lost."""
    entries = (
        OrderedGroups(ingest_log, ["cbridge"], ["logged_at", "log_id"])
        .with_previous("logged_at", "update_number")
        .select(
            "log_id",
            "cbridge",
            "logged_at",
            "update_number",
            F.col("previous.logged_at").alias("previous_at"),
            F.col("previous.update_number").alias("previous_number"),
        )
    )
    flag_columns = {
        "is_gap": F.unix_micros("logged_at") - F.unix_micros("previous_at") > max_gap,
        "is_reset": F.col("update_number") < F.col("previous_number"),
    }
    return entries.withColumns(flag_columns).where(F.col("is_gap") | F.col("is_reset"))
