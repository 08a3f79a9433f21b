"""Ingest feed responses into the store.

Each step is idempotent: it inserts only missing rows, so an interrupted run can safely be retried. The
ingest log is written last, so it never records a poll whose calls are not stored. Multiple jobs may
write to the same store concurrently; writes are serialized per table.
"""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.functions.talkgroups import talkgroup_of
from radiolog.functions.times import NETWORK_ZONE, utc_date
from radiolog.operators.feed import cursors, decoding
from radiolog.operators.feed.deliveries import get_first_deliveries
from radiolog.plans.concurrency import run_concurrently
from radiolog.plans.increments import DateCounts
from radiolog.plans.scratch import checkpoint_eagerly, staged
from radiolog.schemas import DELIVERY_ORDER, QUARANTINE
from radiolog.sources.store import Store

SMALL_BATCH_ROWS = 2_000
_CALL, _REJECT, _POLL = "call", "reject", "poll"


def ingest_feed(
    payloads: DataFrame, store: Store, zone: str = NETWORK_ZONE
) -> DataFrame:
    """Ingest feed responses and return the newly inserted calls. `zone` is the bridges' time zone."""
    feed = _DecodedFeed.of(payloads, zone)
    new_calls, _ = run_concurrently(
        store.spark, lambda: feed.append_calls(store), lambda: feed.quarantine(store)
    )
    feed.log_polls(store)
    return new_calls


def resume_feed(
    payloads: DataFrame, store: Store, zone: str = NETWORK_ZONE
) -> DataFrame:
    """Ingest only the responses after each bridge's last logged poll and return a per-bridge report."""
    latest_cursors = staged(cursors.get_latest_cursors(store.ingest_log.read()))
    polls = checkpoint_eagerly(
        cursors.filter_polls_after_cursors(payloads, latest_cursors)
    )
    new_calls = ingest_feed(polls, store, zone)
    return cursors.build_resume_report(
        latest_cursors, polls.where(decoding.misnamed_file(polls).isNull()), new_calls
    )


def quarantine_rejects(
    payloads: DataFrame, store: Store, zone: str = NETWORK_ZONE
) -> DataFrame:
    """Quarantine invalid records without running the other steps. Returns the newly quarantined rows."""
    return store.quarantine.add_missing(decoding.feed_rejects(payloads, zone))


def append_calls(
    payloads: DataFrame, store: Store, zone: str = NETWORK_ZONE
) -> DataFrame:
    """Insert and return the first delivery of each new call, regardless of age. Runs no other step."""
    return _DecodedFeed.of(payloads, zone).append_calls(store)


def log_polls(payloads: DataFrame, store: Store) -> DataFrame:
    """Log the cursor of each poll with finished calls and return the new log rows. Runs no other step."""
    return store.ingest_log.add_missing(
        cursors.build_log_entries(payloads), cursors.LOG_ORDER
    )


@dataclass(frozen=True)
class _DecodedFeed:
    """Responses parsed and validated in a single scan, with row counts by target table and date."""

    outcomes: DataFrame
    per_date: dict[str, DateCounts]

    @classmethod
    def of(cls, payloads: DataFrame, zone: str) -> "_DecodedFeed":
        is_call = F.isnull("reason") & (F.col("section") == decoding.DONE)
        kind = F.when(is_call, _CALL).when(F.isnull("reason"), _POLL).otherwise(_REJECT)
        outcomes = staged(decoding.parse_feed(payloads, zone).withColumn("kind", kind))

        date = utc_date(
            F.when(is_call, F.col("call_time")).otherwise(F.col("fetched_at"))
        )
        date_counts = defaultdict(dict)
        for row in (
            outcomes.groupBy("kind", date.cast("string").alias("date"))
            .count()
            .collect()
        ):
            date_counts[row["kind"]][row["date"]] = row["count"]
        return cls(outcomes, date_counts)

    def append_calls(self, store: Store) -> DataFrame:
        with store.calls.lock.held():  # The aliases must not change between reading and using them.
            calls = get_first_deliveries(self._rows(_CALL))
            calls = calls.withColumn(
                "talkgroup", talkgroup_of("dest_group", store.aliases())
            )
            calls = calls.select(*DELIVERY_ORDER, *decoding.CALL_COLUMNS)
            return store.calls.add_missing(calls, DELIVERY_ORDER, self.per_date[_CALL])

    def quarantine(self, store: Store) -> None:
        rejects = self._rows(_REJECT).select(QUARANTINE.names).distinct()
        store.quarantine.add_missing(rejects, per_date=self.per_date[_REJECT])

    def log_polls(self, store: Store) -> None:
        entries = cursors.to_log_entries(self._rows(_POLL))
        store.ingest_log.add_missing(entries, cursors.LOG_ORDER, self.per_date[_POLL])

    def _rows(self, kind: str) -> DataFrame:
        """Return the rows of `kind`, coalescing small batches so that deduplication needs no shuffle."""
        rows = self.outcomes.where(F.col("kind") == kind)
        return (
            rows.coalesce(1)
            if sum(self.per_date[kind].values()) <= SMALL_BATCH_ROWS
            else rows
        )
