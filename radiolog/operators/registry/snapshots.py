"""Validation and change detection for full registry snapshots.

A snapshot is as large as the registry, so its rows are only ever counted, never collected in one place.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolog.functions.times import timestamp_isin
from radiolog.operators.registry import pages
from radiolog.operators.registry.history import get_current_users, exclude_known_content
from radiolog.plans.numbering import with_row_numbers
from radiolog.plans.projections import array_literal, create_literal_df
from radiolog.plans.scratch import staged
from radiolog.schemas import (
    LONG,
    REGISTRY_HISTORY,
    REGISTRY_REPORTS,
    USER_CONTENT,
    USER_DETAILS,
)

LISTING_ORDER = ["snapshot_ts", "page_id", "pos"]


@dataclass(frozen=True)
class Snapshots:
    """Parsed registry snapshots. Timestamps are epoch microseconds in ascending order, one per snapshot."""

    entries: DataFrame
    accepted_times: list[int]
    refused_times: list[int]

    @classmethod
    def parse(cls, registry_pages: DataFrame) -> "Snapshots":
        """Parse the JSON once and validate each snapshot. A single finding rejects the entire snapshot."""
        entries = staged(pages.parse_page_entries(registry_pages))
        finding_counts = sorted(
            entries.groupBy(F.unix_micros("snapshot_ts"))
            .agg(F.count("reason"))
            .collect()
        )
        return cls(
            entries,
            accepted_times=[
                time for time, n_findings in finding_counts if not n_findings
            ],
            refused_times=[time for time, n_findings in finding_counts if n_findings],
        )

    def users_at(self, times: list[int]) -> DataFrame:
        return pages.filter_user_entries(self.entries).where(
            timestamp_isin("snapshot_ts", times)
        )

    def accepted_users(self) -> DataFrame:
        return self.users_at(self.accepted_times)


def backfill(snapshots: Snapshots) -> DataFrame:
    """Deduplicate records across accepted snapshots, adding first/last seen times and a snapshot count."""
    return (
        snapshots.accepted_users()
        .groupBy(*USER_CONTENT)
        .agg(
            F.min("snapshot_ts").alias("first_seen"),
            F.max("snapshot_ts").alias("last_seen"),
            F.count_distinct("snapshot_ts").alias("n_snapshots"),
        )
    )


def find_new_versions(snapshots: Snapshots, history: DataFrame) -> DataFrame:
    """Return the history rows that loading the snapshots in order would add, computed in a single pass.

    Records are deduplicated against the full history: after a change from A to B and back, A is not re-added.
    """
    first_occurrences = (
        snapshots.accepted_users()
        .groupBy(*USER_CONTENT)
        .agg(F.min(F.struct(*LISTING_ORDER)).alias("first"))
        .select(*USER_CONTENT, "first.*")
    )
    max_version_id = history.agg(F.zeroifnull(F.max("version_id"))).first()[0]
    return (
        with_row_numbers(
            exclude_known_content(first_occurrences, history),
            LISTING_ORDER,
            "version_id",
            max_version_id,
        )
        .withColumnRenamed("snapshot_ts", "updated_ts")
        .select(REGISTRY_HISTORY.names)
    )


def build_load_report(
    snapshots: Snapshots, history: DataFrame, new_versions: DataFrame
) -> DataFrame:
    """Summarize, per snapshot, the effect of appending the output of `find_new_versions` to `history`."""
    new_ids = (
        new_versions.groupBy("radio_id")
        .agg(F.min("updated_ts").alias("updated_ts"))
        .join(history.select("radio_id").distinct(), "radio_id", "left_anti")
    )
    events = (
        pages.filter_user_entries(snapshots.entries)
        .select(F.lit("user").alias("kind"), F.unix_micros("snapshot_ts").alias("time"))
        .union(new_versions.select(F.lit("version"), F.unix_micros("updated_ts")))
        .union(new_ids.select(F.lit("id"), F.unix_micros("updated_ts")))
        .union(history.select(F.lit("stored"), F.lit(None)))
    )
    counts = Counter(
        {
            (kind, time): n
            for kind, time, n in events.groupBy("kind", "time").count().collect()
        }
    )

    report_rows = []
    history_size = counts["stored", None]
    for time in sorted(snapshots.accepted_times + snapshots.refused_times):
        history_size += counts["version", time]
        is_loaded = time in snapshots.accepted_times
        report_rows.append(
            (
                time,
                is_loaded,
                *(counts[kind, time] for kind in ("user", "version", "id")),
                history_size,
            )
        )
    return create_literal_df(history.sparkSession, report_rows, REGISTRY_REPORTS)


def diff_snapshots(snapshots: Snapshots) -> DataFrame:
    """Return the ids added, removed or changed between consecutive accepted snapshots."""
    times = array_literal(snapshots.accepted_times, LONG)
    snapshot_no = F.col("turn")
    entries = _get_last_entries(snapshots.accepted_users()).withColumn(
        "turn", F.array_position(times, F.unix_micros("snapshot_ts")).cast("int")
    )

    # After deduplication, each id has at most one row per snapshot.
    id_window = Window.partitionBy("radio_id").orderBy("turn")
    compared = entries.withColumns(
        {
            "before": F.when(
                F.lag(snapshot_no).over(id_window) == snapshot_no - 1,
                F.lag("details").over(id_window),
            ),
            "stays": F.lead(snapshot_no).over(id_window).eqNullSafe(snapshot_no + 1),
        }
    )

    def build_change(
        at_snapshot_no: Column,
        change_type: Column,
        old_callsign: Column,
        new_callsign: Column,
    ) -> Column:
        return F.struct(
            F.timestamp_micros(F.get(times, at_snapshot_no - 1)).alias("snapshot_ts"),
            F.col("radio_id"),
            F.timestamp_micros(F.get(times, at_snapshot_no - 2)).alias("previous_ts"),
            change_type.alias("change_type"),
            old_callsign.cast("string").alias("old_callsign"),
            new_callsign.cast("string").alias("new_callsign"),
        )

    details = F.col("details")
    previous_details = F.col("before")
    change_type = F.when(previous_details.isNull(), "added").otherwise("changed")
    upsert_event = F.when(
        (snapshot_no > 1) & ~details.eqNullSafe(previous_details),
        build_change(
            snapshot_no, change_type, previous_details["callsign"], details["callsign"]
        ),
    )
    delete_event = F.when(
        (snapshot_no < len(snapshots.accepted_times)) & ~F.col("stays"),
        build_change(
            snapshot_no + 1, F.lit("removed"), details["callsign"], F.lit(None)
        ),
    )
    return compared.select(
        F.inline(F.array_compact(F.array(upsert_event, delete_event)))
    )


def find_stale_users(snapshots: Snapshots, history: DataFrame) -> DataFrame:
    """Return ids whose current version, after loading the snapshots, is not in the latest accepted one.

    The history is append-only and deduplicated, so it does not capture deleted users ("removed") or
    users who returned to an earlier version ("reverted").
    """
    updated_history = history.unionByName(find_new_versions(snapshots, history))
    latest_users = snapshots.users_at(snapshots.accepted_times[-1:])
    listed_callsigns = _get_last_entries(latest_users).select(
        "radio_id", F.col("details.callsign").alias("listed_callsign")
    )
    reason = F.when(F.isnull("listed_callsign"), "removed").otherwise("reverted")
    stale_users = (
        exclude_known_content(
            get_current_users(updated_history),
            latest_users.select(USER_CONTENT).distinct(),
        )
        .join(listed_callsigns, "radio_id", "left")
        .select(
            "radio_id",
            reason.alias("reason"),
            "callsign",
            "updated_ts",
            "listed_callsign",
        )
    )
    return stale_users if snapshots.accepted_times else stale_users.limit(0)


def _get_last_entries(users: DataFrame) -> DataFrame:
    """Deduplicate by snapshot and id, keeping the `details` of the last entry."""
    last_details = F.max_by(F.struct(*USER_DETAILS), F.struct("page_id", "pos"))
    return users.groupBy("snapshot_ts", "radio_id").agg(last_details.alias("details"))
