"""Registry reports over the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from radiolog.functions.look_back import LookBack
from radiolog.operators.registry import history, identity, pages, people, snapshots
from radiolog.operators.registry.snapshots import Snapshots
from radiolog.sources.tables import TABLES_AS_OF, read_table


def registry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per user on every parseable page."""
    return pages.filter_user_entries(
        pages.parse_page_entries(_read_pages(spark, data_dir))
    )


def registry_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid pages and users that would cause a snapshot to be rejected."""
    return pages.findings(pages.parse_page_entries(_read_pages(spark, data_dir)))


def registry_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a version history using only the archived snapshots."""
    return snapshots.backfill(Snapshots.parse(_read_pages(spark, data_dir)))


def registry_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids added, removed or changed between consecutive accepted snapshots."""
    return snapshots.diff_snapshots(Snapshots.parse(_read_pages(spark, data_dir)))


def stale_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose current version no longer matches the registry."""
    return snapshots.find_stale_users(
        Snapshots.parse(_read_pages(spark, data_dir)), _read_history(spark, data_dir)
    )


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current entry and version count for each radio id."""
    versions = _read_history(spark, data_dir)
    counts = history.count_versions(versions).select("radio_id", "n_versions")
    return history.get_current_users(versions).join(counts, "radio_id")


def multi_version_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return radio ids with more than one version, with the time of the latest change."""
    return history.find_multi_version_ids(_read_history(spark, data_dir))


def changed_id_history(
    spark: SparkSession,
    data_dir: str,
    since: LookBack = "1 day",
    as_of: datetime = TABLES_AS_OF,
) -> DataFrame:
    """Return the full history of every radio id changed since the look-back cutoff."""
    return history.get_changed_id_history(_read_history(spark, data_dir), since, as_of)


def registry_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each field that changed between consecutive versions."""
    return history.get_field_changes(_read_history(spark, data_dir))


def calls_with_user_at_call_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each call to its radio's registry entry as of the call time."""
    calls = read_table(spark, data_dir, "calls")
    return history.with_user_at_call_time(calls, _read_history(spark, data_dir))


def operator_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group radio ids linked by a shared or reassigned callsign."""
    return identity.build_identity_groups(_read_history(spark, data_dir))


def registry_person_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries with different callsigns that likely belong to the same person."""
    return people.find_person_matches(_read_history(spark, data_dir))


def signup_person_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely repeat signups by matching people across existing entries and newly issued ids."""
    signups = read_table(spark, data_dir, "registry_signups")
    return people.find_person_matches(
        people.append_signups(_read_history(spark, data_dir), signups)
    )


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_pages")


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_history")
