"""Run the pipeline end to end."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.functions.times import NETWORK_ZONE
from radiolog.jobs.exports import export_bundle
from radiolog.jobs.feed_ingest import ingest_feed
from radiolog.jobs.registry_load import load_registry
from radiolog.operators.feed.decoding import decode_finished_calls
from radiolog.operators.feed.deliveries import get_first_deliveries
from radiolog.operators.registry.snapshots import Snapshots, find_new_versions
from radiolog.operators.roster.contacts import contact_changes
from radiolog.operators.roster.heard import (
    aggregate_heard_radios,
    heard_roster,
    with_user_details,
)
from radiolog.plans.concurrency import run_concurrently
from radiolog.plans.increments import make_calls_date_reader, filter_new_rows
from radiolog.plans.scratch import checkpoint_eagerly
from radiolog.schemas import CALL_KEY
from radiolog.sources.files import Location
from radiolog.sources.store import Store


def refresh(
    payloads: DataFrame,
    registry_pages: DataFrame,
    store: Store,
    zone: str = NETWORK_ZONE,
    export_dir: str | None = None,
) -> Location:
    """Ingest the feed, load the registry and publish the exports. Returns the export directory.

    Missing tables are created as needed. Each stage adds only missing data, so a run interrupted
    between stages can be completed by rerunning it.
    """
    run_concurrently(
        store.spark,
        lambda: ingest_feed(payloads, store, zone),
        lambda: load_registry(registry_pages, store),
    )
    return export_bundle(store, export_dir)


def preview_contact_changes(
    calls: DataFrame,
    history: DataFrame,
    payloads: DataFrame,
    *downloads: DataFrame,
    zone: str = NETWORK_ZONE
) -> DataFrame:
    """Return the contact list changes from loading the feed and the registry `downloads` in order.

    Nothing is stored. A duplicate of a stored call marks no radio as heard, even if its label has another id.
    """
    incoming_calls = get_first_deliveries(decode_finished_calls(payloads, zone)).select(
        *CALL_KEY, "radio_id", "duration"
    )
    new_calls = filter_new_rows(
        incoming_calls, make_calls_date_reader(calls), CALL_KEY, "call_time"
    )
    heard_radios = checkpoint_eagerly(
        aggregate_heard_radios(calls).select(
            "radio_id", F.col("last_heard").alias("call_time")
        )
    )

    new_history = history
    for registry_pages in downloads:
        new_history = new_history.unionByName(
            find_new_versions(Snapshots.parse(registry_pages), new_history)
        )
    old_roster = with_user_details(
        heard_radios.withColumnRenamed("call_time", "last_heard"), history
    )
    new_roster = heard_roster(
        heard_radios.unionByName(new_calls, allowMissingColumns=True), new_history
    )
    return contact_changes(old_roster, new_roster)
