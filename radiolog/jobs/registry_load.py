"""Merge downloaded registry snapshots into the stored history."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.functions.times import timestamp_isin
from radiolog.operators.registry import pages, snapshots
from radiolog.operators.registry.snapshots import Snapshots
from radiolog.plans.scratch import checkpoint_eagerly
from radiolog.schemas import REGISTRY_PAGE_KEYS
from radiolog.sources.store import RegistryLoads, Store

logger = logging.getLogger(__name__)


def load_registry(registry_pages: DataFrame, store: Store) -> DataFrame:
    """Load the snapshots that have no load report in the store yet, and return their reports.

    A snapshot with any validation finding is rejected without blocking the others. Versions, reports and
    findings are committed atomically, so an interrupted load changes nothing and can be retried.
    Snapshots are keyed by timestamp, so a corrected download needs a new one. A page that arrives after
    its snapshot was processed is not loaded and is recorded as a finding with the reason `late_page`.
    """
    with store.registry.lock.held():
        processed_times = [
            ts
            for (ts,) in store.registry.reports()
            .select(F.unix_micros("snapshot_ts"))
            .collect()
        ]
        is_new = ~timestamp_isin("snapshot_ts", processed_times)
        if processed_times:
            _report_late_pages(registry_pages.where(~is_new), store.registry)
        new_snapshots = Snapshots.parse(registry_pages.where(is_new))
        if new_snapshots.accepted_times or new_snapshots.refused_times:
            _load_snapshots(new_snapshots, store.registry)
        return store.registry.reports().where(is_new)


def _load_snapshots(new_snapshots: Snapshots, registry: RegistryLoads) -> None:
    history = registry.history()
    versions = snapshots.find_new_versions(new_snapshots, history)
    registry.publish(
        {
            "versions": versions,
            "report": snapshots.build_load_report(new_snapshots, history, versions),
            "findings": pages.findings(new_snapshots.entries),
            "pages": new_snapshots.entries.where(F.col("pos") <= 0),
        }
    )
    if new_snapshots.refused_times:
        logger.warning(
            "refused %d registry snapshots; see the findings in %s",
            len(new_snapshots.refused_times),
            registry.folder,
        )


def _report_late_pages(
    processed_snapshot_pages: DataFrame, registry: RegistryLoads
) -> None:
    join_keys = REGISTRY_PAGE_KEYS.names
    late_pages = checkpoint_eagerly(
        processed_snapshot_pages.select(join_keys).join(
            registry.pages(), join_keys, "left_anti"
        )
    )
    if n_late := late_pages.count():
        findings = late_pages.withColumns(
            {"pos": F.lit(pages.PAGE_LEVEL_POS), "reason": F.lit("late_page")}
        )
        registry.publish({"findings": findings, "pages": late_pages})
        logger.warning(
            "%d registry pages came too late to be loaded; see the findings in %s",
            n_late,
            registry.folder,
        )
