"""Check that streaming results match batch results regardless of micro-batch boundaries or restarts."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from radiolog.jobs.maintenance import import_tables
from radiolog.plans.increments import make_calls_date_reader
from radiolog.schemas import FEED_PAYLOADS, QUARANTINE
from radiolog.sources.files import Location
from radiolog.sources.landed import stream_feed
from radiolog.sources.streams import stream_parquet
from radiolog.sources.tables import SCHEMAS, read_table
from radiolog.streaming import ingest, live_table, reports, runner
from tests.builders import NOON, after_noon, poll, record, response, write_parquet
from tests.compare import assert_matches_sql, collect_tuples, values


@pytest.fixture
def replay(spark, awkward_tables, tmp_path, monkeypatch):
    """Replay a table in micro-batches, with a restart and a crash that makes Spark reprocess a batch."""
    original_start = runner.start

    def start_with_crash(stream_df, write_batch, *options):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError

        return original_start(stream_df, write_and_crash, *options)

    def run(
        table: str,
        split_rows: Callable[[list[dict]], list[list[dict]]],
        start_stream: Callable,
    ) -> None:
        landing_dir = tmp_path / f"{table}.parquet"

        def write_input_file(index: int, rows: list[dict]) -> None:
            write_parquet(landing_dir / f"{index}.parquet", SCHEMAS[table], rows)
            os.utime(landing_dir / f"{index}.parquet", (NOON.timestamp() + index,) * 2)

        def process_available_files() -> None:
            stream_df = stream_parquet(
                Location(spark, landing_dir), SCHEMAS[table], files_per_batch=1
            )
            start_stream(stream_df).awaitTermination()

        first, *remaining = split_rows(
            pq.read_table(Path(awkward_tables) / f"{table}.parquet").to_pylist()
        )
        write_input_file(0, first)
        process_available_files()
        for index, rows in enumerate(remaining, 1):
            write_input_file(index, rows)
        with monkeypatch.context() as patch:
            patch.setattr(runner, "start", start_with_crash)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                process_available_files()
        process_available_files()

    return run


def in_any_order(rows: list[dict], n_parts: int = 5) -> list[list[dict]]:
    return [rows[part::n_parts] for part in range(n_parts)]


def test_feed_ingest(replay, store, awkward_tables, tmp_path):
    def split_with_overlap(rows):
        rows.sort(key=lambda row: (row["fetched_at"], row["cbridge"]))
        return [rows[:30], rows[25:70], rows[70:] + rows[:5]]

    landing_dir = str(tmp_path / "feed_payloads.parquet")
    replay(
        "feed_payloads",
        split_with_overlap,
        lambda _: ingest.start_feed_ingest(landing_dir, store, polls_per_step=50),
    )
    calls = store.calls.read()
    assert_matches_sql(
        calls.drop("call_id", "call_date"), awkward_tables, "stream_feed_ingest"
    )
    assert_matches_sql(
        store.quarantine.read().select(QUARANTINE.names), awkward_tables, "feed_rejects"
    )
    assert sorted(values(calls, "call_id")) == list(range(1, calls.count() + 1))
    log_entries = collect_tuples(store.ingest_log.read(), "cbridge", "logged_at")
    assert len(log_entries) == len(set(log_entries)) > 0


def test_registry_load(replay, store, awkward_tables, tmp_path):
    def split_by_snapshot(rows):
        timestamps = sorted({row["snapshot_ts"] for row in rows})
        timestamp_batches = (timestamps[:2], timestamps[2:3], timestamps[3:])
        return [
            [row for row in rows if row["snapshot_ts"] in batch]
            for batch in timestamp_batches
        ]

    import_tables(awkward_tables, store, ["registry_history"])
    landing_dir = str(tmp_path / "registry_pages.parquet")
    replay(
        "registry_pages",
        split_by_snapshot,
        lambda _: ingest.start_registry_load(landing_dir, store),
    )
    assert_matches_sql(store.registry.reports(), awkward_tables, "stream_registry_load")
    assert_matches_sql(store.registry.history(), awkward_tables, "registry_load")


def test_call_dedup(spark, replay, awkward_tables, tmp_path):
    output = ingest.new_calls_table(spark, tmp_path / "new")
    calls = read_table(spark, awkward_tables, "calls")
    replay(
        "feed_payloads",
        lambda rows: in_any_order(rows, 3),
        lambda rows: ingest.start_call_dedup(
            rows, make_calls_date_reader(calls), output
        ),
    )
    assert_matches_sql(
        output.read().drop("call_date"), awkward_tables, "stream_call_dedup"
    )


@pytest.mark.parametrize(
    ("kind", "table", "name"),
    [
        (reports.ActiveCalls, "feed_payloads", "stream_active_calls"),
        (reports.CallCompletion, "feed_payloads", "stream_call_completion"),
        (reports.HeardRoster, "calls", "stream_heard_roster"),
        (reports.TalkgroupActivity, "calls", "stream_talkgroup_activity"),
        (reports.RadioSessions, "calls", "stream_radio_sessions"),
    ],
)
def test_live_reports(
    spark, replay, awkward_tables, tmp_path, monkeypatch, kind, table, name
):
    monkeypatch.setattr(live_table, "FOLD_EVERY", 2)
    monkeypatch.setattr(live_table, "BATCHES_PER_FOLDER", 3)
    report = kind(spark, tmp_path / "report")
    assert report.read().isEmpty()
    replay(table, in_any_order, report.start)
    if kind is reports.HeardRoster:
        result = report.read_with_users(
            read_table(spark, awkward_tables, "registry_history")
        )
    else:
        result = report.read()
    assert_matches_sql(result, awkward_tables, name)


def test_active_calls_can_be_read_while_the_stream_runs(spark, tmp_path):
    steps = [
        (
            poll(response(1, active=[record(radio="1001"), record(radio="1002")])),
            [1001, 1002],
        ),
        (poll("gateway timeout", after_noon(seconds=30)), [1001, 1002]),
        (
            poll(response(0, active=[record(radio="1003")]), after_noon(seconds=-30)),
            [1001, 1002],
        ),
        (poll(response(2, done=[record()]), after_noon(seconds=60)), []),
    ]
    landing_dir = tmp_path / "feed.parquet"
    landing_dir.mkdir()
    report = reports.ActiveCalls(spark, tmp_path / "report")
    query = report.start(stream_feed(spark, str(landing_dir)), every="100 milliseconds")
    try:
        for index, (row, expected_radio_ids) in enumerate(steps):
            write_parquet(tmp_path / "next", FEED_PAYLOADS, [row])
            (tmp_path / "next").rename(landing_dir / f"{index}.parquet")
            query.processAllAvailable()
            assert sorted(values(report.read(), "radio_id")) == expected_radio_ids
        assert any(
            "rocksdb" in name
            for name in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert all(spark.conf.get(name, None) is None for name in runner.STATE_SETTINGS)
