"""Tests for concurrent jobs sharing one store, using synthetic feed responses."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from radiolog import catalog
from radiolog.jobs import maintenance, queries
from radiolog.jobs.feed_ingest import append_calls, ingest_feed
from radiolog.schemas import CALL_KEY
from radiolog.sources import locks
from radiolog.sources.landed import stream_feed
from radiolog.sources.store import Store
from radiolog.streaming import ingest, reports
from tests.builders import NOON, after_noon, land, poll, make_polls_df, record, response
from tests.compare import assert_same_rows, run_sql, to_arrow, collect_tuples, values


def make_feed_response(*radio_ids: int) -> str:
    return response(1, [record(radio=str(radio_id)) for radio_id in radio_ids])


def test_concurrent_writers_do_not_duplicate_calls_log_rows_or_quarantined_records(
    spark, store
):
    def run_writer(bridge: str, radio_ids: range) -> None:
        shared_poll = poll(response(1, ["cut off"]), bridge="both.example")
        ingest_feed(
            make_polls_df(
                spark, poll(make_feed_response(*radio_ids), bridge=bridge), shared_poll
            ),
            Store(spark, store.root),
        )

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                run_writer,
                ["a.example", "b.example"],
                [range(1000, 1020), range(1010, 1030)],
            )
        )
    assert sorted(values(store.calls.read(), "radio_id")) == list(range(1000, 1030))
    assert sorted(values(store.calls.read(), "call_id")) == list(range(1, 31))
    assert sorted(values(store.ingest_log.read(), "log_id")) == [1, 2, 3]
    assert store.quarantine.read().count() == 1


def test_concurrent_ingest_matches_single_writer_result(spark, awkward_tables):
    result_df = queries.concurrent_ingest(spark, awkward_tables)
    expected = run_sql(awkward_tables, catalog.build_sql("feed_ingest"))
    deterministic_cols = [*CALL_KEY, "peer_id", "radio_id", "talkgroup"]
    assert_same_rows(
        to_arrow(result_df.select(deterministic_cols)),
        expected.select(deterministic_cols),
    )
    assert len(set(values(result_df, "call_id"))) == expected.num_rows


def test_writer_times_out_while_lock_is_held_and_succeeds_on_retry(
    spark, store, monkeypatch
):
    payloads_df = make_polls_df(spark, poll(make_feed_response(1001)))
    with monkeypatch.context() as patch:
        patch.setattr(locks, "LEASE_SECONDS", 2)
        patch.setattr(locks, "PATIENCE_SECONDS", 3)
        with Store(spark, store.root).calls.lock.held(), pytest.raises(
            TimeoutError, match="another job"
        ):
            ingest_feed(payloads_df, store)
    assert not store.calls.exists() and not store.ingest_log.exists()
    assert ingest_feed(payloads_df, store).count() == 1


def test_killed_writer_lease_expires(spark, store, tmp_path):
    lock_file = tmp_path / "store" / "calls" / "_writers" / "killed"
    lock_file.parent.mkdir(parents=True)
    lock_file.touch()
    os.utime(lock_file, (time.time() - locks.LEASE_SECONDS + 2,) * 2)
    assert (
        append_calls(
            make_polls_df(spark, poll(make_feed_response(1001))), store
        ).count()
        == 1
    )


def test_writer_with_expired_lease_does_not_commit(spark, store, monkeypatch):
    with store.calls.lock.held(), pytest.raises(TimeoutError, match="lost its lock"):
        monkeypatch.setattr(locks, "LEASE_SECONDS", 0)
        append_calls(make_polls_df(spark, poll(make_feed_response(1001))), store)
    assert store.calls.read().isEmpty()


def test_streaming_reader_fails_after_source_table_is_rewritten(spark, store, tmp_path):
    append_calls(make_polls_df(spark, poll(make_feed_response(1001))), store)
    roster = reports.HeardRoster(spark, tmp_path / "roster")
    query = roster.start(store.calls.stream(), every="100 milliseconds")
    try:
        append_calls(make_polls_df(spark, poll(make_feed_response(1002))), store)
        query.processAllAvailable()
        maintenance.compact(store)
        with pytest.raises(StreamingQueryException, match="has been rewritten"):
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(collect_tuples(roster.read(), "radio_id", "n_calls")) == [
        (1001, 1),
        (1002, 1),
    ]


def test_dedup_stream_excludes_calls_stored_while_running(spark, store, tmp_path):
    land(tmp_path / "feed", poll(make_feed_response(1001), NOON))
    output = ingest.new_calls_table(spark, tmp_path / "new")
    payloads_df = stream_feed(spark, str(tmp_path / "feed"))
    query = ingest.start_call_dedup(
        payloads_df, store.calls.keys_on, output, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_calls(make_polls_df(spark, poll(make_feed_response(1002))), store)
        land(
            tmp_path / "feed",
            poll(make_feed_response(1001, 1002, 1003), after_noon(seconds=30)),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(values(output.read(), "radio_id")) == [1001, 1003]
