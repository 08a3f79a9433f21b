"""Test feed ingestion into a store using synthetic responses, including malformed ones."""

import os
from datetime import timedelta
from zoneinfo import ZoneInfo

import pytest

from radiolog.functions.times import EPOCH
from radiolog.jobs import feed_ingest, maintenance
from radiolog.jobs.feed_ingest import ingest_feed, resume_feed
from radiolog.operators.feed.decoding import (
    FIELDS,
    extract_feed_records,
    decode_finished_calls,
)
from radiolog.plans import increments
from radiolog.sources.files import Location
from radiolog.sources.landed import read_feed
from radiolog.sources.tables import read_table
from radiolog.streaming.ingest import start_feed_ingest
from tests.builders import (
    IDLE_MARKER,
    NOON,
    after_noon,
    call,
    calls,
    land,
    poll,
    make_polls_df,
    record,
    response,
    utc,
)
from tests.compare import (
    assert_same_rows,
    collect_dicts,
    to_arrow,
    collect_tuples,
    values,
)
from tests.faults import stop

FIRST, SECOND, THIRD = (
    record(radio=f"QA1AA - {radio_id}") for radio_id in (1001, 1002, 1003)
)
LATE_RECORD = record(time="23:59:00.0 Nov 30", radio="QB2BB - 1004")


def test_splits_response_into_sections(spark):
    expected = {
        response(1): [],
        response(2, [FIRST, FIRST]): [("done", 0, 8), ("done", 1, 8)],
        response(3, active=[FIRST]): [("active", 0, 8)],
        response(4, active=[FIRST, IDLE_MARKER]): [],
        response(5, [FIRST + "\x0bx"]) + "\x08\t" + FIRST: [("done", 0, 9)],
        response(6, [FIRST, ""]): [("done", 0, 8), ("done", 1, 1)],
        response(7, active=[]): [("active", 0, 1)],
        FIRST: [],
    }
    records = collect_dicts(
        extract_feed_records(
            make_polls_df(spark, *(poll(text, bridge=text) for text in expected))
        )
    )
    assert {
        text: [
            (r["section"], r["pos"], len(r["fields"]))
            for r in records
            if r["cbridge"] == text
        ]
        for text in expected
    } == expected


def test_calls_round_trip_through_feed_format(spark, sample_tables):
    def encode_as_poll(row: dict) -> dict:
        local_time = row["call_time"].astimezone(ZoneInfo("Asia/Tokyo"))
        fields = [row[name] for name in FIELDS[1:]]
        text = record(f"{local_time:%H:%M:%S.%f %b %d}", *map(str, fields))
        return poll(
            response(1, [text]), row["call_time"] + timedelta(days=100), row["cbridge"]
        )

    source_df = read_table(spark, str(sample_tables / "sf0.001"), "calls").drop(
        "call_id"
    )
    decoded_df = decode_finished_calls(
        make_polls_df(spark, *map(encode_as_poll, collect_dicts(source_df))),
        "Asia/Tokyo",
    )
    assert_same_rows(
        to_arrow(decoded_df.select(source_df.columns)), to_arrow(source_df)
    )


def test_keeps_first_delivery_and_quarantines_invalid_input(spark, store):
    payloads = make_polls_df(
        spark,
        poll(response(9, [record(rssi="-1")]), after_noon(seconds=30)),
        poll(response(5, [record(rssi="-2"), SECOND]), bridge="b.example"),
        poll(
            response(
                8, ["cut off", record(rssi="N/A"), record(rssi="-3")], active=[THIRD]
            )
        ),
        poll(response("?", [LATE_RECORD]), after_noon(seconds=60)),
        poll(None, after_noon(seconds=90)),
    )
    for n_expected in (3, 0):
        assert ingest_feed(payloads.union(payloads), store).count() == n_expected
        assert sorted(
            collect_tuples(store.calls.read(), "call_id", "radio_id", "rssi", "cbridge")
        ) == [
            (1, 1001, None, "a.example"),
            (2, 1002, -97.5, "b.example"),
            (3, 1004, -97.5, "a.example"),
        ]
        log_entries = collect_tuples(store.ingest_log.read(), "log_id", "update_number")
        assert sorted(log_entries) == [(1, 8), (2, 5), (3, 9)]
        reasons = values(store.quarantine.read(), "reason")
        assert sorted(reasons) == ["bad_cursor", "no_response", "short_record"]


@pytest.mark.parametrize("broadcast_rows", [0, increments.BROADCAST_ROWS])
def test_append_does_not_update_existing_calls(
    spark, store, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(increments, "BROADCAST_ROWS", broadcast_rows)
    existing_call = call(
        70, utc("2024-01-05 11:59:09.4"), source_radio="QA1AA - 1001", rssi=-50.0
    )
    maintenance.import_calls(
        calls(spark, {**existing_call, "dest_group": "Oregon 1-3141"}), store
    )
    feed_ingest.append_calls(
        make_polls_df(spark, poll(response(1, [FIRST, SECOND]))), store
    )
    assert sorted(collect_tuples(store.calls.read(), "call_id", "rssi")) == [
        (70, -50.0),
        (71, -97.5),
    ]


def test_retry_completes_ingest_interrupted_between_date_partitions(
    spark, store, monkeypatch
):
    payloads = make_polls_df(spark, poll(response(1, [FIRST, LATE_RECORD])))
    original_move_to = Location.move_to

    def fail_on_second_partition(source: Location, target: Location) -> None:
        (stop if target.name == "call_date=2024-01-05" else original_move_to)(
            source, target
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_on_second_partition)
        ingest_feed(payloads, store)
    assert collect_tuples(store.calls.read(), "call_id", "radio_id") == [(2, 1004)]
    assert store.ingest_log.read().isEmpty()

    ingest_feed(payloads, store)
    assert sorted(collect_tuples(store.calls.read(), "call_id", "radio_id")) == [
        (2, 1004),
        (3, 1001),
    ]
    assert values(store.ingest_log.read(), "update_number") == [1]


def test_resume_ingests_only_polls_after_cursor(spark, store):
    feed_ingest.log_polls(make_polls_df(spark, poll(response(40, [FIRST]))), store)
    payloads = make_polls_df(
        spark,
        poll(response(40, [FIRST])),
        poll(response(1, [SECOND]), after_noon(seconds=30)),
        poll(response(2), after_noon(seconds=60)),
        poll(None, bridge="new.example"),
    )
    assert sorted(collect_tuples(resume_feed(payloads, store))) == [
        ("a.example", NOON, 40, 2, 1, 1),
        ("new.example", None, None, 1, 0, None),
    ]
    assert values(store.calls.read(), "radio_id") == [1002]
    assert values(resume_feed(payloads, store), "n_added") == [0, 0]


def test_read_feed_preserves_raw_text(spark, tmp_path):
    text = response(1, [record(site="two\r\nlines"), record(peer="Höhe")]) + "\n"
    partition_dir = tmp_path / "cbridge=10.0"
    partition_dir.mkdir()
    (partition_dir / "1704456000250.txt").write_bytes(text.encode())
    (partition_dir / ".1704456030000.txt").write_text("still being written")
    expected = {
        **poll(text, after_noon(milliseconds=250), "10.0"),
        "misnamed_file": None,
    }
    assert collect_dicts(read_feed(spark, str(tmp_path))) == [expected]


@pytest.mark.parametrize("polls_per_step", ["batch job", None, 1])
def test_arrival_order_and_invalid_files_do_not_affect_calls(
    spark, store, tmp_path, polls_per_step
):
    feed_dir = tmp_path / "a feed+"

    def run_ingest() -> None:
        if polls_per_step == "batch job":
            ingest_feed(read_feed(spark, str(feed_dir)), store)
        else:
            start_feed_ingest(
                str(feed_dir), store, polls_per_step=polls_per_step
            ).awaitTermination()

    os.utime(
        land(
            feed_dir, poll(response(2, [record(duration="9")]), after_noon(seconds=30))
        ),
        (1e9, 1e9),
    )
    land(feed_dir, poll(response(1, [record(duration="1")]), NOON, "b%2Fc"))
    land(feed_dir, poll("", NOON))
    (feed_dir / "cbridge=a.example" / "notes.txt").write_text(response(3, [SECOND]))
    (feed_dir / "stray").touch()
    run_ingest()
    land(feed_dir, poll("", after_noon(seconds=60)))
    run_ingest()

    assert collect_tuples(store.calls.read(), "cbridge", "duration") == [("b/c", 1.0)]
    assert sorted(
        collect_tuples(store.quarantine.read(), "reason", "fetched_at", "raw_text")
    ) == [
        ("misnamed_file", EPOCH, f"file:{feed_dir}/cbridge=a.example/notes.txt"),
        ("misnamed_file", EPOCH, f"file:{feed_dir}/stray"),
        ("no_separator", NOON, ""),
        ("no_separator", after_noon(seconds=60), ""),
    ]


def test_single_poll_ingest_stays_within_spark_job_limit(spark, store):
    def get_job_count() -> int:
        return spark._jsc.sc().dagScheduler().numTotalJobs()

    ingest_feed(make_polls_df(spark, poll(response(1, [FIRST]))), store)
    initial_job_count = get_job_count()
    ingest_feed(
        make_polls_df(spark, poll(response(2, [SECOND]), after_noon(seconds=30))), store
    )
    assert get_job_count() - initial_job_count <= 18
