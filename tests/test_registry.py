"""Test registry snapshot loading. All personal data and malformed documents are synthetic."""

import hashlib
import json
import os

import pytest

from radiolog.jobs.maintenance import import_history
from radiolog.jobs.registry_load import load_registry
from radiolog.operators.registry.history import get_current_users
from radiolog.operators.registry.pages import (
    findings,
    filter_user_entries,
    parse_page_entries,
)
from radiolog.sources.files import Location
from radiolog.sources.landed import read_registry
from radiolog.streaming.ingest import start_registry_load
from tests.builders import NOON, after_noon, history, page, pages, user, version
from tests.compare import collect_tuples, values
from tests.faults import stop


def test_parser_accepts_only_complete_valid_documents(spark):
    valid_bodies = ['{"users":[]}', ' {"x":[{}],"users":[]}\n']
    invalid_bodies = [
        None,
        "",
        "null",
        '{"users":[]} x',
        '{"users":[]}]',
        '{"users":[]},{"users":[]}',
        '{"users":[]},{"end_marker":true}] junk',
        '{"users":[]},{"end_marker":"%s"}] junk'
        % hashlib.sha256(b'{"users":[]}').hexdigest(),
        '[{"users":[]}]',
        "{'users':[]}",
        '{"Users":[]}',
        '{"users":{}}',
        '{"users":[null]}',
        '{"users":[{"radio_id":1,"callsign":""},5]}',
        '{"users":[{"radio_id":NaN}]}',
        '{"users":[{"radio_id":1,"callsign":""}]',
    ]
    bodies = [*invalid_bodies, *valid_bodies]
    pages_df = pages(
        spark, *({**page(n, NOON), "body": body} for n, body in enumerate(bodies))
    )
    assert sorted(
        collect_tuples(
            findings(parse_page_entries(pages_df)), "page_id", "pos", "reason"
        )
    ) == [(page_id, -1, "bad_page") for page_id in range(len(invalid_bodies))]
    assert filter_user_entries(parse_page_entries(pages_df)).isEmpty()


def test_ids_must_be_32_bit_integers(spark):
    valid_ids = {7: 7, "+007": 7, "-2147483648": -(2**31)}
    invalid_ids = [2**31, 1.0, 1e3, " 7", "", True, [7], None]
    entries = parse_page_entries(
        pages(spark, page(1, NOON, *map(user, [*valid_ids, *invalid_ids])))
    )
    assert values(entries, "radio_id") == [
        *valid_ids.values(),
        *[None] * len(invalid_ids),
    ]


def test_load_deduplicates_by_content_and_is_idempotent(spark, store):
    import_history(
        history(spark, version(10, 1, "QA1AA", after_noon(days=-9), city="A", name="")),
        store,
    )
    snapshots = pages(
        spark,
        page(1, after_noon(days=1), user(1, city="A"), user(2), user("2", name="")),
        page(2, after_noon(days=2), user(1, city="B"), user(3, "Q" * 17)),
        page(4, after_noon(days=3), user(1, city="B")),
        page(3, after_noon(days=3), user(1, city="b")),
        page(5, after_noon(days=4), user(1, city="A")),
    )
    assert sorted(collect_tuples(load_registry(snapshots, store))) == [
        (after_noon(days=1), True, 3, 1, 1, 2),
        (after_noon(days=2), False, 2, 0, 0, 2),
        (after_noon(days=3), True, 2, 2, 0, 4),
        (after_noon(days=4), True, 1, 0, 0, 4),
    ]
    assert load_registry(snapshots, store).isEmpty()

    history_df = store.registry.history()
    assert sorted(collect_tuples(history_df, "version_id", "city")) == [
        (10, "A"),
        (11, None),
        (12, "b"),
        (13, "B"),
    ]
    assert sorted(
        collect_tuples(get_current_users(history_df), "radio_id", "city")
    ) == [(1, "B"), (2, None)]
    assert collect_tuples(store.registry.findings(), "page_id", "pos", "reason") == [
        (2, 1, "long_callsign")
    ]
    assert store.registry.reports().count() == 4


def test_interrupted_load_commits_nothing_and_can_be_retried(spark, store, monkeypatch):
    snapshot = pages(spark, page(1, NOON, user(1)), page(2, NOON, user(2)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", stop)
        load_registry(snapshot, store)
    assert not store.registry.exists()
    assert collect_tuples(load_registry(snapshot, store)) == [(NOON, True, 2, 2, 2, 2)]


def test_reads_snapshot_timestamp_and_page_id_from_path(spark, tmp_path):
    snapshot_dir = tmp_path / "snapshot=1704456000000"
    snapshot_dir.mkdir()
    (snapshot_dir / "12.json").write_text(
        json.dumps({"users": [user(1), user(2)]}, indent=2)
    )
    users = filter_user_entries(parse_page_entries(read_registry(spark, str(tmp_path))))
    assert collect_tuples(users, "snapshot_ts", "page_id", "radio_id") == [
        (NOON, 12, 1),
        (NOON, 12, 2),
    ]


@pytest.mark.parametrize("as_stream", [False, True])
def test_rejects_snapshot_with_empty_or_misnamed_file(
    spark, store, tmp_path, as_stream
):
    snapshot_dir = tmp_path / "landed" / "snapshot=1704456000000"
    snapshot_dir.mkdir(parents=True)
    (snapshot_dir / "1.json").write_text(json.dumps({"users": [user(1)]}))
    (snapshot_dir / "2.json").touch()
    (snapshot_dir / "_SUCCESS").touch()
    for millis, name, text in (
        (1704456001000, "1.json", ""),
        (1704456002000, "notes.txt", '{"users":[]}'),
    ):
        (snapshot_dir.parent / f"snapshot={millis}").mkdir()
        (snapshot_dir.parent / f"snapshot={millis}" / name).write_text(text)
    if as_stream:
        start_registry_load(str(snapshot_dir.parent), store).awaitTermination()
    else:
        load_registry(read_registry(spark, str(snapshot_dir.parent)), store)
    assert store.registry.history().isEmpty()
    assert sorted(collect_tuples(store.registry.findings())) == [
        (-1, -1, after_noon(seconds=2), "bad_page"),
        (1, -1, after_noon(seconds=1), "bad_page"),
        (2, -1, NOON, "bad_page"),
    ]


@pytest.mark.parametrize("suffix", ["json", "jsonl"])
def test_single_file_download_preserves_record_order(
    spark, tmp_path, configure, suffix
):
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    records = [user(radio_id) for radio_id in range(200, 0, -1)]
    contents = {
        "json": json.dumps({"users": records}),
        "jsonl": "\n".join(map(json.dumps, records)),
    }
    file = tmp_path / f"download.{suffix}"
    file.write_text(contents[suffix])
    os.utime(file, (NOON.timestamp(),) * 2)
    users = filter_user_entries(
        parse_page_entries(read_registry(spark, str(file)))
    ).orderBy("page_id", "pos")
    assert collect_tuples(users, "snapshot_ts", "radio_id") == [
        (NOON, n) for n in range(200, 0, -1)
    ]


@pytest.mark.parametrize("name", ["download.json", "download.jsonl"])
def test_rejects_empty_download(spark, store, tmp_path, name):
    (tmp_path / name).touch()
    os.utime(tmp_path / name, (NOON.timestamp(),) * 2)
    assert collect_tuples(
        load_registry(read_registry(spark, str(tmp_path / name)), store)
    ) == [(NOON, False, 0, 0, 0, 0)]
    assert collect_tuples(store.registry.findings()) == [(0, -1, NOON, "bad_page")]


def test_late_page_is_reported_once(spark, store, caplog):
    first_page = page(1, NOON, user(1), user(2))
    late_page = page(2, NOON, user(3))
    for batch in ([first_page], [first_page], [late_page], [first_page, late_page]):
        load_registry(pages(spark, *batch), store)
    assert sorted(values(store.registry.history(), "radio_id")) == [1, 2]
    assert collect_tuples(store.registry.findings()) == [(2, -1, NOON, "late_page")]
    assert caplog.text.count("too late") == 1
