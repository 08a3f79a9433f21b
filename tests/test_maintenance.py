from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from radiolog.jobs import dump_import, maintenance
from radiolog.jobs.audit import audit_tables
from radiolog.jobs.dump_import import import_dump
from radiolog.jobs.exports import read_roster
from radiolog.jobs.feed_ingest import append_calls
from radiolog.plans import screening
from radiolog.schemas import INGEST_LOG
from radiolog.sources import daily_table
from radiolog.sources.files import Location
from radiolog.sources.store import Store
from tests.builders import (
    after_noon,
    call,
    calls,
    make_df,
    history,
    poll,
    make_polls_df,
    record,
    response,
    version,
)
from tests.compare import run_sql, collect_tuples, values
from tests.faults import stop

CALL_ROWS = [
    call(1, dest_group="Oregon 1-7"),
    call(2, after_noon(days=1), dest_group="Net-1-2"),
]
ALIASES = [("Oregon 1", "Beaver")]


@pytest.fixture
def filled(spark, store):
    maintenance.import_calls(calls(spark, *CALL_ROWS), store)
    return store


def make_simultaneous_calls(spark, n_calls: int):
    """Build ``n_calls`` calls with the same timestamp, each from a different radio."""
    calls_df = calls(spark, call(0)).withColumn(
        "call_id", F.explode(F.sequence(F.lit(1), F.lit(n_calls)))
    )
    return calls_df.withColumns(
        {"radio_id": F.col("call_id"), "source_radio": F.col("call_id")}
    )


def talkgroups(store) -> list[str]:
    return values(store.calls.read().orderBy("call_id"), "talkgroup")


def test_import_calls_is_idempotent(spark, filled):
    files = filled.calls.read().inputFiles()
    maintenance.import_calls(calls(spark, *CALL_ROWS), filled)
    assert sorted(filled.calls.read().inputFiles()) == sorted(files)
    assert talkgroups(filled) == ["Oregon", "Net-1"]


def test_large_date_partition_is_written_by_multiple_tasks(
    spark, store, configure, monkeypatch
):
    monkeypatch.setattr(daily_table, "ROWS_PER_FILE", 1_000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    maintenance.import_calls(make_simultaneous_calls(spark, 40_000), store)
    rows_per_file = values(
        store.calls.read().groupBy(F.input_file_name()).count(), "count"
    )
    assert sum(rows_per_file) == 40_000 > 3 * max(rows_per_file)


def test_large_write_scales_beyond_shuffle_partition_count(spark, store):
    rows_per_date = {f"2023-12-{day:02d}": 1_000_000 for day in range(1, 31)}
    assert store.calls.in_files(
        calls(spark, *CALL_ROWS), rows_per_date
    ).rdd.getNumPartitions() >= len(rows_per_date)


def test_writes_bloom_filter_for_high_cardinality_radio_id(
    spark, store, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", 1)
    maintenance.import_calls(make_simultaneous_calls(spark, 200_000), store)
    parquet_glob = f"{store.calls.edition()}/*/*.parquet"
    query = f"SELECT path_in_schema FROM parquet_metadata('{parquet_glob}') WHERE bloom_filter_offset > 0"
    assert run_sql(tmp_path, query).column(0).to_pylist() == ["radio_id"]


def test_import_rejects_conflicting_call_ids(spark, filled):
    with pytest.raises(ValueError, match="call_id"):
        maintenance.import_calls(calls(spark, call(1, after_noon(days=5))), filled)


def test_realias_uses_raw_label_and_applies_to_new_calls(spark, filled):
    assert collect_tuples(maintenance.realias(filled, ALIASES)) == [
        (1, "Oregon 1-7", "Oregon", "Beaver")
    ]
    table_version = filled.calls.edition().name
    assert maintenance.realias(filled, ALIASES).isEmpty()
    assert filled.calls.edition().name == table_version

    append_calls(make_polls_df(spark, poll(response(1, [record()]))), filled)
    assert talkgroups(filled) == ["Beaver", "Net-1", "Beaver"]


def test_interrupted_realias_leaves_table_unchanged(filled, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", stop)
        maintenance.realias(filled, ALIASES)
    assert talkgroups(filled) == ["Oregon", "Net-1"]
    assert maintenance.realias(filled, ALIASES).count() == 1


def test_rejects_rewrite_from_stale_snapshot(spark, filled):
    stale_df = filled.calls.read()
    append_calls(make_polls_df(spark, poll(response(1, [record()]))), filled)
    with pytest.raises(RuntimeError, match="wrote 2 rows of 3"):
        filled.publish_calls(stale_df, ALIASES)
    assert talkgroups(filled) == ["Oregon", "Net-1", "Oregon"]


def test_audit_counts_constraint_violations(spark):
    valid_call = call(1, source_radio="1001")
    calls_df = calls(
        spark,
        valid_call,
        {**valid_call, "call_id": 2},
        call(2, after_noon(days=1), site=None),
    )
    history_df = history(
        spark, version(1, 1, "Q" * 17), version(2, 1, "Q" * 17, city="")
    )
    violations_df = audit_tables(
        calls_df, make_df(spark, INGEST_LOG, []), history_df
    ).where("n_violations > 0")
    assert sorted(collect_tuples(violations_df)) == [
        ("calls", "call_id is unique", 1),
        ("calls", "natural key is unique", 1),
        ("calls", "radio_id is the id in source_radio", 1),
        ("calls", "site is filled", 1),
        ("registry_history", "callsign is not too long", 2),
        ("registry_history", "content is unique", 1),
    ]


def test_compaction_reduces_file_count_and_preserves_rows(spark, filled):
    append_calls(make_polls_df(spark, poll(response(1, [record()]))), filled)
    original_df = filled.calls.read()
    maintenance.compact(filled)
    assert len(filled.calls.read().inputFiles()) < len(original_df.inputFiles())
    assert sorted(collect_tuples(filled.calls.read())) == sorted(
        collect_tuples(original_df)
    )


def test_archiving_preserves_deduplication_keys_ids_and_roster_entries(
    spark, store, monkeypatch
):
    maintenance.import_calls(
        calls(spark, call(1, after_noon(days=1), radio_id=7)), store
    )
    payloads = make_polls_df(spark, poll(response(1, [record()])))
    append_calls(payloads, store)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "publish_calls", lambda *_, **__: stop())
        maintenance.archive_calls(store, "1 day", after_noon(days=2))
    assert sorted(values(store.all_calls(), "call_id")) == [1, 2]
    assert [
        maintenance.archive_calls(store, "1 day", after_noon(days=2)) for _ in range(2)
    ] == [1, 0]
    assert (
        values(store.calls.read(), "call_id"),
        values(store.archive.read(), "call_id"),
    ) == ([1], [2])

    assert append_calls(payloads, store).isEmpty()
    new_payloads = make_polls_df(spark, poll(response(1, [record(radio="1002")])))
    assert values(append_calls(new_payloads, store), "call_id") == [3]
    assert sorted(values(read_roster(store), "radio_id")) == [7, 1001, 1002]


def test_dump_import_routes_rows_to_store_and_quarantine_after_interruption(
    spark, store, monkeypatch
):
    same_key = {"source_radio": "same"}
    call_rows = [
        call(1, site=None, **same_key),
        call(2, **same_key),
        *[call(3, **same_key)] * 2,
        call(None),
    ]
    versions = [
        version(1, 1, "Q" * 17),
        version(2, 1, "Q" * 16),
        version(3, 1, "Q" * 16, city=""),
    ]
    dump = {
        "calls": calls(spark, *call_rows),
        "registry_history": history(spark, *versions),
    }
    original_move_to = Location.move_to

    def fail_on_quarantine_write(source: Location, target: Location) -> None:
        (stop if target.parent.name == "rejected_imports" else original_move_to)(
            source, target
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_on_quarantine_write)
        import_dump(dump, store)
    for _ in range(2):
        assert set(collect_tuples(import_dump(dump, store))) == {
            ("calls", None, "null_value", 1),
            ("calls", 1, "null_value", 1),
            ("calls", 2, "stored", 1),
            ("calls", 3, "repeated_id", 1),
            ("calls", 3, "repeated_key", 1),
            ("registry_history", 1, "long_callsign", 1),
            ("registry_history", 2, "stored", 1),
            ("registry_history", 3, "repeated_key", 1),
        }


def import_with_two_duplicates(spark, store) -> None:
    valid_df = make_simultaneous_calls(spark, 2_000)
    dup_id_df = valid_df.where("call_id = 5").withColumn(
        "call_time", F.lit(after_noon(days=1))
    )
    dup_key_df = valid_df.where("call_id = 6").withColumn("call_id", F.lit(9_000))
    assert set(
        collect_tuples(
            import_dump({"calls": dup_id_df.union(dup_key_df).union(valid_df)}, store)
        )
    ) == {
        *(("calls", call_id, "stored", 1) for call_id in range(1, 2_001)),
        ("calls", 5, "repeated_id", 1),
        ("calls", 9_000, "repeated_key", 1),
    }
    assert len(store.calls.dates()) == 1


def test_full_row_comparison_is_limited_to_duplicate_ids_and_keys(
    spark, store, monkeypatch
):
    dedup_spy = Mock(wraps=dump_import._first_of_each)
    monkeypatch.setattr(dump_import, "_first_of_each", dedup_spy)
    import_with_two_duplicates(spark, store)
    assert [mock_call.args[0].count() for mock_call in dedup_spy.call_args_list] == [
        4,
        3,
    ]


def test_bloom_filter_false_positives_do_not_reject_valid_rows(
    spark, store, monkeypatch
):
    monkeypatch.setattr(screening, "FILTER_WORDS", 1)
    monkeypatch.setattr(screening, "BITS_PER_KEY", 1)
    import_with_two_duplicates(spark, store)
