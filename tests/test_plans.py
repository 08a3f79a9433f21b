"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from radiolog import catalog
from radiolog.jobs.maintenance import create_scratch_store
from radiolog.operators.lookups import call_log, users

QUERIES = catalog.discover_queries()

# The JVM does not JIT-compile methods above this bytecode size, so they run several times slower.
MAX_COMPILED_METHOD_SIZE = 8_000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def data_dir(sample_tables) -> str:
    return str(sample_tables / "sf0.001")


def test_lookups_use_pruning_and_predicate_pushdown(spark, data_dir, plan_of):
    store = create_scratch_store(spark, data_dir, "calls", "registry_history")
    plan = plan_of(call_log.talkgroup_activity(store.calls.read()))
    assert re.search(r"PartitionFilters: .*call_date#\d+ >=", plan)
    assert "GreaterThan(call_time" in plan
    assert "ReadSchema: struct<call_time:timestamp,talkgroup:string>" in plan
    assert "EqualTo(radio_id,7)" in plan_of(
        users.user_by_id(store.registry.history(), 7)
    )
    assert all(
        "=2023-12-01/" in file for file in store.calls.read(["2023-12-01"]).inputFiles()
    )


def test_latest_calls_prunes_older_partitions(spark, data_dir, plan_of):
    store = create_scratch_store(spark, data_dir, "calls", "registry_history")
    calls = store.calls.read()
    history = store.registry.history()
    recent_df = call_log.prune_to_latest_days(calls, 30)
    assert re.search(r"PartitionFilters: .*call_date#\d+ >=", plan_of(recent_df))
    assert 30 <= recent_df.count() < calls.count() / 4
    all_rows = call_log.latest_calls(calls, history, limit=2**31 - 1).collect()
    assert len(all_rows) == calls.count()
    assert call_log.latest_calls(calls, history, limit=30).collect() == all_rows[:30]


def test_roster_reduces_both_sides_before_the_shuffle(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["heard_roster"](spark, data_dir))
    assert "ReadSchema: struct<call_time:timestamp,radio_id:bigint>" in plan
    assert "partial_max(call_time" in plan
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(
    "name", ["normalize_talkgroups", "registry_scan", "registry_validate"]
)
def test_row_wise_queries_do_not_shuffle(spark, data_dir, plan_of, name):
    assert "Exchange" not in plan_of(QUERIES[name](spark, data_dir))


def test_documents_are_parsed_once(spark, data_dir, plan_of):
    assert (
        plan_of(QUERIES["registry_validate"](spark, data_dir)).count("from_json(") == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "calls_decode",
        "calls_dedup",
        "feed_store_reconcile",
        "calls_with_user_at_call_time",
        "request_window_counts",
        "talkgroup_conversations",
        "network_peak_load",
        "peer_busy_time",
        "radio_profiles",
        "reply_graph",
    ],
)
def test_heavy_queries_avoid_slow_operators_and_fit_jit_limit(
    spark, data_dir, plan_of, configure, name
):
    configure("spark.sql.adaptive.enabled", False)
    result = QUERIES[name](spark, data_dir)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan_of(result))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(result, "codegen"))
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_SIZE
