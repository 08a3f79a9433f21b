"""Check that skew-handling operations match naive single-task implementations."""

import itertools
import re
from collections import Counter, defaultdict
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from radiolog.plans import ordered
from radiolog.plans.components import connected_components
from radiolog.plans.concurrency import run_concurrently
from radiolog.plans.joins import Salts, many_to_many_join, repeated_join, salted_join
from radiolog.plans.numbering import with_row_numbers
from radiolog.plans.ordered import OrderedGroups
from radiolog.plans.scratch import (
    CHECKPOINT_SETTING,
    checkpoint_eagerly,
    create_scratch_dir,
    staged,
)
from radiolog.schemas import LONG, TEXT, schema
from tests.builders import make_df
from tests.compare import collect_dicts, collect_tuples

SPAN_SCHEMA = schema(key=TEXT, start=LONG, id=LONG, end=LONG, value=LONG)


@pytest.fixture(params=[0, 3, 40, 1500], ids=lambda n: f"{n} rows")
def spans(request, monkeypatch) -> list[dict]:
    """Generate rows with a hot key, a null key, many tied start values and a few very long spans."""
    monkeypatch.setattr(ordered, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(ordered, "MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr(ordered, "SAMPLES_PER_SLICE", 2)
    rng = Random(request.param)
    rows = []
    for row_id in range(request.param):
        start = rng.choice([500, rng.randrange(-2000, 2000)])
        rows.append(
            {
                "key": rng.choice(
                    ["hot", "hot", "hot", None, 'é"\n', f"k{rng.randrange(50)}"]
                ),
                "start": start,
                "id": row_id,
                "end": start + (900 if rng.random() < 0.005 else rng.randrange(8)),
                "value": rng.randrange(-50, 50) if rng.random() < 0.03 else None,
            }
        )
    return rows


def make_ordered_groups(spark, spans) -> OrderedGroups:
    return OrderedGroups(make_df(spark, SPAN_SCHEMA, spans), ["key"], ["start", "id"])


def group_and_sort_spans(spans) -> list[list[dict]]:
    groups = defaultdict(list)
    for row in sorted(spans, key=lambda row: (row["start"], row["id"])):
        groups[row["key"]].append(row)
    return list(groups.values())


def test_previous_row(spark, spans):
    expected = [
        (row["id"], prev_row and {"end": prev_row["end"]})
        for group in group_and_sort_spans(spans)
        for prev_row, row in itertools.pairwise([None, *group])
    ]
    result = make_ordered_groups(spark, spans).with_previous("end")
    assert sorted(collect_tuples(result, "id", "previous")) == sorted(expected)


def test_rank_and_group_size(spark, spans):
    expected = [
        (row["id"], rank, len(group))
        for group in group_and_sort_spans(spans)
        for rank, row in enumerate(group, 1)
    ]
    result = make_ordered_groups(spark, spans).with_rank()
    assert sorted(collect_tuples(result, "id", "rank", "group_size")) == sorted(
        expected
    )


def test_running_aggregates_carry_across_all_null_slices(spark, spans):
    expected = []
    for group in group_and_sort_spans(spans):
        seen = []
        for row in group:
            seen += [row["value"]] * (row["value"] is not None)
            expected.append((row["id"], sum(seen), max(seen, default=None)))
    result = make_ordered_groups(spark, spans).with_running(
        sums={"total": "value"}, maxima={"top": "value"}
    )
    assert sorted(collect_tuples(result, "id", "total", "top")) == sorted(expected)


def test_forward_fill(spark, spans):
    expected = []
    for group in group_and_sort_spans(spans):
        last_value = None
        for row in group:
            last_value = last_value if row["value"] is None else row["value"]
            expected.append((row["id"], last_value))
    result = make_ordered_groups(spark, spans).filled_forward("value")
    assert sorted(collect_tuples(result, "id", "value")) == sorted(expected)


@pytest.mark.parametrize("gap", [0, 9])
def test_sessionization(spark, spans, gap):
    expected = []
    for group in group_and_sort_spans(spans):
        max_end = session_start = None
        for row in group:
            if max_end is None or row["start"] > max_end + gap:
                session_start = {"start": row["start"], "id": row["id"]}
            expected.append((row["id"], session_start, max_end))
            max_end = row["end"] if max_end is None else max(max_end, row["end"])
    result = make_ordered_groups(spark, spans).with_sessions("end", gap)
    assert sorted(collect_tuples(result, "id", "opener", "reach")) == sorted(expected)


def test_hot_key_with_tied_starts_is_split_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(40_000).withColumns({"key": F.lit(1), "start": F.lit(5)})
    ranked_df = OrderedGroups(df, ["key"], ["start", "id"]).with_rank()
    rows = collect_tuples(ranked_df.select("id", "rank", F.spark_partition_id()))
    assert all(rank == row_id + 1 for row_id, rank, _ in rows)
    assert (
        max(Counter(partition_id for _, _, partition_id in rows).values()) < 40_000 / 3
    )


def test_previous_row_across_many_slices(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_ROWS_PER_TASK", 80)
    monkeypatch.setattr(ordered, "SAMPLE_FRACTION", 1.0)
    df = spark.range(50_000).withColumn("key", F.col("id") % 2)
    result = OrderedGroups(df, ["key"], ["id"]).with_previous("id")
    assert result.where(F.col("previous.id") == F.col("id") - 2).count() == 50_000 - 2


@pytest.mark.parametrize("n_hot", [0, 30_000])
def test_sessionization_scans_and_shuffles_input_once(spark, configure, capsys, n_hot):
    configure("spark.sql.adaptive.enabled", False)
    columns = {
        "key": F.when(F.col("id") >= n_hot, F.col("id") % 100),
        "end": F.col("id") + 1,
        "note": F.hex("id"),
    }
    groups = OrderedGroups(
        staged(spark.range(90_000).withColumns(columns)), ["key"], ["id"]
    )
    groups.with_sessions("end", gap=0).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan")
        == len(re.findall(r"- Exchange hashpartitioning\(\S+ key", plan))
        == 1
    )
    assert ("Join" in plan) == bool(n_hot)
    assert groups._rows.where("_is_split").count() == n_hot


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    result = with_row_numbers(spark.range(5_000), [F.desc("id")], "number", after=10)
    assert result.rdd.getNumPartitions() > 1
    assert collect_tuples(result) == [(11 + i, 4_999 - i) for i in range(5_000)]


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 100 != 1, F.col("id") % 5_000
    )
    return spark.range(90_000).withColumn("key", key)


def test_only_hot_keys_are_salted(skewed):
    salts = Salts.measure(skewed, "key")
    assert list(salts.pieces) == [
        skewed.where("key = 7").select(F.xxhash64("key")).first()[0]
    ]
    bucket_sizes = salts.scatter(skewed, "key", "id").groupBy("key", "_salt").count()
    assert bucket_sizes.agg(F.max("count")).first()[0] < 90_000 / 20


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    labels = spark.range(1, 5_000, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("label")
    )
    salted_df = salted_join(skewed, labels, "key", "id", how)
    assert Counter(collect_tuples(salted_df)) == Counter(
        collect_tuples(skewed.join(labels, "key", how))
    )


def test_many_to_many_join_handles_skew_on_both_sides(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(6_000).withColumn("key", F.greatest("id", F.lit(4_999)))
    joined_df = many_to_many_join(
        df.toDF("a", "key"), df.toDF("b", "key"), "key", "a", "b"
    )
    partition_stats = collect_tuples(
        joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.sum("a"), F.sum("b")
        )
    )
    _, sizes, sums_a, sums_b = zip(*partition_stats, strict=True)
    assert sum(sizes) == 5_000**2 + 1_000
    assert (
        sum(sums_a)
        == sum(sums_b)
        == 5_000 * sum(range(5_000)) + sum(range(5_000, 6_000))
    )
    assert max(sizes) < 0.6 * sum(sizes)


def test_repeated_join_shuffles_only_the_small_side(spark, skewed, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with repeated_join(skewed, "key", spread_by="id") as join:
        for step in (2, 3):
            keys = spark.range(1, 5_000, step).toDF("key")
            assert Counter(collect_tuples(join(keys))) == Counter(
                collect_tuples(skewed.join(keys, "key"))
            )
        join(keys).explain()
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1


def test_connected_components_of_chains_stars_and_cycles(spark):
    cycle_nodes = Random(0).sample(range(1_000, 1_200), 200)
    edges = [
        *itertools.pairwise(range(-5, 300)),
        *itertools.pairwise([*cycle_nodes, cycle_nodes[0]]),
        *((5_000, leaf) for leaf in range(2_000, 5_000)),
        (9_000, 9_000),
    ]
    edges_df = make_df(
        spark, schema(a=LONG, b=LONG), ({"a": a, "b": b} for a, b in edges)
    )
    components = [range(-5, 300), range(1_000, 1_200), range(2_000, 5_001)]
    assert sorted(
        collect_tuples(connected_components(edges_df), "node", "component")
    ) == [(node, component[0]) for component in components for node in component]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert str(create_scratch_dir(spark, "test")).startswith(f"file:{checkpoint_dir}/")
    staged_df = staged(spark.range(3))
    assert all(checkpoint_dir in file for file in staged_df.inputFiles())
    assert len(collect_dicts(staged_df)) == 3


def test_checkpoint_dir_can_be_set_after_session_start(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(CHECKPOINT_SETTING, tmp_path)
    assert checkpoint_eagerly(spark.range(3)).count() == 3
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_cluster_requires_checkpoint_dir():
    cluster_spark = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_dir(cluster_spark, "test")


def test_concurrent_steps_finish_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
