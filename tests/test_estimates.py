"""Validate approximate algorithms against exact results computed by brute force."""

import itertools
import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from radiolog.functions.talkgroups import with_talkgroup
from radiolog.operators.activity import estimates
from radiolog.operators.replies import communities as louvain
from radiolog.operators.replies.communities import detect_communities
from radiolog.operators.replies.graph import reply_graph
from radiolog.plans import joins
from radiolog.schemas import LONG, schema
from radiolog.sources.tables import read_table
from tests.builders import make_df
from tests.compare import collect_dicts, collect_tuples


@pytest.fixture(scope="module", params=["sample", "awkward", "large audiences"])
def calls(request, spark, sample_tables, awkward_tables):
    if request.param != "large audiences":
        data_dir = (
            awkward_tables
            if request.param == "awkward"
            else str(sample_tables / "sf0.01")
        )
        return with_talkgroup(read_table(spark, data_dir, "calls"))
    group = F.col("id") % 6
    member = F.floor(F.col("id") / 6)
    return spark.range(120_000).select(
        group.cast("string").alias("talkgroup"),
        (1 + member + 4_000 * group).alias("radio_id"),
        F.timestamp_seconds(F.pmod(F.hash("id"), F.lit(35 * 86_400))).alias(
            "call_time"
        ),
        F.sqrt(F.abs(F.hash("id", "id"))).cast("float").alias("duration"),
    )


def test_rolling_audience(calls):
    daily_radio_ids = defaultdict(list)
    for talkgroup, call_time, radio_id in collect_tuples(
        calls, "talkgroup", "call_time", "radio_id"
    ):
        if radio_id > 0:
            daily_radio_ids[talkgroup, call_time.date()].append(radio_id)
    rows = collect_dicts(estimates.rolling_audience(calls))
    assert sorted(
        (r["talkgroup"], r["call_date"], r["n_calls"]) for r in rows
    ) == sorted((*key, len(radio_ids)) for key, radio_ids in daily_radio_ids.items())
    for window_days in estimates.AUDIENCE_WINDOW_DAYS:
        for row in rows:
            keys = (
                (row["talkgroup"], row["call_date"] - timedelta(offset))
                for offset in range(window_days)
            )
            exact = len(set().union(*(daily_radio_ids.get(key, ()) for key in keys)))
            assert row[f"radios_{window_days}d"] == pytest.approx(
                exact, rel=0.05, abs=2
            )


def test_duration_quantiles(calls):
    durations = defaultdict(list)
    for talkgroup, duration in collect_tuples(calls, "talkgroup", "duration"):
        if 0 <= duration < math.inf:
            durations[talkgroup].append(duration)
    rows = collect_dicts(estimates.duration_quantiles(calls))
    assert len(rows) == len(durations)
    for row in rows:
        sorted_durations = sorted(durations[row["talkgroup"]])
        n = len(sorted_durations)
        assert (row["n_calls"], row["max_duration"]) == (n, sorted_durations[-1])
        for name, q in estimates.DURATION_QUANTILES.items():
            min_rank = max(math.floor((q - 0.002) * n), 1)
            max_rank = math.ceil((q + 0.002) * n)
            assert row[name] in sorted_durations[min_rank - 1 : max_rank]


def test_audience_overlap(calls):
    audiences = defaultdict(set)
    for talkgroup, radio_id in collect_tuples(
        calls.where("radio_id > 0"), "talkgroup", "radio_id"
    ):
        audiences[talkgroup].add(radio_id)
    eligible_talkgroups = sorted(
        name for name, radio_ids in audiences.items() if len(radio_ids) >= 10
    )
    exact_jaccard = {
        (a, b): len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        for a, b in itertools.combinations(eligible_talkgroups, 2)
    }
    rows = collect_tuples(estimates.audience_overlap(calls))
    assert (
        {row[:2] for row in rows}
        >= {pair for pair, score in exact_jaccard.items() if score >= 0.24}
        != set()
    )
    for a, b, radios_a, radios_b, similarity in rows:
        assert (radios_a, radios_b) == (len(audiences[a]), len(audiences[b]))
        assert similarity == pytest.approx(exact_jaccard[a, b], abs=0.05)


def test_shared_gateway_produces_no_overlap_candidates(spark):
    members = spark.range(20_000).select(
        F.floor(F.col("id") / 10).cast("string").alias("talkgroup"),
        F.when(F.col("id") % 10 == 0, 1).otherwise(F.col("id") + 1).alias("radio_id"),
    )
    assert estimates.overlap_candidates(
        members, threshold=0.2, min_audience=10
    ).isEmpty()


def modularity(edges: list[tuple], community_by_node: dict) -> float:
    total_weight = sum(weight for _, _, weight in edges)
    internal_weight = sum(
        weight for a, b, weight in edges if community_by_node[a] == community_by_node[b]
    )
    volumes = Counter()
    for a, b, weight in edges:
        volumes[community_by_node[a]] += weight
        volumes[community_by_node[b]] += weight
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def test_modularity_is_comparable_to_site_baseline(spark, sample_tables):
    calls = read_table(spark, str(sample_tables / "sf0.01"), "calls")
    graph = reply_graph(calls)
    edges = collect_tuples(graph, "from_radio_id", "to_radio_id", "n_replies")
    radio_site_counts = Counter(collect_tuples(calls, "radio_id", "site"))
    top_site_by_radio = dict(sorted(radio_site_counts, key=radio_site_counts.get))

    rows = collect_tuples(detect_communities(graph))
    detected = {radio_id: community for radio_id, community, _ in rows}
    assert sorted(row[0] for row in rows) == sorted(
        {node for edge in edges for node in edge[:2]}
    )
    assert modularity(edges, detected) >= 0.9 * modularity(edges, top_site_by_radio)


def test_modularity_is_comparable_to_planted_partition_on_large_sparse_graph(spark):
    rng = Random(0)
    groups = {radio_id: radio_id % 6 for radio_id in range(12_000)}

    def sample_neighbor(radio_id: int) -> int:
        is_intra_group = rng.random() < 0.92
        return (
            rng.randrange(groups[radio_id], 12_000, 6)
            if is_intra_group
            else rng.randrange(12_000)
        )

    reply_counts = Counter(
        (radio_id, sample_neighbor(radio_id)) for radio_id in groups for _ in range(3)
    )
    edges = [(a, b, n) for (a, b), n in reply_counts.items() if a != b]
    edge_schema = schema(from_radio_id=LONG, to_radio_id=LONG, n_replies=LONG)
    graph = make_df(
        spark,
        edge_schema,
        (dict(zip(edge_schema.names, edge, strict=True)) for edge in edges),
    )
    detected = dict(
        collect_tuples(detect_communities(graph), "radio_id", "community_id")
    )
    assert modularity(edges, detected) >= 0.95 * modularity(edges, groups)


def test_disconnected_cliques_form_separate_communities(spark):
    cliques = [range(1, 7), range(10, 15), range(20, 22)]
    edges = [
        {"from_radio_id": a, "to_radio_id": b, "n_replies": 1}
        for clique in cliques
        for a, b in itertools.combinations(clique, 2)
    ]
    graph = make_df(
        spark, schema(from_radio_id=LONG, to_radio_id=LONG, n_replies=LONG), edges
    )
    assert sorted(collect_tuples(detect_communities(graph))) == [
        (radio_id, clique[0], len(clique)) for clique in cliques for radio_id in clique
    ]


def cliques_with_a_gateway(spark):
    """Return a reply graph with a hub node, and its expected communities.

    Radios 1 to 40 form four cliques. Radio 99 links to all of them, with higher edge weights to the first ten.
    """
    cliques = [range(start, start + 10) for start in (1, 11, 21, 31)]
    edges = [
        (a, b, 2) for clique in cliques for a, b in itertools.combinations(clique, 2)
    ]
    edges += [(99, radio_id, 3 if radio_id <= 10 else 1) for radio_id in range(1, 41)]
    edge_schema = schema(from_radio_id=LONG, to_radio_id=LONG, n_replies=LONG)
    groups = [[*cliques[0], 99], *cliques[1:]]
    expected = sorted(
        (radio_id, group[0], len(group)) for group in groups for radio_id in group
    )
    return (
        make_df(
            spark,
            edge_schema,
            (dict(zip(edge_schema.names, edge, strict=True)) for edge in edges),
        ),
        expected,
    )


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_louvain_move_selection_does_not_reshuffle_edges(
    spark, monkeypatch, capsys, broadcast_rows
):
    staged_spy = Mock(wraps=louvain.staged)
    monkeypatch.setattr(louvain, "staged", staged_spy)
    monkeypatch.setattr(louvain, "BROADCAST_ROWS", broadcast_rows, raising=False)
    graph, expected = cliques_with_a_gateway(spark)
    assert sorted(collect_tuples(detect_communities(graph))) == expected

    next(
        call.args[0]
        for call in staged_spy.call_args_list
        if "is_content" in call.args[0].columns
    ).explain()
    assert not re.search(
        r"Exchange hashpartitioning\(radio_id.*ENSURE_REQUIREMENTS",
        capsys.readouterr().out,
    )


def test_assigns_hub_community_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(louvain, "BROADCAST_ROWS", 20)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    graph, expected = cliques_with_a_gateway(spark)
    assert sorted(collect_tuples(detect_communities(graph))) == expected
