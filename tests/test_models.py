"""Evaluate models on held-out weeks and check for data leakage."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from radiolog.functions.talkgroups import with_talkgroup
from radiolog.functions.times import timestamp_literal
from radiolog.models.churn import predict_churn
from radiolog.models.packet_loss import predict_loss
from radiolog.models.queries import ONE_WEEK_EARLIER, TWO_WEEKS_EARLIER
from radiolog.models.recommendations import recommend_talkgroups
from radiolog.models.segments import usage_segments
from radiolog.models.traffic import forecast_week
from radiolog.sources.tables import read_table
from tests import builders
from tests.compare import collect_dicts, to_arrow, collect_tuples

CUTOFF = TWO_WEEKS_EARLIER


@pytest.fixture(scope="module")
def calls(spark, sample_tables):
    return read_table(spark, str(sample_tables / "sf0.1"), "calls")


@pytest.fixture(scope="module")
def table(calls) -> pd.DataFrame:
    return to_arrow(with_talkgroup(calls)).to_pandas()


@pytest.fixture(scope="module")
def awkward_calls(spark, awkward_tables):
    return read_table(spark, awkward_tables, "calls")


def is_before(cutoff):
    return F.col("call_time") < timestamp_literal(cutoff)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


def test_loss_model_accuracy(calls, table):
    labelled = table[np.isfinite(table.loss_rate)].set_index("call_id")
    is_lossy = labelled.loss_rate >= 1
    is_train = labelled.call_time < CUTOFF
    result = to_arrow(predict_loss(calls, CUTOFF)).to_pandas().set_index("call_id")
    assert result.is_lossy.sort_index().equals(is_lossy[~is_train].sort_index())
    assert area_under_roc(result.is_lossy, result.p_lossy) >= 0.75
    baseline_mse = ((result.is_lossy - is_lossy[is_train].mean()) ** 2).mean()
    assert ((result.is_lossy - result.p_lossy) ** 2).mean() <= 0.9 * baseline_mse


def test_loss_model_ignores_holdout_labels(awkward_calls):
    flipped_df = awkward_calls.withColumn(
        "loss_rate",
        F.when(is_before(CUTOFF), F.col("loss_rate")).otherwise(1 - F.col("loss_rate")),
    )
    original_scores, flipped_scores = (
        dict(collect_tuples(predict_loss(df, CUTOFF), "call_id", "p_lossy"))
        for df in (awkward_calls, flipped_df)
    )
    assert original_scores == pytest.approx(flipped_scores)
    assert original_scores and all(0 <= p <= 1 for p in original_scores.values())


def test_churn_model_accuracy(calls, table):
    def get_active_radios(start_day: int, end_day: int) -> set:
        days = (table.call_time - CUTOFF) / timedelta(days=1)
        return set(
            table.radio_id[
                (days >= start_day) & (days < end_day) & (table.radio_id > 0)
            ]
        )

    result = to_arrow(predict_churn(calls, CUTOFF)).to_pandas()
    assert sorted(result.radio_id) == sorted(get_active_radios(-28, 0))
    assert set(result.radio_id[result.went_silent]) == get_active_radios(
        -28, 0
    ) - get_active_radios(0, 14)
    assert area_under_roc(result.went_silent, result.p_silent) >= 0.7
    assert result.p_silent.mean() == pytest.approx(result.went_silent.mean(), abs=0.05)

    train_only_result = predict_churn(calls.where(is_before(CUTOFF)), CUTOFF)
    expected_scores = dict(zip(result.radio_id, result.p_silent, strict=True))
    assert dict(
        collect_tuples(train_only_result, "radio_id", "p_silent")
    ) == pytest.approx(expected_scores)


def test_churn_probability_defaults_to_half_without_history(spark):
    new_radio_df = builders.calls(
        spark, builders.call(1, CUTOFF - timedelta(microseconds=1))
    )
    assert collect_tuples(predict_churn(new_radio_df, CUTOFF)) == [(1001, True, 0.5)]


def get_validated_suggestions(calls) -> tuple[dict, dict]:
    """Validate the recommendations and return the used and suggested talkgroups for each radio."""
    used = defaultdict(set)
    suggested = defaultdict(list)
    for radio_id, name in collect_tuples(
        with_talkgroup(calls.where("radio_id > 0")), "radio_id", "talkgroup"
    ):
        used[radio_id].add(name)
    for radio_id, rank, name in sorted(collect_tuples(recommend_talkgroups(calls))):
        suggested[radio_id].append(name)
        assert rank == len(set(suggested[radio_id]))
    all_talkgroups = set().union(*used.values())
    for radio_id, names in used.items():
        assert set(suggested[radio_id]) <= all_talkgroups - names
        assert len(suggested[radio_id]) == min(5, len(all_talkgroups - names))
    return used, suggested


def test_recommendations_outperform_popularity_baseline(calls, table):
    used, suggested = get_validated_suggestions(calls.where(is_before(CUTOFF)))
    user_counts = Counter(name for names in used.values() for name in names)
    popularity_ranking = sorted(
        user_counts, key=lambda name: (-user_counts[name], name)
    )
    holdout = (
        table[table.call_time >= CUTOFF]
        .groupby("radio_id")
        .talkgroup.agg(set)
        .to_dict()
    )

    def count_hits(suggestions: dict) -> int:
        return sum(
            not holdout.get(radio_id, set()).isdisjoint(suggestions[radio_id])
            for radio_id in used
        )

    baseline = {
        radio: [name for name in popularity_ranking if name not in used[radio]][:5]
        for radio in used
    }
    assert count_hits(suggested) > 1.3 * count_hits(baseline)


def test_recommendations_with_few_unused_talkgroups(awkward_calls):
    _, suggested = get_validated_suggestions(awkward_calls)
    assert any(len(names) < 5 for names in suggested.values())


def test_forecast_outperforms_seasonal_naive_and_mean_baselines(calls, table):
    counts = table.groupby(["cbridge", table.call_time.dt.floor("h")]).size().to_dict()
    means = table[table.call_time < ONE_WEEK_EARLIER].groupby("cbridge").size() / (
        77 * 24
    )
    rows = collect_tuples(forecast_week(calls, ONE_WEEK_EARLIER))
    assert len({row[:2] for row in rows}) == len(rows) == 168 * len(means)

    errors = Counter()
    for bridge, hour, actual, forecast in rows:
        assert actual == counts.get((bridge, hour), 0)
        errors["model"] += (actual - forecast) ** 2
        errors["mean"] += (actual - means[bridge]) ** 2
        errors["last week"] += (
            actual - counts.get((bridge, hour - timedelta(weeks=1)), 0)
        ) ** 2
    assert errors["model"] <= 0.8 * errors["last week"]
    assert errors["model"] < errors["mean"]


def test_forecast_handles_weekly_pattern_and_new_bridge(spark):
    call_times = [
        ONE_WEEK_EARLIER + timedelta(weeks=-week, hours=30) for week in range(1, 6)
    ] * 40
    new_bridge_call = builders.call(
        0, ONE_WEEK_EARLIER - timedelta(hours=2), cbridge="new.example"
    )
    df = builders.calls(
        spark, new_bridge_call, *(builders.call(1, time) for time in call_times)
    )
    forecast = [
        row[3] for row in sorted(collect_tuples(forecast_week(df, ONE_WEEK_EARLIER)))
    ]
    assert forecast[:168] == pytest.approx(
        [40 * (hour == 30) for hour in range(168)], abs=1e-6
    )
    assert forecast[168:] == pytest.approx(([0.5] * 22 + [1, 0]) * 7)


def test_forecast_ignores_holdout_week(awkward_calls):
    full_forecast, train_only_forecast = (
        {row[:2]: row[3] for row in collect_tuples(forecast_week(df, ONE_WEEK_EARLIER))}
        for df in (awkward_calls, awkward_calls.where(is_before(ONE_WEEK_EARLIER)))
    )
    assert full_forecast == pytest.approx(train_only_forecast)
    assert full_forecast and all(
        0 <= forecast < math.inf for forecast in full_forecast.values()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, sample_tables, scale):
    result = to_arrow(
        usage_segments(read_table(spark, str(sample_tables / scale), "calls"))
    ).to_pandas()
    features = np.log1p(result[["n_calls", "mean_seconds", "n_peers"]]).join(
        result.key_up_share
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.n_calls.is_monotonic_increasing

    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.97
    assert (
        distances[result.index, result.segment].sum()
        <= 0.55 * (features**2).to_numpy().sum()
    )


def test_identical_radios_share_a_segment(spark):
    rows = [
        builders.call(n, radio_id=1 + n // 10, duration=0.5 + n % 2) for n in range(29)
    ]
    usage = {
        "n_calls": 10,
        "mean_seconds": 1.0,
        "key_up_share": 0.5,
        "n_peers": 1,
        "segment": 0,
    }
    result = usage_segments(builders.calls(spark, *rows)).orderBy("radio_id")
    assert collect_dicts(result) == [{"radio_id": 1, **usage}, {"radio_id": 2, **usage}]
