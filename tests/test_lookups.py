from datetime import UTC, datetime, timedelta

import pytest

from radiolog.operators.lookups import bulk, call_log, queries, users
from radiolog.operators.registry.history import get_changed_id_history
from radiolog.operators.roster.heard import sort_by_recency, heard_roster
from tests.builders import NOON, after_noon, call, calls, history, version
from tests.compare import assert_matches_sql, collect_tuples, values


@pytest.fixture
def log(spark):
    return calls(
        spark,
        call(1, after_noon(days=3), radio_id=1, dest_group="OREGON"),
        call(2, after_noon(days=-2), radio_id=2),
        call(3, after_noon(days=-2, microseconds=1), radio_id=-1),
        call(4, NOON, radio_id=3),
        call(5, NOON, radio_id=2, dest_group="Net-1"),
    )


@pytest.fixture
def registry(spark):
    return history(
        spark,
        version(9, 1, "QA1AA", after_noon(days=-5)),
        version(2, 1, "QB2BB", after_noon(days=-1)),
        version(3, 2, "QB2BB"),
        version(4, 4, "qc3cc"),
        version(5, 5, ""),
    )


def test_calls_since_excludes_cutoff_and_includes_future_calls(log):
    call_times = values(call_log.calls_since(log, as_of=NOON), "call_time")
    assert call_times == [
        after_noon(days=-2, microseconds=1),
        NOON,
        NOON,
        after_noon(days=3),
    ]


def test_as_of_defaults_to_current_time(spark):
    now = datetime.now(UTC)
    calls_df = calls(
        spark, *(call(days, now - timedelta(days), radio_id=days) for days in (1, 3))
    )
    assert values(call_log.calls_since(calls_df), "radio_id") == [1]


def test_talkgroup_grouping_is_case_sensitive_but_lookup_is_not(log):
    activity = call_log.talkgroup_activity(log, as_of=NOON)
    assert collect_tuples(activity, "talkgroup", "n_calls") == [
        ("OREGON", 1),
        ("Net", 1),
        ("Oregon", 2),
    ]
    matched_df = call_log.calls_by_talkgroup(log, "oReGoN", "1 hour", NOON)
    assert values(matched_df, "talkgroup") == ["Oregon", "OREGON"]
    assert call_log.calls_by_talkgroup(log, "Oregon 1", as_of=NOON).isEmpty()


def test_calls_by_id_requires_registered_radio(log, registry):
    assert values(call_log.calls_by_id(log, registry, 1), "dest_group") == ["OREGON"]
    assert values(call_log.calls_by_id(log, registry, 2, limit=1), "dest_group") == [
        "Net-1"
    ]
    assert call_log.calls_by_id(log, registry, 3).isEmpty()


def test_user_lookups_return_only_current_versions(registry):
    assert values(users.user_by_id(registry, 1), "callsign") == ["QB2BB"]
    assert sorted(values(users.user_by_callsign(registry, "qb2bb"), "radio_id")) == [
        1,
        2,
    ]
    for callsign in ("QA1AA", "qc3cc", ""):
        assert users.user_by_callsign(registry, callsign).isEmpty()


def test_changed_id_history_includes_cutoff_and_is_sorted(registry):
    assert values(get_changed_id_history(registry, as_of=NOON), "version_id") == [2, 9]
    assert get_changed_id_history(registry, "23 hours", NOON).isEmpty()


def test_roster_order(log, registry):
    roster = sort_by_recency(heard_roster(log, registry))
    assert collect_tuples(roster, "radio_id", "callsign") == [
        (1, "QB2BB"),
        (2, "QB2BB"),
        (3, None),
    ]


def test_bulk_calls_by_id_above_broadcast_threshold(spark, awkward_tables, monkeypatch):
    monkeypatch.setattr(bulk, "BROADCAST_ROWS", 0)
    assert_matches_sql(
        queries.calls_by_id(spark, awkward_tables), awkward_tables, "calls_by_id"
    )
