"""Edge-case tests for each report, using small synthetic inputs and hand-computed expected results."""

from datetime import date, timedelta
from itertools import combinations

import pytest

from radiolog import catalog
from radiolog.sources.tables import SCHEMAS
from tests.builders import (
    NOON,
    after_noon,
    call,
    page,
    poll,
    record,
    response,
    user,
    utc,
    version,
    write_parquet,
)
from tests.compare import collect_tuples

DAY_ONE = date(2024, 1, 5)
DAY_TWO = date(2024, 1, 6)
MIDNIGHT = after_noon(hours=12)
TICK = timedelta(microseconds=1)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name: str, **tables: list[dict]) -> list[tuple]:
        for name, rows in tables.items():
            write_parquet(tmp_path / f"{name}.parquet", SCHEMAS[name], rows)
        return sorted(
            collect_tuples(catalog.discover_queries()[query_name](spark, str(tmp_path)))
        )

    return run_query


def make_exchange_calls(*exchanges: tuple[int, ...]) -> list[dict]:
    """Build calls on a separate talkgroup per tuple of radio IDs, with each radio replying to the previous one."""
    return [
        call(
            10 * group_index + turn,
            after_noon(seconds=turn),
            radio_id=radio_id,
            dest_group=f"Net {group_index}",
        )
        for group_index, radio_ids in enumerate(exchanges)
        for turn, radio_id in enumerate(radio_ids)
    ]


def test_conversation_allows_gap_of_exactly_one_minute_after_latest_call_end(answer):
    calls = [
        call(2, duration=100.0),
        call(1, duration=1.0, radio_id=-1),
        call(
            3,
            after_noon(seconds=160),
            duration=-5.0,
            radio_id=1002,
            dest_group="Oregon 1-7",
        ),
        call(4, after_noon(seconds=220) + TICK, duration=0.0625),
    ]
    assert answer("talkgroup_conversations", calls=calls) == [
        (1, "Oregon", NOON, after_noon(seconds=160), 3, 2, 101_000),
        (
            4,
            "Oregon",
            after_noon(seconds=220) + TICK,
            after_noon(seconds=220.063) + TICK,
            1,
            1,
            63,
        ),
    ]


def test_echoed_calls_chain_across_gap_of_exactly_half_a_second(answer):
    times = {
        2: NOON,
        1: NOON,
        3: after_noon(seconds=0.5),
        4: after_noon(seconds=1) - TICK,
        5: after_noon(seconds=1.5),
    }
    non_echoes = [
        call(6, radio_id=1002),
        call(7, dest_group="OREGON"),
        call(8, radio_id=0),
        call(9, radio_id=0),
    ]
    assert answer(
        "echoed_calls", calls=[*(call(*item) for item in times.items()), *non_echoes]
    ) == [
        (2, 1001, "Oregon", 1, 0),
        (3, 1001, "Oregon", 1, 500),
        (4, 1001, "Oregon", 1, 999),
    ]


def test_busy_time_merges_adjacent_intervals_and_splits_at_midnight(answer):
    calls = [
        call(1, duration=10.0),
        call(2, after_noon(seconds=2), duration=1.0),
        call(3, after_noon(seconds=10), duration=5.0),
        call(4, after_noon(seconds=15) + TICK, duration=1.0),
        call(5, after_noon(seconds=99), duration=0.0),
        call(6, MIDNIGHT - timedelta(seconds=3), duration=7.0),
        call(7, peer_id=0),
    ]
    assert answer("peer_busy_time", calls=calls) == [
        (310003, DAY_ONE, 19, 3, 15),
        (310003, DAY_TWO, 4, 1, 4),
    ]


def test_peak_load_treats_adjacent_calls_as_non_overlapping_and_can_peak_at_midnight(
    answer,
):
    before_midnight = MIDNIGHT - timedelta(seconds=1)
    calls = [
        call(1),
        call(2, after_noon(seconds=2.5)),
        call(3, duration=0.0),
        call(4, before_midnight),
        call(5, before_midnight, duration=1.0),
    ]
    assert answer("network_peak_load", calls=calls) == [
        (DAY_ONE, 2, before_midnight),
        (DAY_TWO, 1, MIDNIGHT),
    ]


def test_recurring_net_requires_six_meetings_of_five_radios_at_same_local_hour(answer):
    # Mondays at 19:00 in Los Angeles, before and after DST ended on 5 November.
    meeting_times = [
        utc("2023-10-17 02:00") + timedelta(weeks=week, hours=week > 2)
        for week in range(6)
    ]
    calls = [
        call(0, meeting_time, radio_id=radio_id, dest_group=group)
        for group in ("Full", "Short")
        for meeting_time in meeting_times
        for radio_id in (5, 4, 3, 2, 1)
        if (group, meeting_time, radio_id) != ("Short", meeting_times[0], 1)
    ]
    assert answer("recurring_nets", calls=calls) == [("Full", 1, 19, 6, 30, 5, 1)]


def test_detects_signal_drop_of_exactly_six_db_from_28_day_baseline(answer):
    def make_daily_calls(peer_id: int, day_offset: int, *readings: float) -> list[dict]:
        return [
            call(n, after_noon(days=day_offset), peer_id=peer_id, rssi=rssi)
            for n, rssi in enumerate(readings)
        ]

    calls = []
    for peer_id, oldest_offset, level in (
        (1, -28, -86.0),
        (2, -29, -86.0),
        (3, -28, -85.99),
    ):
        for day_offset, baseline in zip(
            (oldest_offset, -4, -3, -2, -1),
            (-70.0, -79.0, -80.0, -81.0, -82.0),
            strict=True,
        ):
            calls += make_daily_calls(peer_id, day_offset, *[baseline] * 5)
        calls += make_daily_calls(peer_id, -5, *[-99.0] * 4, None) + make_daily_calls(
            peer_id, 0, -99.0, -98.0, level, -3.0, -2.0, -1.0
        )
    assert answer("peer_signal_drops", calls=calls) == [(1, DAY_ONE, 6, -86, -80, 5)]


def test_request_window_excludes_start_and_includes_end(answer):
    calls = [
        call(1, after_noon(minutes=-1)),
        call(2, after_noon(minutes=-1) + TICK),
        call(3, dest_group="ÄRGER"),
        call(4, NOON + TICK),
    ]
    request_params = [
        ("calls_since", None, 1),
        ("calls_since", None, None),
        ("calls_since", None, 0),
        ("calls_by_talkgroup", "ärger", 1),
        ("calls_by_talkgroup", "OREGON", 1),
        ("calls_by_talkgroup", None, 1),
        ("user_by_id", None, 1),
    ]
    requests = [
        {
            "request_id": n,
            "requested_at": NOON,
            "route": route,
            "talkgroup": talkgroup,
            "since_minutes": minutes,
        }
        for n, (route, talkgroup, minutes) in enumerate(request_params)
    ]
    assert answer(
        "request_window_counts", calls=calls, lookup_requests=requests * 2
    ) == [
        (0, 2, NOON),
        (1, 3, NOON),
        (2, 0, None),
        (3, 1, NOON),
        (4, 1, after_noon(minutes=-1) + TICK),
        (5, 0, None),
    ]


def test_as_of_join_includes_version_start_and_breaks_ties_by_highest_id(answer):
    versions = [
        version(8, 1001, "B"),
        version(7, 1001, "A", name="Ann"),
        version(1, 1001, "C", MIDNIGHT),
    ]
    calls = [call(1, NOON - TICK), call(2), call(3, radio_id=1002)]
    assert answer(
        "calls_with_user_at_call_time", calls=calls, registry_history=versions
    ) == [
        (1, NOON - TICK, 1001, None, None, None, None, "C"),
        (2, NOON, 1001, 8, "B", None, None, "C"),
        (3, NOON, 1002, None, None, None, None, None),
    ]


SNAPSHOTS = [
    page(1, NOON, user(1, "A"), user(2, "B", city=""), user(3, "C")),
    page(2, after_noon(days=1), user(9, None)),
    page(4, after_noon(days=2), user(1, "OLD"), user(2, "B"), user(4, "D")),
    page(3, after_noon(days=2), user(4, "FIRST")),
]


def test_snapshot_diff_skips_rejected_snapshot(answer):
    assert answer("registry_snapshot_diff", registry_pages=SNAPSHOTS) == [
        (after_noon(days=2), 1, NOON, "changed", "A", "OLD"),
        (after_noon(days=2), 3, NOON, "removed", "C", None),
        (after_noon(days=2), 4, NOON, "added", None, "D"),
    ]


def test_reverted_and_removed_users_are_stale(answer):
    history = [version(1, 1, "OLD", after_noon(days=-1), city="")]
    assert answer(
        "stale_current_users", registry_pages=SNAPSHOTS, registry_history=history
    ) == [
        (1, "reverted", "A", NOON, "OLD"),
        (3, "removed", "C", NOON, None),
    ]


def test_contact_list_changes_compare_only_displayed_fields(answer):
    changes = answer(
        "contact_list_changes",
        calls=[call(n, radio_id=n) for n in (1, 2, 3, 4)],
        registry_history=[
            version(n, n, f"Q{n}", after_noon(days=-1), name="ann")
            for n in (1, 2, 3, 4, 5, 1001)
        ],
        feed_payloads=[poll(response(1, [record()]))],
        registry_pages=[
            page(
                1,
                NOON,
                user(1, "q1", name="ANN", surname="New"),
                user(2, "Q2", name="Bo"),
                user(5),
            )
        ],
        registry_updates=[page(1, MIDNIGHT, user(2, "Q2", city="oskby"), user(3, ""))],
    )
    assert changes == [
        (2, "altered", "Q2", "Ann", None, None, None, "Q2", "", "Oskby", None, None),
        (3, "dropped", "Q3", "Ann", *[None] * 8),
        (1001, "added", *[None] * 5, "Q1001", "Ann", None, None, None),
    ]


# Call end times relative to noon, in order: +1 s, 0, -1 h, and -(1 h + 1 ms).
AHEAD, PROMPT, SLOW, LATE = (
    record(f"{time} Jan 5", "1")
    for time in ("04:00:00.0", "03:59:59.0", "02:59:59.0", "02:59:58.999")
)
FEED = [
    poll(response(1, [AHEAD, PROMPT, SLOW, LATE, PROMPT, "cut off"]), bridge="a"),
    poll(response(2, [LATE]), MIDNIGHT - TICK, "a"),
    poll(response(3), MIDNIGHT, "a"),
    poll("", after_noon(days=1), "a"),
    poll(response(1, [SLOW]), after_noon(seconds=-1), "B"),
    poll(response(2, [PROMPT]), NOON, "B"),
] * 2


def test_feed_health_breaks_ties_by_bridge_code_point_order(answer):
    assert answer("feed_health_daily", feed_payloads=FEED) == [
        ("B", DAY_ONE, 2, 0, 0, 2, 0, 2, 0),
        ("a", DAY_ONE, 2, 0, 0, 7, 1, 2, 4),
        ("a", DAY_TWO, 2, 1, 1, 0, 0, 0, 0),
    ]


def test_delivery_lag_of_exactly_one_hour_is_not_late(answer):
    assert answer("feed_delivery_lag", feed_payloads=FEED) == [
        ("B", 2, 0, 0, 0, 3599, 3599),
        ("a", 4, 1, 1, 0, 3600.001, 3600.001),
    ]


def test_equal_delivery_times_count_for_neither_bridge(answer):
    assert answer("bridge_overlap", feed_payloads=FEED) == [("B", "a", 2, 2, 4, 1, 0)]


def test_bridge_overlap_handles_call_delivered_by_hundreds_of_bridges(answer):
    feed = [
        poll(response(1, [PROMPT] * 20), after_noon(seconds=-n), f"{n:03d}")
        for n in range(300)
    ]
    assert answer("bridge_overlap", feed_payloads=feed) == [
        (f"{a:03d}", f"{b:03d}", 1, 1, 1, 0, 1) for a, b in combinations(range(300), 2)
    ]


def test_gateway_radio_and_network_wide_talkgroup_add_no_audience_overlap_pairs(answer):
    audiences = {
        f"Local {n}": [1, *range(100 + 12 * n, 112 + 12 * n)] for n in range(300)
    }
    audiences |= {"Wide": range(1, 4000), "Twin": audiences["Local 7"][:-3]}
    calls = [
        call(0, radio_id=radio_id, dest_group=name)
        for name, radio_ids in audiences.items()
        for radio_id in radio_ids
    ]
    assert answer("approx_audience_overlap", calls=calls) == [
        ("Local 7", "Twin", 13, 10, 10 / 13)
    ]


def test_reply_window_includes_exactly_30_seconds_after_call_end(answer):
    calls = [
        call(1),
        call(2, after_noon(seconds=9), radio_id=0),
        call(3, after_noon(seconds=32.5), radio_id=1002),
    ]
    calls.append(call(4, after_noon(seconds=65) + TICK))
    assert answer("reply_graph", calls=calls) == [
        (1002, 1001, 1, after_noon(seconds=32.5))
    ]


def test_pagerank_redistributes_dangling_node_rank_to_all_nodes(answer):
    # The replying radio's score s starts at 0.5 and becomes 0.075 + 0.425 * (1 - s) in each of 20 iterations.
    expected_score = 20 / 57 + (0.5 - 20 / 57) * 0.425**20
    assert answer("reply_graph_rank", calls=make_exchange_calls((1, 2), (1, 2))) == [
        (1, pytest.approx(1 - expected_score, abs=1e-12), 2),
        (2, pytest.approx(expected_score, abs=1e-12), 0),
    ]


def test_k_core_prunes_low_degree_nodes_iteratively(answer):
    edges = [*combinations(range(1, 7), 2), (7, 1), (7, 2), (7, 3), (7, 4), (7, 8)]
    calls = make_exchange_calls(*((a, b, a) for a, b in edges), (7, 5))
    assert answer("reply_graph_core", calls=calls) == [
        (n, 5 + (n < 5), 5) for n in range(1, 7)
    ]
