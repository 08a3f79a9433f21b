"""Generate small random tables full of edge cases: ties, boundary values, skew and unusual values.

All data is synthetic, including the deliberately malformed responses and pages.
"""

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from zoneinfo import ZoneInfo

from radiolog.functions.times import NETWORK_ZONE
from radiolog.schemas import OPTIONAL_DETAILS, USER_CONTENT
from radiolog.sources.tables import SCHEMAS, TABLES_AS_OF
from tests.builders import (
    IDLE_MARKER,
    call,
    page,
    poll,
    record,
    response,
    utc,
    write_parquet,
)

GATEWAY_RADIO_ID = 1000
RADIOS = [GATEWAY_RADIO_ID] * 8 + [*range(1001, 1015), 0, -1, -7, 2**40]
PEERS = [2000] * 4 + [2001, 2002, 2003, 0, -1]
BRIDGES = ["a.example"] * 3 + ["B.example", "ä.example", "", "x/y=z"]
LABELS = ["Oregon 1"] * 9 + [
    "Oregon 1~2-31",
    "OREGON",
    "Idaho 12",
    "I.84.cc.x\ny",
    "Longhaul 2.CC",
    "Net-1\n",
    "Ärger-1-2",
    "-5",
    "\U0001f4fb",
    "￮",
]
DURATIONS = [
    0,
    0.0005,
    0.0625,
    0.5,
    0.9994,
    1,
    30,
    30,
    60,
    4000,
    86400,
    86401,
    -1,
    math.nan,
    math.inf,
]
RSSI_VALUES = [-80.0, -80.0, -86.0, -91.5, -120.25, 0.0, None, math.nan, -math.inf]
CALL_INTERVALS = [0, 0, 0.000001, 0.5, 0.500001, 30, 60, 60.000001, 90, 1800, 1800.001]
CALLSIGNS = [
    "QA1AA",
    "QA1AA",
    "qa1aa ",
    "QB2BB",
    "QC3CC",
    'Q,"D',
    "qé5e",
    "",
    " ",
    "Q" * 16,
]
DETAILS = [
    None,
    None,
    "",
    " ",
    "ann",
    "ANN",
    "d'ORL-vex",
    'a "b", c',
    "x\r\ny\n",
    "\\N",
    "ǆ ⅷ 2ND",
]


def write_tables(data_dir: Path, seed: int) -> str:
    rng = Random(seed)
    calls = _generate_calls(rng)
    history = _generate_history(rng)
    payloads = _generate_payloads(rng, calls)
    tables = {
        "calls": calls,
        "feed_payloads": payloads,
        "ingest_log": _generate_ingest_log(rng, payloads),
        "registry_history": history,
        "registry_pages": _generate_pages(rng, history),
        "lookup_requests": _generate_requests(rng, calls),
        "registry_signups": [
            {**_generate_user(rng), "radio_id": 5000 + i} for i in range(20)
        ],
        "registry_updates": [
            page(
                1,
                TABLES_AS_OF + timedelta(days=14),
                *(_generate_user(rng) for _ in range(9)),
            )
        ],
    }
    for name, rows in tables.items():
        write_parquet(
            data_dir / f"{name}.parquet", SCHEMAS[name], rng.sample(rows, len(rows))
        )
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", schema, [])
    return str(data_dir)


def _generate_burst_times(rng: Random) -> list[datetime]:
    """Generate bursts of call times around midnights, cutoffs, a DST transition and a weekly meeting."""
    start_times = [
        utc("1969-12-31 23:00"),
        utc("2023-11-05 08:00"),
        utc("2024-01-01 07:00"),
    ]
    start_times += [
        TABLES_AS_OF - timedelta(days=days, minutes=30 * (days % 2))
        for days in range(9)
    ]
    times = []
    for time in start_times:
        for _ in range(40):
            times.append(time)
            time += timedelta(seconds=rng.choice(CALL_INTERVALS))
    meeting_start = utc("2023-11-08 03:10")
    return times + [
        meeting_start + timedelta(weeks=week, seconds=20 * i)
        for week in range(7)
        for i in range(25)
    ]


def _generate_calls(rng: Random) -> list[dict]:
    return [
        call(
            3 * i - 50,
            time,
            duration=rng.choice(DURATIONS),
            source_peer=rng.choice(["Peak - 2000", "peak", "", "Höhe 2001"]),
            peer_id=rng.choice(PEERS),
            radio_id=rng.choice(RADIOS),
            dest_group="Old" if time.year < 2000 else rng.choice(LABELS),
            site=rng.choice(["west", "east", ""]),
            rssi=rng.choice(RSSI_VALUES),
            loss_rate=rng.choice([0.0, 0.0, 1.0, 12.5, None, math.nan, math.inf]),
            cbridge=rng.choice([*BRIDGES, None]),
        )
        for i, time in enumerate(
            sorted(_generate_burst_times(rng), key=lambda _: rng.random())
        )
    ]


def _generate_payloads(rng: Random, calls: list[dict]) -> list[dict]:
    source_calls = [row for row in calls if row["call_time"].year > 2000][:40]

    def generate_record() -> str:
        row = rng.choice(source_calls)
        local_time = row["call_time"].astimezone(ZoneInfo(NETWORK_ZONE))
        fields = {
            "time": f"{local_time:%H:%M:%S.%f %b} {local_time.day}",
            "duration": str(row["duration"]),
            "peer": row["source_peer"],
            "radio": rng.choice([row["source_radio"], "new 1016", "new 001001"]),
            "group": row["dest_group"],
            "rssi": str(row["rssi"]),
            "site": row["site"],
            "loss": f"{row['loss_rate']}%",
        }
        edge_cases = {
            "time": [
                "02:30:00.0 MAR 12",
                "10:00:00.0 Feb 29",
                "24:00:00.0 Jan 1",
                "1:02:03.4 Jan 1",
            ],
            "duration": [" 7. ", "1e39", "1f", "", ".5E1"],
            "radio": ["2147483648", "0000", "١٢٣٤"],
            "rssi": ["-Infinity", " 1e2x", "1e", "-", "1e999"],
            "loss": ["%5%", "1%5", "%%5"],
        }
        if rng.random() < 0.4:
            field = rng.choice(list(edge_cases))
            fields[field] = rng.choice(edge_cases[field])
        text = record(**fields)
        return rng.choice([text] * 8 + [text + "\x0bextra", text[:30], ""])

    def generate_response() -> str | None:
        active = [generate_record() for _ in range(rng.randrange(3))] + rng.choice(
            [[], [IDLE_MARKER]]
        )
        finished = [generate_record() for _ in range(rng.randrange(6))]
        cursor = rng.choice([rng.randrange(99)] * 8 + ["007", "+7", "", 2**31])
        text = response(cursor, finished, active)
        return rng.choice(
            [text] * 10 + [f"{text}\x08\t{generate_record()}", None, "", "<html>"]
        )

    rows = [
        poll(generate_response(), TABLES_AS_OF + timedelta(hours=7 * step), bridge)
        for step in range(-4, 30)
        for bridge in sorted(set(rng.choices(BRIDGES, k=4)))
    ]
    return rows + rng.choices(rows, k=15)


def _generate_ingest_log(rng: Random, payloads: list[dict]) -> list[dict]:
    logged_polls = [row for row in payloads[:30] if row["cbridge"]] + [
        poll(None, bridge="gone.example")
    ]
    return [
        {
            "log_id": 500 - 2 * i,
            "logged_at": row["fetched_at"] + timedelta(hours=rng.choice([0, 0, 1])),
            "update_number": rng.randrange(-1, 5),
            "cbridge": row["cbridge"],
        }
        for i, row in enumerate(rng.choices(logged_polls, k=90))
    ]


def _generate_user(rng: Random) -> dict:
    details = {name: rng.choice(DETAILS) for name in OPTIONAL_DETAILS}
    radio_id = rng.choice([GATEWAY_RADIO_ID] * 9 + [*range(1004, 1030), 0, -1])
    callsign = rng.choice(
        [*CALLSIGNS, *(f"Q{radio_id + offset}" for offset in [0, 1] * 15)]
    )
    return {"radio_id": radio_id, "callsign": callsign, **details}


def _generate_history(rng: Random) -> list[dict]:
    return [
        {
            "version_id": 400 - 3 * i,
            **_generate_user(rng),
            "updated_ts": TABLES_AS_OF
            - timedelta(days=rng.choice([60, 60, 60, 4, 2, 1, -3])),
        }
        for i in range(70)
    ]


def _generate_pages(rng: Random, history: list[dict]) -> list[dict]:
    known_users = [{name: row[name] for name in USER_CONTENT} for row in history]
    all_users = known_users + [
        {**_generate_user(rng), "radio_id": str(1000 + i)} for i in range(40)
    ]
    snapshot_times = [TABLES_AS_OF + timedelta(days=day) for day in range(8)]
    rows = [
        page(
            100 - 5 * day - page_index,
            snapshot_times[day],
            *rng.choices(all_users, k=20),
        )
        for day in (0, 1, 2, 4, 5, 6, 7)
        for page_index in range(3)
    ]
    invalid_users = [
        {"radio_id": 1.0},
        {"radio_id": 2**31},
        {"radio_id": 1},
        {**known_users[0], "callsign": "Q" * 17},
    ]
    malformed_bodies = [
        None,
        "",
        '{"users":[]} x',
        '{"users":[null]}',
        '{"users":{}}',
        "[]",
        '{"users":[{',
    ]
    return [
        *rows,
        page(200, snapshot_times[3]),
        page(201, snapshot_times[1], *invalid_users),
        *(
            {**page(300 + i, snapshot_times[7]), "body": body}
            for i, body in enumerate(malformed_bodies)
        ),
    ]


def _generate_requests(rng: Random, calls: list[dict]) -> list[dict]:
    routes = [
        "user_by_id",
        "user_by_callsign",
        "calls_by_id",
        "calls_by_talkgroup",
        "calls_since",
        "",
    ]
    rows = [
        {
            "request_id": request_id,
            "requested_at": rng.choice(calls)["call_time"],
            "route": rng.choice(routes),
            "radio_id": rng.choice([*RADIOS, None]),
            "callsign": rng.choice([*CALLSIGNS, "q1005", "q1010", "Q1020", None]),
            "talkgroup": rng.choice(
                ["oregon", "Oregon", "ÄRGER-1", "Oregon 1", "", None]
            ),
            "since_minutes": rng.choice([None, 0, -5, 1, 30, 2**31 - 1]),
        }
        for request_id in range(200)
    ]
    return rows + rng.choices(rows, k=30)
