import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from radiolog.functions import feed_fields
from radiolog.functions.calls import airtime_ms
from radiolog.functions.look_back import cutoff
from radiolog.functions.talkgroups import talkgroup_of
from radiolog.functions.text import csv_record, title_case
from radiolog.functions.times import NETWORK_ZONE, timestamp_literal
from radiolog.schemas import TEXT, schema
from tests.builders import call, calls, make_df, utc
from tests.compare import collect_tuples, values


def assert_text_results(spark, column_fn, expected: dict) -> None:
    input_df = make_df(
        spark, schema(text=TEXT), ({"text": text} for text in expected)
    ).repartition(1)
    assert (
        dict(
            collect_tuples(
                input_df.select("text", column_fn(F.col("text")).alias("result"))
            )
        )
        == expected
    )


def make_call_start_parser(fetched_at: str, time_zone: str = NETWORK_ZONE):
    return lambda text: feed_fields.parse_call_start(
        text, timestamp_literal(utc(fetched_at)), time_zone
    )


def test_normalizes_talkgroup_labels(spark):
    expected = {
        "Oregon 1-3141": "Oregon",
        "California 1~2-3106": "California",
        "Cascades 1.cc.East": "Cascades",
        "PNWR 2~2.CC": "PNWR",
        "Net.CC.a\nb-1": "Net",
        "Washington 2": "Washington 2",
        "oregon 1": "oregon 1",
        "Local~2": "Local~2",
        "BC 10": "BC0",
        "BC 1 BC 1": "BC BC",
        "I.84": "I-84 2",
        "I-84": "I",
        "Net-1-2": "Net-1",
        "Net-1\n": "Net-1\n",
        "Net-١": "Net-١",
        "Net.CCX": "Net.CCX",
        "-7": "",
        None: None,
    }
    assert_text_results(spark, talkgroup_of, expected)


def test_aliases_apply_in_order(spark):
    assert_text_results(
        spark, lambda text: talkgroup_of(text, [("a", "b"), ("b", "c")]), {"ab-1": "cc"}
    )


def test_extracts_id_from_label(spark):
    expected = {
        "QA1AA - 3100001": 3100001,
        "a 0012 b 55555": 12,
        "-1234": 1234,
        "0000": 0,
        "0" * 30 + "7": 7,
        "2147483647": 2147483647,
        "2147483648": None,
        "Hotspot 123": -1,
        "١٢٣٤": -1,
        "": -1,
        None: -1,
    }
    assert_text_results(spark, feed_fields.id_in_label, expected)


def test_parses_cursor_numbers(spark):
    expected = {"007": 7, "2147483647": 2**31 - 1, "2147483648": None}
    invalid = dict.fromkeys(["", "+7", " 7", "7\n", "7.0", None])
    assert_text_results(spark, feed_fields.cursor_number, expected | invalid)


def test_parses_durations(spark):
    expected = {"7": 7.0, " 7. ": 7.0, ".5": 0.5, "-1E2": -100.0, "1e-60": 0.0}
    invalid = dict.fromkeys(
        ["1e39", "2.5s", "1f", "0x1p3", "\t7", "NaN", "Infinity", ".", "", None]
    )
    assert_text_results(spark, feed_fields.duration_seconds, expected | invalid)


def test_parses_signal_values(spark):
    expected = {
        "-97.5 dBm": -97.5,
        " \n1e2x": 100.0,
        "1e": 1.0,
        "3,5": 3.0,
        "-Infinity": -math.inf,
    }
    invalid = dict.fromkeys(["N/A", "-", "NaN", "inf", "", None])
    assert_text_results(spark, feed_fields.leading_number, expected | invalid)


def test_percentage_strips_only_first_percent_sign(spark):
    assert_text_results(
        spark,
        feed_fields.percentage,
        {"0.4%": 0.4, "%5%": 5.0, "1%5": 15.0, "%%5": None},
    )


def test_parses_call_start_timestamps(spark):
    expected = {
        "13:05:09.4 Jan 5": utc("2024-01-05 21:05:09.4"),
        "13:05:09.04 jAN 05": utc("2024-01-05 21:05:09.04"),
        "13:05:09.123999999 Jul 15": utc("2024-07-15 20:05:09.123"),
        "02:30:00.0 Mar 10": utc("2024-03-10 10:30"),
        "01:30:00.0 Nov 3": utc("2024-11-03 08:30"),
        "10:00:00.0 Feb 29": utc("2024-02-29 18:00"),
    }
    malformed = [
        "10:00:00.0 Feb 30",
        "10:00:00.0 Feb 0",
        "10:00:00.0 Foo 1",
        "24:00:00.0 Jan 5",
        "13:05:60.0 Jan 5",
        "13:05:09 Jan 5",
        "13:05:09.1234567890 Jan 5",
        "13:05:09.4 Jan  5",
        "13:05:09.4 Jan 5\n",
        "",
        None,
    ]
    assert_text_results(
        spark, make_call_start_parser("2024-12-01"), expected | dict.fromkeys(malformed)
    )


def test_infers_previous_year_for_timestamp_over_one_day_ahead(spark):
    expected = {
        "23:59:58.0 Dec 31": utc("2024-01-01 07:59:58"),
        "00:00:00.000 Jan 2": utc("2024-01-02 08:00"),
        "00:00:00.001 Jan 2": utc("2023-01-02 08:00:00.001"),
        "10:00:00.0 Feb 29": None,
    }
    assert_text_results(spark, make_call_start_parser("2024-01-01 08:00"), expected)


def test_infers_year_in_bridge_time_zone(spark):
    raw_time = "00:00:01.0 Jan 1"
    assert_text_results(
        spark,
        make_call_start_parser("2024-01-01 07:59"),
        {raw_time: utc("2023-01-01 08:00:01")},
    )
    tokyo_parser = make_call_start_parser("2023-12-31 15:01", "Asia/Tokyo")
    assert_text_results(spark, tokyo_parser, {raw_time: utc("2023-12-31 15:00:01")})


def test_title_case(spark):
    expected = {
        "o'BRIEN": "O'Brien",
        "sedro-woolley": "Sedro-Woolley",
        " st.helens ": " St.Helens ",
        "3RD a_b": "3rd A_B",
        "éLAN\nvital": "Élan\nVital",
        "ⅷ": "ⅷ",
        "": "",
        None: None,
    }
    assert_text_results(spark, title_case, expected)


def test_csv_field_quoting(spark):
    expected = {
        None: "",
        "": '""',
        " a\\ ": " a\\ ",
        "a,b": '"a,b"',
        'a"': '"a"""',
        "\r": '"\r"',
    }
    assert_text_results(spark, csv_record, expected)


def test_airtime(spark):
    expected = {
        0.0625: 63,
        2.5: 2500,
        86400.0: 86_400_000,
        86400.5: 0,
        -0.5: 0,
        math.nan: 0,
    }
    calls_df = calls(spark, *(call(1, duration=duration) for duration in expected))
    assert values(calls_df.select(airtime_ms().alias("ms")), "ms") == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("since", "expected"),
    [
        ("2 day", "2024-03-29"),
        ("1.5 Days", "2024-03-29 12:00"),
        ("1w 2h", "2024-03-23 22:00"),
        ("1 day 01:30:00", "2024-03-29 22:30"),
        ("01:30", "2024-03-30 22:30"),
        ("P2D", "2024-03-29"),
        ("P1MT30M", "2024-02-28 23:30"),
        ("1 month", "2024-02-29"),
        ("1 year 1 mon", "2023-02-28"),
        (timedelta(minutes=90), "2024-03-30 22:30"),
    ],
)
def test_look_back(since, expected):
    assert cutoff(since, datetime(2024, 3, 31)) == utc(expected)


def test_look_back_respects_as_of_time_zone():
    as_of = datetime(2024, 3, 31, tzinfo=timezone(timedelta(hours=2)))
    assert cutoff("1 hour", as_of) == utc("2024-03-30 21:00")


@pytest.mark.parametrize(
    "since",
    [
        "",
        "2",
        "soon",
        "2 dayz",
        "-1 day",
        "1.5 months",
        "99999 years",
        None,
        -timedelta(1),
    ],
)
def test_rejects_invalid_look_back(since):
    with pytest.raises(ValueError, match="invalid look-back"):
        cutoff(since)
