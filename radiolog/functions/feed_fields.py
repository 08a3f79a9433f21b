"""Parse the string fields of a feed record into typed values. Malformed input yields null.

Strings are validated with a regex before casting, because Spark's casts are more permissive than
the feed format and each failed cast incurs the cost of an exception.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from radiolog.functions.text import blank_to_null
from radiolog.functions.times import DAY, MILLISECOND, SECOND, utc_date, to_local_time

NO_ID = -1

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_TIMESTAMP_PATTERN = (
    r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,9} [A-Za-z]{3} [0-9]{1,2}\z"
)
_UNSIGNED = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_WHITE_SPACE = r"[\s\p{Z}\x{FEFF}]"


def id_in_label(label: Column) -> Column:
    """Extract the first sequence of four or more digits: NO_ID if absent, null on 32-bit overflow."""
    digits = F.regexp_extract(label, "[0-9]{4,}", 0)
    return F.when(digits != "", digits.try_cast("int")).otherwise(NO_ID).cast("long")


def cursor_number(text: Column) -> Column:
    """Parse a bridge's update number, which must be all digits and fit in a 32-bit integer."""
    return F.when(text.rlike(r"\A[0-9]++\z"), text.try_cast("int"))


def duration_seconds(text: Column) -> Column:
    """Parse the entire string as a finite 32-bit float, ignoring surrounding spaces."""
    value = F.when(text.rlike(rf"\A *+[+-]?{_UNSIGNED} *+\z"), text).cast("float")
    return F.when(F.abs(value) < float("inf"), value)


def leading_number(text: Column) -> Column:
    """Parse the leading number and ignore any suffix: "-97.5 dBm" becomes -97.5."""
    pattern = rf"\A{_WHITE_SPACE}*+([+-]?(?:{_UNSIGNED}|Infinity))"
    return blank_to_null(F.regexp_extract(text, pattern, 1)).cast("double")


def percentage(text: Column) -> Column:
    """Remove the first percent sign and parse the leading number, without dividing by 100."""
    return leading_number(F.array_join(F.split(text, "%", 2), ""))


def parse_call_start(raw_time: Column, fetched_at: Column, zone: str) -> Column:
    """The instant meant by a clock reading without a year, such as "13:05:09.4 Jan 5".

    The year is the one that the bridge's clock showed at `fetched_at`. If that puts the call more
    than a day into the future, it is from the year before, as happens around New Year. A time that
    daylight saving skips moves forward, and one that it repeats takes the earlier instant.
    """
    raw_time = F.when(raw_time.rlike(_TIMESTAMP_PATTERN), raw_time)
    hour, minute, second = (
        raw_time.substr(start, 2).cast("long") for start in (1, 4, 7)
    )
    millis = F.rpad(F.substring_index(raw_time.substr(10, 3), " ", 1), 3, "0").cast(
        "long"
    )
    time_of_day = ((hour * 60 + minute) * 60 + second) * SECOND + millis * MILLISECOND
    month = F.find_in_set(
        F.lower(F.substring_index(raw_time, " ", -2).substr(1, 3)), F.lit(_MONTHS)
    )
    day = F.substring_index(raw_time, " ", -1)

    def build_timestamp(year: Column) -> Column:
        date = F.concat_ws(
            "-", year.cast("string"), month.cast("string"), day
        ).try_cast("date")
        local_ts = F.timestamp_micros(
            F.unix_date(date).cast("long") * DAY + time_of_day
        )
        return F.to_utc_timestamp(local_ts, zone)

    fetch_year = F.year(utc_date(to_local_time(fetched_at, zone)))
    candidate_ts = build_timestamp(fetch_year)
    is_previous_year = F.unix_micros(candidate_ts) - F.unix_micros(fetched_at) > DAY
    return F.when(is_previous_year, build_timestamp(fetch_year - 1)).otherwise(
        candidate_ts
    )
