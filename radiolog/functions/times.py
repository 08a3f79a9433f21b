"""Calendar arithmetic on epoch microseconds, independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Default time zone of bridge timestamps. Jobs can override it.
NETWORK_ZONE = "America/Los_Angeles"

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(dt: datetime) -> datetime:
    """Convert to UTC. Naive datetimes are treated as UTC, never as system local time."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def epoch_micros(dt: datetime) -> int:
    return (to_utc(dt) - EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def timestamp_isin(timestamp_column: str, micros: Iterable[int]) -> Column:
    """Build a timestamp IN filter from epoch microseconds that supports Parquet predicate pushdown."""
    return F.col(timestamp_column).isin(
        [F.timestamp_micros(F.lit(value)) for value in micros]
    )


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer floor division, so timestamps before 1970 are also handled correctly."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def day_number(timestamp: Column | str) -> Column:
    """Return the number of UTC days since 1970-01-01."""
    return floor_div(F.unix_micros(timestamp), DAY)


def hour_number(timestamp: Column | str) -> Column:
    """Return the number of hours since 1970-01-01 00:00 UTC."""
    return floor_div(F.unix_micros(timestamp), HOUR)


def date_of_day(epoch_day: Column) -> Column:
    return F.date_from_unix_date(epoch_day.cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    return date_of_day(day_number(timestamp))


def days_since_monday(epoch_day: Column) -> Column:
    return F.pmod(epoch_day + EPOCH.weekday(), F.lit(7))


def to_local_time(timestamp: Column | str, zone: str) -> Column:
    """Shift a timestamp so that the UTC helpers above return local values for `zone`."""
    return F.from_utc_timestamp(timestamp, zone)
