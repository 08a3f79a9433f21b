"""Column expressions for call records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from radiolog.functions.times import MILLISECOND

MAX_CALL_SECONDS = 86_400
KEY_UP_MILLIS = 1_000
LOSS_THRESHOLD_PERCENT = 1.0


def is_valid_id(id_column: str) -> Column:
    """Check that a radio or peer id is positive. Zero and negative ids are invalid."""
    return F.col(id_column) > 0


def valid_id_or_null(id_column: str) -> Column:
    """Replace invalid ids with null so that aggregations ignore them."""
    return F.when(is_valid_id(id_column), F.col(id_column))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column) < float("inf"), F.col(column))


def airtime_ms() -> Column:
    """Return the duration in milliseconds, rounded half up, or 0 if it is null or out of range."""
    seconds = F.col("duration").cast("double")
    is_in_range = seconds.between(0, MAX_CALL_SECONDS)
    return F.when(is_in_range, F.floor(seconds * 1_000 + 0.5)).otherwise(
        F.lit(0).cast("long")
    )


def start_micros() -> Column:
    return F.unix_micros("call_time")


def end_micros() -> Column:
    return start_micros() + airtime_ms() * MILLISECOND


def is_key_up() -> Column:
    """Check whether the transmission is too short to contain speech."""
    return airtime_ms() < KEY_UP_MILLIS


def is_lossy() -> Column:
    """Check whether packet loss meets the threshold. Null if `loss_rate` is missing or not finite."""
    return finite_or_null("loss_rate") >= LOSS_THRESHOLD_PERCENT
