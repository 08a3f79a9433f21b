"""Compare an incremental batch with a much larger table whose key includes a timestamp."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.functions.times import utc_date
from radiolog.plans.joins import BROADCAST_ROWS
from radiolog.plans.scratch import checkpoint_eagerly

# Returns a table's rows for a list of ISO dates.
DateReader = Callable[[list[str]], DataFrame]
# Counts keyed by ISO date.
DateCounts = Mapping[str, int]


def make_calls_date_reader(calls: DataFrame) -> DateReader:
    """Return a reader that filters `calls` by date, with partition pruning where available."""
    date_col = (
        F.col("call_date") if "call_date" in calls.columns else utc_date("call_time")
    )
    return lambda dates: calls.where(
        date_col.isin([F.lit(date).cast("date") for date in dates])
    )


def count_rows_per_date(df: DataFrame, time_column: str) -> DateCounts:
    return dict(df.groupBy(utc_date(time_column).cast("string")).count().collect())


def read_candidate_matches(
    batch: DataFrame,
    read_dates: DateReader,
    time_column: str,
    per_date: DateCounts | None = None,
) -> DataFrame:
    """Read the existing rows that may share a timestamp with `batch`, which should be checkpointed.

    Only the batch's dates are read. If the batch is small enough to broadcast, a semi join on its
    timestamps filters the rows further to avoid shuffling entire days.
    """
    per_date = per_date or count_rows_per_date(batch, time_column)
    existing = read_dates(list(per_date))
    if sum(per_date.values()) > BROADCAST_ROWS:
        return existing
    return existing.join(
        F.broadcast(batch.select(time_column)), time_column, "left_semi"
    )


def filter_new_rows(
    batch: DataFrame,
    read_dates: DateReader,
    key: Sequence[str],
    time_column: str,
    per_date: DateCounts | None = None,
) -> DataFrame:
    """Return the rows of `batch` whose key is not already in the table.

    Checkpoints `batch` first unless `per_date` counts are provided.
    """
    batch = batch if per_date else checkpoint_eagerly(batch)
    existing = read_candidate_matches(batch, read_dates, time_column, per_date)
    return batch.join(existing, list(key), "left_anti").select(batch.columns)
