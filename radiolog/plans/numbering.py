"""Assign global row numbers without moving the whole table to a single partition."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolog.plans.projections import array_literal
from radiolog.plans.scratch import checkpoint_eagerly
from radiolog.schemas import LONG

# Up to this size, a parallel sort is not worth the extra pass that samples its range boundaries.
MAX_SINGLE_TASK_SORT_ROWS = 20_000


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Sort `df` and add consecutive row numbers as `output_col`, starting at `after + 1`.

    Rows are numbered within each sorted partition, then offset by the sizes of preceding partitions.
    The sort is checkpointed, so the numbers are stable across task retries.
    """
    return number_and_count_rows(df, order, output_col, after)[0]


def number_and_count_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    after: int = 0,
    at_most: float = math.inf,
) -> tuple[DataFrame, int]:
    """Number rows as in `with_row_numbers` and return them along with the row count.

    `at_most` is a known upper bound on the row count, used to sort small inputs in a single task.
    """
    is_small = at_most <= MAX_SINGLE_TASK_SORT_ROWS
    sorted_df = (
        df.repartition(1).sortWithinPartitions(*order)
        if is_small
        else df.orderBy(*order)
    )
    indexed = checkpoint_eagerly(
        sorted_df.withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    by_partition = (indexed.coalesce(1) if is_small else indexed).groupBy("_part")
    partition_stats = by_partition.agg(F.min("_serial"), F.count("*")).collect()

    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    n_rows = 0
    for partition_id, first_serial, size in sorted(partition_stats):
        offsets[partition_id] = after + n_rows + 1 - first_serial
        n_rows += size
    row_number = F.col("_serial") + F.get(array_literal(offsets, LONG), F.col("_part"))
    return indexed.select(row_number.alias(output_col), *df.columns), n_rows
