"""Window calculations over groups that may be too large for one task.

A window partitioned by radio or talkgroup sends all rows of a hot key to a single task. Here, each
group that exceeds the target rows per task is first split into slices at sampled split points.
Windows run per slice, and state is carried across slice boundaries as one summary row per slice.
Smaller groups are not split and add no overhead. Sampling only affects load balancing: results are
exact.

`repartitionByRange` would split similarly, but it resamples its boundaries each time the plan runs,
and a window cannot reuse its partitioning without another shuffle.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolog.plans.joins import MIN_ROWS_PER_TASK, SAMPLE_FRACTION
from radiolog.plans.projections import array_literal, with_columns_evaluated_once, let
from radiolog.plans.scratch import checkpoint_eagerly
from radiolog.session import get_shuffle_partitions

MAX_ROWS_PER_TASK = 8_000_000
SLICES_PER_TASK = 4
MAX_SLICES = 2**16
SAMPLES_PER_SLICE = 8


class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order` within each group.

    Keys must be numeric or strings, and order columns numeric or timestamps. The order must have no
    ties within a group unless a method says otherwise. The input is read twice, or three times if a
    group is split, so it should be a plain scan or a checkpoint.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._columns = df.columns
        self._keys = list(keys)
        self._order = list(order)
        # Identify groups by hash, so the size of split points and summaries does not depend on the key.
        group_hash = F.xxhash64(*keys, *map(F.isnull, keys))
        # Sample first to avoid computing an expensive key for rows that the sample drops.
        sample = df.sample(SAMPLE_FRACTION, seed=0).withColumn("_group", group_hash)
        df = df.withColumn("_group", group_hash)
        self._position = _position(df, self._order)
        self._cuts, split_groups = _compute_split_points(sample, self._position)
        self._has_cuts = bool(split_groups)

        # Both columns depend only on the row, so slice assignment is deterministic across task retries.
        slice_index = (
            _count_below(self._cuts, len(split_groups), self._position)
            if split_groups
            else F.lit(0)
        )
        self._rows = with_columns_evaluated_once(
            df, _is_split=F.col("_group").isin(set(split_groups))
        ).withColumn(
            "_slice", F.coalesce(F.when(F.col("_is_split"), slice_index), F.lit(-1))
        )
        self._window = Window.partitionBy("_slice", *keys).orderBy(*order)
        self._so_far = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        slice_window = Window.partitionBy("_group").orderBy("_slice")
        self._earlier_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)

    def with_previous(self, *columns: str) -> DataFrame:
        """Add a `previous` struct with `columns` from the preceding row, null for a group's first row."""
        # Copy the last row of each slice into the next as input for the lag, then drop the copy.
        upper_bound = F.get(self._cuts, F.col("_slice"))
        is_last = F.col("_is_split") & (self._position == upper_bound)
        slice_offsets = F.when(is_last, F.lit([0, 1])).otherwise(F.lit([0]))
        return (
            self._rows.withColumn("_shift", F.explode(slice_offsets))
            .withColumn("_slice", F.col("_slice") + F.col("_shift"))
            .withColumn("previous", F.lag(F.struct(*columns)).over(self._window))
            .where(F.col("_shift") == 0)
            .select(*self._columns, "previous")
        )

    def with_rank(self, weight: str | None = None) -> DataFrame:
        """Add a 1-based `rank` and `group_size`. Ties are broken arbitrarily.

        With a `weight` column, `rank` is the cumulative weight and `group_size` the total weight.
        """
        size = F.sum(weight) if weight else F.count("*")
        summaries = self._per_part(
            self._rows.where("_is_split"), {"n": size}
        ).withColumns(
            {
                "before": F.sum("n").over(self._earlier_slices),
                "elsewhere": F.sum("n").over(Window.partitionBy("_group")) - F.col("n"),
            }
        )
        full_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        windowed = self._rows.withColumns(
            {"rank": size.over(self._so_far), "group_size": size.over(full_window)}
        )
        return self._with_carried(windowed, summaries).select(
            *self._columns,
            (F.col("rank") + F.zeroifnull("_carried.before")).alias("rank"),
            (F.col("group_size") + F.zeroifnull("_carried.elsewhere")).alias(
                "group_size"
            ),
        )

    def with_running(
        self, sums: Mapping[str, str], maxima: Mapping[str, str]
    ) -> DataFrame:
        """Add running sums and maxima, including the current row, given as {output name: input column}.

        Ties in the order are allowed for rows that do not affect the aggregates.
        """
        source_cols = {**sums, **maxima}
        agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
        aggregates = {
            name: agg_func(source_cols[name]) for name, agg_func in agg_funcs.items()
        }
        summaries = self._per_part(
            self._rows.where("_is_split"), aggregates
        ).withColumns(
            {
                name: agg_func(name).over(self._earlier_slices)
                for name, agg_func in agg_funcs.items()
            }
        )
        windowed = self._rows.withColumns(
            {name: aggregates[name].over(self._so_far) for name in aggregates}
        )
        preceding = F.col("_carried")
        return self._with_carried(windowed, summaries).select(
            *self._columns,
            *(
                (F.zeroifnull(name) + F.zeroifnull(preceding[name])).alias(name)
                for name in sums
            ),
            *(F.greatest(name, preceding[name]).alias(name) for name in maxima),
        )

    def filled_forward(self, *columns: str) -> DataFrame:
        """Forward-fill nulls in `columns` with the group's last preceding non-null value, if any."""
        non_null_rows = self._rows.where("_is_split").dropna("all", subset=columns)
        position = F.struct(*self._order)
        last_values = {
            name: F.max_by(name, F.when(F.isnotnull(name), position))
            for name in columns
        }
        # An all-null slice has no summary of its own, but still needs values from preceding slices.
        slice_values = self._per_part(non_null_rows, last_values).unionByName(
            self._continued_parts(), allowMissingColumns=True
        )
        last_non_null = {name: F.last(name, ignorenulls=True) for name in columns}
        summaries = self._per_part(slice_values, last_non_null).withColumns(
            {name: last_non_null[name].over(self._earlier_slices) for name in columns}
        )
        windowed = self._rows.withColumns(
            {name: last_non_null[name].over(self._so_far) for name in columns}
        )
        return (
            self._with_carried(windowed, summaries)
            .withColumns(
                {name: F.coalesce(name, F.col("_carried")[name]) for name in columns}
            )
            .select(self._columns)
        )

    def with_sessions(self, end: str, gap: int) -> DataFrame:
        """Sessionize rows, treating each as an interval from its first order column to `end`.

        A row starts a new session if it begins more than `gap` after all preceding rows have ended.
        Adds `opener`, a struct with the order columns of the session's first row, and `reach`, the
        maximum end among the group's preceding rows.
        """
        start = self._order[0]

        def starts_session(start_time: Column, prev_max_end: Column) -> Column:
            return prev_max_end.isNull() | (start_time > prev_max_end + gap)

        # Sort by all columns so the rows and summaries need an identical shuffle, which Spark reuses.
        other_cols = [
            name for name in self._columns if name not in (*self._keys, *self._order)
        ]
        window = self._window.orderBy(*self._order, *other_cols)
        partitioned = self._rows.repartition("_slice", *self._keys)
        prev_max_end = F.max(end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_start = F.when(
            starts_session(F.col(start), F.col("reach")), F.struct(*self._order)
        )
        windowed = partitioned.withColumn("reach", prev_max_end).withColumn(
            "opener",
            F.last(session_start, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )

        # Unsplit groups are in slice -1. The partition id blocks filter pushdown below the shared shuffle.
        is_split = F.col("_slice") >= F.least(F.lit(0), F.spark_partition_id())
        split_rows = partitioned.where(is_split).withColumn("reach", prev_max_end)
        # If a session from earlier slices absorbs a slice's last session start, it absorbs the others too.
        is_global_start = starts_session(F.col("opener")[start], F.col("reach"))
        summaries = (
            self._per_part(
                split_rows, {"end": F.max(end), "opener": F.max(session_start)}
            )
            .withColumn("reach", F.max("end").over(self._earlier_slices))
            .withColumn(
                "opener",
                F.max(F.when(is_global_start, F.col("opener"))).over(
                    self._earlier_slices
                ),
            )
        )
        starts_in_slice = starts_session(
            F.col("opener")[start], F.col("_carried.reach")
        )
        return self._with_carried(windowed, summaries).select(
            *self._columns,
            F.when(starts_in_slice, F.col("opener"))
            .otherwise(F.col("_carried.opener"))
            .alias("opener"),
            F.greatest("reach", "_carried.reach").alias("reach"),
        )

    def _continued_parts(self) -> DataFrame:
        """Return the following slice index and the group hash for each split point."""
        split_points = F.posexplode(self._cuts).alias("index", "cut")
        return (
            self._rows.sparkSession.range(1, numPartitions=1)
            .select(split_points)
            .select((F.col("index") + 1).alias("_slice"), "cut._group")
        )

    def _per_part(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Aggregate `df` by slice and group."""
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return df.groupBy("_slice", "_group").agg(*agg_exprs)

    def _with_carried(self, df: DataFrame, summaries: DataFrame) -> DataFrame:
        """Broadcast join the (slice, group) summaries as `_carried`. There are at most 2 * MAX_SLICES."""
        if not self._has_cuts:
            return df.withColumn("_carried", F.lit(None).cast(summaries.schema))
        broadcast_summaries = F.broadcast(
            summaries.select(F.struct("*").alias("_carried"))
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col("_carried")[name])
            for name in ("_slice", "_group")
        ]
        return df.join(broadcast_summaries, join_condition, "left")


def value_at_quantile(value: str, numerator: int, denominator: int) -> Column:
    """Return an aggregate that selects `value` at rank ceil(n * numerator / denominator).

    Apply it to the output of `with_rank`, ranked by `value`.
    """
    return F.min(
        F.when(
            F.col("rank") * denominator >= F.col("group_size") * numerator, F.col(value)
        )
    )


def _position(df: DataFrame, order: list[str]) -> Column:
    """Build a fixed-width sort key of the group hash and `order` that survives a JSON round trip."""
    dtypes = dict(df.dtypes)
    position = F.struct(
        "_group",
        *(
            F.unix_micros(name).alias(name) if dtypes[name] == "timestamp" else name
            for name in order
        ),
    )
    return position.cast(df.select(position).schema[0].dataType.toNullable())


def _compute_split_points(
    sample: DataFrame, position: Column
) -> tuple[Column, list[int]]:
    """Return a sorted array of distinct split points for oversized groups, and each point's group hash."""
    sample = checkpoint_eagerly(sample.select(position.alias("position")))
    n_rows = sample.count() / SAMPLE_FRACTION
    rows_per_task = min(
        max(n_rows / get_shuffle_partitions(sample.sparkSession), MIN_ROWS_PER_TASK),
        MAX_ROWS_PER_TASK,
    )
    rows_per_slice = max(rows_per_task / SLICES_PER_TASK, n_rows / MAX_SLICES)

    split_points = []
    if n_rows > rows_per_task:
        # Downsample to at most SAMPLES_PER_SLICE * MAX_SLICES positions.
        subsample = sample.sample(
            min(SAMPLES_PER_SLICE / (rows_per_slice * SAMPLE_FRACTION), 1.0), seed=1
        )
        sorted_json = subsample.agg(
            F.to_json(F.sort_array(F.collect_set("position")))
        ).first()[0]
        for _, group in groupby(json.loads(sorted_json), itemgetter("_group")):
            if len(positions := list(group)) > SAMPLES_PER_SLICE * SLICES_PER_TASK:
                split_points += positions[SAMPLES_PER_SLICE - 1 :: SAMPLES_PER_SLICE]
    return array_literal(split_points, sample.schema["position"].dataType), [
        point["_group"] for point in split_points
    ]


def _count_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of `sorted_array` that are less than `value`, using binary search."""
    steps = F.lit([2**power for power in range(max(length, 1).bit_length())][::-1])

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_array, count + step - 1) < target, count + step
            ).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    return let(value, binary_search)
