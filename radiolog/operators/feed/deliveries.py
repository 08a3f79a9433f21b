"""Call deduplication. A call can be redelivered by the same bridge or by another one.

`deliveries` is the output of `decoding.decode_finished_calls`. A call's values come from its first delivery.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiolog.plans.increments import (
    make_calls_date_reader,
    filter_new_rows,
    read_candidate_matches,
)
from radiolog.plans.numbering import with_row_numbers
from radiolog.plans.scratch import checkpoint_eagerly
from radiolog.schemas import CALL_KEY, DELIVERY_ORDER

MEASUREMENTS = ["duration", "site", "rssi", "loss_rate"]


def get_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the first delivery of each call. Each task deduplicates locally before the shuffle."""
    arrival_window = Window.partitionBy(*CALL_KEY).orderBy(*DELIVERY_ORDER)
    return (
        deliveries.withColumn("delivery_no", F.row_number().over(arrival_window))
        .where(F.col("delivery_no") == 1)
        .drop("delivery_no")
    )


def count_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each call's first delivery, with its delivery count and distinct bridge count."""
    counts_per_bridge = deliveries.groupBy(*CALL_KEY, "cbridge").agg(
        F.min(F.struct(*DELIVERY_ORDER, *MEASUREMENTS)).alias("first"),
        F.count("*").alias("n"),
    )
    return (
        counts_per_bridge.groupBy(*CALL_KEY)
        .agg(
            F.min("first").alias("first"),
            F.sum("n").alias("n_deliveries"),
            F.count("*").alias("n_bridges"),
        )
        .select(*CALL_KEY, "first.*", "n_deliveries", "n_bridges")
    )


def assign_new_call_ids(deliveries: DataFrame, calls: DataFrame) -> DataFrame:
    """Return delivered calls not yet in `calls`, numbered in arrival order after its highest `call_id`."""
    max_call_id = calls.agg(F.zeroifnull(F.max("call_id"))).first()[0]
    new_calls = filter_new_rows(
        get_first_deliveries(deliveries),
        make_calls_date_reader(calls),
        CALL_KEY,
        "call_time",
    )
    return with_row_numbers(new_calls, DELIVERY_ORDER, "call_id", after=max_call_id)


def reconcile(deliveries: DataFrame, calls: DataFrame) -> DataFrame:
    """Compare each delivered call with `calls` and set its status to `missing`, `same` or `differs`."""
    delivered = checkpoint_eagerly(
        get_first_deliveries(deliveries).select(*CALL_KEY, *MEASUREMENTS)
    )
    stored = (
        read_candidate_matches(delivered, make_calls_date_reader(calls), "call_time")
        .withColumns(
            {name: F.nanvl(name, F.lit(None)) for name in ("rssi", "loss_rate")}
        )
        .select(*CALL_KEY, "call_id", F.struct(*MEASUREMENTS).alias("stored"))
    )
    status = (
        F.when(F.isnull("call_id"), "missing")
        .when(F.struct(*MEASUREMENTS) == F.col("stored"), "same")
        .otherwise("differs")
    )
    return delivered.join(stored, CALL_KEY, "left").select(
        *CALL_KEY, "call_id", status.alias("status")
    )
