"""Feed quality metrics per bridge: failures, delivery lag and duplication."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolog.functions.calls import end_micros
from radiolog.functions.times import HOUR, NETWORK_ZONE, SECOND, utc_date
from radiolog.operators.feed import decoding
from radiolog.operators.feed.decoding import ACTIVE, DONE
from radiolog.plans.ordered import OrderedGroups, value_at_quantile
from radiolog.plans.scratch import checkpoint_eagerly
from radiolog.schemas import CALL_KEY

VERY_LATE_THRESHOLD = HOUR


def compute_daily_health(
    payloads: DataFrame, time_zone: str = NETWORK_ZONE
) -> DataFrame:
    """Count failed and idle polls, and invalid, first and duplicate deliveries, per bridge and UTC day."""
    bridge_day_key = ["cbridge", "fetch_date"]
    polls = decoding.split_polls(decoding.deduplicate_polls(payloads)).withColumn(
        "fetch_date", utc_date("fetched_at")
    )
    poll_counts = polls.groupBy(*bridge_day_key).agg(
        F.count("*").alias("n_polls"),
        F.count_if(~F.col("is_usable")).alias("n_failed"),
        F.count_if(F.col("is_usable") & (F.size(ACTIVE) + F.size(DONE) == 0)).alias(
            "n_idle"
        ),
        F.sum(F.size(DONE)).alias("n_done"),
    )
    calls_per_day = checkpoint_eagerly(
        decoding.validate_records(decoding.explode_records(polls, [DONE]), time_zone)
        .where(F.isnull("reason"))
        .groupBy(*CALL_KEY, *bridge_day_key)
        .agg(F.min("fetched_at").alias("fetched_at"), F.count("*").alias("n"))
    )
    valid_counts = calls_per_day.groupBy(*bridge_day_key).agg(
        F.sum("n").alias("n_valid")
    )
    first_delivery_counts = (
        calls_per_day.groupBy(*CALL_KEY)
        .agg(F.min(F.struct("fetched_at", *bridge_day_key)).alias("first"))
        .groupBy("first.cbridge", "first.fetch_date")
        .agg(F.count("*").alias("n_first"))
    )
    n_valid = F.zeroifnull("n_valid")
    n_first = F.zeroifnull("n_first")
    return (
        poll_counts.join(valid_counts, bridge_day_key, "left")
        .join(first_delivery_counts, bridge_day_key, "left")
        .select(
            *poll_counts.columns,
            (F.col("n_done") - n_valid).alias("n_invalid"),
            n_first.alias("n_first"),
            (n_valid - n_first).alias("n_repeated"),
        )
    )


def compute_delivery_lag(deliveries: DataFrame) -> DataFrame:
    """Compute exact lag statistics per bridge, in seconds from a call's end to its first delivery."""
    first_lag = F.min(F.struct("fetched_at", "pos", "lag"))["lag"]
    lags = checkpoint_eagerly(
        deliveries.withColumn("lag", F.unix_micros("fetched_at") - end_micros())
        .groupBy("cbridge", *CALL_KEY)
        .agg(first_lag.alias("lag"))
        .select("cbridge", "lag", F.hash(*CALL_KEY).alias("tie_break"))
    )
    return (
        OrderedGroups(lags, ["cbridge"], ["lag", "tie_break"])
        .with_rank()
        .groupBy("cbridge")
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if(F.col("lag") < 0).alias("n_ahead"),
            F.count_if(F.col("lag") > VERY_LATE_THRESHOLD).alias("n_late"),
            (value_at_quantile("lag", 1, 2) / SECOND).alias("median_lag"),
            (value_at_quantile("lag", 99, 100) / SECOND).alias("p99_lag"),
            (F.max("lag") / SECOND).alias("max_lag"),
        )
    )


def bridge_overlap(deliveries: DataFrame) -> DataFrame:
    """Count the calls shared by each pair of bridges, and how often each bridge delivered first.

    Calls are pre-aggregated by route, meaning which bridges delivered them in which order. Bridges
    are then compared once per route rather than once per call, and every comparison contributes to
    an output row.
    """
    routes = checkpoint_eagerly(_count_routes(deliveries))
    route_bridges = routes.select(
        "route", "n_calls", F.posexplode("route").alias("stop_no", "stop")
    )
    totals = route_bridges.groupBy("stop.cbridge").agg(F.sum("n_calls"))

    remaining_bridges = F.slice("route", F.col("stop_no") + 2, F.size("route"))
    pair_counts = (
        route_bridges.select("n_calls", "stop.*", remaining_bridges.alias("later"))
        .where(F.size("later") > 0)
        .withColumnsRenamed({"cbridge": "bridge_a", "turn": "turn_a"})
        .repartition("later", "bridge_a")
        .select(
            "n_calls",
            "bridge_a",
            "turn_a",
            F.inline("later").alias("bridge_b", "turn_b"),
        )
        .groupBy("bridge_a", "bridge_b")
        .agg(
            F.sum("n_calls").alias("n_shared"),
            _count_calls_where(F.col("turn_a") < F.col("turn_b")).alias("n_a_first"),
            _count_calls_where(F.col("turn_b") < F.col("turn_a")).alias("n_b_first"),
        )
    )
    return (
        pair_counts.join(totals.toDF("bridge_a", "n_calls_a"), "bridge_a")
        .join(totals.toDF("bridge_b", "n_calls_b"), "bridge_b")
        .select(
            "bridge_a",
            "bridge_b",
            "n_shared",
            "n_calls_a",
            "n_calls_b",
            "n_a_first",
            "n_b_first",
        )
    )


def _count_routes(deliveries: DataFrame) -> DataFrame:
    """Count calls per `route`: the delivering bridges sorted by name, each with its arrival rank as `turn`.

    Bridges with the same fetch time share a rank.
    """
    return (
        deliveries.groupBy(*CALL_KEY, "cbridge")
        .agg(F.min("fetched_at").alias("fetched_at"))
        .withColumn(
            "turn", F.rank().over(Window.partitionBy(*CALL_KEY).orderBy("fetched_at"))
        )
        .groupBy(*CALL_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("cbridge", "turn"))).alias("route"))
        .groupBy("route")
        .agg(F.count("*").alias("n_calls"))
    )


def _count_calls_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n_calls")).otherwise(0))
