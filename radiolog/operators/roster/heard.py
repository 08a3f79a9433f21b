"""Join heard radios to their current registry records.

Calls are always aggregated to one row per radio before the registry join, so the join is
one-to-one and is not skewed by very active radios.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolog.functions.calls import airtime_ms, is_valid_id, valid_id_or_null
from radiolog.functions.text import normalize_text
from radiolog.operators.registry.history import get_current_users
from radiolog.plans.joins import salted_join
from radiolog.plans.scratch import checkpoint_eagerly
from radiolog.schemas import CONTACT_DETAILS, USER_DETAILS


def aggregate_heard_radios(calls: DataFrame) -> DataFrame:
    """Compute `last_heard`, `n_calls` and `air_ms` per valid radio id. Supports streaming input."""
    return (
        calls.where(is_valid_id("radio_id"))
        .groupBy("radio_id")
        .agg(
            F.max("call_time").alias("last_heard"),
            F.count("*").alias("n_calls"),
            F.sum(airtime_ms()).alias("air_ms"),
        )
    )


def with_user_details(radios: DataFrame, history: DataFrame) -> DataFrame:
    """Add current registry details to `radios` (one row per radio); unregistered radios get nulls."""
    return radios.join(get_current_users(history), "radio_id", "left").select(
        *radios.columns, *USER_DETAILS
    )


def heard_roster(calls: DataFrame, history: DataFrame) -> DataFrame:
    """Return each valid radio id in `calls` with `last_heard` and its current registry details."""
    return with_user_details(
        aggregate_heard_radios(calls).select("radio_id", "last_heard"), history
    )


def sort_by_recency(roster: DataFrame) -> DataFrame:
    """Return the roster without surnames and remarks, most recently heard first."""
    return roster.select("radio_id", *CONTACT_DETAILS, "last_heard").orderBy(
        *recency_order()
    )


def recency_order() -> list[Column]:
    return [F.desc("last_heard"), F.asc("radio_id")]


def build_operator_roster(calls: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per heard callsign, with all its radio ids and their combined activity."""
    radio_callsigns = (
        get_current_users(history)
        .where(is_valid_id("radio_id"))
        .select("radio_id", normalize_text("callsign").alias("callsign"))
        .where(F.col("callsign") != "")
    )
    radios = checkpoint_eagerly(
        radio_callsigns.join(
            aggregate_heard_radios(calls).drop("air_ms"), "radio_id", "left"
        )
    )
    heard_callsigns = radios.where(F.isnotnull("n_calls")).select("callsign").distinct()
    return (
        salted_join(
            radios, heard_callsigns, "callsign", spread_by="radio_id", how="left_semi"
        )
        .groupBy("callsign")
        .agg(
            F.sort_array(F.collect_list("radio_id")).alias("radio_ids"),
            F.count("n_calls").alias("n_heard_ids"),
            F.sum("n_calls").alias("n_calls"),
            F.max("last_heard").alias("last_heard"),
            F.max_by("radio_id", F.struct("last_heard", -F.col("radio_id"))).alias(
                "last_radio_id"
            ),
        )
    )


def find_unregistered_radios(calls: DataFrame, history: DataFrame) -> DataFrame:
    """Return heard radios that the contact lists omit because they have no registration or callsign.

    Each row includes the source labels from the radio's latest call.
    """
    call_struct = F.struct("call_time", "call_id", "source_radio", "source_peer")
    per_peer = (
        calls.where(is_valid_id("radio_id"))
        .groupBy("radio_id", "peer_id")
        .agg(
            F.count("*").alias("n_calls"),
            F.min("call_time").alias("first_heard"),
            F.max(call_struct).alias("latest"),
        )
    )
    per_radio = per_peer.groupBy("radio_id").agg(
        F.sum("n_calls").alias("n_calls"),
        F.min("first_heard").alias("first_heard"),
        F.count(valid_id_or_null("peer_id")).alias("n_peers"),
        F.max("latest").alias("latest"),
    )
    reason = F.when(F.isnull("callsign"), "unregistered").when(
        F.col("callsign") == "", "no_callsign"
    )
    return (
        per_radio.join(get_current_users(history), "radio_id", "left")
        .select(
            "radio_id",
            reason.alias("reason"),
            "n_calls",
            "first_heard",
            F.col("latest.call_time").alias("last_heard"),
            "n_peers",
            "latest.source_radio",
            "latest.source_peer",
        )
        .where(F.isnotnull("reason"))
    )


def aggregate_activity_by_region(calls: DataFrame, history: DataFrame) -> DataFrame:
    """Roll up registered radios, heard radios, calls and airtime by state, country and grand total."""
    registered = get_current_users(history).where(is_valid_id("radio_id"))
    radios = registered.join(aggregate_heard_radios(calls), "radio_id", "full").select(
        normalize_text("country").alias("country"),
        normalize_text("state").alias("state"),
        "updated_ts",
        "n_calls",
        "air_ms",
    )
    level = F.get(
        F.lit(["state", "country", "total"]),
        F.grouping("state") + F.grouping("country"),
    )
    regions = radios.rollup("country", "state").agg(
        level.alias("region_level"),
        F.count("updated_ts").alias("n_registered"),
        F.count("n_calls").alias("n_heard"),
        F.sum("n_calls").alias("n_calls"),
        F.sum("air_ms").alias("air_ms"),
    )
    # A rollup of empty input has no grand total row, so always union in a placeholder.
    empty_total = calls.sparkSession.range(1).select(
        F.lit("total").alias("region_level")
    )
    measures = ["n_registered", "n_heard", "n_calls", "air_ms"]
    return (
        regions.unionByName(empty_total, allowMissingColumns=True)
        .fillna("", ["country", "state"])
        .groupBy("region_level", "country", "state")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in measures))
    )
