"""In-progress calls reported by the bridges. These are never written to the call table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.functions.times import NETWORK_ZONE
from radiolog.operators.feed import decoding
from radiolog.operators.feed.decoding import ACTIVE, CALL_COLUMNS, DONE
from radiolog.schemas import CALL_KEY


def get_latest_active_sections(payloads: DataFrame) -> DataFrame:
    """Return the active records of each bridge's latest usable poll as a single array.

    Selection is by poll rather than by record, since an idle poll has no record to supersede earlier ones.
    """
    return (
        decoding.split_polls(payloads)
        .where("is_usable")
        .groupBy("cbridge")
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            F.max_by(ACTIVE, "fetched_at").alias(ACTIVE),
        )
    )


def decode_active_calls(
    active_sections: DataFrame, time_zone: str = NETWORK_ZONE
) -> DataFrame:
    """Decode the valid records from `get_latest_active_sections` into typed calls."""
    records = decoding.explode_records(active_sections, [ACTIVE])
    return decoding.decode_records(records, time_zone).select(
        "cbridge", "pos", "fetched_at", *CALL_COLUMNS
    )


def extract_observations(
    payloads: DataFrame, time_zone: str = NETWORK_ZONE
) -> DataFrame:
    """Return one row per valid record, with its poll time in the timestamp columns for its section."""
    active_at = F.when(F.col("section") == ACTIVE, F.col("fetched_at"))
    done_at = F.when(F.col("section") == DONE, F.col("fetched_at"))
    return decoding.decode_records(
        decoding.extract_feed_records(payloads), time_zone
    ).select(
        "cbridge",
        *CALL_KEY,
        active_at.alias("first_active_at"),
        active_at.alias("last_active_at"),
        done_at.alias("done_at"),
    )


def merge_observations(observations: DataFrame) -> DataFrame:
    """Aggregate to one row per bridge and call. Partial results can be merged again in any order."""
    return observations.groupBy("cbridge", *CALL_KEY).agg(
        F.min("first_active_at").alias("first_active_at"),
        F.max("last_active_at").alias("last_active_at"),
        F.min("done_at").alias("done_at"),
    )
