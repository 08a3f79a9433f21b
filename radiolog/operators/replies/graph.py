"""Build the reply graph between radios from the order of calls on each talkgroup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolog.functions.calls import end_micros, is_valid_id, start_micros
from radiolog.functions.talkgroups import with_talkgroup
from radiolog.functions.times import SECOND
from radiolog.plans.ordered import OrderedGroups

REPLY_WINDOW = 30 * SECOND


def reply_graph(calls: DataFrame, max_gap_micros: int = REPLY_WINDOW) -> DataFrame:
    """Return directed edges between radios with the reply count and latest reply time.

    A call is a reply to the previous call on its talkgroup if it comes from a different radio and
    starts at most `max_gap_micros` after that call ends.
    """
    talkgroup_calls = with_talkgroup(calls.where(is_valid_id("radio_id"))).select(
        "talkgroup", "call_time", "call_id", "radio_id", end_micros().alias("end")
    )
    return (
        OrderedGroups(talkgroup_calls, ["talkgroup"], ["call_time", "call_id"])
        .with_previous("radio_id", "end")
        .where(F.col("radio_id") != F.col("previous.radio_id"))
        .where(start_micros() <= F.col("previous.end") + max_gap_micros)
        .groupBy(
            F.col("radio_id").alias("from_radio_id"),
            F.col("previous.radio_id").alias("to_radio_id"),
        )
        .agg(F.count("*").alias("n_replies"), F.max("call_time").alias("last_reply"))
    )


def build_symmetric_edges(graph: DataFrame) -> DataFrame:
    """Return an edge in each direction for every connected pair of radios.

    `weight` is the pair's total reply count, and `are_mutual` is true if each replied to the other.
    """
    endpoint_cols = ["from_radio_id", "to_radio_id"]
    directions = [
        F.struct(F.col(src).alias("radio_id"), F.col(dst).alias("neighbour"))
        for src, dst in (endpoint_cols, reversed(endpoint_cols))
    ]
    return (
        graph.select(F.inline(F.array(*directions)), "n_replies")
        .groupBy("radio_id", "neighbour")
        .agg(
            F.sum("n_replies").alias("weight"), (F.count("*") == 2).alias("are_mutual")
        )
    )
