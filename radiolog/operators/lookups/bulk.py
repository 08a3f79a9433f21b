"""Bulk lookups over a table of requests. Requests landed more than once are deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiolog.functions.talkgroups import with_talkgroup
from radiolog.functions.times import MINUTE
from radiolog.operators.lookups.call_log import DEFAULT_LIMIT, newest_first_order
from radiolog.operators.lookups.users import build_user_directory
from radiolog.plans.joins import BROADCAST_ROWS, Salts, many_to_many_join
from radiolog.plans.ordered import OrderedGroups
from radiolog.plans.scratch import checkpoint_eagerly
from radiolog.schemas import CONTACT_DETAILS

DEFAULT_SINCE_MINUTES = 2 * 24 * 60
RESPONSE_COLUMNS = ["request_id", "radio_id", *CONTACT_DETAILS]


def lookup_users_by_id(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the current user details for each request's radio id, if it is registered."""
    id_requests = (
        _filter_by_route(requests, "user_by_id")
        .select("request_id", "radio_id")
        .dropna()
    )
    salts = Salts.measure(id_requests, "radio_id")
    responses = salts.join(
        id_requests.distinct(),
        build_user_directory(history),
        "radio_id",
        spread_by="request_id",
    )
    return responses.select(RESPONSE_COLUMNS)


def lookup_users_by_callsign(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the ids and details of the current users matching each request's upper-cased callsign."""
    callsign_requests = checkpoint_eagerly(
        _filter_by_route(requests, "user_by_callsign")
        .where(F.col("callsign") != "")
        .select("request_id", F.upper("callsign").alias("callsign"))
        .distinct()
    )
    users = checkpoint_eagerly(
        build_user_directory(history).where(F.col("callsign") != "")
    )
    responses = many_to_many_join(
        callsign_requests, users, "callsign", "request_id", "radio_id"
    )
    return responses.select(RESPONSE_COLUMNS)


def calls_by_id(
    requests: DataFrame,
    calls: DataFrame,
    history: DataFrame,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the latest `limit` calls for each distinct requested radio that is registered."""
    requested_ids = (
        _filter_by_route(requests, "calls_by_id").select("radio_id").distinct()
    )
    matched_ids = checkpoint_eagerly(
        requested_ids.join(history.select("radio_id").distinct(), "radio_id")
    )

    def get_latest_per_radio(df: DataFrame) -> DataFrame:
        # Each task shuffles at most `limit` calls per radio, which limits skew from high-volume radios.
        call_no = F.row_number().over(
            Window.partitionBy("radio_id").orderBy(*newest_first_order())
        )
        return df.withColumn("call_no", call_no).where(F.col("call_no") <= limit)

    if matched_ids.count() <= BROADCAST_ROWS:
        responses = get_latest_per_radio(
            calls.join(F.broadcast(matched_ids), "radio_id")
        )
    else:
        responses = get_latest_per_radio(calls).join(matched_ids, "radio_id")
    return responses.select(
        "radio_id", "call_no", "call_time", "duration", "source_peer", "dest_group"
    )


def count_calls_in_windows(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the call count and latest call time within each call-log request's time window.

    The window bounds are unioned with the calls and ordered by time. Each count is then the
    difference between two running totals, which avoids a range join between requests and calls.
    """
    bounds = checkpoint_eagerly(_explode_window_bounds(requests))
    earliest, latest = bounds.agg(F.min("at"), F.max("at")).first()
    is_in_range = F.col("call_time").between(
        F.timestamp_micros(F.lit(earliest).cast("long")),
        F.timestamp_micros(F.lit(latest).cast("long")),
    )
    # Every call counts in two scopes: the whole network (null) and its own talkgroup.
    call_counts = checkpoint_eagerly(
        with_talkgroup(calls.where(is_in_range))
        .select(
            F.explode(F.array(F.lit(None), F.lower("talkgroup"))).alias("scope"),
            "call_time",
        )
        .groupBy("scope", "call_time")
        .count()
    )
    timeline = call_counts.withColumns(
        {"at": F.unix_micros("call_time"), "is_edge": F.lit(False)}
    ).unionByName(bounds, allowMissingColumns=True)
    n_calls = F.sum(F.col("sign") * F.col("calls_so_far"))
    return (
        OrderedGroups(timeline, ["scope"], ["at", "is_edge", "id"])
        .with_running(
            sums={"calls_so_far": "count"}, maxima={"last_so_far": "call_time"}
        )
        .where("is_edge")
        .groupBy(F.col("id").alias("request_id"))
        .agg(
            n_calls.alias("n_calls"),
            F.when(n_calls > 0, F.max("last_so_far")).alias("last_heard"),
        )
    )


def _explode_window_bounds(requests: DataFrame) -> DataFrame:
    """Explode each request into two rows: its window end with `sign` 1 and its start with `sign` -1.

    Both signs are 0 for a talkgroup request with a null talkgroup, since it matches nothing.
    """
    is_talkgroup_request = F.col("route") == "calls_by_talkgroup"
    lookback_minutes = F.greatest(
        F.coalesce("since_minutes", F.lit(DEFAULT_SINCE_MINUTES)), F.lit(0)
    )
    end = F.unix_micros("requested_at")
    start = end - lookback_minutes.cast("long") * MINUTE
    weight = F.when(is_talkgroup_request & F.isnull("talkgroup"), 0).otherwise(1)
    bounds = F.array(
        F.struct(end.alias("at"), weight.alias("sign")),
        F.struct(start.alias("at"), (-weight).alias("sign")),
    )
    return (
        _filter_by_route(requests, "calls_since", "calls_by_talkgroup")
        .select("request_id", "requested_at", "route", "talkgroup", "since_minutes")
        .distinct()
        .select(
            F.when(is_talkgroup_request, F.lower("talkgroup")).alias("scope"),
            F.lit(True).alias("is_edge"),
            F.col("request_id").alias("id"),
            F.inline(bounds),
        )
    )


def _filter_by_route(requests: DataFrame, *routes: str) -> DataFrame:
    return requests.where(F.col("route").isin(*routes))
