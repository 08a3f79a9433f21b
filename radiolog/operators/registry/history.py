"""Registry version history: one row per distinct record ever loaded for a radio id."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolog.functions.look_back import LookBack, cutoff
from radiolog.functions.times import timestamp_literal
from radiolog.plans.joins import salted_join
from radiolog.plans.ordered import OrderedGroups
from radiolog.schemas import (
    OPTIONAL_DETAILS,
    REGISTRY_HISTORY,
    USER_CONTENT,
    USER_DETAILS,
)

VERSION_ORDER = ["updated_ts", "version_id"]


def get_current_users(history: DataFrame) -> DataFrame:
    """Return the latest version of each id. Older versions are pruned per partition before the shuffle."""
    latest_first_window = Window.partitionBy("radio_id").orderBy(
        *map(F.desc, VERSION_ORDER)
    )
    return (
        history.withColumn("age", F.row_number().over(latest_first_window))
        .where(F.col("age") == 1)
        .select(*USER_CONTENT, "updated_ts")
    )


def count_versions(history: DataFrame) -> DataFrame:
    """Return the version count (`n_versions`) and latest update time (`last_updated`) for each id."""
    return history.groupBy("radio_id").agg(
        F.count("*").alias("n_versions"), F.max("updated_ts").alias("last_updated")
    )


def find_multi_version_ids(history: DataFrame) -> DataFrame:
    """Return the `count_versions` rows for ids with more than one version."""
    return count_versions(history).where(F.col("n_versions") > 1)


def get_changed_id_history(
    history: DataFrame, since: LookBack = "1 day", as_of: datetime | None = None
) -> DataFrame:
    """Return all versions of ids changed at or after the cutoff. An initial registration is not a change."""
    changed_ids = find_multi_version_ids(history).where(
        F.col("last_updated") >= timestamp_literal(cutoff(since, as_of))
    )
    return (
        salted_join(
            history,
            changed_ids.select("radio_id"),
            "radio_id",
            "version_id",
            "left_semi",
        )
        .select(REGISTRY_HISTORY.names)
        .orderBy("radio_id", "version_id")
    )


def exclude_known_content(users: DataFrame, existing: DataFrame) -> DataFrame:
    """Anti-join `users` against `existing` on content, treating null and empty optional fields as equal."""
    normalized_cols = {
        f"_{name}": _null_as_empty(F.col(name)) for name in OPTIONAL_DETAILS
    }
    join_keys = ["radio_id", "callsign", *normalized_cols]
    return (
        users.withColumns(normalized_cols)
        .join(
            existing.withColumns(normalized_cols).select(join_keys),
            join_keys,
            "left_anti",
        )
        .select(users.columns)
    )


def get_field_changes(history: DataFrame) -> DataFrame:
    """Return one row per version and field whose value differs from the previous version."""
    field_diffs = [
        F.struct(
            F.lit(name).alias("field"),
            F.col("previous")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in USER_DETAILS
    ]
    return (
        OrderedGroups(history, ["radio_id"], VERSION_ORDER)
        .with_previous(*USER_DETAILS)
        .where(F.isnotnull("previous"))
        .select("version_id", "radio_id", "updated_ts", F.inline(F.array(*field_diffs)))
        .where(_null_as_empty(F.col("old_value")) != _null_as_empty(F.col("new_value")))
        .select(
            "version_id", "field", "radio_id", "updated_ts", "old_value", "new_value"
        )
    )


def with_user_at_call_time(calls: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each call to its radio's version at call time, and add the radio's current callsign.

    Calls and versions are unioned into one timeline per radio and the latest version is forward-filled,
    which avoids joining each call to every version of its radio. An extra copy of the versions sorts
    ahead of the timeline (phase 0), so the current callsign can be forward-filled the same way.
    """
    changes = history.withColumns(
        {"at": F.col("updated_ts"), "is_call": F.lit(False), "id": F.col("version_id")}
    )
    event_cols = ["radio_id", "at", "is_call", "id"]
    callsign_events = changes.select(
        *event_cols, F.col("callsign").alias("current_callsign")
    )
    version_events = changes.select(
        *event_cols, F.struct("version_id", "callsign", "name", "city").alias("version")
    )
    timeline = (
        calls.select("radio_id", "call_time", F.lit(True), "call_id")
        .toDF(*event_cols)
        .unionByName(version_events, allowMissingColumns=True)
        .withColumn("phase", F.lit(1))
        .unionByName(
            callsign_events.withColumn("phase", F.lit(0)), allowMissingColumns=True
        )
    )
    return (
        OrderedGroups(timeline, ["radio_id"], ["phase", "at", "is_call", "id"])
        .filled_forward("version", "current_callsign")
        .where("is_call")
        .withColumnsRenamed({"id": "call_id", "at": "call_time"})
        .select("call_id", "call_time", "radio_id", "version.*", "current_callsign")
    )


def _null_as_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))
