"""Identity resolution for radio ids, based on shared current or past callsigns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolog.functions.text import blank_to_null, normalize_text
from radiolog.plans.components import connected_components_by_key
from radiolog.plans.joins import salted_join
from radiolog.plans.scratch import checkpoint_eagerly


def build_identity_groups(history: DataFrame) -> DataFrame:
    """Group radio ids into connected components, linking ids that have ever held the same callsign."""
    radio_callsigns = checkpoint_eagerly(
        history.select("radio_id", callsign_key()).distinct()
    )
    components = connected_components_by_key(
        radio_callsigns.dropna().toDF("node", "key")
    )
    members = checkpoint_eagerly(
        salted_join(
            radio_callsigns,
            components.toDF("radio_id", "group_id"),
            "radio_id",
            "callsign_key",
            "left",
        ).withColumn("group_id", F.coalesce("group_id", "radio_id"))
    )
    salt_source = F.struct("radio_id", "callsign_key")
    return (
        salted_join(
            members,
            compute_group_sizes(members, "group_id"),
            "group_id",
            spread_by=salt_source,
        )
        .select("radio_id", "group_id", "n_radios", "n_callsigns")
        .distinct()
    )


def callsign_key() -> Column:
    return blank_to_null(normalize_text("callsign")).alias("callsign_key")


def compute_group_sizes(members: DataFrame, group_col: str) -> DataFrame:
    return members.groupBy(group_col).agg(
        F.count_distinct("radio_id").alias("n_radios"),
        F.count_distinct("callsign_key").alias("n_callsigns"),
    )
