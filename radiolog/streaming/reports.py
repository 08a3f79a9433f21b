"""Live reports. Their contents do not depend on arrival order, batch sizes or restarts.

Reports with one row per radio or bridge aggregate in Spark's state store. The others grow without
bound, so they keep no state besides the table itself.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog.functions.talkgroups import with_talkgroup
from radiolog.functions.times import HOUR, NETWORK_ZONE, floor_div
from radiolog.operators.activity import radios
from radiolog.operators.feed import on_air
from radiolog.operators.roster.heard import aggregate_heard_radios, with_user_details
from radiolog.schemas import CALLS, FEED_PAYLOADS
from radiolog.sources.files import Location
from radiolog.streaming.live_table import LiveTable, get_latest_per_key


class HeardRoster(LiveTable):
    """All radios heard so far. Registry details are joined at read time, so they are never stale."""

    input_schema = CALLS

    def changes(self, df: DataFrame) -> DataFrame:
        return aggregate_heard_radios(df).select("radio_id", "last_heard", "n_calls")

    def merge(self, changes: DataFrame) -> DataFrame:
        return get_latest_per_key(changes, "radio_id")

    def read_with_users(
        self, history: DataFrame, archived_calls: DataFrame | None = None
    ) -> DataFrame:
        """Return the roster with registry details, including any calls archived before streaming began."""
        roster = self.read()
        if archived_calls is not None:
            by_radio = roster.union(self.changes(archived_calls)).groupBy("radio_id")
            roster = by_radio.agg(
                F.max("last_heard").alias("last_heard"),
                F.sum("n_calls").alias("n_calls"),
            )
        return with_user_details(roster, history)


class TalkgroupActivity(LiveTable):
    """Call counts per talkgroup over two-day windows that slide every six hours.

    Only partial aggregates for six-hour buckets are stored. They are rolled up into windows at read time.
    """

    input_schema = CALLS
    merges_each_batch = True
    STEP, STEPS_PER_WINDOW = 6 * HOUR, 8

    def changes(self, df: DataFrame) -> DataFrame:
        return with_talkgroup(df).select(
            floor_div(F.unix_micros("call_time"), self.STEP).alias("step"),
            "talkgroup",
            F.lit(1).cast("long").alias("n_calls"),
            F.col("call_time").alias("last_heard"),
        )

    def merge(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy("step", "talkgroup").agg(
            F.sum("n_calls").alias("n_calls"), F.max("last_heard").alias("last_heard")
        )

    def read(self) -> DataFrame:
        window_ends = F.explode(
            F.sequence(F.col("step") + 1, F.col("step") + self.STEPS_PER_WINDOW)
        )
        return self.merge(super().read().withColumn("step", window_ends)).select(
            F.timestamp_micros(F.col("step") * self.STEP).alias("window_end"),
            "talkgroup",
            "n_calls",
            "last_heard",
        )


class RadioSessions(LiveTable):
    """On-air sessions per radio. A late-arriving call can extend a session or merge two sessions."""

    input_schema = CALLS
    merges_each_batch = True

    def changes(self, df: DataFrame) -> DataFrame:
        return radios.single_call_sessions(df)

    def merge(self, changes: DataFrame) -> DataFrame:
        return radios.merge_sessions(changes)


class _FeedReport(LiveTable):
    input_schema = FEED_PAYLOADS

    def __init__(
        self, spark: SparkSession, path: str | Location, zone: str = NETWORK_ZONE
    ):
        super().__init__(spark, path)
        self.zone = zone


class ActiveCalls(_FeedReport):
    """Active calls on each bridge, as of its latest valid poll."""

    def changes(self, df: DataFrame) -> DataFrame:
        return on_air.get_latest_active_sections(df)

    def merge(self, changes: DataFrame) -> DataFrame:
        return get_latest_per_key(changes, "cbridge")

    def read(self) -> DataFrame:
        return on_air.decode_active_calls(super().read(), self.zone)


class CallCompletion(_FeedReport):
    """Calls observed as active, with the time the same bridge reported them finished, if any."""

    merges_each_batch = True

    def changes(self, df: DataFrame) -> DataFrame:
        return on_air.extract_observations(df, self.zone)

    def merge(self, changes: DataFrame) -> DataFrame:
        return on_air.merge_observations(changes)

    def read(self) -> DataFrame:
        return super().read().where(F.isnotnull("first_active_at"))
