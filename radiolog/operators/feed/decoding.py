"""Decode raw feed responses into typed calls and rejected records.

A response has this layout, with eight fields in each record:

    active records <BS> update number <TAB> finished record <TAB> finished record ...

Decoding works row by row without a shuffle, so it supports both batch and streaming input. A
response that was landed twice is decoded twice; apply `deduplicate_polls` first where that matters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolog.functions import feed_fields
from radiolog.functions.talkgroups import DEFAULT_ALIASES, Aliases, talkgroup_of
from radiolog.functions.times import NETWORK_ZONE
from radiolog.plans.projections import with_columns_evaluated_once
from radiolog.schemas import MISNAMED_FILE, POLL_KEY, QUARANTINE, RECORD_KEY

# The feed's wire format.
SECTION_SEPARATOR = "\x08"
RECORD_SEPARATOR = "\t"
FIELD_SEPARATOR = "\x0b"
IDLE_MARKER = "&nbsp;\x0b \x0b"
FIELDS = (
    "time",
    "duration",
    "source_peer",
    "source_radio",
    "dest_group",
    "rssi",
    "site",
    "loss_rate",
)

ACTIVE = "active"
DONE = "done"
PAYLOAD_SECTION = "payload"

CALL_COLUMNS = [
    "call_time",
    "duration",
    "source_peer",
    "peer_id",
    "source_radio",
    "radio_id",
    "dest_group",
    "talkgroup",
    "site",
    "rssi",
    "loss_rate",
]


def deduplicate_polls(payloads: DataFrame) -> DataFrame:
    """Deduplicate responses that were landed more than once."""
    return payloads.select(*POLL_KEY, "payload").distinct()


def strip_active_section(payloads: DataFrame) -> DataFrame:
    """Blank out the active section and keep only responses that may contain a finished record."""
    stripped_payload = F.substr("payload", F.locate(SECTION_SEPARATOR, "payload"))
    return payloads.withColumn("payload", stripped_payload).where(
        F.col("payload").contains(RECORD_SEPARATOR)
    )


def split_polls(polls: DataFrame) -> DataFrame:
    """Add `is_usable`, `update_number` and the raw record arrays `active` and `done` to each poll.

    Both arrays are empty for a failed poll, and `active` is also empty for an idle bridge.
    """
    sections = F.split("payload", SECTION_SEPARATOR, 3)
    active_text = F.col("active_text")
    tokens = F.col("pieces")
    is_usable = tokens.isNotNull()
    has_active_records = is_usable & ~active_text.contains(IDLE_MARKER)
    return with_columns_evaluated_once(
        polls,
        active_text=F.get(sections, 0),
        pieces=F.split(F.get(sections, 1), RECORD_SEPARATOR),
    ).select(
        *polls.columns,
        is_usable.alias("is_usable"),
        feed_fields.cursor_number(F.get(tokens, 0)).alias("update_number"),
        F.when(has_active_records, F.split(active_text, RECORD_SEPARATOR))
        .otherwise(F.array())
        .alias(ACTIVE),
        F.when(is_usable, F.slice(tokens, 2, F.size(tokens)))
        .otherwise(F.array())
        .alias(DONE),
    )


def explode_records(
    parsed_polls: DataFrame, sections: Sequence[str] = (ACTIVE, DONE)
) -> DataFrame:
    """Explode `split_polls` output into one row per record, with `section`, `pos`, `raw_text` and `fields`."""
    section_structs = [
        F.struct(F.lit(name).alias("section"), F.col(name).alias("texts"))
        for name in sections
    ]
    return (
        parsed_polls.select("*", F.inline(F.array(*section_structs)))
        .select("*", F.posexplode("texts").alias("pos", "raw_text"))
        .withColumn("fields", F.split("raw_text", FIELD_SEPARATOR))
        .drop("payload", "texts", ACTIVE, DONE)
    )


def extract_feed_records(
    polls: DataFrame, sections: Sequence[str] = (ACTIVE, DONE)
) -> DataFrame:
    """Return one row per record in the given sections of each poll, including invalid records."""
    return explode_records(split_polls(polls), sections)


def parse_record_ids() -> dict[str, Column]:
    """Return the `peer_id` and `radio_id` expressions for `extract_feed_records` output."""
    return {
        "peer_id": feed_fields.id_in_label(_field("source_peer")),
        "radio_id": feed_fields.id_in_label(_field("source_radio")),
    }


def parse_record_time(time_zone: str = NETWORK_ZONE) -> dict[str, Column]:
    """Return the `call_time` expression for `extract_feed_records` output."""
    return {
        "call_time": feed_fields.parse_call_start(
            _field("time"), F.col("fetched_at"), time_zone
        )
    }


def parse_record_metrics() -> dict[str, Column]:
    """Return the `duration`, `rssi` and `loss_rate` expressions for `extract_feed_records` output."""
    return {
        "duration": feed_fields.duration_seconds(_field("duration")),
        "rssi": feed_fields.leading_number(_field("rssi")),
        "loss_rate": feed_fields.percentage(_field("loss_rate")),
    }


def validate_records(records: DataFrame, time_zone: str = NETWORK_ZONE) -> DataFrame:
    """Add the typed fields and a rejection `reason`, which is null if the record is valid for the call table."""
    labels = {
        name: _field(name)
        for name in ("source_peer", "source_radio", "dest_group", "site")
    }
    parsed = records.withColumns(
        {
            **parse_record_time(time_zone),
            **parse_record_ids(),
            **parse_record_metrics(),
            **labels,
        }
    )
    reason = (
        F.when(F.size("fields") < len(FIELDS), "short_record")
        .when(F.isnull("call_time"), "bad_time")
        .when(F.isnull("duration"), "bad_duration")
        .when(F.isnull("peer_id") | F.isnull("radio_id"), "bad_id")
    )
    return with_columns_evaluated_once(parsed, reason=reason)


def decode_records(
    records: DataFrame,
    time_zone: str = NETWORK_ZONE,
    aliases: Aliases = DEFAULT_ALIASES,
) -> DataFrame:
    """Decode each valid record into a typed call, keeping its record key."""
    return (
        validate_records(records, time_zone)
        .where(F.isnull("reason"))
        .withColumn("talkgroup", talkgroup_of("dest_group", aliases))
        .select(*RECORD_KEY, *CALL_COLUMNS)
    )


def decode_finished_calls(
    polls: DataFrame, time_zone: str = NETWORK_ZONE, aliases: Aliases = DEFAULT_ALIASES
) -> DataFrame:
    """Decode every delivery of a finished call, including duplicates."""
    return decode_records(extract_feed_records(polls, [DONE]), time_zone, aliases).drop(
        "section"
    )


def parse_feed(payloads: DataFrame, time_zone: str = NETWORK_ZONE) -> DataFrame:
    """Parse calls, rejects and ingest log entries in a single scan. Responses are not deduplicated.

    A row with a `reason` is an invalid file, response or record, with its `raw_text`. The other rows are
    the valid finished records, plus one `PAYLOAD_SECTION` row per poll that belongs in the ingest log.
    """
    misnamed_path = misnamed_file(payloads)
    poll_error = (
        F.when(misnamed_path.isNotNull(), "misnamed_file")
        .when(F.isnull("payload"), "no_response")
        .when(~F.col("is_usable"), "no_separator")
        .when(F.isnull("update_number"), "bad_cursor")
    )
    # Represent the response itself as a third section with a single record.
    payload_array = F.array(
        F.when(poll_error.isNotNull(), F.coalesce(misnamed_path, "payload"))
    )
    should_emit = poll_error.isNotNull() | (F.size(DONE) > 0)
    polls = split_polls(payloads).withColumns(
        {"fault": poll_error, PAYLOAD_SECTION: F.when(should_emit, payload_array)}
    )
    reason = F.when(F.col("section") == PAYLOAD_SECTION, F.col("fault")).otherwise(
        F.col("reason")
    )
    return (
        validate_records(
            explode_records(polls, [ACTIVE, DONE, PAYLOAD_SECTION]), time_zone
        )
        # Misnamed files have no timestamp, so use a hash of the path to distinguish them.
        .withColumns(
            {
                "reason": reason,
                "pos": F.nvl2(misnamed_path, F.hash(misnamed_path), "pos"),
            }
        )
        .where(F.isnotnull("reason") | (F.col("section") != ACTIVE))
        .select(
            *RECORD_KEY,
            "reason",
            F.when(F.isnotnull("reason"), F.col("raw_text")).alias("raw_text"),
            "update_number",
            *(name for name in CALL_COLUMNS if name != "talkgroup"),
        )
    )


def feed_rejects(payloads: DataFrame, time_zone: str = NETWORK_ZONE) -> DataFrame:
    """Return the distinct invalid responses and records, with their rejection reason and raw text."""
    # Deduplicate after filtering, so that only the rejects are shuffled rather than the whole feed.
    return (
        parse_feed(payloads, time_zone)
        .where(F.isnotnull("reason"))
        .select(QUARANTINE.names)
        .distinct()
    )


def misnamed_file(payloads: DataFrame) -> Column:
    """Return the path of a landed file whose name cannot be parsed into a bridge and time, otherwise null."""
    return (
        F.col(MISNAMED_FILE)
        if MISNAMED_FILE in payloads.columns
        else F.lit(None).cast("string")
    )


def _field(name: str) -> Column:
    return F.get("fields", FIELDS.index(name))
