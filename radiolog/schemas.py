"""Schemas and keys of the tables that the library reads and writes."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampType()


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Deduplication key for calls. It excludes the bridge, site and measurements.
CALL_KEY = ["call_time", "source_peer", "source_radio", "dest_group"]
POLL_KEY = ["cbridge", "fetched_at"]
RECORD_KEY = [*POLL_KEY, "section", "pos"]
DELIVERY_ORDER = ["fetched_at", "cbridge", "pos"]

OPTIONAL_DETAILS = ["name", "surname", "city", "state", "country", "remarks"]
USER_DETAILS = ["callsign", *OPTIONAL_DETAILS]
USER_CONTENT = ["radio_id", *USER_DETAILS]
CONTACT_DETAILS = ["callsign", "name", "city", "state", "country"]

FEED_PAYLOADS = schema(cbridge=TEXT, fetched_at=TIME, payload=TEXT)
# Extra column on responses that are read from files.
MISNAMED_FILE = "misnamed_file"

STORED_CALLS = schema(
    call_id=LONG,
    call_time=TIME,
    duration=FLOAT,
    source_peer=TEXT,
    peer_id=LONG,
    source_radio=TEXT,
    radio_id=LONG,
    dest_group=TEXT,
    talkgroup=TEXT,
    site=TEXT,
    rssi=DOUBLE,
    loss_rate=DOUBLE,
    cbridge=TEXT,
)

CALLS = StructType([field for field in STORED_CALLS if field.name != "talkgroup"])

INGEST_LOG = schema(log_id=LONG, logged_at=TIME, update_number=INT, cbridge=TEXT)

QUARANTINE = schema(
    cbridge=TEXT, fetched_at=TIME, section=TEXT, pos=INT, reason=TEXT, raw_text=TEXT
)

REGISTRY_PAGES = schema(page_id=LONG, snapshot_ts=TIME, body=TEXT)

REGISTRY_PAGE_KEYS = schema(snapshot_ts=TIME, page_id=LONG)

REGISTRY_HISTORY = schema(
    version_id=LONG, radio_id=LONG, **dict.fromkeys(USER_DETAILS, TEXT), updated_ts=TIME
)

REGISTRY_SIGNUPS = schema(
    radio_id=LONG, **{name: TEXT for name in USER_DETAILS if name != "remarks"}
)

REGISTRY_FINDINGS = schema(page_id=LONG, pos=INT, snapshot_ts=TIME, reason=TEXT)

REGISTRY_REPORTS = schema(
    snapshot_ts=TIME,
    loaded=BOOLEAN,
    n_users=LONG,
    n_new_versions=LONG,
    n_new_ids=LONG,
    n_history_rows=LONG,
)

LOOKUP_REQUESTS = schema(
    request_id=LONG,
    requested_at=TIME,
    route=TEXT,
    radio_id=LONG,
    callsign=TEXT,
    talkgroup=TEXT,
    since_minutes=INT,
)
