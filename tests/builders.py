"""Test data builders. All names, hosts and callsigns are fictional."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from radiolog import schemas

NOON = datetime(2024, 1, 5, 12, tzinfo=UTC)
IDLE_MARKER = "&nbsp;\x0b \x0b"


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def after_noon(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_parquet(path: Path, schema: StructType, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def call(call_id: int, call_time: datetime = NOON, **overrides) -> dict:
    return {
        "call_id": call_id,
        "call_time": call_time,
        "duration": 2.5,
        "source_peer": "Peak - 310003",
        "peer_id": 310003,
        "source_radio": f"Radio {call_id}",
        "radio_id": 1001,
        "dest_group": "Oregon 1",
        "site": "west",
        "rssi": -97.5,
        "loss_rate": 0.0,
        "cbridge": "a.example",
        **overrides,
    }


def version(
    version_id: int, radio_id: int, callsign: str, at: datetime = NOON, **details
) -> dict:
    return {
        "version_id": version_id,
        "radio_id": radio_id,
        "callsign": callsign,
        "updated_ts": at,
        **details,
    }


def record(
    time: str = "03:59:09.4 Jan 5",
    duration: str = "2.5",
    peer: str = "Peak - 310003",
    radio: str = "QA1AA - 1001",
    group: str = "Oregon 1-3141",
    rssi: str = "-97.5",
    site: str = "west",
    loss: str = "0.4%",
) -> str:
    return "\x0b".join([time, duration, peer, radio, group, rssi, site, loss])


def response(
    cursor: object, done: Sequence[str] = (), active: Sequence[str] = (IDLE_MARKER,)
) -> str:
    return "\t".join(active) + "\x08" + "\t".join([str(cursor), *done])


def poll(payload: str | None, at: datetime = NOON, bridge: str = "a.example") -> dict:
    return {"cbridge": bridge, "fetched_at": at, "payload": payload}


def land(landing_dir: Path, row: dict) -> Path:
    """Write a poll atomically, as a fetcher does: write a hidden temporary file, then rename it."""
    path = (
        landing_dir
        / f"cbridge={row['cbridge']}"
        / f"{round(row['fetched_at'].timestamp() * 1000)}.txt"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.with_name(".partial").write_bytes(row["payload"].encode())
    return path.with_name(".partial").rename(path)


def user(radio_id: object, callsign: str | None = "QA1AA", **details) -> dict:
    return {"radio_id": radio_id, "callsign": callsign, **details}


def page(page_id: int, at: datetime, *users: dict) -> dict:
    return {"page_id": page_id, "snapshot_ts": at, "body": json.dumps({"users": users})}


def calls(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.CALLS, rows)


def history(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.REGISTRY_HISTORY, rows)


def make_polls_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.FEED_PAYLOADS, rows)


def pages(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.REGISTRY_PAGES, rows)
