"""Streaming ingest jobs that append to a table and use that table as their only state.

A duplicate can arrive weeks after the first delivery, and one future-dated call would advance a
watermark past all valid calls. Each batch is instead deduplicated against the stored date partitions
that it touches.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from radiolog.functions.talkgroups import DEFAULT_ALIASES, Aliases
from radiolog.functions.times import NETWORK_ZONE
from radiolog.jobs.feed_ingest import ingest_feed
from radiolog.jobs.registry_load import load_registry
from radiolog.operators.feed.decoding import decode_finished_calls
from radiolog.plans.increments import DateReader, filter_new_rows
from radiolog.plans.scratch import staged
from radiolog.schemas import CALL_KEY, STORED_CALLS
from radiolog.sources import landed
from radiolog.sources.daily_table import DailyTable
from radiolog.sources.files import Location
from radiolog.sources.store import Store
from radiolog.streaming import runner

NEW_CALLS_SCHEMA = StructType(
    [STORED_CALLS[name] for name in (*CALL_KEY, "peer_id", "radio_id", "talkgroup")]
)


def start_feed_ingest(
    path: str,
    store: Store,
    zone: str = NETWORK_ZONE,
    every: str | None = None,
    polls_per_step: int | None = None,
) -> StreamingQuery:
    """Run `ingest_feed` on the responses that have landed at `path` since the last batch.

    Deduplication keeps the first delivery of a call, and files may land out of fetch order. Each batch
    therefore reads all available files, and a backlog is split by fetch time into chunks of about
    `polls_per_step` polls.
    """
    checkpoint = store.checkpoints / "feed"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        payloads = landed.with_empty_responses(batch_df, path, checkpoint, batch_id)
        for chunk in (
            _split_by_fetch_time(payloads, polls_per_step)
            if polls_per_step
            else [payloads]
        ):
            ingest_feed(chunk, store, zone)

    return runner.start(
        landed.stream_feed(store.spark, path), process_batch, checkpoint, every
    )


def start_registry_load(
    path: str, store: Store, every: str | None = None
) -> StreamingQuery:
    """Run `load_registry` on the snapshots that have landed at `path` since the last batch."""
    checkpoint = store.checkpoints / "registry"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_registry(
            landed.with_empty_pages(batch_df, path, checkpoint, batch_id), store
        )

    return runner.start(
        landed.stream_registry(store.spark, path), process_batch, checkpoint, every
    )


def new_calls_table(spark: SparkSession, path: str | Location) -> DailyTable:
    """Return the output table for `start_call_dedup`."""
    return DailyTable(
        Location(spark, path), NEW_CALLS_SCHEMA, CALL_KEY, "call_time", "call_date"
    )


def start_call_dedup(
    payloads: DataFrame,
    read_existing: DateReader,
    output: DailyTable,
    zone: str = NETWORK_ZONE,
    aliases: Aliases = DEFAULT_ALIASES,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate finished calls and append those that are not already stored to `output`.

    `read_existing`, such as `store.calls.keys_on`, is called for each batch. The stream is not
    synchronized with an ingest of the same feed, so a call that the ingest stores first is not emitted.
    To emit every new call, let this stream catch up before the ingest runs.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        output.add_missing(
            filter_new_rows(batch_df.distinct(), read_existing, CALL_KEY, "call_time")
        )

    finished_calls = decode_finished_calls(payloads, zone, aliases).select(
        NEW_CALLS_SCHEMA.names
    )
    return runner.start(
        finished_calls, process_batch, output.folder / "checkpoint", every
    )


def _split_by_fetch_time(
    payloads: DataFrame, polls_per_step: int
) -> Iterator[DataFrame]:
    # Sort the staged files by fetch time so that each chunk can skip files outside its range.
    payloads = staged(payloads.orderBy("fetched_at"))
    n_chunks = max(math.ceil(payloads.count() / polls_per_step), 1)
    quantiles = [i / n_chunks for i in range(n_chunks)]
    micros = F.unix_micros("fetched_at")
    starts, end = payloads.agg(
        F.percentile_approx(micros, quantiles, 10 * n_chunks), F.max(micros) + 1
    ).first()
    for bounds in pairwise(sorted({*(starts or ()), end})):
        lower, upper = (F.timestamp_micros(F.lit(bound)) for bound in bounds)
        yield payloads.where(
            (F.col("fetched_at") >= lower) & (F.col("fetched_at") < upper)
        )
