"""Helpers for running NumPy code in Spark tasks on size-bounded batches of text.

Texts are never split, so task memory scales with the batch size or the longest text, whichever is larger.
"""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import radiolog
from radiolog.llm.arrays import distinct, batch_slices, run_offsets
from radiolog.plans.scratch import create_scratch_dir

BLOCK_BYTES = 1 << 20
_GROUPS_PER_BATCH = 64
_ARCHIVE = "radiolog-tasks.zip"
_SHIPPING_LOCK = threading.Lock()

Columns = Sequence[pa.Array | np.ndarray | list]


def text_or_empty(name: str) -> Column:
    """Return column `name` aliased as `text`, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        "text"
    )


def select_texts_with_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select `doc_id` and `text` from rows with a non-null id."""
    doc_id = F.col(id_col).cast("long")
    return docs.where(doc_id.isNotNull()).select(
        doc_id.alias("doc_id"), text_or_empty(text_col)
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `block_bytes` in its `text` column."""
    for batch in batches:
        for row_slice in batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            block = batch[row_slice]
            text_index = block.schema.get_field_index("text")
            yield block.set_column(text_index, "text", block["text"].cast(pa.string()))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain columns in `schema` order."""
    schema, to_batch = _prepare_arrow_task(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(to_batch, func(batches)), schema)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns | None],
    schema: str,
) -> DataFrame:
    """Group by the integer columns `key_cols` and apply `func` to each group. The caller must bound group sizes.

    Unlike `applyInArrow`, this transfers many groups per batch, which reduces the overhead of small groups.
    """
    schema, to_batch = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            to_batch(columns)
            for columns in map(func, _iter_groups(batches, key_cols))
            if columns is not None
        )
        while result_batches := list(islice(results, _GROUPS_PER_BATCH)):
            yield pa.concat_batches(result_batches)

    return (
        df.repartition(*key_cols)
        .sortWithinPartitions(*key_cols)
        .mapInArrow(process_partition, schema)
    )


def map_rows(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str],
    rebatch: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Apply `func` to `input_col` in batches from `rebatch`, returning the `keep` columns and the results.

    A computed column replaces any `keep` column with the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_schema = df.select(
        *(name for name in keep if name.lower() not in computed_schema.names)
    ).schema
    passthrough_cols = [
        F.col(name).alias(f"kept_{i}")
        for i, name in enumerate(passthrough_schema.names)
    ]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in rebatch(batches):
            *passthrough, values = block.columns
            yield *passthrough, *func(values)

    return map_batches(
        df.select(*passthrough_cols, input_col),
        append_columns,
        StructType([*passthrough_schema, *computed_schema]),
    )


def map_texts(
    docs: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run `map_rows` on a text column, treating nulls as empty strings."""
    return map_rows(
        docs,
        text_or_empty(text_col),
        func,
        schema,
        keep,
        lambda batches: rebatch_by_bytes(batches, block_bytes),
    )


def hash_fraction(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def _iter_groups(
    batches: Iterator[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    current_key, group_batches = None, []
    for batch in batches:
        key_arrays = [batch[name].to_numpy() for name in key_cols]
        for start, end in pairwise(
            distinct(np.concatenate([run_offsets(column) for column in key_arrays]))
        ):
            key = [column[start] for column in key_arrays]
            if group_batches and key != current_key:
                yield pa.concat_batches(group_batches)
                group_batches = []
            current_key = key
            group_batches.append(batch[start:end])
    if group_batches:
        yield pa.concat_batches(group_batches)


def _prepare_arrow_task(
    spark: SparkSession, schema: str | StructType
) -> tuple[StructType, Callable[[Columns], pa.RecordBatch]]:
    with _SHIPPING_LOCK:
        _ship_library(spark)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    return schema, lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable by the executors' Python workers, once per application."""
    if any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(radiolog.__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():  # Already distributed as an archive via --py-files.
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = create_scratch_dir(spark, "library") / _ARCHIVE
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)
