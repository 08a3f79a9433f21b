"""Parallel reads and writes of a single ordered text file.

Radio programming software requires a single file. Coalescing to one partition would lose the
parallelism of the preceding sort, so tasks write their own part files, which are then concatenated.
"""

import itertools
import logging
import os
import shutil
from contextlib import closing

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from radiolog.plans.projections import array_literal
from radiolog.schemas import LONG
from radiolog.session import is_local
from radiolog.sources.files import Location

logger = logging.getLogger(__name__)


def write_lines(
    lines_df: DataFrame,
    target: Location,
    line_end: str = "\n",
    head: str = "",
    tail: str = "",
) -> None:
    """Write the single text column of the sorted `lines_df` to `target`, between `head` and `tail`.

    An existing file stays readable until the new one replaces it.
    """
    with target.parent.staging() as staging:
        is_mounted = staging.fs.getUri().getScheme() == "file"
        if is_mounted and not is_local(staging.spark):
            _require_shared_dir(staging)
        parts_dir = staging / "parts"
        lines_df.write.text(str(parts_dir), compression="none", lineSep=line_end)
        (parts_dir / "head").write_text(head)
        (parts_dir / "tail").write_text(tail)
        sorted_parts = sorted(
            parts_dir.children("part-"), key=lambda part: int(part.name.split("-")[1])
        )
        parts = [
            part
            for part in (parts_dir / "head", *sorted_parts, parts_dir / "tail")
            if part.size()
        ]

        merged_file = parts_dir / "whole"
        if is_mounted:
            copy_in_parallel(parts, merged_file)
        elif parts and merged_file.fs.hasPathCapability(
            merged_file.path, "fs.capability.paths.concat"
        ):
            link_blocks(parts, merged_file)
        else:
            logger.warning(
                "the file system of %s cannot join files, so one process copies them",
                target,
            )
            copy_in_turn(parts, merged_file)
        merged_file.move_over(target)


def copy_in_parallel(parts: list[Location], whole: Location) -> None:
    """Concatenate `parts` on a mounted file system. Each task copies one part to its offset in `whole`."""
    target_path = whole.path.toUri().getPath()
    *offsets, total_size = itertools.accumulate(
        (part.size() for part in parts), initial=0
    )
    with open(target_path, "xb") as file:
        file.truncate(total_size)

    def copy_part(copy_task: tuple[str, int]) -> None:
        path, offset = copy_task
        with open(path, "rb") as part, open(target_path, "r+b") as file:
            file.seek(offset)
            shutil.copyfileobj(part, file)
            file.flush()
            os.fsync(file.fileno())

    copy_tasks = list(
        zip((part.path.toUri().getPath() for part in parts), offsets, strict=True)
    )
    if copy_tasks:
        whole.spark.sparkContext.parallelize(copy_tasks, len(copy_tasks)).foreach(
            copy_part
        )


def link_blocks(parts: list[Location], whole: Location) -> None:
    """Concatenate `parts` with HDFS concat, which reassigns their blocks without copying data."""
    paths = whole.java_array("org.apache.hadoop.fs.Path", [part.path for part in parts])
    whole.write_text("")
    whole.fs.concat(whole.path, paths)


def copy_in_turn(parts: list[Location], whole: Location) -> None:
    """Concatenate `parts` sequentially, using only a small buffer.

    This is the fallback for file systems that can only write a file as a single stream.
    """
    with closing(whole.fs.create(whole.path, False)) as sink:
        for part in parts:
            with closing(part.fs.open(part.path)) as source:
                source.transferTo(sink)


def read_lines(file: Location) -> DataFrame:
    """Read each `line` of a file with its 1-based `line_no`. LF is the only line separator."""
    return _with_record_numbers(_read_lines_with_blocks(file), F.lit(0)).select(
        F.col("record_no").alias("line_no"), "line"
    )


def read_csv_records(file: Location) -> DataFrame:
    """Read the raw text of each CSV `record` with its 1-based `record_no`."""
    record_lines = F.sort_array(F.collect_list(F.struct("block", "serial", "line")))[
        "line"
    ]
    return (
        _with_record_numbers(
            _read_lines_with_blocks(file), F.regexp_count("line", F.lit('"'))
        )
        .groupBy("record_no")
        .agg(F.array_join(record_lines, "\n").alias("record"))
    )


def _require_shared_dir(directory: Location) -> None:
    path = directory.path.toUri().getPath()
    sc = directory.spark.sparkContext
    if not all(
        sc.parallelize([path] * sc.defaultParallelism).map(os.path.isdir).collect()
    ):
        raise OSError(
            f"not all executors can see {directory.parent}; export to a shared folder"
        )


def _read_lines_with_blocks(file: Location) -> DataFrame:
    return file.spark.read.text(str(file), lineSep="\n").select(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )


def _with_record_numbers(lines_df: DataFrame, n_quotes: Column) -> DataFrame:
    """Add `record_no`. A line starts a record only after an even number of quotes.

    A file block may start inside or outside a quoted field, so its record starts are counted for both
    cases. The driver then uses one summary row per block to resolve its quote state and record offset.
    """
    block_window = Window.partitionBy("block").orderBy("serial")
    is_even = (F.sum(n_quotes).over(block_window) - n_quotes) % 2 == 0
    lines_df = lines_df.withColumn("is_even", is_even)
    n_starts = [F.count_if("is_even"), F.count_if(~F.col("is_even"))]

    block_states, in_quotes, n_records = {}, 0, 0
    for block, quote_count, *counts in sorted(
        lines_df.groupBy("block").agg(F.sum(n_quotes), *n_starts).collect()
    ):
        block_states[block] = [in_quotes, n_records]
        in_quotes, n_records = (in_quotes + quote_count) % 2, n_records + counts[
            in_quotes
        ]
    keys_and_values = array_literal(list(block_states), LONG), array_literal(
        list(block_states.values()), ArrayType(LONG)
    )
    start_state = F.map_from_arrays(*keys_and_values)[F.col("block")]
    record_in_block = F.when(
        start_state[0] == 0, n_starts[0].over(block_window)
    ).otherwise(n_starts[1].over(block_window))
    return lines_df.withColumn("record_no", start_state[1] + record_in_block)
