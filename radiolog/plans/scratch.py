"""Materialize intermediate results so that they survive executor loss.

Results are written to the shared directory set in `spark.checkpoint.dir`. Only a local session
without that setting falls back to a temporary directory.
"""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from radiolog.session import is_local
from radiolog.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SETUP_LOCK = threading.Lock()


def create_scratch_dir(spark: SparkSession, prefix: str) -> Location:
    """Create an empty directory accessible to all executors. It is deleted on application exit."""
    scratch_dir = _get_checkpoint_dir(spark) / f"{prefix}-{uuid.uuid4().hex}"
    scratch_dir.make_folder()
    scratch_dir.fs.deleteOnExit(scratch_dir.path)
    return scratch_dir


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate the lineage, preserving partitions and their order."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and remove the shuffle files without waiting for garbage collection."""
    checkpointed = checkpoint_eagerly(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def staged(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    This is slower to write than a checkpoint, but allows column pruning and gives the optimizer the
    table's actual size instead of an estimate that compounds with every join in a loop.
    """
    path = str(create_scratch_dir(rows.sparkSession, "staged") / "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> Location:
    """Return the application's checkpoint directory, initializing it on first use."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _SETUP_LOCK:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir and not _is_child_of(spark, current_dir, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir or _create_temp_dir(spark))
        return Location(spark, sc.getCheckpointDir())


def _is_child_of(spark: SparkSession, path: str, parent_dir: str) -> bool:
    return Location(spark, path).parent.uri == Location(spark, parent_dir).uri


def _create_temp_dir(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = Location(spark, f"file:{tempfile.mkdtemp(prefix='radiolog-')}")
    temp_dir.fs.deleteOnExit(temp_dir.path)
    return str(temp_dir)
