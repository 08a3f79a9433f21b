"""Report tables that are incrementally updated by a stream and can be read at any time."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from radiolog.plans.projections import create_empty_df
from radiolog.sources.files import Location
from radiolog.streaming import runner

FOLD_EVERY = 16
BATCHES_PER_FOLDER = 1_000


class LiveTable(ABC):
    """A merge-on-read table. Parquet cannot update rows in place, so each batch stores its changes.

    To keep reads cheap, every 16th batch compacts the changes of the last 16, every 256th those of
    the last 256, and so on. No batch rewrites the table, and a reader opens only a few directories.
    """

    input_schema: StructType
    # Enable when `changes` does not aggregate, so that merging shrinks each batch before it is written.
    merges_each_batch = False

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self.folder = Location(spark, path)

    @abstractmethod
    def changes(self, df: DataFrame) -> DataFrame:
        """Transform the input stream `df` into change records for the report."""

    @abstractmethod
    def merge(self, changes: DataFrame) -> DataFrame:
        """Compact change records, tagged with their `batch` ID, into fewer records of the same form."""

    def start(self, df: DataFrame, every: str | None = None) -> StreamingQuery:
        return runner.start(
            self.changes(df), self.upsert, self.folder / "checkpoint", every
        )

    def read(self) -> DataFrame:
        """Return the report as of the last committed batch."""
        batch_ids = _find_covering_batches(0, self._last_batch())
        changes = self._changes_of(batch_ids)
        return self.merge(changes) if len(batch_ids) > 1 else changes.drop("batch")

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        target = self._folder_of(batch_id)
        if target.exists():
            # A replayed batch must still be computed, or Spark would not commit its state.
            changes.write.format("noop").mode("append").save()
            return
        changes = changes.withColumn("batch", F.lit(batch_id).cast("long"))
        batches_to_compact = _find_covering_batches(
            _first_covered_batch(batch_id), batch_id - 1
        )
        if batches_to_compact or self.merges_each_batch:
            merged_df = self.merge(
                changes.unionByName(self._changes_of(batches_to_compact))
            )
            changes = merged_df.withColumn("batch", F.lit(batch_id).cast("long"))
        with target.parent.staging() as staging:
            changes.write.parquet(str(staging / "rows"))
            (staging / "rows").move_to(target)

    def _folder_of(self, batch_id: int) -> Location:
        return (
            self.folder
            / f"batches-{batch_id // BATCHES_PER_FOLDER:09d}"
            / f"batch-{batch_id:012d}"
        )

    def _last_batch(self) -> int:
        for parent_dir in reversed(self.folder.children("batches-")):
            if batch_dirs := parent_dir.children("batch-"):
                return int(batch_dirs[-1].name.removeprefix("batch-"))
        return -1

    def _changes_of(self, batch_ids: list[int]) -> DataFrame:
        schema = self.changes(
            create_empty_df(self.spark, self.input_schema)
        ).schema.add("batch", "long")
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *map(str, map(self._folder_of, batch_ids))
        )


def get_latest_per_key(changes: DataFrame, *key: str) -> DataFrame:
    """Return each key's row from its latest batch. Used to merge update-mode aggregation output."""
    row_num = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("batch")))
    return (
        changes.withColumn("age", row_num).where(F.col("age") == 1).drop("age", "batch")
    )


def _find_covering_batches(first: int, last: int) -> list[int]:
    """Return the IDs of the fewest stored batches that cover batches `first` through `last`."""
    batch_ids = []
    while last >= first:
        batch_ids.append(last)
        last = _first_covered_batch(last) - 1
    return batch_ids


def _first_covered_batch(batch_id: int) -> int:
    span = 1
    while (batch_id + 1) % (span * FOLD_EVERY) == 0:
        span *= FOLD_EVERY
    return batch_id + 1 - span
