"""A Parquet table partitioned by UTC date, whose inserts skip rows with an existing key."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from radiolog.functions.times import utc_date
from radiolog.plans.increments import DateCounts, filter_new_rows, count_rows_per_date
from radiolog.plans.numbering import MAX_SINGLE_TASK_SORT_ROWS, number_and_count_rows
from radiolog.plans.projections import array_literal, conform_to_schema, create_empty_df
from radiolog.plans.scratch import checkpoint_eagerly
from radiolog.schemas import INT, TEXT
from radiolog.session import get_shuffle_partitions
from radiolog.sources.files import Location
from radiolog.sources.locks import WriterLock
from radiolog.sources.streams import build_stream_reader

ROWS_PER_FILE = 2_000_000
# Target rows per task in a large write, so that each task writes few files and can sort in memory.
ROWS_PER_WRITER = 250_000

_EDITION_PREFIX = "edition-"
# An empty marker file whose name ends in the last assigned id, so batches need not scan for the max id.
_LAST_ID_PREFIX = "_last-id."


@dataclass
class DailyTable:
    """A versioned table stored in `folder/edition-N/<date column>=<date>/`. The highest N is current.

    The key includes the timestamp, so checking for existing rows reads only the affected partitions.
    Writers are serialized by a lock; readers never block.
    """

    folder: Location
    schema: StructType
    key: Sequence[str]
    time_column: str
    date_column: str
    id_column: str | None = None
    # Whether imported rows may have duplicate keys. Inserted rows never do.
    has_repeats: bool = False
    # Columns with a Parquet Bloom filter, so that point lookups can skip most row groups.
    lookup_columns: Sequence[str] = ()
    # The table that old rows are moved to. Their keys and ids remain reserved.
    archive: "DailyTable | None" = None

    def __post_init__(self) -> None:
        self.lock = WriterLock(self.folder / "_writers")

    def exists(self) -> bool:
        return bool(self.folder.children(_EDITION_PREFIX))

    def dates(self) -> list[str]:
        """Return the ISO dates that have rows."""
        return list(self._days(self.edition()))

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the table with its date column, optionally limited to the given ISO dates."""
        spark = self.folder.spark
        edition = self.edition()
        schema = self._dated_schema()
        partitions = [
            path
            for date, path in self._days(edition).items()
            if dates is None or date in dates
        ]
        if not partitions:
            return create_empty_df(spark, schema)
        paths = [edition] if dates is None else partitions
        return (
            spark.read.schema(schema)
            .option("basePath", str(edition))
            .parquet(*map(str, paths))
        )

    def keys_on(self, dates: Collection[str]) -> DataFrame:
        """Return the existing keys for the given ISO dates, including archived keys."""
        keys_df = self.read(dates).select(*self.key)
        if self.archive and self.archive.exists():
            keys_df = keys_df.union(self.archive.keys_on(dates))
        return keys_df.distinct() if self.has_repeats else keys_df

    def files_per_date(self) -> DataFrame:
        """Count the data files in each date partition as `n_files`."""
        files_df = self.read().select(
            self.date_column, F.input_file_name().alias("file")
        )
        return files_df.groupBy(self.date_column).agg(
            F.count_distinct("file").alias("n_files")
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the existing and newly appended rows of the current edition.

        The stream fails once the table has been rewritten, since it would never receive another row.
        """
        if not self.dates():
            raise ValueError(f"{self.folder} has no rows to follow yet")
        current_name = self.edition().name
        next_name = self._next_edition().name
        reader = build_stream_reader(self.folder.spark, self.schema, files_per_batch)
        df = reader.parquet(
            str(self.folder / f"{{{current_name},{next_name}}}"),
            recursiveFileLookup=True,
        )
        is_current_edition = (
            F.element_at(F.split("_metadata.file_path", "/"), -3) == current_name
        )
        rewrite_error = F.raise_error(
            f"{self.folder} has been rewritten; start this stream afresh"
        )
        timestamp = F.when(is_current_edition, F.col(self.time_column)).otherwise(
            rewrite_error
        )
        return df.withColumns(
            {self.time_column: timestamp, self.date_column: utc_date(timestamp)}
        )

    def add_missing(
        self,
        df: DataFrame,
        id_order: Sequence[str] = (),
        per_date: DateCounts | None = None,
    ) -> DataFrame:
        """Insert and return the rows whose key is not yet in the table. `df` must be unique by key.

        If `id_order` is given, new rows are assigned ids in that order. Ids are reserved before any row
        is visible, so an interrupted run leaves a gap but never reuses an id. If `df` is cheap to
        recompute, pass upper bounds on its row counts as `per_date` to skip checkpointing and counting it.
        """
        if per_date is None:
            df = checkpoint_eagerly(df)
            per_date = count_rows_per_date(df, self.time_column)
        if not per_date:
            return df.withColumns(
                {self.id_column: F.lit(0).cast("long")} if id_order else {}
            ).limit(0)

        with self.lock.held():
            if self.exists():
                df = filter_new_rows(
                    df, self.keys_on, self.key, self.time_column, per_date
                )
            if id_order:
                last_id = self._last_id()
                max_rows = sum(per_date.values())
                new_df, n_new = number_and_count_rows(
                    df, id_order, self.id_column, last_id, max_rows
                )
                self._reserve_ids(up_to=last_id + n_new)
            else:
                new_df = checkpoint_eagerly(df)
                n_new = new_df.count()
            if n_new:
                fits_single_task = n_new <= MAX_SINGLE_TASK_SORT_ROWS
                self._append(
                    new_df.coalesce(1)
                    if fits_single_task
                    else self.in_files(new_df, per_date)
                )
        return new_df

    def in_files(
        self,
        df: DataFrame,
        per_date: DateCounts | None = None,
        at_most: DateCounts | None = None,
    ) -> DataFrame:
        """Repartition `df` for files of about `ROWS_PER_FILE` rows. `at_most` caps the files per date."""
        per_date = per_date or count_rows_per_date(df, self.time_column)
        n_files = [
            min(math.ceil(n / ROWS_PER_FILE), (at_most or {}).get(date, n))
            for date, n in per_date.items()
        ]
        split_dates = {
            date: n for date, n in zip(per_date, n_files, strict=True) if n > 1
        }
        n_files_by_date = F.map_from_arrays(
            array_literal(list(split_dates), TEXT).cast("array<date>"),
            array_literal(list(split_dates.values()), INT),
        )
        date = utc_date(self.time_column)
        bucket = F.pmod(
            F.hash(*df.columns), F.coalesce(n_files_by_date[date], F.lit(1))
        )
        n_writers = math.ceil(sum(per_date.values()) / ROWS_PER_WRITER)
        if n_writers > get_shuffle_partitions(df.sparkSession):
            return df.repartition(n_writers, date, bucket)
        return df.repartition(date, bucket)

    def publish(
        self,
        df: DataFrame,
        metadata: Mapping[str, str] | None = None,
        n_removed: int = 0,
    ) -> None:
        """Atomically create or rewrite the table, with one file per partition and date of `df`.

        A rewrite is verified before it is committed, and must have the current row count minus
        `n_removed`. Each `metadata` entry is stored as a small text file next to the data. Earlier
        editions are retained for active readers and for rollback.
        """
        with self.lock.held(), self.folder.staging() as staging:
            staged_dir = self._write(df, staging)
            if self.exists():
                self._verify(staged_dir, df, self.read().count() - n_removed)
            for name, text in (metadata or {}).items():
                (staged_dir / name).write_text(text)
            self.lock.confirm()
            staged_dir.move_to(self._next_edition())

    def note(self, name: str) -> str | None:
        file = self.edition() / name
        return file.read_text() if file.exists() else None

    def edition(self) -> Location:
        """Return the directory of the current table version."""
        editions = self.folder.children(_EDITION_PREFIX)
        return editions[-1] if editions else self._next_edition()

    def _next_edition(self) -> Location:
        editions = self.folder.children(_EDITION_PREFIX)
        edition_no = (
            int(editions[-1].name.removeprefix(_EDITION_PREFIX)) + 1 if editions else 0
        )
        return self.folder / f"{_EDITION_PREFIX}{edition_no:06d}"

    def _days(self, edition: Location) -> dict[str, Location]:
        return {
            path.name.partition("=")[2]: path
            for path in edition.children(f"{self.date_column}=")
        }

    def _dated_schema(self) -> StructType:
        return StructType([*self.schema, StructField(self.date_column, DateType())])

    def _write(self, df: DataFrame, staging: Location) -> Location:
        staged_dir = staging / "rows"
        dated_df = conform_to_schema(df, self.schema).withColumn(
            self.date_column, utc_date(self.time_column)
        )
        sorted_df = dated_df.sortWithinPartitions(self.date_column, self.time_column)
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in self.lookup_columns
        }
        sorted_df.write.options(**bloom_options).partitionBy(self.date_column).parquet(
            str(staged_dir)
        )
        return staged_dir

    def _verify(
        self, staged_dir: Location, source_df: DataFrame, n_expected: int
    ) -> None:
        def compute_stats(df: DataFrame) -> Row:
            checksum = F.bit_xor(F.xxhash64(*self.schema.names))
            return (
                conform_to_schema(df, self.schema)
                .agg(F.count("*").alias("n_rows"), checksum)
                .first()
            )

        written_stats = compute_stats(
            self.folder.spark.read.schema(self.schema).parquet(str(staged_dir))
        )
        if written_stats.n_rows != n_expected:
            raise RuntimeError(
                f"wrote {written_stats.n_rows} rows of {n_expected} for {self.folder}"
            )
        if written_stats != compute_stats(source_df):
            raise RuntimeError(
                f"the rows written for {self.folder} differ from their source"
            )

    def _append(self, df: DataFrame) -> None:
        """Append `df` through a staging directory.

        Unlike Spark's append mode, this cannot commit files left behind by a crashed job.
        """
        edition = self.edition()
        with self.folder.staging() as staging:
            partitions = self._days(self._write(df, staging))
            edition.make_folder()
            for partition in partitions.values():
                self.lock.confirm()
                target = edition / partition.name
                if not target.exists():
                    partition.move_to(target)
                    continue
                for part_file in partition.children("part-"):
                    part_file.move_to(target / part_file.name)

    def _last_id(self) -> int:
        if markers := self.edition().children(_LAST_ID_PREFIX):
            return int(markers[0].name.removeprefix(_LAST_ID_PREFIX))
        tables = [table for table in (self, self.archive) if table and table.dates()]
        return max(
            (table.read().agg(F.max(self.id_column)).first()[0] for table in tables),
            default=0,
        )

    def _reserve_ids(self, up_to: int) -> None:
        self.lock.confirm()
        marker = self.edition() / f"{_LAST_ID_PREFIX}{up_to}"
        existing_markers = self.edition().children(_LAST_ID_PREFIX)
        if not existing_markers:
            marker.write_text("")
        elif existing_markers[0].name != marker.name:
            existing_markers[0].move_to(marker)
