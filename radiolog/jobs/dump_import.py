"""Initialize a store from an untrusted dump of another database, validating every row."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolog.jobs.audit import CONSTRAINTS, Constraints
from radiolog.jobs.maintenance import IMPORTERS
from radiolog.operators.registry.pages import MAX_CALLSIGN_LENGTH
from radiolog.plans.concurrency import run_concurrently
from radiolog.plans.projections import conform_to_schema
from radiolog.plans.scratch import staged
from radiolog.plans.screening import split_possible_duplicates
from radiolog.sources.store import Store


def import_dump(dump: Mapping[str, DataFrame], store: Store) -> DataFrame:
    """Import valid rows from the tables in `dump` and quarantine the rest in full with a reason.

    The first matching reason is recorded: `null_value`, `long_callsign`, `repeated_id` for all but one
    row per id, then `repeated_key` for all but the smallest id per natural key or registry content.
    An interrupted import is safe to rerun. Returns a summary of the resulting store and quarantine:
    `n_rows` per `table_name`, `row_id` and `outcome`.
    """
    run_concurrently(
        store.spark,
        *(partial(_import_table, name, df, store) for name, df in dump.items())
    )
    return reduce(DataFrame.union, (_summarize_outcomes(name, store) for name in dump))


def _import_table(name: str, rows: DataFrame, store: Store) -> None:
    valid_df, rejected_df = _split_valid_and_rejected(rows, CONSTRAINTS[name])
    IMPORTERS[name](valid_df, store)
    with store.import_lock.held(), store.rejected_imports.staging() as staging_dir:
        if not (store.rejected_imports / name).exists():
            rejected_df.write.parquet(str(staging_dir / name))
            (staging_dir / name).move_to(store.rejected_imports / name)


def _split_valid_and_rejected(
    rows: DataFrame, constraints: Constraints
) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows and rejected rows with a `reason` column.

    Only candidate duplicates are compared on all columns. Each task keeps just its first row per id
    or key before the shuffle. Duplicates are then recovered with an anti join on `serial`, so a whole
    group of duplicates is never shuffled into one partition.
    """
    columns = constraints.schema.names
    reject_reason = F.when(
        F.array_contains(F.array(*map(F.isnull, constraints.required)), True),
        "null_value",
    )
    if "callsign" in columns:
        reject_reason = reject_reason.when(
            F.length("callsign") > MAX_CALLSIGN_LENGTH, "long_callsign"
        )
    # Materialize the dump so it is read once and the stored rows are exactly the validated ones.
    rows = staged(
        conform_to_schema(rows, constraints.schema).withColumn("reason", reject_reason)
    )
    keys_by_reason = {"repeated_id": [F.col(constraints.id_column)]}
    if constraints.key:
        keys_by_reason["repeated_key"] = constraints.key_values()

    unique_df, candidates_df = split_possible_duplicates(
        rows.where(F.isnull("reason")), keys_by_reason.values()
    )
    candidates_df = staged(
        candidates_df.withColumn("serial", F.monotonically_increasing_id())
    )
    rejected_df = rows.where(F.isnotnull("reason"))
    for reason, key in keys_by_reason.items():
        deduped_df = staged(_first_of_each(candidates_df, key, order=columns))
        duplicates_df = candidates_df.join(
            deduped_df, "serial", "left_anti"
        ).withColumn("reason", F.lit(reason))
        candidates_df = deduped_df
        rejected_df = rejected_df.unionByName(duplicates_df.drop("serial"))
    return unique_df.select(columns).union(candidates_df.select(columns)), rejected_df


def _first_of_each(rows: DataFrame, key: list[Column], order: list[str]) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("place", row_number).where(F.col("place") == 1).drop("place")


def _summarize_outcomes(name: str, store: Store) -> DataFrame:
    row_id = F.col(CONSTRAINTS[name].id_column).alias("row_id")
    stored_df = store.table(name).select(row_id, F.lit("stored").alias("outcome"))
    rejected_df = store.spark.read.parquet(str(store.rejected_imports / name)).select(
        row_id, "reason"
    )
    return (
        stored_df.union(rejected_df)
        .groupBy(F.lit(name).alias("table_name"), "row_id", "outcome")
        .agg(F.count("*").alias("n_rows"))
    )
