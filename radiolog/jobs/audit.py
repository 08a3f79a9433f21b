"""Data quality checks for constraints that a database would enforce but Parquet cannot.

The jobs enforce these constraints on the rows they write. Rows written by other tools
have no such guarantee.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from radiolog.functions.feed_fields import id_in_label
from radiolog.operators.registry.pages import MAX_CALLSIGN_LENGTH
from radiolog.schemas import (
    CALL_KEY,
    CALLS,
    INGEST_LOG,
    OPTIONAL_DETAILS,
    REGISTRY_HISTORY,
    USER_CONTENT,
)


@dataclass(frozen=True)
class Constraints:
    """Table constraints: the first column and `key` are each unique; only `optional` columns allow nulls."""

    schema: StructType
    optional: Sequence[str] = ()
    key_name: str = ""
    key: Sequence[str] = ()

    @property
    def id_column(self) -> str:
        return self.schema.names[0]

    @property
    def required(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.optional]

    def key_values(self) -> list[Column]:
        """Return the key expressions for comparison, coalescing optional columns to empty strings."""
        return [
            F.coalesce(name, F.lit("")) if name in self.optional else F.col(name)
            for name in self.key
        ]


CONSTRAINTS = {
    "calls": Constraints(
        CALLS, ("rssi", "loss_rate", "cbridge"), "natural key", CALL_KEY
    ),
    "ingest_log": Constraints(INGEST_LOG),
    "registry_history": Constraints(
        REGISTRY_HISTORY, OPTIONAL_DETAILS, "content", USER_CONTENT
    ),
}


def audit_tables(
    calls: DataFrame, ingest_log: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the number of violating rows per `table_name` and `rule`."""
    call_rules = {
        "peer_id is the id in source_peer": _id_matches_label("peer_id", "source_peer"),
        "radio_id is the id in source_radio": _id_matches_label(
            "radio_id", "source_radio"
        ),
    }
    history_rules = {
        "callsign is not too long": F.length("callsign") <= MAX_CALLSIGN_LENGTH
    }
    return (
        _audit_table("calls", calls, call_rules)
        .union(_audit_table("ingest_log", ingest_log, {}))
        .union(_audit_table("registry_history", history, history_rules))
    )


def _audit_table(
    table_name: str, df: DataFrame, table_rules: Mapping[str, Column]
) -> DataFrame:
    """Count violations using one scan for all row-level rules and one aggregation per unique key."""
    constraints = CONSTRAINTS[table_name]
    rules = {**_not_null_rules(constraints.required), **table_rules}
    counts = df.agg(
        *(F.count_if(~condition).alias(rule) for rule, condition in rules.items())
    )
    violations = counts.unpivot([], list(rules), "rule", "n_violations")

    unique_keys = {constraints.id_column: [F.col(constraints.id_column)]}
    if constraints.key:
        unique_keys[constraints.key_name] = constraints.key_values()
    for key_name, columns in unique_keys.items():
        n_duplicates = F.zeroifnull(F.sum(F.col("count") - 1))
        key_violations = (
            df.groupBy(*columns)
            .count()
            .agg(F.lit(f"{key_name} is unique"), n_duplicates)
        )
        violations = violations.union(key_violations)
    return violations.select(F.lit(table_name).alias("table_name"), "*")


def _not_null_rules(columns: Sequence[str]) -> dict[str, Column]:
    return {f"{name} is filled": F.isnotnull(name) for name in columns}


def _id_matches_label(id_column: str, label_column: str) -> Column:
    return id_in_label(F.col(label_column)).eqNullSafe(F.col(id_column))
