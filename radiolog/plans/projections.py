"""Helpers for building projections and literals."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from radiolog.schemas import LONG, TIME


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that a downstream filter does not re-evaluate them.

    Predicate pushdown inlines projected expressions into the filter, which evaluates them again for
    every reference. The optimizer cannot push the filter below the generator used here.
    """
    return df.withColumns(columns).select(
        *df.columns, F.inline(F.array(F.struct(*columns)))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def array_literal(values: list, element_type: DataType) -> Column:
    """Build an array literal, sent to the JVM in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(values)), ArrayType(element_type))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order and cast them to its types."""
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def create_literal_df(
    spark: SparkSession, rows: list[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame without a Python worker. Pass timestamps as epoch microseconds."""
    json_schema = StructType(
        [
            StructField(f.name, LONG if f.dataType == TIME else f.dataType)
            for f in schema
        ]
    )
    values = array_literal(
        [dict(zip(schema.names, row, strict=True)) for row in rows], json_schema
    )
    columns = [
        F.timestamp_micros(f.name).alias(f.name) if f.dataType == TIME else f.name
        for f in schema
    ]
    return spark.range(1, numPartitions=1).select(F.inline(values)).select(*columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)
