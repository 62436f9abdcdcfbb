"""DataFrame helpers that run no Python on the executors."""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    from_json,
    inline,
    lit,
    transform,
)
from pyspark.sql.types import ArrayType, StructField, StructType


def temp_column_name() -> str:
    """Return a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing input columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would recompute it for each use in an array function."""
    return transform(array(value), func)[0]


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as a literal."""
    struct = StructType.fromDDL(schema)
    columns_json = json.dumps(
        {name: [row[index] for row in rows] for index, name in enumerate(struct.names)}
    )
    parsed = from_json(
        lit(columns_json),
        StructType([StructField(f.name, ArrayType(f.dataType)) for f in struct]),
    )
    arrays = spark.range(1, numPartitions=1).select(inline(array(parsed)))
    return arrays.select(inline(arrays_zip(*struct.names)))


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute ``df.groupBy(key).agg(...)`` for joining back to data that may be skewed on ``key``.

    Adaptive execution splits a skewed key only if both sides are shuffled for the join. The key is therefore output
    as an aggregate of itself, which prevents the planner from reusing the aggregation's partitioning.
    """
    return (
        df.groupBy(col(key).alias("_group"))
        .agg(F.min(key).alias(key), *aggregates)
        .drop("_group")
    )
