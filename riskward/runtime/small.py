"""Move small datasets between the driver and executors, with size checks on collects and broadcasts."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from riskward.runtime.scratch import checkpoint

COLLECT_ROWS = 20_000
MAX_BROADCAST_BYTES = 32 << 20


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples. Uses Arrow, so reading it requires no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal in one JVM call instead of one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def collect_if_small(rows: DataFrame, max_rows: int | None = None) -> pa.Table | None:
    """Collect the rows as an Arrow table, or return None if they exceed ``max_rows`` (default ``COLLECT_ROWS``)."""
    max_rows = COLLECT_ROWS if max_rows is None else max_rows
    head = rows.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join, hinting a broadcast join if it is small and a sort-merge join otherwise."""
    table = collect_if_small(rows)
    if table is None or table.nbytes > MAX_BROADCAST_BYTES:
        return with_join_hint(checkpoint(rows))
    return broadcast(rows.sparkSession.createDataFrame(table, rows.schema))


def with_join_hint(rows: DataFrame) -> DataFrame:
    """Add a join hint to a materialized DataFrame: broadcast if it fits, otherwise sort-merge.

    Without a hint, Spark estimates sizes from compressed files and may broadcast the larger side.
    """
    return broadcast(rows) if fits_broadcast(rows) else rows.hint("merge")


def fits_broadcast(rows: DataFrame, expansion_factor: int = 1) -> bool:
    """Return whether the size estimated on the cluster, times ``expansion_factor``, fits ``MAX_BROADCAST_BYTES``."""
    row_size_expr = " + ".join(_byte_size_expr(field) for field in rows.schema)
    return (
        rows.selectExpr(f"sum({row_size_expr})").first()[0] or 0
    ) * expansion_factor <= MAX_BROADCAST_BYTES


def _byte_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"16L + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, ArrayType | MapType):
        return f"24L + 12L * greatest(size(`{field.name}`), 0)"
    return "8L"
