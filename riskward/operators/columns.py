"""Helpers for selecting columns by data type and unpivoting them to long format."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from riskward.functions.literals import sql_list

NUMERIC = "numeric"
CATEGORICAL = "categorical"
DATE = "date"

_TYPES_BY_KIND = {
    NUMERIC: NumericType,
    CATEGORICAL: StringType | BooleanType,
    DATE: DateType | TimestampType | TimestampNTZType,
}


def column_kinds(rows: DataFrame, exclude: Collection[str] = ()) -> dict[str, str]:
    """Classify columns as numeric, categorical or date, in schema order. Columns of other types are omitted."""
    return {
        field.name: kind
        for field in rows.schema
        for kind, types in _TYPES_BY_KIND.items()
        if isinstance(field.dataType, types) and field.name not in exclude
    }


def columns_of_kind(
    rows: DataFrame, kind: str, exclude: Collection[str] = ()
) -> list[str]:
    return [
        name
        for name, column_kind in column_kinds(rows, exclude).items()
        if column_kind == kind
    ]


def melt(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str], value_type: str
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``keep`` columns, the column index as ``feature``, and its ``value``.

    Indices are cheaper to group by than names; ``name_features`` maps them back to names afterwards.
    """
    values = ", ".join(f"{value_type}(`{name}`)" for name in columns)
    return rows.select(
        *keep,
        expr(
            f"posexplode(CAST(array({values}) AS array<{value_type}>)) AS (feature, value)"
        ),
    )


def name_features(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        "feature", expr(f"string(get(array{sql_list(columns)}, feature))")
    )
