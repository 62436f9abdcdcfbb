"""Value counts, modes and integer encoding for categorical columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, get

from riskward.functions.literals import sql_list
from riskward.operators.columns import melt, name_features
from riskward.operators.joins import lookup_join
from riskward.operators.ranking import add_row_numbers
from riskward.runtime.scratch import checkpoint
from riskward.runtime.small import collect_if_small, array_literal, create_local_df
from riskward.schema import CASE_ID
from riskward.sources.workspace import Workspace

# Columns with at most this many categories are encoded with an array literal lookup to avoid a join.
MAX_INLINE_CATEGORIES = 64


def count_categories(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the ``rows`` per ``feature`` and ``value``, including nulls, and sum the ``sum_cols``."""
    long_df = melt(df, columns, [*group_cols, *sum_cols], "string")
    sums = [F.sum(name).alias(name) for name in sum_cols]
    return name_features(
        long_df.groupBy(*group_cols, "feature", "value").agg(
            count("*").alias("rows"), *sums
        ),
        columns,
    )


@dataclass(frozen=True)
class ColumnCategories:
    """Category metadata for one column. ``values`` is None when there are too many to collect."""

    size: int
    mode: str | None
    mode_code: int | None
    values: list[str] | None

    @classmethod
    def of(cls, counts: Mapping[str, int]) -> ColumnCategories:
        values = sorted(counts)
        mode = max(values, key=counts.get, default=None)
        return cls(len(values), mode, values.index(mode) if values else None, values)


@dataclass(frozen=True)
class CategoryDictionary:
    """Codes 0, 1, 2, ... for each column's values in code point order, and each column's mode.

    High-cardinality columns store their values in ``unlisted``, a DataFrame that is never collected to the driver.
    """

    columns: Mapping[str, ColumnCategories]
    unlisted: DataFrame | None = None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> CategoryDictionary:
        counts_df = checkpoint(
            count_categories(df, columns).filter("value IS NOT NULL")
        )
        collected, unlisted, high_cardinality = collect_if_small(counts_df), None, {}
        if collected is None:
            codes_df = add_row_numbers(
                counts_df, ["feature"], ["value"]
            ).withColumnRenamed("position", "code")
            is_low_cardinality = col("group_rows") <= MAX_INLINE_CATEGORIES
            collected = codes_df.filter(is_low_cardinality).toArrow()
            mode_expr = expr("min_by(struct(value, code), struct(-rows, code))")
            summary = (
                codes_df.filter(~is_low_cardinality)
                .groupBy("feature", "group_rows")
                .agg(mode_expr)
                .collect()
            )
            high_cardinality = {
                feature: ColumnCategories(size, *mode, None)
                for feature, size, mode in summary
            }
            unlisted = codes_df.filter(~is_low_cardinality).select(
                "feature", "code", "value"
            )
        counts = defaultdict(dict)
        for row in collected.to_pylist():
            counts[row["feature"]][row["value"]] = row["rows"]
        return cls(
            {
                name: high_cardinality.get(name) or ColumnCategories.of(counts[name])
                for name in columns
            },
            unlisted,
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the full dictionary as a DataFrame of ``feature``, ``code`` and ``value``."""
        entries = (
            (name, *entry)
            for name, meta in self.columns.items()
            for entry in enumerate(meta.values or ())
        )
        local_df = create_local_df(
            spark, entries, "feature string, code bigint, value string"
        )
        return (
            local_df if self.unlisted is None else local_df.unionByName(self.unlisted)
        )

    def encode(self, df: DataFrame, id_col: str = CASE_ID) -> DataFrame:
        """Add ``<column>_code`` for each column. The code is null for missing and unseen values."""
        inline_codes = {}
        for name, meta in self.columns.items():
            code_col = f"{name}_code"
            value_sql = f"string(`{name}`)"
            if meta.values is None:
                lookup_df = (
                    self.unlisted.filter(col("feature") == name)
                    .select("code", "value")
                    .toDF(code_col, "_text")
                )
                df = lookup_join(
                    df.withColumn("_text", expr(value_sql)),
                    lookup_df,
                    ["_text"],
                    id_col,
                ).drop("_text")
            elif meta.size > MAX_INLINE_CATEGORIES:
                lookup_df = create_local_df(
                    df.sparkSession,
                    enumerate(meta.values),
                    f"`{code_col}` bigint, _text string",
                )
                df = df.join(
                    broadcast(lookup_df), expr(f"_text = {value_sql}"), "left"
                ).drop("_text")
            else:
                inline_codes[code_col] = expr(
                    f"nullifzero(array_position(array{sql_list(meta.values)}, {value_sql})) - 1"
                )
        return df.withColumns(inline_codes)

    def fill_from_codes(
        self, df: DataFrame, codes: Mapping[str, Column], id_col: str = CASE_ID
    ) -> DataFrame:
        """Fill the nulls of each column in ``codes`` by decoding the given code."""
        filled_cols, joined_df = {}, df
        for name, code in codes.items():
            meta, value = self.columns[name], f"_{name}_value"
            if meta.values is None:
                lookup_df = (
                    self.unlisted.filter(col("feature") == name)
                    .select("code", "value")
                    .toDF("_code", value)
                )
                joined_df = lookup_join(
                    joined_df.withColumn("_code", code.cast("long")),
                    lookup_df,
                    ["_code"],
                    id_col,
                )
            else:
                value = get(array_literal(meta.values, "string"), code)
            filled_cols[name] = coalesce(name, value)
        return joined_df.withColumns(filled_cols).select(*df.columns)

    def without_empty_columns(self) -> CategoryDictionary:
        return CategoryDictionary(
            {name: meta for name, meta in self.columns.items() if meta.size},
            self.unlisted,
        )

    def fill_gaps(self, df: DataFrame) -> DataFrame:
        """Fill nulls with the column's mode, breaking ties by the smallest value."""
        return df.fillna(
            {name: meta.mode for name, meta in self.columns.items() if meta.size}
        )

    def save(self, workspace: Workspace) -> None:
        if self.unlisted is not None:
            workspace.write("unlisted_categories", self.unlisted)
        workspace.write_json(
            "categories", {name: asdict(meta) for name, meta in self.columns.items()}
        )

    @classmethod
    def load(cls, workspace: Workspace) -> CategoryDictionary:
        columns = {
            name: ColumnCategories(**meta)
            for name, meta in workspace.read_json("categories").items()
        }
        return cls(
            columns,
            (
                workspace.read("unlisted_categories")
                if workspace.has("unlisted_categories")
                else None
            ),
        )
