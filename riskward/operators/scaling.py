"""Summary statistics and standardisation for numeric columns. Null and NaN are both treated as missing."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, expr, isnull, stddev_pop, when

from riskward.functions.literals import sql_double
from riskward.functions.numbers import observed, is_non_constant
from riskward.operators.columns import melt
from riskward.sources.workspace import Workspace


def melt_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns with ``melt``, normalising NaN to null in the ``value`` column."""
    return melt(df, columns, keep, "double").withColumn("value", observed("value"))


def value_statistics() -> list[Column]:
    """Return aggregates for ``melt_numeric`` output. A constant column gets its exact value as mean, and std 0."""
    return [
        count("value").alias("present"),
        count_if(isnull("value")).alias("missing"),
        when(is_non_constant("value"), avg("value"))
        .otherwise(F.min("value"))
        .alias("mean"),
        when(is_non_constant("value"), stddev_pop("value"))
        .when(count("value") > 0, 0.0)
        .alias("std"),
    ]


@dataclass(frozen=True)
class ColumnStatistics:
    """A column's counts, mean, population standard deviation and maximum absolute value (``largest``)."""

    present: int = 0
    missing: int = 0
    mean: float | None = None
    std: float | None = None
    largest: float | None = None

    def after_mean_fill(self) -> ColumnStatistics:
        """Return the statistics adjusted for mean imputation, which reduces the standard deviation."""
        if not self.present:
            return self
        return replace(
            self, std=self.std * math.sqrt(self.present / (self.present + self.missing))
        )


@dataclass(frozen=True)
class Scaler:
    """Standardises numeric columns using statistics fitted on the training set."""

    columns: Mapping[str, ColumnStatistics]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        stats_df = (
            melt_numeric(df, columns)
            .groupBy("feature")
            .agg(*value_statistics(), F.max(F.abs("value")))
        )
        stats_by_index = {
            index: ColumnStatistics(*stats) for index, *stats in stats_df.collect()
        }
        return cls(
            {
                name: stats_by_index.get(index, ColumnStatistics())
                for index, name in enumerate(columns)
            }
        )

    def after_mean_fill(self) -> Scaler:
        return Scaler(
            {name: stats.after_mean_fill() for name, stats in self.columns.items()}
        )

    def scaled(self, gap: float | None = None) -> dict[str, Column]:
        """Return ``(value - mean) / std`` per column, or ``gap`` if missing. Constant columns are divided by 1."""
        template = "coalesce((nanvl(double(`{}`), null) - {}) / {}, {})"
        return {
            name: expr(
                template.format(
                    name, *map(sql_double, (stats.mean, stats.std or 1.0, gap))
                )
            )
            for name, stats in self.columns.items()
        }

    def save(self, workspace: Workspace) -> None:
        workspace.write_json(
            "scaling", {name: asdict(stats) for name, stats in self.columns.items()}
        )

    @classmethod
    def load(cls, workspace: Workspace) -> Scaler:
        return cls(
            {
                name: ColumnStatistics(**stats)
                for name, stats in workspace.read_json("scaling").items()
            }
        )
