"""Row numbers and running totals within groups of any size.

A window function processes each group in a single task. To avoid skew, rows are instead range-partitioned by group
and sort key, which splits large groups evenly. Each partition is processed independently and then offset by the
totals of the preceding partitions, using a table with about one row per partition and group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from riskward.operators.joins import null_safe_join
from riskward.runtime.scratch import checkpoint
from riskward.runtime.small import broadcast_if_small

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_col: str = "_rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark limits each group to ``n`` rows per map task before the shuffle, so this is safe for skewed groups.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to ensure all later reads see the same partitions.
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    id_cols = {"_piece": spark_partition_id(), "_serial": monotonically_increasing_id()}
    return checkpoint(sorted_df.withColumns(id_cols))


def _cross_partition_window(group_cols: Sequence[str]):
    return Window.partitionBy(*group_cols or [lit(0)]).orderBy("_piece")


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group and the group size ``group_rows``. The order must have no ties."""
    partitioned_df = _range_partition(df, group_cols, order_by)
    sizes_df = partitioned_df.groupBy("_piece", *group_cols).agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    offset_window = _cross_partition_window(group_cols)
    group_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = sizes_df.select(
        "_piece",
        *group_cols,
        (F.sum("_rows").over(offset_window) - 1 - col("_last")).alias("_shift"),
        F.sum("_rows").over(group_window).alias("group_rows"),
    )
    joined_df = null_safe_join(
        partitioned_df, broadcast_if_small(offsets_df), ["_piece", *group_cols]
    )
    return joined_df.selectExpr("*", "_serial + _shift AS position").drop(
        "_piece", "_serial", "_shift"
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the running total, group total and next value for each of ``value_cols``. The order must have no ties.

    ``<name>_through`` is the group's running total including the current row, ``<name>_total`` is the group total,
    and ``<name>_next`` is the value in the group's next row.
    """
    partitioned_df = _range_partition(df, group_cols, order_by)
    offset_window = _cross_partition_window(group_cols)
    group_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_window = Window.partitionBy("_piece", *group_cols).orderBy("_serial")
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    agg_exprs, offset_exprs, output_cols = [], [], {}
    for name in value_cols:
        sum_col, first_col, offset_col, next_col = (
            f"_{prefix}_{name}" for prefix in ("sum", "first", "before", "after")
        )
        agg_exprs += [
            F.sum(name).alias(sum_col),
            min_by(name, "_serial").alias(first_col),
        ]
        offset_exprs += [
            (F.sum(sum_col).over(offset_window) - col(sum_col)).alias(offset_col),
            lead(first_col).over(offset_window).alias(next_col),
            F.sum(sum_col).over(group_window).alias(f"{name}_total"),
        ]
        output_cols[f"{name}_through"] = col(offset_col) + F.sum(name).over(
            running_window
        )
        output_cols[f"{name}_next"] = coalesce(lead(name).over(local_window), next_col)

    offsets_df = (
        partitioned_df.groupBy("_piece", *group_cols)
        .agg(*agg_exprs)
        .select("_piece", *group_cols, *offset_exprs)
    )
    joined_df = null_safe_join(
        partitioned_df, broadcast_if_small(offsets_df), ["_piece", *group_cols]
    ).withColumns(output_cols)
    return joined_df.select(
        *df.columns, *output_cols, *(f"{name}_total" for name in value_cols)
    )
