"""Cogroup probe rows with reference rows by cell, such as queries with donors or cases with subtrees.

Callers bound the reference rows per cell, but the probe side can be arbitrarily skewed. Each cell's probe rows are
therefore salted into bounded shards (the ``lane`` column), and its reference rows are replicated to each shard.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from riskward.runtime.parallel import shuffle_partition_count, task_count
from riskward.runtime.scratch import checkpoint
from riskward.runtime.small import collect_if_small, create_local_df, with_join_hint
from riskward.runtime.tasks import TASK_WAVES, map_cogrouped_shards

# Minimum and maximum probe rows per shard.
SHARD_ROWS = (500, 200_000)

# Reference rows needed in more shards than this are replicated in two steps, so no single task writes every copy.
COPIES_PER_STEP = 64


def cogroup_by_cell(
    probe_df: DataFrame,
    reference_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    weight_expr: str = "1",
) -> DataFrame:
    """Run ``func(probes, references)`` on each shard of each ``cell`` that has probes. Probe rows must be distinct.

    If a row represents several probes, the SQL expression ``weight_expr`` gives their count.
    """
    shard_ranges, num_shards, max_cell_shards = _plan_shards(probe_df, weight_expr)
    data_cols = "* EXCEPT (_first, _last)"
    salted = probe_df.join(shard_ranges, "cell").selectExpr(
        data_cols, "_first + pmod(xxhash64(*), _last - _first + 1) AS lane"
    )
    reference_df = reference_df.join(shard_ranges, "cell")
    if max_cell_shards > COPIES_PER_STEP:
        reference_df = reference_df.withColumn(
            "_first", expr(f"explode(sequence(_first, _last, {COPIES_PER_STEP}))")
        )
        reference_df = reference_df.withColumn(
            "_last", expr(f"least(_last, _first + {COPIES_PER_STEP - 1})")
        )
        reference_df = reference_df.repartition(
            shuffle_partition_count(probe_df.sparkSession), "cell", "_first"
        )
    return map_cogrouped_shards(
        salted,
        reference_df.selectExpr(data_cols, "explode(sequence(_first, _last)) AS lane"),
        num_shards,
        func,
        schema,
    )


def _plan_shards(probe_df: DataFrame, weight_expr: str) -> tuple[DataFrame, int, int]:
    """Return each cell's shard range (``_first``, ``_last``), the total shard count and the maximum shards per cell."""
    spark = probe_df.sparkSession
    counts_df = probe_df.groupBy("cell").agg(F.sum(expr(weight_expr)).alias("count"))
    if (collected := collect_if_small(counts_df)) is None:
        shard_ranges = counts_df.selectExpr(
            "cell", "cell AS _first", f"cell + (count - 1) div {SHARD_ROWS[1]} AS _last"
        )
        shard_ranges = checkpoint(shard_ranges)
        return (
            with_join_hint(shard_ranges),
            TASK_WAVES * shuffle_partition_count(spark),
            shard_ranges.selectExpr("max(_last - _first) + 1").first()[0],
        )
    counts = dict(zip(collected["cell"].to_pylist(), collected["count"].to_pylist()))
    rows_per_shard = sum(counts.values()) / task_count(
        spark, sum(counts.values()), *SHARD_ROWS
    )
    range_rows, num_shards, max_cell_shards = [], 0, 0
    for cell, count in sorted(counts.items()):
        cell_shards = math.ceil(count / rows_per_shard)
        range_rows.append((cell, num_shards, num_shards + cell_shards - 1))
        num_shards = num_shards + cell_shards
        max_cell_shards = max(max_cell_shards, cell_shards)
    return (
        broadcast(
            create_local_df(
                spark, range_rows, "cell bigint, _first bigint, _last bigint"
            )
        ),
        num_shards,
        max_cell_shards,
    )
