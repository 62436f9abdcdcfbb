"""Parallelism helpers for sizing partitions and running independent Spark actions concurrently."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 12


def cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that should use the whole cluster."""
    return max(cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def task_count(spark: SparkSession, num_rows: int, min_rows: int, max_rows: int) -> int:
    """Return a task count of one per core, adjusted to keep each task between ``min_rows`` and ``max_rows`` rows."""
    return max(
        1, min(cores(spark), num_rows // min_rows), math.ceil(num_rows / max_rows)
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive work if there are fewer partitions than cores. Larger inputs are unchanged."""
    num_partitions = cores(df.sparkSession)
    return (
        df.repartition(num_partitions)
        if df.rdd.getNumPartitions() < num_partitions
        else df
    )


def rebalance_if_small(
    df: DataFrame, num_rows: int, min_rows: int, max_rows: int
) -> DataFrame:
    """Repartition evenly if the rows fit in one task wave. Larger inputs only warrant a shuffle if underpartitioned."""
    num_tasks = task_count(df.sparkSession, num_rows, min_rows, max_rows)
    return (
        df.repartition(num_tasks)
        if num_tasks <= cores(df.sparkSession)
        else ensure_parallelism(df)
    )


def run_in_parallel(
    spark: SparkSession, *actions: Callable, max_workers: int = MAX_CONCURRENT_ACTIONS
) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
