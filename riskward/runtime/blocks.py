"""Cache rows as NumPy blocks for iterative training that makes hundreds of passes over the data.

RDDs avoid query planning and row conversion on each pass. They keep their lineage, so lost partitions can be
recomputed.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame

from riskward.runtime.parallel import rebalance_if_small, task_count
from riskward.runtime.tasks import BLOCK_ROWS, map_blocks, freeze_worker_gc

# Minimum and maximum rows per partition.
PARTITION_ROWS = (2_000, 2_000_000)

# Each reduce step merges at most FAN_IN partial sums, or fewer if they would exceed MAX_SUMMED_CELLS elements.
FAN_IN = 32
MAX_SUMMED_CELLS = 8_000_000

# Maximum total elements of partial sums to collect to the driver. Above this, they are reduced on the executors first.
MAX_COLLECTED_CELLS = 100_000


def to_block_rdd(
    df: DataFrame,
    convert: Callable[[pa.Table], Any],
    num_rows: int | None = None,
    order_by: Sequence[Column] = (),
    block_rows: int = BLOCK_ROWS,
) -> RDD:
    """Apply ``convert`` to each block of rows and return a cached RDD. Pass ``num_rows`` to skip counting the rows.

    If ``order_by`` is given, each block holds a contiguous range of the sorted rows.
    """
    num_rows = df.count() if num_rows is None else num_rows
    if order_by:
        num_partitions = task_count(df.sparkSession, num_rows, *PARTITION_ROWS)
        df = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
            *order_by
        )
    else:
        df = rebalance_if_small(df, num_rows, *PARTITION_ROWS)

    def serialize_block(block: pa.Table) -> pa.Table:
        return pa.table({"block": [pickle.dumps(convert(block))]})

    serialized = map_blocks(df, serialize_block, "block binary", block_rows)
    return serialized.rdd.map(lambda row: pickle.loads(row.block)).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def map_with_gc_freeze(rdd: RDD, work: Callable) -> RDD:
    """Like ``rdd.map(work)``, but calls ``freeze_worker_gc`` to reduce GC overhead across many short passes."""
    return rdd.map(partial(_call_with_gc_freeze, work))


def _call_with_gc_freeze(work: Callable, row: Any) -> Any:
    freeze_worker_gc()
    return work(row)


def sum_blocks(
    blocks: RDD, measure: Callable[[Any], Sequence[np.ndarray]], cells: int
) -> Sequence[np.ndarray]:
    """Sum the arrays that ``measure`` returns for each block. ``cells`` estimates their element count per block."""
    fan_in = min(max(MAX_SUMMED_CELLS // cells, 2), FAN_IN)
    sums = map_with_gc_freeze(blocks, measure)
    parts = blocks.getNumPartitions()
    while parts > min(max(MAX_COLLECTED_CELLS // cells, 1), fan_in):
        parts = math.ceil(parts / fan_in)
        sums = (
            sums.mapPartitionsWithIndex(partial(_key_by_partition, parts))
            .reduceByKey(_add_arrays, parts, int)
            .values()
        )
    return sums.reduce(_add_arrays)


def _key_by_partition(
    parts: int, partition: int, sums: Iterable
) -> Iterable[tuple[int, Any]]:
    return ((partition % parts, arrays) for arrays in sums)


def _add_arrays(
    some: Sequence[np.ndarray], others: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [a + b for a, b in zip(some, others)]


def aggregate_by_tree(
    blocks: RDD,
    num_trees: int,
    count: Callable[[Any], Iterable[tuple[int, Any]]],
    merge: Callable,
    finalize: Callable,
) -> dict[int, Any]:
    """Aggregate one level of each tree, shuffling only the counts and collecting only the ``finalize`` results."""
    merged = (
        map_with_gc_freeze(blocks, count)
        .flatMap(iter)
        .reduceByKey(merge, min(num_trees, blocks.getNumPartitions()), int)
    )
    return map_with_gc_freeze(merged, lambda kv: (kv[0], finalize(*kv))).collectAsMap()
