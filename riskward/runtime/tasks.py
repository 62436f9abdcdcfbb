"""Run NumPy code on bounded blocks of rows in Spark tasks, using Arrow for data transfer."""

import gc
import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskward.runtime import files
from riskward.runtime.parallel import shuffle_partition_count
from riskward.runtime.scratch import new_scratch_path

BLOCK_ROWS = 65_536

# Spread groups of uneven cost over up to this many tasks per shuffle partition to reduce stragglers.
TASK_WAVES = 6

_shipped_to: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    with _ship_lock:
        app_id = spark.sparkContext.applicationId
        if app_id in _shipped_to:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            folders = [("riskward", resources.files("riskward"))]
            for prefix, folder in folders:
                for entry in folder.iterdir():
                    if entry.is_dir():
                        folders.append((f"{prefix}/{entry.name}", entry))
                    elif entry.name.endswith(".py"):
                        archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
        path = f"{new_scratch_path(spark, 'riskward')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.to_uri(spark, path))
        _shipped_to.add(app_id)


def freeze_worker_gc() -> None:
    """Exclude a Python worker's loaded modules from garbage collection.

    Spark runs GC after every task, and scanning NumPy, pandas and PySpark each time takes longer than a short task.
    """
    _freeze_once(len(sys.modules))


@cache
def _freeze_once(modules: int) -> None:
    gc.freeze()


def extend_schema(schema: StructType, fields_ddl: str) -> StructType:
    """Return a new schema with the fields in ``fields_ddl`` appended."""
    return StructType(schema.fields + StructType.fromDDL(fields_ddl).fields)


def _resolve_output_schema(
    spark: SparkSession, schema: StructType | str
) -> tuple[StructType, Callable]:
    """Return a task's output schema and a function that projects and casts an Arrow table to it."""
    ship_package(spark)
    output_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def cast_to_schema(table: pa.Table) -> pa.Table:
        freeze_worker_gc()
        return table.select(arrow_schema.names).cast(arrow_schema)

    return output_schema, cast_to_schema


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    buffered, remaining = [], block_rows
    for batch in batches:
        while batch.num_rows >= remaining:
            yield pa.Table.from_batches([*buffered, batch[:remaining]])
            buffered = []
            batch = batch[remaining:]
            remaining = block_rows
        buffered.append(batch)
        remaining -= batch.num_rows
    if remaining < block_rows:
        yield pa.Table.from_batches(buffered)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.Table]], Iterable[pa.Table]],
    schema: StructType | str,
    block_rows: int | None = BLOCK_ROWS,
) -> DataFrame:
    """Stream each partition through ``func`` as non-empty blocks of at most ``block_rows`` rows.

    For large rows, pass ``block_rows=None`` to keep Spark's own batches, which are capped by size in bytes.
    """
    output_schema, cast_to_schema = _resolve_output_schema(rows.sparkSession, schema)

    def process_partition(batches):
        for table in func(
            _iter_blocks(batches, block_rows) if block_rows else map(pa.table, batches)
        ):
            yield from cast_to_schema(table).to_batches(BLOCK_ROWS)

    return rows.mapInArrow(process_partition, output_schema)


def map_blocks(
    rows: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``func`` to each block of rows, without a shuffle."""
    return map_partitions(rows, lambda blocks: map(func, blocks), schema, block_rows)


def _group_round_robin(
    rows: DataFrame, group_id: Column, keys: Sequence[str], num_groups: int
) -> GroupedData:
    """Group rows by ``keys``, assigning the groups to partitions round-robin by ``group_id``.

    These groups are small but expensive to compute. Hash partitioning would put several of them on one task,
    and adaptive query execution (AQE) would coalesce their partitions.
    """
    num_partitions = max(
        1, min(num_groups, TASK_WAVES * shuffle_partition_count(rows.sparkSession))
    )
    with_partition_id = rows.withColumn(
        "_partition", pmod(group_id, lit(num_partitions)).cast("int")
    )
    return with_partition_id.repartitionById(num_partitions, "_partition").groupBy(
        "_partition", *keys
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    num_groups: int,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Group by integer ``keys`` and apply ``func`` to each of about ``num_groups`` groups. Callers bound group size."""
    output_schema, cast_to_schema = _resolve_output_schema(rows.sparkSession, schema)
    group_id = col(keys[0]) if len(keys) == 1 else xxhash64(*keys)
    return _group_round_robin(rows, group_id, keys, num_groups).applyInArrow(
        lambda group: cast_to_schema(func(group)), output_schema
    )


def map_cogrouped_shards(
    probe_df: DataFrame,
    reference_df: DataFrame,
    num_shards: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup by ``cell`` and ``lane`` and run ``func(probes, references)`` on each of about ``num_shards`` shards."""
    output_schema, cast_to_schema = _resolve_output_schema(
        probe_df.sparkSession, schema
    )
    empty_table = to_arrow_schema(output_schema).empty_table()
    # Both sides may derive from the same DataFrame; toDF assigns new column IDs to avoid self-join ambiguity.
    left, right = (
        _group_round_robin(
            df.toDF(*df.columns), col("lane"), ["cell", "lane"], num_shards
        )
        for df in (probe_df, reference_df)
    )
    return left.cogroup(right).applyInArrow(
        lambda probes, references: (
            cast_to_schema(func(probes, references)) if probes.num_rows else empty_table
        ),
        output_schema,
    )
