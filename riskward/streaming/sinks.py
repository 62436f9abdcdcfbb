"""Streaming sinks that process all available input with exactly-once semantics."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riskward.sources.keyed_table import KeyedTable
from riskward.sources.workspace import Workspace

# Per-case state uses RocksDB so that it does not have to fit in the heap.
# Small state uses few shuffle partitions to avoid writing thousands of files per batch.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


def _run_until_caught_up(
    writer: DataStreamWriter,
    workspace: Workspace,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run a streaming query to completion with the ``availableNow`` trigger.

    A query copies the session config when it starts, so ``settings`` is applied to the session only during startup.
    """
    conf = workspace.spark.conf
    original_settings = {name: conf.get(name) for name in settings or ()}
    try:
        for name in original_settings:
            conf.set(name, settings[name])
        query = (
            writer.option("checkpointLocation", workspace.path("progress"))
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    workspace: Workspace,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    _run_until_caught_up(stream_df.writeStream.foreachBatch(process_batch), workspace)


def append_stream(stream_df: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Append a stream to a Parquet table, and return the table."""
    _run_until_caught_up(
        stream_df.writeStream.format("parquet").option("path", workspace.path(name)),
        workspace,
    )
    return workspace.spark.read.schema(stream_df.schema).parquet(workspace.path(name))


def upsert_stream(
    agg_df: DataFrame,
    workspace: Workspace,
    name: str,
    key_cols: Sequence[str],
    state_conf: Mapping[str, str],
) -> DataFrame:
    """Upsert the groups updated by each micro-batch of a streaming aggregation, and return the table."""
    table = KeyedTable(workspace.child(name), key_cols)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version() == batch_id:
            # This replayed batch is already written, but it must still be evaluated so that Spark commits its state.
            batch_df.write.format("noop").save(mode="append")
        else:
            table.apply(batch_id, batch_df)

    _run_until_caught_up(
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        workspace,
        state_conf,
    )
    return table.read() or workspace.spark.createDataFrame([], agg_df.schema)
