"""Checkpointing and caching of intermediate results that tolerate executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskward.runtime.files import OwnedFolder


def get_scratch_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes when the process ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or _get_temp_folder())
    return sc.getCheckpointDir()


def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="riskward-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch folder."""
    return f"{get_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the scratch folder, truncating its lineage."""
    get_scratch_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, then clean up its upstream shuffle files without waiting for garbage collection."""
    checkpointed = checkpoint(rows)
    # Force a lineage traversal, since Spark only cleans dependencies it has already visited.
    rows.rdd.toDebugString()
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet in the scratch folder and reading it back.

    Unlike a checkpoint, Parquet is compressed, supports column pruning and gives the planner accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterativeCheckpointer:
    """Materializes each iteration of a DataFrame to Parquet. Only the latest version remains readable.

    A checkpoint inherits the planner's size estimate, and every join multiplies estimates. With iterative joins, the
    estimate soon has millions of digits and planning hangs. Reading from Parquet resets it to the actual size.
    """

    def __init__(self):
        self._latest = None

    def store(self, rows: DataFrame) -> DataFrame:
        folder = OwnedFolder(rows.sparkSession, get_scratch_folder(rows.sparkSession))
        rows.write.parquet(path := f"{folder.path}/rows")
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
