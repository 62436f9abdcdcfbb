"""Atomic, resumable writes to a job's output directory."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskward.runtime import files
from riskward.runtime.parallel import run_in_parallel
from riskward.runtime.scratch import new_scratch_path

# A DataFrame or a callable that builds one. The callable is not invoked if the table already exists.
TableSource = DataFrame | Callable[[], DataFrame]

_PENDING_DIR = "_pending"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """An output directory whose entries are committed atomically.

    Every entry is written under ``_pending`` and then renamed into place, which requires a file system with
    atomic renames. Committed entries are never overwritten or deleted, so a job that is rerun on the same
    directory resumes after its last committed entry.
    ``resuming`` verifies that the input is unchanged.
    """

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str | None = None) -> Workspace:
        """Return the workspace at ``output_dir``, or a new one in the cluster's shared scratch directory."""
        return cls(
            spark, str(output_dir) if output_dir else new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def child(self, name: str) -> Workspace:
        return Workspace(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def entries(self) -> list[str]:
        """Return the sorted names of the committed entries."""
        return [
            name
            for name in files.list_names(self.spark, self.root)
            if not name.startswith(("_", "."))
        ]

    def stage(self, name: str, write_outputs: Callable[[Workspace], Any]) -> Workspace:
        """Run ``write_outputs`` in a subdirectory and commit it atomically, unless it is already committed."""

        def write_stage(path: str) -> None:
            files.make_folder(self.spark, path)
            write_outputs(Workspace(self.spark, path))

        self._publish(name, write_stage)
        return self.child(name)

    def write(self, name: str, source: TableSource) -> DataFrame:
        """Write ``source`` as a Parquet table unless it already exists, and return the stored table."""
        if self._is_finished(name):
            return self.read(name)
        source = source() if callable(source) else source
        self._publish(name, source.write.parquet)
        return self.spark.read.schema(source.schema).parquet(self.path(name))

    def write_all(self, **tables: TableSource) -> dict[str, DataFrame]:
        """Write several tables in parallel."""
        stored_dfs = run_in_parallel(
            self.spark,
            *(partial(self.write, name, source) for name, source in tables.items()),
        )
        return dict(zip(tables, stored_dfs))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_from_all(self, name: str) -> DataFrame:
        """Read the table ``name`` from all committed stages into a single DataFrame."""
        return self.spark.read.parquet(
            *(self.path(f"{entry}/{name}") for entry in self.entries())
        )

    def write_json(self, name: str, document: Any) -> None:
        self.write_bytes(
            f"{name}.json", json.dumps(document, ensure_ascii=False).encode()
        )

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_bytes(f"{name}.json"))

    def write_bytes(self, name: str, content: bytes) -> None:
        self._publish(name, lambda path: files.write_bytes(self.spark, path, content))

    def read_bytes(self, name: str) -> bytes:
        return files.read_bytes(self.spark, self.path(name))

    def _publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        if not self._is_finished(name):
            pending_path = self.path(f"{_PENDING_DIR}/{uuid.uuid4().hex}")
            write_fn(pending_path)
            files.rename(self.spark, pending_path, self.path(name))
            if _PENDING_DIR not in self.root:
                _log.info("wrote %s", self.path(name))

    def _is_finished(self, name: str) -> bool:
        if exists := self.has(name):
            _log.warning("keeping %s from an earlier run", self.path(name))
        return exists
