"""Test helpers for comparing results and writing small input tables."""

import io
import math
import tarfile
import threading
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from riskward.catalog import load_sql_statements
from riskward.runtime import files


def read_input(data_dir, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def write_inputs(folder: Path, **tables: pa.Table) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def append_input_file(folder: Path, name: str, rows: pa.Table) -> str:
    """Append a part file to a Parquet table stored as a directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(folder)


def make_tar(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members.items():
            member = tarfile.TarInfo(name)
            member.size = len(content)
            archive.addfile(member, io.BytesIO(content))
    return buffer.getvalue()


def make_archive_table(*contents: bytes | None) -> pa.Table:
    metadata = {"archive_name": "delivery.tar.gz", "fetched_at": datetime(2020, 1, 1)}
    return pa.Table.from_pylist(
        [{"archive_id": i, **metadata, "content": c} for i, c in enumerate(contents)]
    )


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@contextmanager
def _inject_failure(entry: str, publish: bool):
    original_rename = files.rename

    def rename_with_failure(spark, source, target):
        should_fail = entry in target and "_pending" not in target
        if publish or not should_fail:
            original_rename(spark, source, target)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(files, "rename", rename_with_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def fail_before_commit(entry: str):
    """Return a context manager that fails a job just before it commits an output whose path contains ``entry``."""
    return _inject_failure(entry, publish=False)


def fail_after_commit(entry: str):
    """Return a context manager that fails a job just after it commits an output whose path contains ``entry``."""
    return _inject_failure(entry, publish=True)


def replace_columns(table: pa.Table, **columns) -> pa.Table:
    """Return the table with each given column replaced by a constant or a function of ``(row_index, old_value)``."""
    for name, value in columns.items():
        old_values = table[name].to_pylist()
        new_values = (
            [value(*cell) for cell in enumerate(old_values)]
            if callable(value)
            else [value] * len(old_values)
        )
        table = table.set_column(
            table.column_names.index(name), name, pa.array(new_values, table[name].type)
        )
    return table


def run_sql(job: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(load_sql_statements()[job]).to_arrow_table()


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def _is_close(found, expected) -> bool:
    if isinstance(expected, list) and isinstance(found, list):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(expected, float) and isinstance(found, float):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=2e-9)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected


def assert_same_rows(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. The non-double columns must form a unique key."""
    found, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (found, expected)
    )
    assert found.column_names == expected.column_names
    assert found.num_rows == expected.num_rows
    key_cols = [field.name for field in found.schema if "double" not in str(field.type)]
    sorted_rows = (
        sorted(table.to_pylist(), key=lambda row: repr([row[n] for n in key_cols]))
        for table in (found, expected)
    )
    for row, expected_row in zip(*sorted_rows):
        assert all(
            _is_close(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"


def roc_area(scored: pd.DataFrame) -> float:
    deaths = scored.label.sum()
    return (scored.prob.rank() @ scored.label - deaths * (deaths + 1) / 2) / (
        deaths * (len(scored) - deaths)
    )


def dense_matrix(data_dir) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the cases of both cohorts, sorted by split and case ID, and their feature matrix from the reference SQL."""
    cases = (
        run_sql("prepare_feature_matrix", data_dir)
        .to_pandas()
        .sort_values(["split", "case_id"], ignore_index=True)
    )
    return cases.drop(columns="features"), np.vstack(cases.features)


def logistic_weights(features: np.ndarray, labels, c: float = 4) -> np.ndarray:
    """Fit L2-regularized logistic regression on a dense matrix and return the weights, with the intercept last."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([*np.ones(features.shape[1]), 0]) / c
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        prob = logistic_probs(features, weights)
        hessian = design.T * prob * (1 - prob) @ design + penalty
        weights -= 0.7 * np.linalg.solve(
            hessian, design.T @ (prob - np.asarray(labels)) + penalty @ weights
        )
    return weights


def logistic_probs(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((features @ weights[:-1] + weights[-1]) / 2)) / 2


def measure_shuffle_bytes(spark, action) -> int:
    """Return the total size in bytes of the shuffle files written while ``action`` runs in a local session."""
    local_dir = Path(spark.conf.get("spark.local.dir"))
    sizes = {}
    finished = threading.Event()
    existing_files = set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))

    def record_new_files() -> None:
        for path in (
            set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))
            - existing_files
            - sizes.keys()
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size

    def poll() -> None:
        while not finished.wait(0.3):
            record_new_files()

    (poll_thread := threading.Thread(target=poll)).start()
    try:
        action()
    finally:
        finished.set()
        poll_thread.join()
    record_new_files()
    assert sizes, "no shuffle files were found"
    return sum(sizes.values())


def measure_peak_shuffle_bytes(spark, action) -> int:
    """Return the peak disk usage in bytes of the shuffle files written while ``action`` runs in a local session."""
    local_dir = Path(spark.conf.get("spark.local.dir"))
    totals = []
    existing_files = set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))
    with ThreadPoolExecutor(1) as pool:
        future, finished = pool.submit(action), False
        while not finished:
            finished = bool(wait([future], 0.1).done)
            totals.append(0)
            for path in (
                set(local_dir.glob("blockmgr-*/*/shuffle_*.data")) - existing_files
            ):
                with suppress(FileNotFoundError):
                    totals[-1] += path.stat().st_size
        future.result()
    assert max(totals), "no shuffle files were found"
    return max(totals)
