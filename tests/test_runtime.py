"""Tests for the runtime utilities that balance load and run jobs safely on a cluster."""

import os
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from riskward import cli
from riskward.operators.ranking import add_running_totals, top_n_per_group
from riskward.runtime import blocks, cells, small, tasks
from riskward.runtime.scratch import get_scratch_folder


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame in which half of the rows have a null key."""
    return spark.range(8_000).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id % 50) AS key", "id % 7 AS amount"
    )


def max_partition_size(df) -> int:
    return max(df.rdd.glom().map(len).collect())


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    top_n_per_group(skewed, ["key"], ["id"], 5).explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]


def test_reloaded_package_is_shipped_under_new_name(spark, monkeypatch):
    tasks.ship_package(spark)
    monkeypatch.setattr(tasks, "_shipped_to", set())
    tasks.ship_package(spark)
    names = [path.rpartition("/")[2] for path in spark.sparkContext.listFiles]
    assert len(set(names)) == len(names) > 1


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_folder(cluster_session)


@pytest.mark.parametrize(
    "job, table", [("null_profile", "result"), ("clean_case_cohort", "cohort")]
)
def test_cli_runs_job(spark, tiny_dir, tmp_path, capsys, job, table):
    cli.main([job, "--data", tiny_dir, "--output", str(tmp_path), "--show", "40"])
    assert (
        "case_id" in capsys.readouterr().out
        and spark.read.parquet(str(tmp_path / table)).count()
    )


def broadcast_columns(df, capsys) -> str:
    """Return the text of the plan's BroadcastExchange nodes, which lists the broadcast columns."""
    df.explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")[1:]
    return " ".join(node for node in plan_nodes if ") BroadcastExchange" in node)


def test_running_totals_do_not_broadcast_rows_with_many_groups(
    skewed, monkeypatch, capsys
):
    monkeypatch.setattr(small, "COLLECT_ROWS", 3)
    broadcasts = broadcast_columns(
        add_running_totals(skewed, ["key"], ["id"], ["amount", "id"]), capsys
    )
    assert "amount_total#" in broadcasts and "_serial#" not in broadcasts


def test_cogroup_does_not_broadcast_build_side_with_many_cells(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(small, "COLLECT_ROWS", 3)
    probe_df = spark.range(8_000).selectExpr("id", "id % 40 AS cell")
    build_df = spark.range(40).selectExpr(
        "id AS cell", "repeat(string(id), 1000) AS model"
    )
    result = cells.cogroup_by_cell(
        probe_df, build_df, lambda probe_rows, build_rows: probe_rows, "id bigint"
    )
    assert "model#" not in broadcast_columns(result, capsys) and result.count() == 8_000


def test_large_partial_sums_are_reduced_on_executors(spark):
    class PartialSum(int):
        def __add__(self, other):
            assert os.getpid() != driver_pid
            return PartialSum(int(self) + int(other))

    driver_pid = os.getpid()
    tasks.ship_package(spark)
    numbers = spark.sparkContext.parallelize(range(24), 12)
    assert blocks.sum_blocks(numbers, lambda number: [PartialSum(number)], 250_000) == [
        276
    ]
