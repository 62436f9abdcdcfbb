"""Tests that streaming results match batch results regardless of arrival order, batching or interruptions."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.streaming import StreamingQuery

from riskward.catalog import jobs
from riskward.plans.revisions import merge_case_revisions
from tests.support import (
    assert_same_rows,
    append_input_file,
    read_input,
    run_sql,
    write_inputs,
)


def split_randomly(table, num_splits: int) -> list:
    return [
        table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(0).permutation(len(table)), num_splits
        )
    ]


def test_patients_are_scored_exactly_once_across_restarts(spark, sample_dir, tmp_path):
    static_tables = {
        name: read_input(sample_dir, name) for name in ("training_cases", "model_terms")
    }
    data_dir = write_inputs(tmp_path / "in", **static_tables)
    for batch in split_randomly(read_input(sample_dir, "holdout_cases"), 3):
        append_input_file(tmp_path / "in", "holdout_cases", batch)
        result = jobs()["stream_triage_scoring"](spark, data_dir, tmp_path / "out")
    assert_same_rows(result, run_sql("stream_triage_scoring", sample_dir))


def test_stream_config_does_not_leak_into_session(
    spark, tiny_dir, tmp_path, monkeypatch
):
    shuffle_partitions = []
    original_await = StreamingQuery.awaitTermination

    def spy_await(query):
        shuffle_partitions.append(spark.conf.get("spark.sql.shuffle.partitions"))
        original_await(query)

    monkeypatch.setattr(StreamingQuery, "awaitTermination", spy_await)
    jobs()["stream_daily_confusion"](spark, tiny_dir, tmp_path)
    assert (
        shuffle_partitions == ["8"]
        and len(list((tmp_path / "progress/state/0").glob("[0-9]*"))) == 4
    )
