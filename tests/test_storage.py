"""Tests for outputs and stored tables across interruptions and reruns."""

import numpy as np
import pytest
from riskward.plans.cleaning import clean_case_cohort, derive_case_features
from riskward.plans.revisions import merge_case_revisions, refresh_clean_cohort
from riskward.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    read_input,
    run_sql,
    write_inputs,
)


def test_stage_commits_atomically(spark, tmp_path):
    workspace = Workspace.open(spark, tmp_path)

    def fail_halfway(folder):
        folder.write("first", spark.range(1))
        raise InterruptedError

    with pytest.raises(InterruptedError):
        workspace.stage("result", fail_halfway)
    assert workspace.entries() == []
    workspace.stage("result", lambda folder: folder.write("first", spark.range(2)))
    assert workspace.stage("result", fail_halfway).read("first").count() == 2


def test_revision_merge_is_idempotent_and_independent_of_batching(
    spark, tiny_dir, tmp_path
):
    reports = read_input(tiny_dir, "case_reports")
    revisions = read_input(tiny_dir, "case_revisions")
    for batch_id, batch in enumerate(
        [revisions[80:], revisions[:50], revisions[30:90]]
    ):
        data_dir = write_inputs(
            tmp_path / str(batch_id), case_reports=reports, case_revisions=batch
        )
        merged = merge_case_revisions(spark, data_dir, tmp_path / "out")
    assert_same_rows(merged, run_sql("merge_case_revisions", tiny_dir))
    mtimes_before = get_file_mtimes(tmp_path / "out")
    merge_case_revisions(spark, tiny_dir, tmp_path / "out")
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_output_folder_rejects_different_input_settings_or_job(
    spark, tiny_dir, sample_dir, tmp_path
):
    assert (
        clean_case_cohort(spark, tiny_dir, tmp_path).count()
        == clean_case_cohort(spark, tiny_dir, tmp_path).count()
    )
    with pytest.raises(ValueError, match="other case_reports; name a new folder"):
        clean_case_cohort(spark, sample_dir, tmp_path)
    with pytest.raises(ValueError, match="other settings"):
        clean_case_cohort(spark, tiny_dir, tmp_path, stray_outcomes=("died",))
    with pytest.raises(ValueError, match="other job"):
        derive_case_features(spark, tiny_dir, tmp_path)
