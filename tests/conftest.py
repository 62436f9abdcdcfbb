"""Shared fixtures: a local SparkSession and the sample and edge-case datasets."""

import os
from pathlib import Path

import pytest

from riskward.models import groves
from riskward.operators import categories, neighbors
from riskward.runtime import cells, small
from riskward.runtime.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import replace_columns, read_input, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.local.dir": str(tmp_path_factory.mktemp("spark")),
        "spark.sql.shuffle.partitions": "8",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("riskward-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def few_categories_dir(sample_dir, tmp_path_factory) -> str:
    """Write the sample line list with only two categorical columns to impute, to keep chained imputation fast."""
    null_cols = "symptoms admin1 lives_in_hotspot exposure smoker test_type housing report_channel".split()
    table_names = "case_reports", "case_revisions"
    tables = {
        name: replace_columns(read_input(sample_dir, name), **dict.fromkeys(null_cols))
        for name in table_names
    }
    return write_inputs(tmp_path_factory.mktemp("few_categories"), **tables)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def either_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
