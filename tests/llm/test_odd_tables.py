"""Contract tests for all operators and pipeline stages: empty input, duplicate rows, nulls and column name collisions."""

from functools import partial

import pytest
from pyspark.sql.functions import array, lit

import corpus_pipeline
from riskward.llm.decontamination import decontaminate
from riskward.llm.near_duplicates import near_duplicate_groups
from riskward.llm.packing import pack_documents
from riskward.llm.pii import find_personal_data
from riskward.llm.repetition import judge_repetition
from riskward.llm.secret_scan import scan_secrets
from riskward.llm.sharding import assign_shards
from riskward.llm.toxicity import ToxicityModel
from riskward.sources.tables import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    collect_sorted,
)

OPERATORS = [
    "near_duplicates",
    "repetition",
    "packing",
    "sharding",
    "decontamination",
    "secrets",
    "toxicity",
    "pii",
]


@pytest.fixture(scope="module")
def odd(spark):
    return documents(
        spark,
        [*EDGE_CASE_TEXTS, prose("twice"), prose("no id"), prose("twice")],
        [*range(13), 20, None, 20],
    )


def add_conflicting_columns(df):
    return df.withColumns(
        {name: array(lit(name)) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


@pytest.fixture(params=OPERATORS)
def operator(request, spark, tiny_dir, tokenization, forest, tagger):
    labels_df, benchmark_df = (
        add_conflicting_columns(read_table(spark, tiny_dir, name))
        for name in ("labels", "benchmark")
    )
    return {
        "near_duplicates": near_duplicate_groups,
        "repetition": judge_repetition,
        "packing": partial(pack_documents, tokenization=tokenization, capacity=1 << 20),
        "sharding": assign_shards,
        "decontamination": partial(decontaminate, items=benchmark_df),
        "secrets": partial(scan_secrets, forest=forest, path_col="source"),
        "toxicity": lambda docs_df: ToxicityModel.fit(docs_df, labels_df).score(
            docs_df
        ),
        "pii": partial(find_personal_data, tagger=tagger),
    }[request.param]


def test_operators_handle_edge_case_inputs(odd, operator):
    baseline_df = operator(odd)
    wide_df = operator(add_conflicting_columns(odd))
    empty_df = operator(odd.limit(0))
    assert len(rows := collect_sorted(baseline_df)) == odd.count()
    assert collect_sorted(wide_df.select(*baseline_df.columns)) == rows
    assert "text" not in baseline_df.columns or wide_df.first()["dotted.name"] == [
        "dotted.name"
    ]
    assert empty_df.collect() == [] and empty_df.dtypes == baseline_df.dtypes


@pytest.mark.parametrize(
    "name, leaving",
    [
        ("quality_rules", range(10)),
        ("near_dedup", [5, 12, 20]),
        ("decontamination", []),
        ("secret_scan", []),
    ],
)
def test_stages_preserve_schema_and_retained_rows(spark, tiny_dir, odd, name, leaving):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = add_conflicting_columns(odd)
    expected = collect_sorted(docs_df)
    for doc_id in leaving:
        expected.remove(next(row for row in expected if row["doc_id"] == doc_id))
    assert collect_sorted(stage(spark, docs_df, tiny_dir)) == expected
    empty_df = stage(spark, docs_df.limit(0), tiny_dir)
    assert empty_df.collect() == [] and empty_df.dtypes == docs_df.dtypes


def test_final_stage_packs_every_row(spark, tiny_dir, odd):
    assert (
        corpus_pipeline.pack(spark, add_conflicting_columns(odd), tiny_dir)
        .filter("start = 0")
        .count()
        == odd.count()
    )
