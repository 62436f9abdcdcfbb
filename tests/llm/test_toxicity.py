"""Tests for toxicity scoring. All toxic terms used here are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from riskward.llm import jobs, toxicity
from riskward.llm.kneser_ney import BackoffLevel, Smoothing
from riskward.llm.toxicity import ToxicityModel
from riskward.runtime.small import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support import replace_columns, read_input, write_inputs


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


def make_text_with_expressions(seed, *expressions: str) -> str:
    rng = random.Random(seed)
    words = prose(seed, 100).split()
    for expression in expressions:
        words.insert(rng.randrange(len(words)), expression)
    return " ".join(words)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_input(sample_dir, "labels")
    scored = collect_by_id(jobs.score_toxicity(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    is_held_out = [
        scored[doc_id]["held_out"] for doc_id in labels["doc_id"].to_pylist()
    ]
    is_correct = [
        scored[row["doc_id"]]["predicted"] == row["toxic"]
        for row in labels.filter(is_held_out).to_pylist()
    ]
    assert np.mean(is_correct) > 0.96
    flipped = replace_columns(
        labels, toxic=lambda i, label: 1 - label if is_held_out[i] else label
    )
    masked = replace_columns(
        read_input(sample_dir, "documents"), lang=None, source=None
    )
    rescored = collect_by_id(
        jobs.score_toxicity(
            spark, write_inputs(tmp_path, documents=masked, labels=flipped)
        )
    )
    assert all(
        rescored[doc_id]["score"] == pytest.approx(row["score"])
        for doc_id, row in scored.items()
    )


def test_detects_unseen_variants_and_toxic_phrases_of_benign_words(spark):
    def make_text(doc_id: int) -> str:
        toxic_terms = (
            [f"grawlix{doc_id}a", f"grawlix{doc_id}b"]
            if doc_id % 8
            else ["big toad"] * 3
        )
        return make_text_with_expressions(
            doc_id,
            "big",
            "toad",
            "big",
            "toad",
            *(toxic_terms if doc_id % 4 == 0 else ()),
        )

    docs_df = documents(spark, [*map(make_text, range(600)), *EDGE_CASE_TEXTS])
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in [*range(400), 0, 1]]
    labels_df = make_labels_df(spark, [*label_rows, (None, 1), (600, 0), (601, None)])
    scored = collect_by_id(ToxicityModel.fit(docs_df, labels_df).score(docs_df))
    assert [
        doc_id
        for doc_id in sorted(scored)
        if doc_id >= 400 and scored[doc_id]["predicted"]
    ] == list(range(400, 600, 4))
    assert scored[600]["margin"] == scored[601]["margin"] == 0 and all(
        0 <= row["score"] <= 1 for row in scored.values()
    )


def test_backoff_level_sums_to_one_and_discounts_counts():
    counts = {"count_0": [90, 9, 0], "count_1": [10, 1, 30]}
    ngrams = pa.table(
        {
            "context": [7] * 3,
            "key": [0, 1, 2],
            **counts,
            "docs_0": [80, 9, 0],
            "docs_1": [9, 1, 8],
        }
    )
    contexts = pa.table({"context": [7], "count_0": [101], "count_1": [42]})
    level = BackoffLevel.estimate(
        ngrams, contexts, np.array([100, 10]), Smoothing(strength=0)
    )
    seen_probs, unseen_probs = (
        level.probabilities(np.arange(5), np.full((5, 2), 0.2), np.full(5, c))
        for c in (7, 8)
    )
    assert seen_probs.sum(axis=0) == pytest.approx(
        [1, 1]
    ) and unseen_probs == pytest.approx(0.2)
    backoff_weight = (3 + 2 * 0.75) / 113
    assert seen_probs[0, 0] == pytest.approx(99.25 / 113 + backoff_weight * 0.2)
    assert seen_probs[2] == pytest.approx(
        [backoff_weight * 0.2, 29.25 / 42 + 12.75 / 42 * backoff_weight * 0.2]
    )


def test_training_sample_respects_size_limit_and_reweights_downsampled_class(spark):
    texts_df = documents(spark, [f"{i:072}" for i in range(500)]).selectExpr(
        "doc_id AS id", "binary(text) AS text"
    )
    sample_df = toxicity._sample_by_class(
        texts_df, texts_df.selectExpr("id", "int(id < 20) AS label"), 40 * 200
    )
    assert sorted(sample_df.groupBy("label", "weight").count().collect()) == [
        (0, 12.0, 40),
        (1, 1.0, 20),
    ]


@pytest.mark.parametrize(
    "labels, predicted",
    [([], 0), ([(0, 0), (11, 0)], 0), ([(n, 1) for n in range(7)], 1)],
)
def test_prediction_is_constant_when_classes_are_missing(spark, labels, predicted):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    scored_df = ToxicityModel.fit(docs_df, make_labels_df(spark, labels)).score(docs_df)
    assert {row.predicted for row in scored_df.collect()} == {predicted}
