import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskward.llm import jobs
from riskward.llm.repetition import judge_repetition
from riskward.llm.suffix_array import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=50))
def test_suffix_array_lcp_and_maximal_repeats_match_brute_force(values):
    values = [*values, 0]
    symbols = np.array(values)
    suffix_order = sorted(range(len(values)), key=lambda start: values[start:])
    assert build_suffix_array(symbols).tolist() == suffix_order
    lcp = [
        len(os.path.commonprefix([values[a:], values[b:]]))
        for a, b in zip(suffix_order, suffix_order[1:])
    ]
    assert build_lcp_array(symbols, np.array(suffix_order)).tolist() == [0, *lcp]
    text = bytes(values)
    spans = {
        (a, b)
        for b in range(len(text))
        for a in range(b)
        if text.find(text[a:b]) != text.rfind(text[a:b])
    }
    maximal_repeats = sorted(
        (a, b - a) for a, b in spans if not {(a - 1, b), (a, b + 1)} & spans
    )
    assert list(zip(*find_maximal_repeats(symbols))) == maximal_repeats


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    actual = collect_by_id(jobs.report_repetition(spark, sample_dir))
    assert all(
        brute_force.repetition(text).items() <= actual[doc_id].items()
        for doc_id, text in sample_texts.items()
    )


def test_edge_case_texts_match_brute_force(spark):
    actual = collect_by_id(judge_repetition(documents(spark, EDGE_CASE_TEXTS)))
    assert all(
        brute_force.repetition(text).items() <= actual[i].items()
        for i, text in enumerate(EDGE_CASE_TEXTS)
    )
    assert [doc_id for doc_id in sorted(actual) if actual[doc_id]["kept"]] == [
        10,
        11,
        12,
    ]
    assert actual[7]["longest_repeat"] == 29_999


def test_enforces_longest_repeat_and_character_coverage_thresholds(spark):
    def make_text(repeat: str, gap_words: int) -> str:
        return f"{repeat} first {prose('middle', gap_words - 2)} last {repeat}"

    texts = [
        make_text(prose(0, 200), 4_000),
        make_text(prose(0, 201), 4_000),
        make_text(" ".join(c * 30 for c in "abcde"), 90),
    ]
    actual = collect_by_id(judge_repetition(documents(spark, texts)))
    assert not any(row["base_failed"] for row in actual.values())
    assert [actual[doc_id]["kept"] for doc_id in range(3)] == [True, False, False]
    assert actual[0]["repeat_spans"] == [
        {"start": 0, "end": 200},
        {"start": 4_200, "end": 4_400},
    ]
