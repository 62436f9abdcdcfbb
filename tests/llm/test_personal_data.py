"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from riskward.llm import crf, jobs
from riskward.llm.pii import find_personal_data
from riskward.llm.pii_examples import SPANS_TYPE, generate_seed_examples
from riskward.llm.tagger import ShapeTagger
from riskward.runtime.small import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents


def find_spans_by_regex(text: str | None) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match: str) -> bool:
        return (
            sum(
                int(d)
                for n, x in enumerate(extract_digits(match)[::-1])
                for d in str(x * (1 + n % 2))
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def as_tuples(spans: list[dict]) -> list[tuple]:
    return [tuple(span.values()) for span in spans]


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 5, 3, 5, 2])
    scores = rng.normal(size=(16, 3))
    transitions = rng.normal(size=(3, 3))
    best_labels, marginals, counts = [], [], 0
    for emissions in np.split(scores, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(emissions))))
        transition_counts = np.array(
            [
                crf.transition_counts(path, np.array([len(emissions)]), 3)
                for path in paths
            ]
        )
        weights = np.exp(
            emissions[np.arange(len(emissions)), paths].sum(axis=1)
            + (transition_counts * transitions).sum(axis=(1, 2))
        )
        best_labels += paths[weights.argmax()].tolist()
        marginals.append(np.tensordot(weights / weights.sum(), np.eye(3)[paths], 1))
        counts += np.tensordot(weights / weights.sum(), transition_counts, 1)
    assert crf.viterbi(scores, lengths, transitions).tolist() == best_labels
    actual_marginals, actual_counts = crf.forward_backward(scores, lengths, transitions)
    assert actual_marginals == pytest.approx(
        np.vstack(marginals)
    ) and actual_counts == pytest.approx(counts)


@pytest.mark.parametrize("lead", [0, 2, 5, 50])
def test_pruned_decoding_matches_full_viterbi(lead):
    rng = np.random.default_rng(lead)
    lengths = rng.integers(0, 40, 300)
    scores = rng.normal(0, 2, (lengths.sum(), 4)) + [lead, 0, 0, 0]
    transitions = rng.normal(size=(4, 4))
    assert np.array_equal(
        crf.decode(scores, lengths, transitions),
        crf.viterbi(scores, lengths, transitions),
    )


def test_pattern_spans_match_reference_on_adversarial_text(spark, tagger):
    rng = random.Random(0)
    fragments = [
        *"a@.+- é(😀1",
        "b.c",
        "@d.e",
        "25",
        "256",
        ".0",
        "1.2.",
        "4111 1111",
        "+44",
        "0000",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1_500)]
    actual = collect_by_id(find_personal_data(documents(spark, texts), tagger))
    assert {
        span["kind"] for row in actual.values() for span in row["pattern_spans"]
    } == {"email", "ip", "card", "phone"}
    for doc_id, text in enumerate(texts):
        assert as_tuples(actual[doc_id]["pattern_spans"]) == find_spans_by_regex(text)
        assert set(as_tuples(actual[doc_id]["spans"])) >= set(find_spans_by_regex(text))


def test_tagger_detects_pii_missed_by_patterns(spark, tagger):
    expected = {
        "😀 Ask Dr. Émile Norvath, who lives at 48 Larkspur Road.": "😀 Ask Dr. [NAME], who lives at [ADDRESS].",
        "Was born on March 3, 1971 with SSN 000-12-3456.": "Was born on [BIRTH_DATE] with SSN [ID_NUMBER].",
        "Call (555) 010-9999 or mail jo [at] example [dot] com today": "Call [PHONE] or mail [EMAIL] today",
        "jo@example.com, 10.0.0.1, +1 (555) 010-9999": "[EMAIL], [IP], [PHONE]",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "The Royal Society met on June 5, 2011 in Room 12.",
        "1" * 100_000,
        "a" * 100_000 + "@",
    ]
    actual = collect_by_id(
        find_personal_data(documents(spark, [*expected, *clean_texts]), tagger)
    )
    assert [actual[doc_id]["redacted_text"] for doc_id in sorted(actual)] == [
        *expected.values(),
        *clean_texts,
    ]


def test_tagger_error_rate_on_held_out_examples(spark, tagger):
    examples_df = generate_seed_examples(spark, 1_000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    assert (
        find_personal_data(examples_df, tagger).filter("model_spans != truth").count()
        < 40
    )


def test_tagger_learns_custom_entity_type_and_handles_empty_training_set(spark):
    docs_df = documents(spark, ["see ward Q-77 today"])
    schema = f"text string, spans {SPANS_TYPE}"
    rows = [
        ("é bed B-12 is free", [("bed", 6, 10)]),
        ("ward A-01 now", [("bed", 5, 9)]),
        ("see to it", None),
    ]
    rows.append((None, []))
    for examples, expected in (
        (rows * 2, "see ward [BED] today"),
        ([], "see ward Q-77 today"),
    ):
        custom_tagger = ShapeTagger.fit(create_local_df(spark, examples, schema))
        assert (
            find_personal_data(docs_df, custom_tagger).first().redacted_text == expected
        )


def test_sample_corpus_matches_regex_spans_without_false_positives(
    spark, sample_dir, sample_texts
):
    actual = collect_by_id(jobs.report_personal_data(spark, sample_dir))
    for doc_id, text in sample_texts.items():
        spans = find_spans_by_regex(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert actual[doc_id]["spans"] == serialized_spans
        assert (
            actual[doc_id]["base_sha256"]
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert all(
            actual[doc_id][f"n_{kind}"] == serialized_spans.count(kind)
            for kind in ("email", "ip", "card", "phone")
        )
