import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskward.llm import decontamination
from riskward.llm.decontamination import decontaminate
from riskward.llm.suffix_automaton import SuffixAutomaton
from riskward.runtime.small import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose

SEQUENCES = st.lists(st.integers(0, 2), max_size=25)


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


@settings(deadline=None, max_examples=300)
@given(st.lists(SEQUENCES, max_size=5), SEQUENCES)
def test_automaton_yields_longest_match_at_each_position(items, text):
    def longest_match_length(end: int) -> int:
        match_lengths = (
            n
            for n in range(end + 1)
            for item in items
            if bytes(text[end - n : end]) in bytes(item)
        )
        return max(match_lengths, default=0)

    lengths = [length for _, length in SuffixAutomaton.build(items).stream(text)]
    assert lengths == [longest_match_length(end + 1) for end in range(len(text))]


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 600])
def test_edge_case_items_match_brute_force_with_one_or_multiple_automata(
    spark, monkeypatch, automaton_bytes
):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", automaton_bytes)
    rng = random.Random(0)

    def generate_text(num_words: int) -> str:
        return "".join(rng.choice(["a ", "A,", "é\n", "é! "]) for _ in range(num_words))

    items = [(item_id, generate_text(rng.randint(6, 24))) for item_id in range(20)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "THREE"),
        (22, "two three"),
        (None, "one"),
        (23, "ha " * 12),
        items[0],
    ]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng.randint(0, 60)) for _ in range(300))]
    ngram_index = brute_force.build_ngram_index(items)
    actual = collect_by_id(
        decontaminate(documents(spark, texts), benchmark(spark, items))
    )
    for doc_id, text in enumerate(texts):
        assert (
            brute_force.compute_contamination(text, ngram_index).items()
            <= actual[doc_id].items()
        )
        assert not brute_force.compute_contamination(
            actual[doc_id]["clean_text"], ngram_index
        )["contaminated"]
        assert actual[doc_id]["contaminated"] or actual[doc_id]["clean_text"] == text


def test_removes_matched_passages_and_drops_heavily_contaminated_documents(spark):
    item = prose("item", 14)
    nine_words = " ".join(prose("item", 14).split()[:9])
    texts = [
        f"{prose(1)} x: {item.capitalize()}! y {prose(2)}",
        f"x {item}",
        f"x {nine_words} y",
    ]
    actual = collect_by_id(
        decontaminate(documents(spark, texts), benchmark(spark, [(7, item)]))
    )
    assert actual[0]["clean_text"] == f"{prose(1)} x: […]! y {prose(2)}"
    outcomes = [
        (actual[doc_id]["longest_match"], actual[doc_id]["kept"]) for doc_id in range(3)
    ]
    assert outcomes == [(14, True), (14, False), (0, True)]


def test_empty_benchmark_leaves_documents_unchanged(spark):
    actual = collect_by_id(
        decontaminate(documents(spark, EDGE_CASE_TEXTS), benchmark(spark, []))
    )
    assert all(
        row["kept"] and row["clean_text"] == row["text"] for row in actual.values()
    )
