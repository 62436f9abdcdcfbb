"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NORMALISED_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(words: list, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def shingles(text: str | None) -> set:
    words = WORD.findall(lower(text))
    return set(windows(words, min(5, len(words)))) if words else set()


def near_duplicates(texts: dict[int, str | None]) -> dict[int, tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    overlaps = Counter()
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    for doc_ids in inverted_index.values():
        overlaps.update(combinations(doc_ids, 2))
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in components(texts, edges).items()
    }


def repetition(text: str | None) -> dict:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngram_counts = Counter(windows(words, 5))
    repeated_positions = {
        start + i
        for start, ngram in enumerate(windows(words, 5))
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
        "covered_fraction": sum(len(words[pos]) for pos in repeated_positions)
        / max(1, sum(map(len, words))),
    }


def build_ngram_index(items) -> dict[int, dict[tuple, set]]:
    """Build an inverted index from n-gram to item IDs, grouped by n-gram length."""
    ngram_index = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        if words := NORMALISED_WORD.findall(lower(text)):
            for ngram in windows(words, min(10, len(words))):
                ngram_index[len(ngram)][ngram].update(
                    [] if item_id is None else [str(item_id)]
                )
    return ngram_index


def compute_contamination(text: str | None, ngram_index: dict) -> dict:
    words = NORMALISED_WORD.findall(lower(text))
    hit_positions = set()
    item_ids = set()
    for n, items_by_ngram in ngram_index.items():
        for start, ngram in enumerate(windows(words, n)):
            if ngram in items_by_ngram:
                hit_positions.update(range(start, start + n))
                item_ids |= items_by_ngram[ngram]
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "item_ids": sorted(item_ids),
        "contaminated": bool(hit_positions),
    }
