"""Detect and remove benchmark contamination in training text, using a suffix automaton of the benchmark items."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    nvl,
    octet_length,
    pmod,
    sha2,
    size,
    xxhash64,
)

from riskward.llm.frames import temp_column_name
from riskward.llm.suffix_automaton import ROOT, SuffixAutomaton
from riskward.llm.texts import NOT_ALPHANUMERIC, Words, as_bytes, map_texts, split_words
from riskward.operators.joins import lookup_join, union_all
from riskward.runtime.parallel import ensure_parallelism
from riskward.runtime.scratch import materialize_to_parquet

# Size limit for the items in one automaton. Larger benchmarks are partitioned, with one corpus scan per partition.
AUTOMATON_BYTES = 4 << 20

# Replaces a removed span. The ellipsis counts as a word, so the surrounding text cannot join into a new match.
REMOVAL_MARKER = "[…]"

_MATCHES_TYPE = "array<struct<start: long, end: long, item_ids: array<string>>>"
_RESULT_SCHEMA = (
    "n_words long, n_hit long, longest_match long, item_ids array<string>, "
    "hit_spans array<struct<start: long, end: long>>, clean_text binary"
)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Match the full text of each document against ``items`` (``item_id``, ``text``) and remove the matching spans.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A match is removed if it
    has at least ``window`` words, or if it covers an entire shorter item. Adds these columns:

    - ``hit_spans``: the union of those matches, as half-open ranges of word indices. They cover ``n_hit`` of the
      ``n_words``, and ``longest_match`` is the length of the longest single match.
    - ``item_ids``: the ids of the matched items, as sorted distinct strings. Null ids are omitted.
    - ``clean_text``: the text with each span replaced by ``REMOVAL_MARKER``.
    - ``contaminated``: at least one span was found. ``kept``: the spans cover at most ``max_coverage`` of the words.

    Null and empty texts have no words: such documents are left unchanged, and such items match nothing.
    """
    *prior_partitions, last_partition = _parts(
        items.select(col("item_id").cast("string"), as_bytes("text").alias("text"))
    )
    docs = ensure_parallelism(docs)
    matches_col = temp_column_name()
    if prior_partitions:
        docs = _with_matches(docs, text_col, prior_partitions, window, matches_col)
    else:
        docs = docs.withColumn(matches_col, lit(None).cast(_MATCHES_TYPE))
    matcher = docs.sparkSession.sparkContext.broadcast(
        ItemMatcher(last_partition.toArrow(), window)
    )

    def decontaminate_batch(
        texts: pa.LargeBinaryArray, prior_matches: pa.Array
    ) -> dict:
        words = _split_normalised_words(texts)
        matches = [
            current + (prior or [])
            for current, prior in zip(
                matcher.value.matches(words), prior_matches.to_pylist()
            )
        ]
        return _remove_matches(texts, words, matches)

    output_columns = {
        "clean_text": coalesce(col("clean_text").cast("string"), text_col),
        "contaminated": col("n_hit") > 0,
        "kept": col("n_hit") <= max_coverage * col("n_words"),
    }
    return (
        map_texts(docs, text_col, decontaminate_batch, _RESULT_SCHEMA, col(matches_col))
        .drop(matches_col)
        .withColumns(output_columns)
    )


def _split_normalised_words(texts: pa.LargeBinaryArray) -> Words:
    return split_words(texts, NOT_ALPHANUMERIC, lower=True)


def _parts(items: DataFrame) -> list[DataFrame]:
    """Hash-partition the items, sizing them on the cluster. Each partition, minus its largest item, fits the limit."""
    items, item_bytes = (
        items.distinct(),
        F.length("text") + nvl(octet_length("item_id"), lit(0)) + 16,
    )
    n_partitions = max(
        1, math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 0) / AUTOMATON_BYTES)
    )
    while n_partitions > 1:
        partition_id = pmod(xxhash64("item_id", "text"), lit(n_partitions))
        partition_sizes = items.groupBy(partition_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        if partition_sizes.filter(col("load") > AUTOMATON_BYTES).isEmpty():
            return [
                items.filter(partition_id == index) for index in range(n_partitions)
            ]
        n_partitions = math.ceil(1.1 * n_partitions)
    return [items]


def _with_matches(
    docs: DataFrame, text_col: str, partitions: list[DataFrame], window: int, name: str
) -> DataFrame:
    """Add a column of matches against ``partitions``, holding one automaton at a time and storing only the matches."""
    hash_col = temp_column_name()
    salt_col = temp_column_name()
    keyed_docs = docs.withColumns(
        {
            hash_col: sha2(as_bytes(text_col), 256),
            salt_col: monotonically_increasing_id(),
        }
    )

    def match_partition(partition: DataFrame) -> DataFrame:
        matcher = docs.sparkSession.sparkContext.broadcast(
            ItemMatcher(partition.toArrow(), window)
        )
        schema = f"{name} {_MATCHES_TYPE}"
        matches = map_texts(
            keyed_docs,
            text_col,
            lambda texts: {name: matcher.value.matches(_split_normalised_words(texts))},
            schema,
        )
        matches = materialize_to_parquet(
            matches.select(hash_col, name).filter(size(name) > 0).distinct()
        )
        matcher.destroy()
        return matches

    merged = (
        union_all(map(match_partition, partitions))
        .groupBy(hash_col)
        .agg(flatten(collect_list(name)).alias(name))
    )
    return lookup_join(
        keyed_docs, materialize_to_parquet(merged), [hash_col], salt_col
    ).drop(hash_col, salt_col)


class ItemMatcher:
    """A suffix automaton of benchmark items, with an index from window states to the items that contain them."""

    def __init__(self, items: pa.Table, window: int):
        words = _split_normalised_words(
            items["text"].combine_chunks().cast(pa.large_binary())
        )
        sequences = [
            words.codes[start:end].tolist()
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        self.window = window
        self.vocabulary = words.vocabulary
        self.item_ids = items["item_id"].to_pylist()
        self.automaton = automaton = SuffixAutomaton.build(sequences)
        # Precompute the state for the last ``window`` words of a match, and the shortest window starting at each word.
        covers_window = automaton.lengths >= window
        self.window_of = automaton.nearest(
            covers_window & ~covers_window[np.maximum(automaton.links, ROOT)]
        )
        self.shortest = np.full(len(self.vocabulary), window)
        state_item_pairs = set()
        is_short_item = np.zeros(len(automaton.lengths), bool)
        for item_index, sequence in enumerate(sequences):
            states = [state for state, _ in automaton.stream(sequence)]
            state_item_pairs.update(
                state << 32 | item_index
                for state in self.window_of[states[window - 1 :]].tolist()
            )
            if 0 < len(sequence) < window:
                state_item_pairs.add(states[-1] << 32 | item_index)
                is_short_item[states[-1]] = True
                self.shortest[sequence[0]] = min(
                    self.shortest[sequence[0]], len(sequence)
                )
        self.owners = np.sort(np.fromiter(state_item_pairs, np.int64))
        self.short_item_of = automaton.nearest(is_short_item)

    def matches(self, words: Words) -> list[list[dict]]:
        """Return the matches to remove from each text."""
        matches_by_text = [[] for _ in words.counts]
        symbols = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        for span_start, span_end in self._stretches(symbols, words):
            text_index = words.owners[span_start]
            ends, states = {}, defaultdict(set)
            for start, end, state in self._hits(
                symbols[span_start:span_end].tolist(),
                int(span_start - words.bounds[text_index]),
            ):
                ends[start] = end
                states[start].add(state)
            matches_by_text[text_index] += [
                {"start": s, "end": end, "item_ids": self._items_of(states[s])}
                for s, end in ends.items()
            ]
        return matches_by_text

    def _stretches(
        self, symbols: np.ndarray, words: Words
    ) -> Iterable[tuple[int, int]]:
        """Return candidate spans, splitting at bigrams found in no item and skipping spans too short for a window."""
        known_indices = np.flatnonzero(symbols >= 0)
        if not len(known_indices):
            return ()
        unigram_states = self.automaton.step(
            np.zeros(len(self.vocabulary), int), np.arange(len(self.vocabulary))
        )
        bigram_starts = np.flatnonzero(
            (np.diff(known_indices) == 1) & (np.diff(words.owners[known_indices]) == 0)
        )
        is_boundary = np.ones(len(known_indices) + 1, bool)
        is_boundary[bigram_starts + 1] = (
            self.automaton.step(
                unigram_states[symbols[known_indices[bigram_starts]]],
                symbols[known_indices[bigram_starts + 1]],
            )
            < 0
        )
        bounds = np.flatnonzero(is_boundary)
        is_long_enough = np.diff(bounds) >= np.minimum.reduceat(
            self.shortest[symbols[known_indices]], bounds[:-1]
        )
        return zip(
            known_indices[bounds[:-1][is_long_enough]],
            known_indices[bounds[1:][is_long_enough] - 1] + 1,
        )

    def _hits(self, symbols: list[int], offset: int) -> Iterator[tuple[int, int, int]]:
        """Yield the start, end and window state of each match that covers a full window or an entire short item."""
        for end, (state, length) in enumerate(
            self.automaton.stream(symbols), offset + 1
        ):
            if length >= self.window:
                yield end - length, end, int(self.window_of[state])
            while (state := int(self.short_item_of[state])) != ROOT:
                if self.automaton.lengths[state] <= length:
                    yield end - int(self.automaton.lengths[state]), end, state
                state = self.automaton.links[state]

    def _items_of(self, states: set[int]) -> list[str]:
        bounds = self.owners.searchsorted(
            [(state << 32, state + 1 << 32) for state in states]
        )
        item_indices = {
            pair & 0xFFFFFFFF
            for start, end in bounds
            for pair in self.owners[start:end].tolist()
        }
        return sorted(
            {self.item_ids[item_index] for item_index in item_indices} - {None}
        )


def _remove_matches(
    texts: pa.LargeBinaryArray, words: Words, matches: list[list[dict]]
) -> dict:
    spans = [_merge_match_spans(text_matches) for text_matches in matches]

    def replace_spans(text_index: int) -> bytes:
        word_slice = slice(words.bounds[text_index], words.bounds[text_index + 1])
        starts = words.starts[word_slice] - words.offsets[text_index]
        ends = words.ends[word_slice] - words.offsets[text_index]
        bounds = [
            0,
            *(
                offset
                for start, end in spans[text_index]
                for offset in (starts[start], ends[end - 1])
            ),
            None,
        ]
        content = texts[text_index].as_py()
        return REMOVAL_MARKER.encode().join(
            content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    return {
        "n_words": words.counts,
        "n_hit": [
            sum(end - start for start, end in text_spans) for text_spans in spans
        ],
        "longest_match": [
            max((match["end"] - match["start"] for match in text_matches), default=0)
            for text_matches in matches
        ],
        "item_ids": [
            sorted({item_id for match in text_matches for item_id in match["item_ids"]})
            for text_matches in matches
        ],
        "hit_spans": spans,
        "clean_text": [
            replace_spans(text_index) if text_spans else None
            for text_index, text_spans in enumerate(spans)
        ],
    }


def _merge_match_spans(matches: list[dict]) -> list[tuple[int, int]]:
    spans = []
    for start, end in sorted((match["start"], match["end"]) for match in matches):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return spans
