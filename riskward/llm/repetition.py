"""Quality filters for repetition within a document, computed from a word-level suffix array."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from riskward.llm.suffix_array import find_maximal_repeats
from riskward.llm.texts import (
    Words,
    bytes_isin,
    flatten,
    map_texts,
    lengths_to_offsets,
    split_words,
)
from riskward.runtime.parallel import ensure_parallelism

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, repeat_chars long, "
    "longest_repeat long, repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Inclusive thresholds for the repetition filter. ``repeat_words`` is the minimum repeat length in words."""

    repeat_words: int = 5
    min_words: int = 10
    max_word_percent: int = 20
    max_covered_fraction: float = 0.25
    max_longest_repeat: int = 200


def judge_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Compute repetition metrics over each full text, without a shuffle, and flag passing rows as ``kept``.

    Words are split on ASCII whitespace and compared without normalization. Adds these columns:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``SYMBOLS``) and
      ``n_dup_lines`` (non-blank lines that duplicate an earlier line).
    - ``repeat_spans``: the union of all maximal repeats, including first occurrences, as end-exclusive word indices.
      They cover ``n_repeat_words`` words and ``repeat_chars`` code points; ``covered_fraction`` is
      ``repeat_chars / word_chars``.
    - ``longest_repeat``: the length of the longest word sequence that occurs at least twice.
    - ``base_failed``: the text has too few words, or too many of them are in repeats. ``kept`` also limits the covered
      fraction and the longest repeat, which catches a copy-pasted section in a long text.

    A null or empty text has all-zero metrics and fails. Time and memory are nearly linear in text length.
    """
    with_metrics = map_texts(
        ensure_parallelism(docs),
        text_col,
        partial(_compute_metrics, rules.repeat_words),
        _METRICS_SCHEMA,
    )
    covered_fraction = col("repeat_chars") / greatest("word_chars", lit(1))
    too_repetitive = 100 * col("n_repeat_words") > rules.max_word_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    within_limits = (covered_fraction <= rules.max_covered_fraction) & (
        col("longest_repeat") <= rules.max_longest_repeat
    )
    passes_rules = ~base_failed & within_limits
    return with_metrics.withColumns(
        {
            "covered_fraction": covered_fraction,
            "base_failed": base_failed,
            "kept": passes_rules,
        }
    )


def _compute_metrics(repeat_words: int, texts: pa.LargeBinaryArray) -> dict:
    words, (_, content) = split_words(texts), flatten(texts)
    starts, lengths = _find_repeats_within_texts(words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owners[starts], lengths)
    meets_min_length = lengths >= repeat_words
    starts, ends = _merge_spans(
        starts[meets_min_length], (starts + lengths)[meets_min_length], words.owners
    )
    span_offsets = starts.searchsorted(words.bounds)
    doc_starts = words.bounds[words.owners[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )

    continuation_positions = np.flatnonzero(np.frombuffer(content, np.int8) < -64)
    symbol_positions = np.flatnonzero(bytes_isin(content, SYMBOLS))
    bytes_before = lengths_to_offsets(words.ends - words.starts)
    word_starts = np.append(words.starts, len(content))

    def count_chars_before(word_indices: np.ndarray) -> np.ndarray:
        return bytes_before[word_indices] - continuation_positions.searchsorted(
            word_starts[word_indices]
        )

    return {
        "n_words": words.counts,
        "word_chars": np.diff(count_chars_before(words.bounds)),
        "n_symbols": np.diff(symbol_positions.searchsorted(words.offsets)),
        "n_dup_lines": _count_duplicate_lines(split_words(texts, b"\n"), words),
        "n_repeat_words": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "repeat_chars": np.diff(
            lengths_to_offsets(count_chars_before(ends) - count_chars_before(starts))[
                span_offsets
            ]
        ),
        "longest_repeat": longest_repeat,
        "repeat_spans": pa.ListArray.from_arrays(span_offsets, spans),
    }


def _find_repeats_within_texts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Find maximal repeats with one suffix array per block, giving each text a disjoint alphabet and a sentinel."""
    alphabet_size = len(words.vocabulary) + 1
    doc_indices = np.arange(len(words.counts))
    symbols = np.insert(
        words.owners * alphabet_size + words.codes + 1,
        words.bounds[1:],
        doc_indices * alphabet_size,
    )
    starts, lengths = find_maximal_repeats(symbols)
    return starts - symbols[starts] // alphabet_size, lengths


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text. Both ``starts`` and ``ends`` must be sorted ascending."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (np.diff(doc_indices[starts]) > 0)
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _count_duplicate_lines(lines: Words, words: Words) -> np.ndarray:
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    keys = np.sort((lines.owners << 32 | lines.codes)[has_word])
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(lines.counts)
    )
