"""A pair of interpolated Kneser-Ney language models, for the negative and positive class, with shared backoff.

Both are bigram models. They back off to unigrams and then to progressively shorter stems, so that an unseen form of
a known word is not treated as entirely out of vocabulary. As in standard Kneser-Ney, each lower level uses
continuation counts (the number of distinct higher-level entries that back off to it) instead of raw counts.

Two independent models would differ by chance on every rare n-gram, and that noise outweighs a few discriminative
words in a long text. Only n-grams clearly associated with the positive class therefore keep per-class counts. The
remaining probability mass is distributed by pooled counts, and the mass of rare n-grams goes to the next level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from riskward.llm.texts import (
    NOT_ALPHANUMERIC,
    Words,
    find,
    flatten,
    splitmix64,
    split_words,
    iter_text_blocks,
)
from riskward.runtime.parallel import run_in_parallel
from riskward.runtime.scratch import materialize_to_parquet
from riskward.runtime.tasks import map_partitions

STEM_BYTES = (8, 6, 4)
LEVELS = 2 + len(STEM_BYTES)

# A stem's probability is divided among this many possible suffixes.
ENDINGS = 100

_COUNT_COLUMNS = ("count_0", "count_1")
_DOC_COUNT_COLUMNS = ("docs_0", "docs_1")
_NGRAM_SCHEMA = "level int, context long, key long, parent long, " + ", ".join(
    f"{name} int" for name in _COUNT_COLUMNS + _DOC_COUNT_COLUMNS
)
_PREFIX_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters. An n-gram is associated with the positive class if it is ``min_ratio`` times as frequent
    there, with a log-likelihood ratio of at least ``min_evidence`` nats. This must hold for document frequencies, to
    exclude a language overrepresented in the class, and for Kneser-Ney counts, to exclude one heavily duplicated text.
    """

    discount: float = 0.75
    min_docs: int = 3  # n-grams with a lower document frequency are treated as rare
    min_ratio: float = 4.0
    min_evidence: float = 5.0
    strength: float = (
        1_000.0  # pseudo-counts that each context reserves for the shared model
    )


@dataclass(frozen=True)
class BackoffLevel:
    """One level for both classes: P(key | context) = direct[context, key] + backoff[context] * P_lower(key)."""

    grams: np.ndarray
    direct: np.ndarray  # the last row is for unseen n-grams
    contexts: np.ndarray
    backoff: np.ndarray  # the last row is for unseen contexts

    @classmethod
    def estimate(
        cls,
        ngrams: pa.Table,
        contexts: pa.Table,
        doc_counts: np.ndarray,
        smoothing: Smoothing,
    ) -> BackoffLevel:
        contexts = contexts.sort_by("context")
        keys = _ngram_keys(ngrams["context"].to_numpy(), ngrams["key"].to_numpy())
        ngrams = ngrams.take(keys.argsort())
        counts = _stack_columns(ngrams, _COUNT_COLUMNS)
        totals = _stack_columns(contexts, _COUNT_COLUMNS)
        context_keys = contexts["context"].to_numpy()
        context_indices = context_keys.searchsorted(ngrams["context"].to_numpy())

        def sum_by_context(values: np.ndarray) -> np.ndarray:
            return np.bincount(context_indices, values, len(totals))

        association_scores = [
            _score_association(
                _stack_columns(ngrams, _DOC_COUNT_COLUMNS), doc_counts, smoothing
            ),
            _score_association(counts, totals.sum(0), smoothing),
        ]
        is_associated = np.minimum(*association_scores) >= smoothing.min_evidence
        is_pooled = np.minimum(*association_scores) == 0
        class_probs = (
            is_associated[:, None]
            * np.maximum(counts - smoothing.discount, 0)
            / (totals[context_indices] + smoothing.strength)
        )
        remaining_mass = 1 - np.column_stack(
            [sum_by_context(values) for values in class_probs.T]
        )
        pooled_totals = np.maximum(
            totals.sum(1) - sum_by_context(is_associated * counts.sum(1)), 1
        )
        pooled_probs = (
            is_pooled
            * (counts.sum(1) - smoothing.discount)
            / pooled_totals[context_indices]
        )
        direct = class_probs + remaining_mass[context_indices] * pooled_probs[:, None]
        backoff = remaining_mass * (1 - sum_by_context(pooled_probs))[:, None]
        return cls(
            np.sort(keys),
            np.vstack([direct, [0, 0]]),
            context_keys,
            np.vstack([backoff, [1, 1]]),
        )

    def probabilities(
        self,
        keys: np.ndarray,
        lower_order_probs: np.ndarray,
        contexts: np.ndarray | None = None,
    ) -> np.ndarray:
        contexts = np.zeros(1, np.int64) if contexts is None else contexts
        direct = self.direct[find(self.grams, _ngram_keys(contexts, keys))]
        return direct + self.backoff[find(self.contexts, contexts)] * lower_order_probs


@dataclass(frozen=True)
class LanguageModelPair:
    levels: tuple[BackoffLevel, ...]

    @classmethod
    def fit(
        cls, examples: DataFrame, smoothing: Smoothing = Smoothing()
    ) -> LanguageModelPair:
        """Fit both models on ``examples`` (binary ``text``, ``label`` 0 or 1), counting n-grams on the cluster.

        The caller must limit the total word count; each level keeps at most one entry per ``min_docs`` words.
        """
        spark = examples.sparkSession
        sum_exprs = [
            F.sum(name).alias(name) for name in _COUNT_COLUMNS + _DOC_COUNT_COLUMNS
        ]
        ngrams = map_partitions(
            examples.select("text", "label"),
            _count_ngrams_in_batches,
            _NGRAM_SCHEMA,
            block_rows=None,
        )
        ngrams = materialize_to_parquet(
            ngrams.groupBy("level", "context", "key", "parent").agg(*sum_exprs)
        )
        continuations = ngrams.filter(col("level") < LEVELS - 1).selectExpr(
            "level + 1",
            "0",
            "nvl(parent, key)",
            *(f"least({name}, 1)" for name in _DOC_COUNT_COLUMNS),
            "0",
            "0",
        )
        lower_levels = (
            ngrams.filter("level > 0")
            .drop("parent")
            .union(continuations)
            .groupBy("level", "context", "key")
        )
        counts = (
            ngrams.filter("level = 0")
            .drop("parent")
            .union(materialize_to_parquet(lower_levels.agg(*sum_exprs)))
        )
        is_frequent = col("docs_0") + col("docs_1") >= smoothing.min_docs
        contexts = (
            counts.groupBy("level", "context")
            .agg(*sum_exprs, bool_or(is_frequent).alias("used"))
            .filter("used")
        )
        frequent_ngrams, contexts, label_counts = run_in_parallel(
            spark,
            counts.filter(is_frequent).toArrow,
            contexts.toArrow,
            examples.groupBy("label").count().collect,
        )
        doc_counts = np.array([dict(label_counts).get(label, 0) for label in (0, 1)])
        level_filters = (pc.field("level") == level for level in range(LEVELS))
        return cls(
            tuple(
                BackoffLevel.estimate(
                    frequent_ngrams.filter(predicate),
                    contexts.filter(predicate),
                    doc_counts,
                    smoothing,
                )
                for predicate in level_filters
            )
        )

    def log_likelihoods(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        """Return the mean word log-probability for each text and class, or zero for a text with no words."""
        words = _split_normalised_words(texts)
        level_keys = _word_and_stem_keys(words)
        unigram_probs = np.full(2, 1 / ENDINGS)
        for level, keys in zip(self.levels[:0:-1], level_keys[::-1]):
            unigram_probs = level.probabilities(keys, unigram_probs / ENDINGS)
        contexts = np.append(level_keys[0], 0)[_previous_word_codes(words)]
        log_probs = np.log(
            self.levels[0].probabilities(
                level_keys[0][words.codes], unigram_probs[words.codes], contexts
            )
        )
        totals = np.column_stack(
            [np.bincount(words.owners, values, len(texts)) for values in log_probs.T]
        )
        return totals / np.maximum(words.counts, 1)[:, None]


def _split_normalised_words(texts: pa.LargeBinaryArray) -> Words:
    return split_words(texts, NOT_ALPHANUMERIC, lower=True)


def _word_and_stem_keys(words: Words) -> list[np.ndarray]:
    """Return the keys of each vocabulary word and its stems. A stem's key is its bytes packed into an integer."""
    offsets, content = flatten(words.vocabulary)
    prefixes = np.ndarray(len(content), "<u8", content + bytes(8), strides=1)[
        offsets[:-1]
    ]
    stems = (
        prefixes & _PREFIX_MASKS[np.minimum(np.diff(offsets), size)]
        for size in STEM_BYTES
    )
    return [keys.view(np.int64) for keys in (words.hashes, *stems)]


def _previous_word_codes(words: Words) -> np.ndarray:
    """Return the code of each word's predecessor, using the vocabulary size as a start-of-text sentinel."""
    previous = np.roll(words.codes, 1).astype(np.int64)
    previous[words.bounds[:-1][words.counts > 0]] = len(words.vocabulary)
    return previous


def _ngram_keys(contexts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return splitmix64(contexts.view(np.uint64)) + keys.view(np.uint64)


def _stack_columns(table: pa.Table, names: tuple[str, ...]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in names])


def _score_association(
    observed: np.ndarray, totals: np.ndarray, smoothing: Smoothing
) -> np.ndarray:
    """Return binomial log-likelihood ratios in nats, or zero unless the positive class is favoured by ``min_ratio``."""
    priors = (totals + 0.5) / (totals.sum() + 1)
    evidence = (
        observed
        * np.log(np.maximum(observed, 1) / (observed.sum(1, keepdims=True) * priors))
    ).sum(1)
    return evidence * (
        observed[:, 1] * priors[0] >= smoothing.min_ratio * observed[:, 0] * priors[1]
    )


def _count_ngrams_in_batches(batches: Iterator[pa.Table]) -> Iterator[pa.Table]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in iter_text_blocks(batch["text"]):
            yield from _count(_split_normalised_words(texts), labels[: len(texts)])
            labels = labels[len(texts) :]


def _count(words: Words, labels: np.ndarray) -> Iterator[pa.Table]:
    """Yield one table of n-gram counts per level for a text block. ``parent`` is a word's or stem's backoff key."""

    def count_by_class(
        ngram_indices: np.ndarray, doc_indices: np.ndarray, n_keys: int
    ) -> np.ndarray:
        return (
            np.bincount(2 * ngram_indices + labels[doc_indices], minlength=2 * n_keys)
            .reshape(n_keys, 2)
            .T
        )

    def build_table(
        level: int, ngram_indices: np.ndarray, contexts, keys, parents, counts
    ) -> pa.Table:
        doc_counts = count_by_class(
            *np.divmod(
                pc.unique(ngram_indices * len(labels) + words.owners).to_numpy(),
                len(labels),
            ),
            len(keys),
        )
        columns = [
            np.full(len(keys), level),
            contexts,
            keys,
            parents,
            *counts,
            *doc_counts,
        ]
        return pa.table(
            columns,
            ["level", "context", "key", "parent", *_COUNT_COLUMNS, *_DOC_COUNT_COLUMNS],
        )

    level_keys = _word_and_stem_keys(words)
    bigrams, ngram_indices = np.unique(
        _previous_word_codes(words) << 32 | words.codes, return_inverse=True
    )
    contexts, keys = (
        np.append(level_keys[0], 0)[bigrams >> 32],
        level_keys[0][bigrams & 0xFFFFFFFF],
    )
    yield build_table(
        0,
        ngram_indices,
        contexts,
        keys,
        pa.nulls(len(keys)),
        count_by_class(ngram_indices, words.owners, len(keys)),
    )
    for level, (vocab_keys, parents) in enumerate(
        zip(level_keys, [*level_keys[1:], np.zeros_like(level_keys[0])]), 1
    ):
        keys, first_indices, ngram_indices = np.unique(
            vocab_keys, return_index=True, return_inverse=True
        )
        zeros = np.zeros_like(keys)
        yield build_table(
            level,
            ngram_indices[words.codes],
            zeros,
            keys,
            parents[first_indices],
            (zeros, zeros),
        )
