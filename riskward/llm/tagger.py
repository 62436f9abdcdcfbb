"""Span tagging with a conditional random field (CRF) over word-shape and cue-word features."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from riskward.llm import crf
from riskward.llm.texts import Words, flatten, split_words, to_binary_array

# A word's label depends on this many words on either side.
CONTEXT_RADIUS = 3

# Cue words that often appear near PII, grouped by category.
CUES = {
    "title": "mr mrs ms dr prof miss herr frau mme sra",
    "person": "name named dear patient signed sincerely regards contact author customer",
    "street": "street st road rd avenue ave lane drive boulevard blvd way court",
    "home": "address lives live living ship",
    "birth": "born birth birthday dob",
    "month": "january february march april may june july august september october november december",
    "identity": "ssn security passport iban account",
    "phone": "phone tel telephone call mobile fax",
    "mask": "[at] (at) [dot] (dot) dot",
    "link": "is at on number no",
}

_CUE_FORMS = {
    word + suffix: cue
    for cue, words in CUES.items()
    for word in words.split()
    for suffix in ("", ".", ",", ":")
}
_CUE_NAMES = ["", *CUES]
_CUE_IDS = np.array([*map(_CUE_NAMES.index, _CUE_FORMS.values()), 0])
_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode() + bytes(
    range(128, 256)
)
_SHAPES = bytes.maketrans(
    _LETTERS_AND_DIGITS, b"x" * 26 + b"X" * 26 + b"d" * 10 + b"x" * 128
)
_OPENING, _CLOSING = b"\"'<", b"\"'>.,;:!?#*$%&"


@dataclass(frozen=True)
class ShapeTagger:
    """CRF span tagger. Each kind has separate labels for non-final and final words, to reject partial spans."""

    kinds: tuple[str, ...]
    features: dict[
        str, int
    ]  # ids start at 1; 0 is reserved for features not seen in training
    weights: np.ndarray  # indexed by window position, feature and label
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_examples: int = 5_000,
        l2_penalty: float = 0.05,
        steps: int = 80,
    ) -> ShapeTagger:
        """Train on short texts: ``text`` and its ``spans`` (``kind``, ``start``, ``end``, in code points).

        Collects at most ``max_examples`` distinct rows, sampled by hash. Texts without words are dropped, and null
        spans are treated as empty. Maximises the L2-regularised likelihood with Adam. A model trained without any
        spans tags nothing.
        """
        valid_df = (
            examples.select("text", "spans")
            .filter(col("text").rlike(r"[^\x20\x09-\x0D]"))
            .distinct()
        )
        sample = (
            valid_df.orderBy(xxhash64("text", "spans")).limit(max_examples).toArrow()
        )
        tokens = _Tokens.of(sample["text"].combine_chunks().cast(pa.large_binary()))
        kinds, labels = _spans_to_labels(sample.to_pylist(), tokens.words)
        features = {
            name: feature_id
            for feature_id, name in enumerate(
                sorted({n for names in tokens.traits for n in names}), 1
            )
        }
        num_labels = 2 * len(kinds) + 1
        lengths = tokens.words.counts
        feature_ids = tokens.feature_numbers(features)
        tagger = cls(
            kinds,
            features,
            np.zeros((2 * CONTEXT_RADIUS + 1, len(features) + 1, num_labels)),
            np.zeros((num_labels, num_labels)),
        )
        one_hot_labels = np.eye(num_labels)[labels]
        observed_transitions = crf.transition_counts(labels, lengths, num_labels)

        def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
            marginals, expected_transitions = crf.forward_backward(
                tagger._scores(tokens, feature_ids), lengths, tagger.transitions
            )
            weight_grads = np.zeros_like(tagger.weights)
            for grad, type_ids in zip(weight_grads, tokens.windows):
                errors = [
                    np.bincount(type_ids, error, len(feature_ids))
                    for error in (marginals - one_hot_labels).T
                ]
                np.add.at(grad, feature_ids, np.column_stack(errors)[:, None])
            return weight_grads, expected_transitions - observed_transitions

        parameters = tagger.weights, tagger.transitions
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        for step in range(1, steps + 1):
            for param, grad, (first_moment, second_moment) in zip(
                parameters, compute_gradients(), moments
            ):
                grad = grad + l2_penalty * param
                first_moment += 0.2 * (grad - first_moment)
                second_moment += 0.1 * (grad**2 - second_moment)
                lr = 0.3 * (1 - step / (steps + 1))
                param -= (
                    lr
                    * first_moment
                    / (1 - 0.8**step)
                    / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-3)
                )
        return tagger

    def tag(self, texts: pa.LargeBinaryArray) -> Iterator[tuple[int, str, int, int]]:
        """Yield each span's text index, kind, and start and end byte offsets, excluding surrounding punctuation."""
        tokens = _Tokens.of(texts)
        words, (_, content) = tokens.words, flatten(texts)
        scores = self._scores(tokens, tokens.feature_numbers(self.features), np.float32)
        labels = crf.decode(scores, words.counts, self.transitions.astype(np.float32))
        kind_ids = (labels - 1) >> 1
        is_last = (labels > 0) & (labels & 1 == 0)
        boundaries = np.union1d(
            np.flatnonzero((np.diff(kind_ids) != 0) | is_last[:-1]) + 1, words.bounds
        )
        is_tagged = labels[boundaries[:-1]] != crf.OUTSIDE
        for first, last in zip(
            boundaries[:-1][is_tagged], boundaries[1:][is_tagged] - 1
        ):
            text_index = int(words.owners[first])
            span_bytes = content[words.starts[first] : words.ends[last]].lstrip(
                _OPENING
            )
            start = int(words.ends[last] - words.offsets[text_index]) - len(span_bytes)
            if stripped := span_bytes.rstrip(_CLOSING):
                yield text_index, self.kinds[kind_ids[first]], start, start + len(
                    stripped
                )

    def _scores(
        self, tokens: _Tokens, feature_ids: np.ndarray, dtype=np.float64
    ) -> np.ndarray:
        scores = np.zeros((len(self.transitions), len(tokens.words.codes)), dtype)
        for weights, type_ids in zip(self.weights, tokens.windows):
            for label_scores, type_scores in zip(
                scores, weights[feature_ids].sum(axis=1).T
            ):
                label_scores += type_scores.astype(dtype).take(type_ids)
        return scores.T


@dataclass(frozen=True)
class _Tokens:
    """Words grouped into types by shape and cue. A block has few types, so features are computed once per type."""

    words: Words
    traits: list[
        tuple[str, ...]
    ]  # feature names per type; the last type is the padding at text boundaries
    windows: list[
        np.ndarray
    ]  # for each window position, the type id at that position for each word

    @classmethod
    def of(cls, texts: pa.LargeBinaryArray) -> _Tokens:
        words, (offsets, content) = split_words(texts, lower=True), flatten(texts)
        shape_bytes = np.frombuffer(bytearray(content.translate(_SHAPES)), np.uint8)
        raw_bytes = np.frombuffer(content, np.uint8)
        accented = np.flatnonzero(raw_bytes[:-1] == 0xC3)
        shape_bytes[accented[raw_bytes[accented + 1] < 0x9F]] = ord(
            "X"
        )  # uppercase Latin-1 letters
        shapes = split_words(to_binary_array(offsets, shape_bytes))
        cue_indices = (
            pc.index_in(
                words.vocabulary, pa.array(_CUE_FORMS.keys(), pa.large_binary())
            )
            .fill_null(-1)
            .to_numpy()
        )
        types = pa.array(
            shapes.codes.astype(np.int64) << 8 | _CUE_IDS[cue_indices][words.codes]
        ).dictionary_encode()
        shape_vocab = shapes.vocabulary.to_pylist()
        type_features = [
            _extract_token_features(shape_vocab[key >> 8], _CUE_NAMES[key & 255])
            for key in types.dictionary.to_pylist()
        ]

        positions = np.arange(len(words.codes)) + CONTEXT_RADIUS * words.owners
        padded = np.full(
            len(positions) + CONTEXT_RADIUS * (len(texts) + 1), len(type_features)
        )
        padded[positions + CONTEXT_RADIUS] = types.indices.to_numpy()
        windows = [
            padded[shift:].take(positions) for shift in range(2 * CONTEXT_RADIUS + 1)
        ]
        return cls(
            words, [*type_features, _extract_token_features(b"", "edge")], windows
        )

    def feature_numbers(self, features: dict[str, int]) -> np.ndarray:
        return np.array(
            [[features.get(name, 0) for name in names] for names in self.traits]
        )


def _extract_token_features(shape: bytes, cue: str) -> tuple[str, ...]:
    """Return a token's feature names. For ``Smith-04,``: shape Xx-dd, outline Xx-d, the trailing comma and any cue."""
    stripped = shape.lstrip(_OPENING).rstrip(_CLOSING).decode()
    trailing = shape[len(shape.rstrip(_CLOSING)) :][:1].decode()
    fine_shape = re.sub("(?<=x)x+|(?<=XX)X+|(?<=d{11})d+", "", stripped)
    coarse_shape = re.sub(r"(.)\1+", r"\1", stripped)
    return (
        f"shape {fine_shape}",
        f"outline {coarse_shape}",
        f"closing {trailing if trailing in '.,:' else ''}",
        f"cue {cue}",
    )


def _spans_to_labels(
    examples: list[dict], words: Words
) -> tuple[tuple[str, ...], np.ndarray]:
    """Return the span kinds and a label for each word, taken from the span it overlaps."""
    spans = [
        [span for span in row["spans"] or () if span and None not in span.values()]
        for row in examples
    ]
    kinds = tuple(sorted({span["kind"] for row_spans in spans for span in row_spans}))
    labels = np.zeros(len(words.codes), int)
    for row, row_spans, text_offset in zip(examples, spans, words.offsets):
        for span in row_spans:
            start, end = (
                text_offset + len(row["text"][: span[key]].encode())
                for key in ("start", "end")
            )
            word_slice = slice(
                words.ends.searchsorted(start, "right"), words.starts.searchsorted(end)
            )
            labels[word_slice] = 2 * kinds.index(span["kind"]) + 1
            labels[word_slice][-1:] += 1
    return kinds, labels
