"""Encode blocks of texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from riskward.llm.texts import flatten, lengths_to_offsets, split_words, to_binary_array
from riskward.runtime import files

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Token id cache limits per Python worker: the maximum number of words, and their maximum average size in bytes.
REMEMBERED_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 16

# Split from the preceding letter or digit, so a word is cached once regardless of trailing punctuation.
_PUNCTUATION = b".,;:!?#*$%&)"

# Matches UTF-8 encoded words made up of only ASCII and Latin-1 letters.
_PLAIN_WORD = r"^(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"

_PROBE_TEXT = (
    "It's  a\tTest, (e.g. 3.14%).\n\n  Ünïcode!? a&b x#y\r\n$5; 'tis 語 ".encode()
)
_WORDS_PER_CALL = 256

_encoders: dict[str, _CachingEncoder] = {}


@dataclass(frozen=True)
class Tokenization:
    """A tokenizer broadcast to the executors, together with its end-of-document token id."""

    definition: Broadcast
    digest: str
    dtype: np.dtype  # the narrowest little-endian type that holds every id
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = 2
    ) -> Tokenization:
        """Load a tokenizer from any file system. ``path`` defaults to ``DEFAULT_TOKENIZER`` in the local ``TOKENIZER_DIR``."""
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
        )
        content = files.read_bytes(spark, path)
        vocab_size = max(Tokenizer.from_buffer(content).get_vocab_size(), end_id + 1)
        dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
        return cls(
            spark.sparkContext.broadcast(content),
            xxhash.xxh3_128_hexdigest(content),
            dtype,
            end_id,
        )

    def encode(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets including the final end."""
        cache_key = f"{self.digest} {self.dtype}"
        if cache_key not in _encoders:
            _encoders.clear()
            _encoders[cache_key] = _CachingEncoder(self.definition.value, self.dtype)
        ids, offsets = _encoders[cache_key].encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32
    )


class _CachingEncoder:
    """Encoder that caches token ids per word when tokenization is context-independent.

    That holds for tokenizers that mark word ends, lowercase and drop whitespace. If a probe text confirms it, only
    cache misses go through the library, which is about ten times as fast. Words of plain letters go directly to the
    tokenizer's model.
    """

    def __init__(self, definition: bytes, dtype: np.dtype):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = self._parse(definition)
        self.dtype = dtype
        self.known = self.known_ids = pa.array([], pa.large_binary())
        self.encode = self._by_texts
        if not (suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None)):
            return
        probe = pa.array([_PROBE_TEXT], pa.large_binary())
        expected, _ = self._by_texts(probe)
        self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        # Disable the library's own word cache, which would always miss.
        self.tokenizer.model._resize_cache(0)
        self.bare = Tokenizer(self.tokenizer.model)
        self.bare.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocab_tokens = map(
            self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())
        )
        self.ends_word = np.array([token.endswith(suffix) for token in vocab_tokens])
        if np.array_equal(self._by_words(probe)[0], expected):
            self.encode = self._by_words
        else:
            self.tokenizer = self._parse(definition)

    @staticmethod
    def _parse(definition: bytes) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _by_texts(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            _encode_text(self.tokenizer, text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids).astype(self.dtype), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _by_words(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, detach=_PUNCTUATION)
        vocab_indices = (
            pc.index_in(self.known, words.vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices[vocab_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        word_chunks = [self.known]
        id_chunks = [self.known_ids]
        is_plain = pc.match_substring_regex(
            words.vocabulary.take(misses), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        for indices, plain in ((misses[is_plain], True), (misses[~is_plain], False)):
            if len(indices):
                cache_indices[indices] = sum(map(len, word_chunks)) + np.arange(
                    len(indices)
                )
                word_chunks.append(words.vocabulary.take(indices))
                id_chunks.append(
                    self._encode_words(
                        word_chunks[-1].to_numpy(zero_copy_only=False).tolist(), plain
                    )
                )
        self.known, self.known_ids = pa.concat_arrays(word_chunks), pa.concat_arrays(
            id_chunks
        )
        offsets, content = flatten(self.known_ids.take(cache_indices).take(words.codes))
        self._forget_excess()
        return (
            np.frombuffer(content, self.dtype),
            offsets[words.bounds] // self.dtype.itemsize,
        )

    def _encode_words(self, words: list[bytes], plain: bool) -> pa.LargeBinaryArray:
        """Return each word's token ids as bytes. Words are tokenized in batches, one word per line."""
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        texts = (
            b"\n".join([*batch, b""]).decode(errors="replace") for batch in batches
        )
        if plain:
            ids = np.concatenate(
                [_encode_text(self.bare, text.lower()) for text in texts]
            )
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(words):
                return self._encode_words(words, plain=False)
        else:
            ids = np.concatenate([_encode_text(self.tokenizer, text) for text in texts])
            is_newline = ids == self.tokenizer.token_to_id("\n")
            ids = ids[~is_newline]
            ends = np.flatnonzero(is_newline) - np.arange(len(words))
        return to_binary_array(
            np.append(0, ends) * self.dtype.itemsize, ids.astype(self.dtype)
        )

    def _forget_excess(self) -> None:
        """Trim the cache to its limits. The newest entries are evicted, since common words are seen early."""
        ends = np.frombuffer(self.known.buffers()[1], np.int64)[1 : len(self.known) + 1]
        cache_size = ends[:REMEMBERED_WORDS].searchsorted(
            REMEMBERED_WORDS * MAX_CACHED_WORD_BYTES
        )
        self.known, self.known_ids = (
            self.known[:cache_size],
            self.known_ids[:cache_size],
        )
