"""Utilities for passing whole texts to NumPy in size-bounded blocks and splitting those blocks into words."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskward.llm.frames import with_struct_fields
from riskward.runtime.tasks import ship_package

# Target block size. A longer text is never split; it becomes the last text in its block.
BLOCK_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_ALPHANUMERIC = bytes(code for code in range(128) if chr(code).isalnum())


def as_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def flatten(values: pa.LargeBinaryArray) -> tuple[np.ndarray, bytes]:
    """Return the values' offsets, including the final end offset, and their concatenated bytes."""
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        values.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
    )


def to_binary_array(offsets: np.ndarray, content) -> pa.LargeBinaryArray:
    """Build a zero-copy array of the slices of ``content`` between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def iter_text_blocks(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[pa.LargeBinaryArray]:
    """Yield slices of about ``BLOCK_BYTES`` without copying the text data."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = chunk.cast(pa.large_binary())
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[
            chunk.offset : chunk.offset + len(chunk)
        ]
        boundaries = [
            *np.flatnonzero(np.diff(offsets // BLOCK_BYTES, prepend=-1)),
            len(chunk),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield chunk[start:end]
            # Workers are reused across tasks, and Arrow's pool would otherwise hold this memory for their lifetime.
            pa.default_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few blocks, unless the session already sets a batch size.

    Each task holds several copies of a batch (64 MB by default), all outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * BLOCK_BYTES)


def map_texts(
    docs: DataFrame,
    text_col: str,
    block_fn: Callable[..., Mapping[str, object]],
    schema_ddl: str,
    *extra_cols: Column
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``block_fn`` to each block of texts, without a shuffle.

    The block's values for any ``extra_cols`` are passed as additional arguments.
    """
    ship_package(docs.sparkSession)
    limit_arrow_batch_size(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results, offset = [], 0
        for block in iter_text_blocks(texts):
            columns = block_fn(
                block, *(array[offset : offset + len(block)] for array in extra_arrays)
            )
            results.append(
                pa.record_batch(dict(columns), arrow_schema).to_struct_array()
            )
            offset += len(block)
        return pa.concat_arrays(results)

    # Unless marked nondeterministic, a filter on one field is pushed below the projection and the UDF runs twice.
    batch_udf = arrow_udf(process_batch, spark_schema).asNondeterministic()
    return with_struct_fields(docs, batch_udf(as_bytes(text_col), *extra_cols))


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a block of texts, stored as flat arrays."""

    vocabulary: pa.LargeBinaryArray  # the distinct words
    codes: np.ndarray  # each word's index in the vocabulary
    starts: np.ndarray  # each word's byte offsets in the block
    ends: np.ndarray
    bounds: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count
    offsets: np.ndarray  # byte offset of each text, followed by the total byte count

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each vocabulary word, stable across blocks."""
        vocab_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_words), np.uint64, len(vocab_words)
        )


def bytes_isin(content: bytes, characters: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``content`` that appear in ``characters``."""
    return np.frombuffer(
        content.translate(bytes(code in characters for code in range(256))), bool
    )


def split_words(
    texts: pa.LargeBinaryArray,
    separators: bytes = WHITE_SPACE,
    lower: bool = False,
    detach: bytes = b"",
) -> Words:
    """Split texts on ASCII ``separators``, and before any ``detach`` byte that follows an ASCII letter or digit.

    ``lower`` lowercases A-Z only.
    """
    offsets, content = flatten(texts)
    is_word_byte = ~bytes_isin(content, separators)
    is_boundary = np.ones(len(is_word_byte) + 1, bool)
    np.not_equal(is_word_byte[1:], is_word_byte[:-1], out=is_boundary[1:-1])
    if detach:
        detach_positions = np.flatnonzero(bytes_isin(content, detach))
        is_boundary[
            detach_positions[
                bytes_isin(
                    np.frombuffer(content, np.uint8)[detach_positions - 1].tobytes(),
                    _ALPHANUMERIC,
                )
            ]
        ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(is_word_byte[boundaries[:-1]])
    encoded = (
        to_binary_array(boundaries, content.lower() if lower else content)
        .take(word_runs)
        .dictionary_encode()
    )
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        ends,
        starts.searchsorted(offsets),
        offsets,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def find(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(queries), -1)
    indices = np.minimum(sorted_keys.searchsorted(queries), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == queries, indices, -1)
