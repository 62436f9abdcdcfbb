"""Sequence packing: pack documents into full training sequences with balanced attention cost.

Attention does not cross piece boundaries, so a sequence with one long piece costs more than one with many short
pieces, and the most expensive sequence is the straggler in a training step. Pieces are hash-partitioned into pools of
bounded size. Each pool is a representative sample of the corpus, regardless of its sources and duplicates, and is
packed independently.
"""

import heapq
import itertools
import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from riskward.llm.texts import (
    as_bytes,
    limit_arrow_batch_size,
    concat_ranges,
    iter_text_blocks,
    to_binary_array,
)
from riskward.llm.tokens import Tokenization
from riskward.runtime.parallel import ensure_parallelism
from riskward.runtime.tasks import map_groups, map_partitions

# Target bytes of text per pool. Each document adds DOCUMENT_OVERHEAD_BYTES to its actual size.
POOL_BYTES = 8 << 20
DOCUMENT_OVERHEAD_BYTES = 64

# A gap smaller than this fraction of a sequence is padded rather than filled by splitting a document.
MIN_PIECE_FRACTION = 1 / 128

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)


@dataclass(frozen=True)
class AttentionCost:
    """Estimated compute cost of a piece. For a transformer of width d, the two terms are equal at 12 * d tokens."""

    linear: float = 1.0
    quadratic: float = 1 / (12 * 1024)

    def __call__(self, length: int) -> float:
        return self.linear * length + self.quadratic * length * length


def pack_documents(
    docs: DataFrame,
    tokenization: Tokenization,
    capacity: int = 4096,
    cost: AttentionCost = AttentionCost(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    A piece is a slice of ``length`` token ids beginning at ``start`` in document ``doc_id``, which has ``doc_tokens``
    tokens including the end token. It is placed at ``offset`` in sequence ``sequence_id``. ``ids`` holds the token ids
    in the tokenization's ``dtype``, and ``ids_crc32`` is their checksum as little-endian 32-bit integers. Every token
    belongs to exactly one piece. Padding per pool is less than ``MIN_PIECE_FRACTION`` of its total capacity plus one
    sequence. Texts are tokenized once and only their token ids are shuffled.

    A null or empty text yields only the end token. Long texts are first chunked into full sequences. Duplicate rows
    are each packed, null document ids stay null, ties are broken by document id, and other columns are dropped. The
    result is independent of input partitioning.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), as_bytes(text_col).alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(F.length("text") + DOCUMENT_OVERHEAD_BYTES)).first()[0] or 1
    )
    pools = math.ceil(total_bytes / POOL_BYTES)
    limit_arrow_batch_size(docs.sparkSession)
    chunk_partition = partial(_chunk_documents, tokenization, capacity)
    pieces = map_partitions(
        ensure_parallelism(texts),
        chunk_partition,
        "doc_id long, start long, doc_tokens long, ids binary",
        block_rows=None,
    )
    pooled = pieces.withColumn(
        "pool", pmod(xxhash64("doc_id", "start", "ids"), lit(pools))
    )
    return map_groups(
        pooled,
        ["pool"],
        pools,
        partial(_pack_pool, pools, capacity, cost, tokenization.dtype),
        _PIECE_SCHEMA,
    )


def pack_balanced(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> Iterator[tuple[int, int, int, int, int]]:
    """Greedily assign pieces, longest first, to the lowest-cost sequence with enough free space.

    Starts with the minimum number of sequences needed to hold all tokens. A piece that fits in none is split to fill
    the sequence with the most free space, and the remainder is requeued. A new sequence is added instead if every gap
    is below ``MIN_PIECE_FRACTION`` of the capacity.

    Yields ``(piece index, offset in piece, length, sequence id, offset in sequence)``.
    """
    pending = sorted(
        (-length, piece_index, 0) for piece_index, length in enumerate(lengths)
    )
    available = [
        (0.0, sequence_id, capacity)
        for sequence_id in range(math.ceil(sum(lengths) / capacity))
    ]
    deferred = (
        []
    )  # Sequences too full for the current piece, as a max-heap by free space
    new_sequence_ids = itertools.count(len(available))
    while pending:
        neg_length, piece_index, piece_offset = heapq.heappop(pending)
        length = -neg_length
        while deferred and -deferred[0][0] >= length:
            heapq.heappush(available, heapq.heappop(deferred)[1])
        while available and available[0][2] < length:
            heapq.heappush(deferred, (-available[0][2], heapq.heappop(available)))
        if not available and -deferred[0][0] < MIN_PIECE_FRACTION * capacity:
            available.append((0.0, next(new_sequence_ids), capacity))
        load, sequence_id, free_space = (
            heapq.heappop(available) if available else heapq.heappop(deferred)[1]
        )
        if free_space < length:
            heapq.heappush(
                pending, (free_space - length, piece_index, piece_offset + free_space)
            )
            length = free_space
        yield piece_index, piece_offset, length, sequence_id, capacity - free_space
        if free_space > length:
            heapq.heappush(
                available, (load + cost(length), sequence_id, free_space - length)
            )


def _chunk_documents(
    tokenization: Tokenization, capacity: int, batches: Iterator[pa.Table]
) -> Iterator[pa.Table]:
    for batch in batches:
        row_offset = 0
        for texts in iter_text_blocks(batch["text"]):
            token_ids, doc_offsets = tokenization.encode(texts)
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
            starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
            yield pa.table(
                {
                    "doc_id": batch["doc_id"].take(row_offset + doc_indices),
                    "start": starts,
                    "doc_tokens": np.diff(doc_offsets)[doc_indices],
                    "ids": to_binary_array(
                        np.append(doc_offsets[doc_indices] + starts, len(token_ids))
                        * token_ids.itemsize,
                        token_ids,
                    ),
                }
            )
            row_offset += len(texts)


def _pack_pool(
    pools: int, capacity: int, cost: AttentionCost, dtype: np.dtype, pool: pa.Table
) -> pa.Table:
    order = pc.sort_indices(
        pool, [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    pieces, rows = pool.take(order).to_pylist(), []
    lengths = [len(piece["ids"]) // dtype.itemsize for piece in pieces]
    for piece_index, piece_offset, length, sequence_id, offset in pack_balanced(
        lengths, capacity, cost
    ):
        piece = pieces[piece_index]
        token_ids = np.frombuffer(piece["ids"], dtype)[
            piece_offset : piece_offset + length
        ]
        placement = {
            "start": piece["start"] + piece_offset,
            "sequence_id": sequence_id * pools + piece["pool"],
            "offset": offset,
        }
        content = {
            "length": length,
            "ids": token_ids.tobytes(),
            "ids_crc32": zlib.crc32(token_ids.astype("<u4")),
        }
        rows.append(piece | placement | content | {"cost": cost(length)})
    return pa.Table.from_pylist(
        sorted(rows, key=lambda row: (row["sequence_id"], row["offset"]))
    )
