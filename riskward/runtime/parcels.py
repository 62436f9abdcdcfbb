"""Fan rows out to many cells and aggregate the partial results.

Shuffling costs dozens of bytes per row, which is too expensive when each row goes to hundreds of cells. Rows with the
same source block and target cell are therefore shuffled as one compressed packet, as are their partial results.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from riskward.kernels.points import to_list_array
from riskward.runtime.parallel import shuffle_partition_count
from riskward.runtime.scratch import checkpoint
from riskward.runtime.tasks import BLOCK_ROWS, map_partitions

ROW_SERIAL = "_row_serial"
PACKET_SCHEMA = "cell bigint, batch bigint, rows int, length bigint, content binary"

_PACKET_KEYS = ("cell", "batch")
_OFFSET_DTYPE = np.min_scalar_type(BLOCK_ROWS - 1)


class Packet(NamedTuple):
    """Payload for the rows at ascending offsets ``places`` in the block whose first row serial is ``batch``."""

    cell: int
    batch: int
    places: np.ndarray
    content: np.ndarray


def with_row_serials(df: DataFrame) -> DataFrame:
    """Add a ``ROW_SERIAL`` column that is consecutive within each block, and checkpoint the result."""
    return checkpoint(df.withColumn(ROW_SERIAL, monotonically_increasing_id()))


def serialize_packets(packets: Iterable[Packet]) -> pa.Table:
    """Serialize and compress each packet into one ``PACKET_SCHEMA`` row."""
    codec = pa.Codec("zstd", 1)
    columns = {name: [] for name in ("cell", "batch", "rows", "length", "content")}
    for cell, batch, offsets, content in packets:
        raw_bytes = (
            content.tobytes()
            + np.diff(offsets, prepend=0).astype(_OFFSET_DTYPE).tobytes()
        )
        values = (
            int(cell),
            int(batch),
            len(offsets),
            len(raw_bytes),
            codec.compress(raw_bytes, asbytes=True),
        )
        for column, value in zip(columns.values(), values):
            column.append(value)
    return pa.table(columns)


def deserialize_packets(serialized: pa.Table) -> Iterator[Packet]:
    """Yield the decompressed packets, each with its content as a flat byte array."""
    codec = pa.Codec("zstd")
    header_cols = (
        serialized[name].to_pylist() for name in ("cell", "batch", "rows", "length")
    )
    for cell, batch, num_rows, length, content in zip(
        *header_cols, serialized["content"]
    ):
        raw_bytes = np.frombuffer(
            codec.decompress(content.as_buffer(), length, asbytes=True), np.uint8
        )
        content_end = length - num_rows * _OFFSET_DTYPE.itemsize
        yield Packet(
            cell,
            batch,
            raw_bytes[content_end:].view(_OFFSET_DTYPE).cumsum(dtype=np.int64),
            raw_bytes[:content_end],
        )


def to_byte_planes(block: pa.Table, schema: pa.Schema) -> np.ndarray:
    """Split fixed-width columns into a matrix with one row per byte position, which compresses well."""
    planes = []
    for field in schema:
        column = block[field.name].combine_chunks().cast(field.type)
        width = field.type.byte_width
        raw_bytes = np.frombuffer(
            column.buffers()[1], np.uint8, len(column) * width, column.offset * width
        )
        planes.extend(raw_bytes.reshape(-1, width).T)
    return np.array(planes)


def from_byte_planes(planes: np.ndarray, schema: pa.Schema) -> pa.Table:
    planes_by_column = np.split(
        planes, np.cumsum([dtype.byte_width for dtype in schema.types])
    )
    column_buffers = (
        [None, pa.py_buffer(column_planes.T.copy())]
        for column_planes in planes_by_column
    )
    columns = [
        pa.Array.from_buffers(dtype, planes.shape[1], buffers)
        for dtype, buffers in zip(schema.types, column_buffers)
    ]
    return pa.table(columns, schema=schema)


def _merge_packets(blocks: Iterator[pa.Table], width: int) -> Iterator[Packet]:
    packets = (packet for block in blocks for packet in deserialize_packets(block))
    for (cell, batch), group in groupby(
        packets, lambda packet: (packet.cell, packet.batch)
    ):
        sums = np.zeros((BLOCK_ROWS, width), np.int64)
        has_result = np.zeros(BLOCK_ROWS, bool)
        for packet in group:
            sums[packet.places] += packet.content.view(np.int64).reshape(-1, width)
            has_result[packet.places] = True
        yield Packet(cell, batch, np.flatnonzero(has_result), sums[has_result])


def _repartition_by_packet_key(df: DataFrame) -> DataFrame:
    """Repartition and sort by packet key. Packets are small but costly to decode, so AQE must not coalesce them."""
    return df.repartition(
        shuffle_partition_count(df.sparkSession), *_PACKET_KEYS
    ).sortWithinPartitions(*_PACKET_KEYS)


def pre_aggregate_packets(df: DataFrame, width: int) -> DataFrame:
    """Merge packets into one per ``cell`` and ``batch``, without changing the result of ``sum_packets_by_row``."""

    def merge_partition(blocks: Iterator[pa.Table]) -> Iterator[pa.Table]:
        return (serialize_packets([merged]) for merged in _merge_packets(blocks, width))

    return map_partitions(
        _repartition_by_packet_key(df), merge_partition, PACKET_SCHEMA, block_rows=None
    )


def sum_packets_by_row(df: DataFrame, width: int) -> DataFrame:
    """Return ``sums`` per ``cell`` and ``ROW_SERIAL``. Packets must hold ``width`` 64-bit integers per row."""

    def sum_partition(blocks: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for cell, batch, offsets, sums in _merge_packets(blocks, width):
            yield pa.table(
                {
                    "cell": np.full(len(offsets), cell),
                    ROW_SERIAL: batch + offsets,
                    "sums": to_list_array(sums),
                }
            )

    schema = f"cell bigint, {ROW_SERIAL} bigint, sums array<bigint>"
    return map_partitions(
        _repartition_by_packet_key(df), sum_partition, schema, block_rows=None
    )
