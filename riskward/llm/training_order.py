"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

Token ids are concatenated in table storage order into one stream, which is split into sequences. A keyed permutation
assigns each sequence a slot, and each shard holds a contiguous range of slots at a fixed stride. A trainer reads
sequentially and can resume from any step with a single seek.

Each text is read and tokenised once, and its token ids are staged, compressed, in the shared scratch folder. The token
counts of the file splits determine their offsets in the stream, so Spark never shuffles the texts and shuffles the
token ids only once.
"""

import json
import math
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string

from riskward.llm.feistel import FeistelPermutation
from riskward.llm.texts import (
    as_bytes,
    limit_arrow_batch_size,
    lengths_to_offsets,
    iter_text_blocks,
    to_binary_array,
)
from riskward.llm.tokens import Tokenization
from riskward.runtime import files
from riskward.runtime.parallel import cores
from riskward.runtime.scratch import checkpoint_and_release, get_scratch_folder
from riskward.runtime.tasks import map_partitions
from riskward.sources.resuming import ensure_provenance, fingerprint
from riskward.sources.workspace import Workspace

_ENCODED_SCHEMA = "split string, start long, tokens long, doc_id long, ids binary"
_FRAGMENT_SCHEMA = (
    "slot long, sequence_id long, offset long, doc_ids array<long>, ids binary"
)
_INDEX_SCHEMA = "slot long, sequence_id long, shard int, byte_offset long, n_tokens long, crc32 long, doc_ids array<long>"
_ROW_BATCH_SIZE = 256

# Write the shards in several passes, so only part of the shuffle data is on disk alongside the staged token ids.
_WRITE_PASSES = 2


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards, stored alongside them as ``layout.json``."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return math.ceil(self.sequences / self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_training_order(
    spark: SparkSession,
    table_path: str,
    tokenization: Tokenization,
    output_dir: str | None = None,
    key: str = "epoch-0",
    sequence_length: int = 4096,
    shard_sequences: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise the Parquet table at ``table_path`` into ``<output_dir>/shards`` and return the sequence index.

    The index holds each sequence's ``slot``, its ``sequence_id`` in the stream, its ``shard`` and ``byte_offset``, its
    ``n_tokens``, the ``crc32`` of its bytes including padding, and the ``doc_ids`` it spans. Only the last sequence of
    the stream is padded, using the end token. The output depends on the table and key, not on the cluster or file splits.

    A null or empty text yields only the end token, and a long text spans multiple sequences. Duplicate rows and null
    ids are preserved, and other columns are not read. An empty table produces no shards. The folder is committed
    atomically, and a rerun with different documents or settings requires a new ``output_dir``.
    """
    # Use a separate session to get a split per core and limit the batch size without changing the caller's config.
    read_session = spark.newSession()
    read_session.conf.set("spark.sql.files.minPartitionNum", cores(spark))
    limit_arrow_batch_size(read_session)
    table = read_session.read.parquet(table_path)
    file_metadata = table.metadataColumn("_metadata")
    texts = table.select(
        format_string(
            "%s %020d", file_metadata["file_path"], file_metadata["file_block_start"]
        ).alias("split"),
        col(id_col).cast("long").alias("doc_id"),
        as_bytes(text_col).alias("text"),
    )

    def write_outputs(folder: Workspace) -> None:
        with _set_aside(
            map_partitions(
                texts,
                partial(_encode_documents, tokenization),
                _ENCODED_SCHEMA,
                block_rows=None,
            )
        ) as encoded:
            split_sizes = dict(sorted(encoded.groupBy("split").sum("tokens").collect()))
            starts = spark.sparkContext.broadcast(
                dict(zip(split_sizes, accumulate(split_sizes.values(), initial=0)))
            )
            layout_args = (
                sequence_length,
                shard_sequences,
                tokenization.dtype.str,
                tokenization.end_id,
            )
            layout = ShardLayout(sum(split_sizes.values()), *layout_args, key)

            fragments = map_partitions(
                encoded,
                partial(_split_at_sequence_boundaries, layout, starts),
                _FRAGMENT_SCHEMA,
                block_rows=None,
            )
            indexes = _write_in_passes(
                fragments, layout, files.to_uri(spark, folder.root)
            )
        folder.write("index", reduce(DataFrame.union, indexes))
        folder.write_json("layout", asdict(layout))

    output = Workspace.open(spark, output_dir)
    if output_dir:
        settings = (
            tokenization.digest,
            tokenization.end_id,
            key,
            sequence_length,
            shard_sequences,
            id_col,
            text_col,
        )
        ensure_provenance(
            output,
            {"documents": fingerprint(spark, table_path), "settings": repr(settings)},
        )
    return output.stage("shards", write_outputs).read("index")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield training sequences from a ``shards`` folder (URI or absolute path), starting at ``first_slot``."""
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{path}/layout.json") as stream:
        layout = ShardLayout(**json.loads(stream.read()))
    for shard in range(first_slot // layout.shard_sequences, layout.shards):
        with fs.open_input_file(_shard_path(path, shard)) as stream:
            stream.seek(
                max(0, first_slot - shard * layout.shard_sequences) * layout.stride
            )
            while content := stream.read(layout.stride):
                yield np.frombuffer(content, layout.dtype)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _blocks_by_split(
    batches: Iterator[pa.Table],
) -> Iterator[tuple[str, list, pa.LargeBinaryArray]]:
    for batch in batches:
        offset = 0
        for split, rows in groupby(batch["split"].to_pylist()):
            for texts in iter_text_blocks(
                batch["text"][offset : offset + len(list(rows))]
            ):
                yield split, batch["doc_id"][
                    offset : offset + len(texts)
                ].to_pylist(), texts
                offset += len(texts)


def _encode_documents(
    tokenization: Tokenization, batches: Iterator[pa.Table]
) -> Iterator[pa.Table]:
    """Tokenise each document and record its token offset within the file split as ``start``."""
    split_offsets = {}
    for split, doc_ids, texts in _blocks_by_split(batches):
        token_ids, bounds = tokenization.encode(texts)
        base_offset = split_offsets.get(split, 0)
        split_offsets[split] = base_offset + len(token_ids)
        position_cols = {
            "split": [split] * len(texts),
            "start": base_offset + bounds[:-1],
            "tokens": np.diff(bounds),
        }
        yield pa.table(
            position_cols
            | {
                "doc_id": doc_ids,
                "ids": to_binary_array(bounds * token_ids.itemsize, token_ids),
            }
        )


@contextmanager
def _set_aside(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage rows in shared scratch storage until exit. Uses zstd, as the default Snappy barely compresses token ids."""
    spark = rows.sparkSession
    folder = files.OwnedFolder(spark, get_scratch_folder(spark))
    try:
        rows.write.parquet(path := f"{folder.path}/rows", compression="zstd")
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        folder.remove()


def _stretches(
    starts: dict[str, int], batches: Iterator[pa.Table]
) -> Iterator[tuple[int, pa.Table]]:
    """Yield ``(stream offset, documents)`` for each run of encoded documents that is contiguous in the stream."""
    for batch in batches:
        doc_starts = (
            np.array([starts[split] for split in batch["split"].to_pylist()])
            + batch["start"].to_numpy()
        )
        doc_ends = doc_starts + batch["tokens"].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(doc_starts[1:] != doc_ends[:-1]) + 1, len(doc_starts)]
        ):
            yield doc_starts[start], batch[start:end]


def _split_at_sequence_boundaries(
    layout: ShardLayout, starts: Broadcast, batches: Iterator[pa.Table]
) -> Iterator[pa.Table]:
    """Split each run of token ids at sequence boundaries. The shard writer reassembles sequences that span runs."""
    permutation = FeistelPermutation(layout.sequences, layout.key)
    length = layout.sequence_length
    for base_offset, documents in _stretches(starts.value, batches):
        token_ids = np.frombuffer(b"".join(documents["ids"].to_pylist()), layout.dtype)
        doc_ids, doc_bounds = documents["doc_id"].to_pylist(), lengths_to_offsets(
            documents["tokens"].to_numpy()
        )
        fragment_bounds = np.union1d(
            [0, len(token_ids)],
            np.arange(-base_offset % length, len(token_ids), length),
        )
        sequence_ids, offsets = np.divmod(base_offset + fragment_bounds[:-1], length)
        doc_ranges = zip(
            doc_bounds.searchsorted(fragment_bounds[:-1], "right") - 1,
            doc_bounds.searchsorted(fragment_bounds[1:]),
        )
        yield pa.table(
            {
                "slot": permutation.forward(sequence_ids),
                "sequence_id": sequence_ids,
                "offset": offsets,
                "doc_ids": [doc_ids[start:end] for start, end in doc_ranges],
                "ids": to_binary_array(fragment_bounds * token_ids.itemsize, token_ids),
            }
        )


def _write_in_passes(
    fragments: DataFrame, layout: ShardLayout, folder: str
) -> list[DataFrame]:
    """Write all shards and return one index DataFrame per pass."""
    fragments = fragments.withColumn(
        "shard", expr(f"int(slot div {layout.shard_sequences})")
    )
    num_shards = max(1, layout.shards)
    write = partial(_write_shards, layout, folder)
    indexes = []
    shards_per_pass = math.ceil(num_shards / _WRITE_PASSES)
    for first_shard in range(0, num_shards, shards_per_pass):
        pass_fragments = fragments.filter(
            col("shard").between(first_shard, first_shard + shards_per_pass - 1)
        )
        ordered = pass_fragments.repartitionById(
            shards_per_pass, col("shard") - first_shard
        ).sortWithinPartitions("slot", "offset")
        indexes.append(
            checkpoint_and_release(
                map_partitions(ordered, write, _INDEX_SCHEMA, block_rows=None)
            )
        )
    return indexes


def _write_shards(
    layout: ShardLayout, folder: str, batches: Iterator[pa.Table]
) -> Iterator[pa.Table]:
    fragments = (
        row
        for batch in batches
        for chunk in batch.to_batches(_ROW_BATCH_SIZE)
        for row in chunk.to_pylist()
    )
    padding = np.full(layout.sequence_length, layout.end_id, layout.dtype).tobytes()
    for shard, rows in groupby(fragments, itemgetter("shard")):
        index = []
        with _open_shard_file(folder, shard) as stream:
            for _, parts in groupby(rows, itemgetter("slot")):
                parts = list(parts)
                token_bytes = b"".join(part["ids"] for part in parts)
                content = token_bytes + padding[len(token_bytes) :]
                position = {
                    name: parts[0][name] for name in ("slot", "sequence_id", "shard")
                }
                metadata = {
                    "n_tokens": len(token_bytes) // np.dtype(layout.dtype).itemsize,
                    "crc32": zlib.crc32(content),
                }
                doc_ids = [doc_id for part in parts for doc_id in part["doc_ids"]]
                index.append(
                    position
                    | metadata
                    | {"byte_offset": stream.tell(), "doc_ids": doc_ids}
                )
                stream.write(content)
        yield pa.Table.from_pylist(index)


@contextmanager
def _open_shard_file(folder: str, shard: int) -> Iterator[pa.NativeFile]:
    """Open a hidden per-attempt file and rename it on success. Attempts write identical bytes, so retries are safe."""
    fs, path = FileSystem.from_uri(folder)
    attempt_path = f"{path}/.attempt-{shard}-{TaskContext.get().taskAttemptId()}"
    with fs.open_output_stream(attempt_path, buffer_size=1 << 20) as stream:
        yield stream
    fs.move(attempt_path, _shard_path(path, shard))
