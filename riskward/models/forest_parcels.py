"""Shuffle cases to forest cells and return their votes, using packets of a few bytes per case and tree."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskward.kernels.points import to_matrix, with_columns
from riskward.kernels.trees import Trees
from riskward.models.forest_cells import grow_cell, evaluate_candidates, add_cell_votes
from riskward.models.groves import NO_FOLD, ForestPartitioner, ForestSettings
from riskward.runtime.parcels import (
    PACKET_SCHEMA,
    ROW_SERIAL,
    Packet,
    from_byte_planes,
    serialize_packets,
    to_byte_planes,
    deserialize_packets,
)
from riskward.runtime.tasks import map_partitions

_LABEL_SCHEMA = pa.schema({"label": pa.int8(), "fold": pa.int32()})
_UNSAMPLED_SCHEMA = pa.schema({"copies": pa.int64(), "key": pa.int64()})
_PRESAMPLED_SCHEMA = pa.schema({"weight": pa.int64()})


def _schema_with_codes(canopy: ForestPartitioner, *fields: pa.Field) -> pa.Schema:
    return pa.schema([pa.field("codes", canopy.binning.row_type), *fields])


def _is_presampled(top_tree: Trees) -> bool:
    """Return whether the top tree has row counts. If so, it serves one tree, so weights can replace the random keys."""
    return top_tree.sizes[0] > 0


def _runs(values: np.ndarray) -> list[slice]:
    ends = [*(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
    return [slice(start, end) for start, end in zip([0, *ends], ends) if start < end]


def _partition_by_cell(
    block: pa.Table,
    cells: np.ndarray,
    row_indices: np.ndarray,
    planes: np.ndarray,
    replies: bool,
) -> pa.Table:
    """Serialize one packet per cell. If ``replies`` is false, rows are reindexed per packet for better compression."""
    nodes, batch_id = np.maximum(cells, ~cells), block[ROW_SERIAL][0].as_py()
    # Downcast because smaller integer types sort several times faster.
    nodes = (nodes - nodes.min()).astype(np.min_scalar_type(np.ptp(nodes)))
    row_indices = row_indices[nodes[row_indices].argsort(kind="stable")]
    indices_by_cell = (row_indices[run] for run in _runs(nodes[row_indices]))
    return serialize_packets(
        Packet(
            cells[indices[0]],
            batch_id,
            indices if replies else np.arange(len(indices)),
            planes.take(indices, axis=1),
        )
        for indices in indices_by_cell
    )


def route_cases(cases: DataFrame, canopy: ForestPartitioner) -> DataFrame:
    """Build packets that route each case's ``codes`` to its cell in every tree group. Requires ``ROW_SERIAL``."""
    partitioner_bc = cases.sparkSession.sparkContext.broadcast(canopy)

    def build_packets(blocks: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for block in blocks:
            planes = to_byte_planes(block, _schema_with_codes(partitioner_bc.value))
            for cells in partitioner_bc.value.cells_of(block):
                yield _partition_by_cell(
                    block, cells, np.arange(block.num_rows), planes, replies=True
                )

    return map_partitions(
        cases.select(ROW_SERIAL, "codes"), build_packets, PACKET_SCHEMA
    )


def route_training_rows(
    rows: DataFrame, canopy: ForestPartitioner, score_training: bool = False
) -> DataFrame:
    """Build packets that route training rows to the cells that train on or score them. Requires ``ROW_SERIAL``."""
    partitioner_bc = rows.sparkSession.sparkContext.broadcast(canopy)

    def build_packets(blocks: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for block in blocks:
            yield from _serialize_training_rows(
                block, partitioner_bc.value, score_training
            )

    return map_partitions(rows, build_packets, PACKET_SCHEMA)


def _serialize_training_rows(
    block: pa.Table, canopy: ForestPartitioner, score_training: bool
) -> Iterator[pa.Table]:
    block = block.combine_chunks()
    planes = to_byte_planes(block, _schema_with_codes(canopy, *_LABEL_SCHEMA))
    folds = block["fold"].to_numpy()
    for group, top_tree, cells in zip(
        canopy.groves, canopy.crowns, canopy.cells_of(block)
    ):
        if _is_presampled(top_tree):
            weights = group.weights(block, *group.trees).astype(np.int64)
            train_mask = (cells >= 0) & (weights > 0)
            sample_planes = to_byte_planes(
                pa.table({"weight": weights}), _PRESAMPLED_SCHEMA
            )
        else:
            train_mask = cells >= 0
            sample_planes = to_byte_planes(block, _UNSAMPLED_SCHEMA)
        row_indices = np.flatnonzero(
            train_mask | (folds == group.left_out) | score_training
        )
        yield _partition_by_cell(
            block,
            cells,
            row_indices,
            np.vstack([planes, sample_planes]),
            score_training or group.left_out != NO_FOLD,
        )


def _deserialize_rows(sealed: pa.Table, schema: pa.Schema) -> pa.Table:
    """Deserialize one cell's packets into a table of rows."""
    cells, batch_ids, row_indices, payloads = zip(*deserialize_packets(sealed))
    sizes = [*map(len, row_indices)]
    rows = from_byte_planes(
        np.hstack(
            [payload.reshape(-1, size) for payload, size in zip(payloads, sizes)]
        ),
        schema,
    )
    origin_columns = {
        "batch": np.repeat(batch_ids, sizes),
        "place": np.concatenate(row_indices),
    }
    return with_columns(rows, cell=np.repeat(cells, sizes), **origin_columns)


def _deserialize_training_rows(sealed: pa.Table, canopy: ForestPartitioner) -> pa.Table:
    cell = sealed["cell"][0].as_py()
    _, top_tree, _ = canopy.owner(max(cell, ~cell))
    return _deserialize_rows(
        sealed,
        _schema_with_codes(
            canopy,
            *_LABEL_SCHEMA,
            *(_PRESAMPLED_SCHEMA if _is_presampled(top_tree) else _UNSAMPLED_SCHEMA)
        ),
    )


def _serialize_votes(rows: pa.Table, votes: np.ndarray, cells: np.ndarray) -> pa.Table:
    batch_ids = rows["batch"].to_numpy()
    row_indices = rows["place"].to_numpy()
    return serialize_packets(
        Packet(cells[run.start], batch_ids[run.start], row_indices[run], votes[run])
        for run in _runs(batch_ids)
    )


def grow_from(sealed: pa.Table, canopy: ForestPartitioner, seed: int) -> pa.Table:
    """Train one cell's subtrees from its serialized packets."""
    return grow_cell(_deserialize_training_rows(sealed, canopy), canopy, seed)


def vote_on(
    sealed: pa.Table, subtrees: pa.Table, canopy: ForestPartitioner
) -> pa.Table:
    """Score one cell's cases with its subtrees and return the votes as packets."""
    scored = add_cell_votes(
        _deserialize_rows(sealed, _schema_with_codes(canopy)), subtrees, canopy
    )
    return _serialize_votes(
        scored, scored["votes"].to_numpy(), np.zeros(scored.num_rows, int)
    )


def try_on(
    sealed: pa.Table,
    canopy: ForestPartitioner,
    candidates: Sequence[ForestSettings],
    score_training: bool,
    seed: int,
) -> pa.Table:
    """Evaluate every candidate on one cell and return the votes as packets keyed by the held-out fold."""
    scored = evaluate_candidates(
        _deserialize_training_rows(sealed, canopy),
        canopy,
        candidates,
        score_training,
        seed,
    )
    return _serialize_votes(
        scored, to_matrix(scored["votes"]), scored["left_out"].to_numpy()
    )
