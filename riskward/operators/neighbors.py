"""K-nearest-neighbour join that avoids comparing or emitting all pairs.

A k-d tree partitions the donors into cells of bounded size. Each query first searches its home cell to get a
search radius. It then probes only the other cells whose bounding box lies within that radius, and the candidates
are merged into the top k. The denser the data, the smaller the radius and the fewer cells a query probes. Donors
that fit in a single cell are broadcast instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    lit,
    pmod,
    xxhash64,
)

from riskward.kernels.boxes import SLOT_BUCKETS, BoundingBox, SplitTree
from riskward.kernels.nearest import TIE_MARGIN, nearest, calibrate_reach, rounded
from riskward.kernels.points import NO_SLOT, Points, to_list_array, with_columns
from riskward.operators.preparation import VECTOR_COLUMNS
from riskward.operators.ranking import top_n_per_group
from riskward.runtime.cells import SHARD_ROWS, cogroup_by_cell
from riskward.runtime.parallel import rebalance_if_small, ensure_parallelism
from riskward.runtime.parcels import (
    PACKET_SCHEMA,
    ROW_SERIAL,
    Packet,
    serialize_packets,
    deserialize_packets,
    with_row_serials,
)
from riskward.runtime.scratch import checkpoint
from riskward.runtime.small import array_literal
from riskward.runtime.tasks import extend_schema, map_blocks, map_groups, map_partitions

NEIGHBORS = 5

# Maximum number of donors per task.
CELL_ROWS = 131_072

# Cell boundaries come from a sample of bounded size. They affect load balancing but never the result.
SAMPLE_ROWS_PER_LEAF = 16
SAMPLE_ROWS = (4_096, 262_144)

# An approximate index calibrates its reach on about this many cells.
TRIAL_CELLS = 8

# A packet is never split across shards, so it must be much smaller than a shard.
_PACKET_ROWS = 4_096

_NEIGHBORS_SCHEMA = "neighbors array<struct<rounded: double, id: bigint, squared: double, value: double>>"


def mean_neighbor_value() -> Column:
    """Return the mean ``value`` of a query's neighbours, or null if it has none."""
    return expr(
        "try_divide(aggregate(neighbors.value, 0D, (total, value) -> total + value), size(neighbors))"
    )


@dataclass(frozen=True)
class _SpatialPartitioner:
    """Routes queries to donor cells. A leaf that exceeds the cell size is hash-partitioned into several cells."""

    tree: SplitTree
    boxes: dict[int, BoundingBox]
    first_cell: np.ndarray
    cells: np.ndarray

    def home_cells(self, queries: Points) -> np.ndarray:
        leaves = self.tree.locate(queries)
        return (
            self.first_cell[leaves]
            + queries.fingerprints().view(np.int64) % self.cells[leaves]
        )

    def other_cells(self, block: pa.Table, reach: float) -> Iterator[Packet]:
        """Yield packets of query radii and vectors for each non-home cell that may hold a donor within the radius."""
        home_cells = block["cell"].to_numpy()
        limits = (block["radius"].to_numpy() + TIE_MARGIN) * reach
        queries = Points.of(block)
        base_serial = block[ROW_SERIAL][0].as_py()
        payload = np.column_stack(
            [block["radius"].to_numpy(), queries.numbers, queries.slots]
        )
        for leaf, rows in self.tree.within(self.boxes, queries, limits):
            for cell in range(
                self.first_cell[leaf], self.first_cell[leaf] + self.cells[leaf]
            ):
                probe_rows = rows[home_cells[rows] != cell]
                for start in range(0, len(probe_rows), _PACKET_ROWS):
                    chunk = probe_rows[start : start + _PACKET_ROWS]
                    yield Packet(cell, base_serial, chunk, payload[chunk])


@dataclass(frozen=True)
class NeighborIndex:
    """Index for finding the ``k`` nearest donors. Each donor has a unique ``id``, a ``value`` and a vector."""

    donors: Broadcast | DataFrame
    k: int
    atlas: Broadcast | None = None
    reach: float = 1.0

    @classmethod
    def build(
        cls,
        donors: DataFrame,
        k: int = NEIGHBORS,
        max_donors: int | None = None,
        may_collect: bool = True,
    ) -> NeighborIndex:
        """Build the index, skipping the donor count if the upper bound ``max_donors`` fits in one cell.

        Disable ``may_collect`` when building exact indexes in a loop, so even small donor sets stay on the executors.
        """
        donors = donors.selectExpr(
            "bigint(id) AS id", "double(value) AS value", *VECTOR_COLUMNS
        )
        num_donors = (
            max_donors
            if max_donors is not None and max_donors <= CELL_ROWS
            else donors.count()
        )
        if num_donors <= CELL_ROWS and not may_collect:
            return cls(donors.selectExpr("*", "0L AS cell"), k)
        if num_donors <= CELL_ROWS:
            return cls(donors.sparkSession.sparkContext.broadcast(donors.toArrow()), k)

        sample_size = np.clip(
            SAMPLE_ROWS_PER_LEAF * 2 * num_donors // CELL_ROWS, *SAMPLE_ROWS
        )
        is_sampled = pmod(xxhash64("id"), lit(math.ceil(num_donors / sample_size))) == 0
        sample = Points.of(
            donors.filter(is_sampled).limit(2 * SAMPLE_ROWS[1]).toArrow().sort_by("id")
        )
        tree, _ = SplitTree.build(
            sample,
            max(SAMPLE_ROWS_PER_LEAF, 0.75 * CELL_ROWS * len(sample) / num_donors),
        )

        def assign_leaves(block: pa.Table) -> pa.Table:
            return with_columns(block, leaf=tree.locate(Points.of(block)))

        with_leaf_df = checkpoint(
            map_blocks(
                ensure_parallelism(donors),
                assign_leaves,
                extend_schema(donors.schema, "leaf int"),
            )
        )
        boxes = {}
        leaf_sizes = np.zeros(len(tree.left), int)
        for leaf, size, *bounds in _compute_leaf_bounds(with_leaf_df, sample).collect():
            boxes[leaf], leaf_sizes[leaf] = BoundingBox.of(*bounds), size
        if oversized := np.flatnonzero(leaf_sizes > CELL_ROWS).tolist():
            # Cap duplicate vectors at k copies, since only the first k can ever be returned as neighbours.
            capped_df = checkpoint(
                top_n_per_group(
                    with_leaf_df.filter(col("leaf").isin(oversized)),
                    VECTOR_COLUMNS,
                    ["id"],
                    k,
                ).drop("_rank")
            )
            with_leaf_df = with_leaf_df.filter(
                ~col("leaf").isin(oversized)
            ).unionByName(capped_df)
            for leaf, size in capped_df.groupBy("leaf").count().collect():
                leaf_sizes[leaf] = size

        cell_counts = -(-leaf_sizes // CELL_ROWS)
        partitioner = _SpatialPartitioner(
            tree, tree.enclose(boxes), cell_counts.cumsum() - cell_counts, cell_counts
        )
        first_cell, num_cells = (
            array_literal(array.tolist(), "bigint")[col("leaf")]
            for array in (partitioner.first_cell, cell_counts)
        )
        with_cell_df = with_leaf_df.withColumn(
            "cell", first_cell + pmod(xxhash64("leaf", "id"), num_cells)
        ).drop("leaf")
        return cls(
            with_cell_df, k, donors.sparkSession.sparkContext.broadcast(partitioner)
        )

    def approximate(self, recall: float) -> NeighborIndex:
        """Return an index with roughly the given ``recall``. Missed neighbours are replaced by other nearby donors.

        It probes only the cells and leaves within ``reach`` times a query's squared radius. The required reach grows
        with donor density, so it is calibrated on the donors, using the same method at every data size.
        """

        def calibrate(donors: pa.Table) -> pa.Table:
            return pa.table(
                {"reach": [calibrate_reach(Points.of(donors.sort_by("id")), k, recall)]}
            )

        k = self.k
        if self.atlas is None:
            estimates = calibrate(self.donors.value)
        else:
            num_cells = int(self.atlas.value.cells.sum())
            sample_df = self.donors.filter(
                col("cell") % math.ceil(num_cells / TRIAL_CELLS) == 0
            )
            estimates = map_groups(
                sample_df, ["cell"], num_cells, calibrate, "reach double"
            ).toArrow()
        return replace(self, reach=float(np.sort(estimates["reach"]).mean()))

    def search(self, queries: DataFrame, rows: int | None = None) -> DataFrame:
        """Replace each query's vector with its ``neighbors``: ``id``, ``value`` and ``squared`` distance.

        Neighbours are ordered by squared distance rounded to 6 decimals, then by id. The other columns must uniquely
        identify the query. Pass an estimated query count as ``rows`` to avoid counting them.
        """
        donors = self.donors
        partitioner = self.atlas
        reach = self.reach
        search_fn = partial(_find_neighbors, k=self.k, reach=reach)
        passthrough_df = queries.drop(*VECTOR_COLUMNS)
        # Results dominate a shard's memory usage, so weight each query by the number of neighbours requested.
        weight = str(max(1, round(self.k / NEIGHBORS)))
        if partitioner is None and isinstance(donors, DataFrame):
            return cogroup_by_cell(
                queries.selectExpr("*", "0L AS cell"),
                donors,
                search_fn,
                extend_schema(passthrough_df.schema, _NEIGHBORS_SCHEMA),
                weight,
            )
        queries = rebalance_if_small(
            queries, queries.count() if rows is None else rows, *SHARD_ROWS
        )
        if partitioner is None:
            return map_blocks(
                queries,
                lambda block: search_fn(block, donors.value),
                extend_schema(passthrough_df.schema, _NEIGHBORS_SCHEMA),
            )

        def assign_home_cells(block: pa.Table) -> pa.Table:
            return with_columns(
                block, cell=partitioner.value.home_cells(Points.of(block))
            )

        def generate_probes(blocks: Iterator[pa.Table]) -> Iterator[pa.Table]:
            for block in blocks:
                yield from (
                    serialize_packets([packet])
                    for packet in partitioner.value.other_cells(block, reach)
                )

        def search_probed_cell(packets: pa.Table, cell_donors: pa.Table) -> pa.Table:
            return search_fn(
                _deserialize_queries(
                    packets, Points.of(cell_donors[:1]).numbers.shape[1]
                ),
                cell_donors,
            )

        routed_df = map_blocks(
            queries, assign_home_cells, extend_schema(queries.schema, "cell bigint")
        )
        home_results_df = with_row_serials(
            cogroup_by_cell(
                routed_df,
                donors,
                search_fn,
                extend_schema(routed_df.schema, _NEIGHBORS_SCHEMA),
                weight,
            )
        )

        radius = expr(
            f"coalesce(get(neighbors, {self.k - 1}).squared, double('inf')) AS radius"
        )
        probes_df = map_partitions(
            home_results_df.select(ROW_SERIAL, "cell", radius, *VECTOR_COLUMNS),
            generate_probes,
            PACKET_SCHEMA,
        )
        probe_results_df = cogroup_by_cell(
            probes_df,
            donors,
            search_probed_cell,
            f"{ROW_SERIAL} bigint, {_NEIGHBORS_SCHEMA}",
            f"rows * {weight}",
        )
        probe_results_df = probe_results_df.filter("size(neighbors) > 0")
        candidates_df = probe_results_df.groupBy(ROW_SERIAL).agg(
            flatten(collect_list("neighbors")).alias("nearer")
        )
        top_k = expr(
            f"slice(sort_array(concat(neighbors, coalesce(nearer, array()))), 1, {self.k}) AS neighbors"
        )
        return home_results_df.join(
            candidates_df.hint("merge"), ROW_SERIAL, "left"
        ).select(*passthrough_df.columns, top_k)


def _deserialize_queries(packets: pa.Table, numbers: int) -> pa.Table:
    """Decode the packets from ``_SpatialPartitioner.other_cells``. ``numbers`` is the numeric feature count."""
    blocks = []
    for _, base_serial, row_offsets, payload in deserialize_packets(packets):
        radii, numeric_values, slots = np.split(
            payload.view(float).reshape(len(row_offsets), -1), [1, 1 + numbers], axis=1
        )
        vectors = {
            "slots": to_list_array(slots.astype(np.int32)),
            "numbers": to_list_array(numeric_values),
        }
        blocks.append(
            pa.table(
                {
                    ROW_SERIAL: base_serial + row_offsets,
                    "radius": radii.flatten(),
                    **vectors,
                }
            )
        )
    return pa.concat_tables(blocks)


def _compute_leaf_bounds(donors: DataFrame, sample: Points) -> DataFrame:
    """Compute the donor count and ``BoundingBox`` arguments for each leaf."""
    numeric_indices = range(sample.numbers.shape[1])
    slot_indices = range(sample.slots.shape[1])
    bucket_exprs = [
        f"collect_set(nullif(slots[{i}], {NO_SLOT}) % {SLOT_BUCKETS})"
        for i in slot_indices
    ]
    return donors.groupBy("leaf").agg(
        count("*"),
        F.array(*(expr(f"min(numbers[{i}])") for i in numeric_indices)).alias("low"),
        F.array(*(expr(f"max(numbers[{i}])") for i in numeric_indices)).alias("high"),
        concat(F.array().cast("array<int>"), *map(expr, bucket_exprs)).alias("buckets"),
        F.min(F.size(array_remove("slots", NO_SLOT))).alias("fewest_active"),
    )


def _find_neighbors(
    queries: pa.Table, donors: pa.Table, k: int, reach: float
) -> pa.Table:
    donors = donors.sort_by("id")
    radii = queries["radius"].to_numpy() if "radius" in queries.column_names else None
    indices, squared_distances = nearest(
        Points.of(queries), Points.of(donors), k, radii, reach
    )
    is_match = indices >= 0
    fields = {
        "rounded": rounded(squared_distances[is_match]),
        "id": donors["id"].to_numpy()[indices[is_match]],
        "squared": squared_distances[is_match],
        "value": donors["value"].to_numpy()[indices[is_match]],
    }
    offsets = np.concatenate([[0], is_match.sum(axis=1).cumsum()]).astype(np.int32)
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return with_columns(queries, neighbors=pa.ListArray.from_arrays(offsets, entries))
