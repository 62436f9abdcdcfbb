"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), using DataFrame operations.

Rows are assigned in hash order to the first shard clockwise with spare capacity. All rows between two virtual
nodes share a probe sequence, so overflow can be planned from a single row count per ring segment. The plan's size
depends only on the configuration, and each row's shard is determined by its rank within its segment.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from riskward.llm.frames import literal_table
from riskward.runtime.parallel import shuffle_partition_count
from riskward.runtime.scratch import materialize_to_parquet

# The ring is also split into this many equal-width cells per shuffle partition, to keep every segment small.
CELLS_PER_PARTITION = 16

# A segment with more rows than this (e.g. from a hot key) is treated as skewed and ranked by multiple tasks.
SEGMENT_ROWS = 1 << 20

_MIN_INT64 = -(1 << 63)


@dataclass(frozen=True)
class HashRing:
    """Consistent hash ring with bounded loads. With zero ``slack``, shard row counts differ by at most one.

    A positive ``slack`` lets a shard exceed the mean by that fraction, so fewer rows move when shards are added.
    """

    shards: int = 24
    virtual_nodes: int = 256
    slack: float = 0.0

    @cached_property
    def nodes(self) -> list[tuple[int, int]]:
        """Each virtual node's position and shard, in clockwise order."""
        node_keys = (
            (f"{shard}/{node}", shard)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )
        return sorted(
            (_MIN_INT64 + xxhash.xxh64_intdigest(key.encode()), shard)
            for key, shard in node_keys
        )

    def capacities(self, num_rows: int) -> list[int]:
        if self.slack > 0:
            return [math.ceil((1 + self.slack) * num_rows / self.shards)] * self.shards
        return [
            num_rows // self.shards + (shard < num_rows % self.shards)
            for shard in range(self.shards)
        ]

    def place(
        self, segment_counts: Mapping[int, int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(segment, first_rank, last_rank, shard, first_slot)`` assignments from row counts keyed by segment end."""
        capacities = self.capacities(sum(segment_counts.values()))
        loads = [0] * self.shards
        for segment, count in sorted(segment_counts.items()):
            node = bisect_left(self.nodes, (segment,))
            assigned = 0
            while assigned < count:
                _, shard = self.nodes[node % len(self.nodes)]
                if chunk_size := min(
                    count - assigned, capacities[shard] - loads[shard]
                ):
                    yield segment, assigned, assigned + chunk_size - 1, shard, loads[
                        shard
                    ]
                loads[shard] += chunk_size
                node, assigned = node + 1, assigned + chunk_size


def assign_shards(
    docs: DataFrame,
    ring: HashRing = HashRing(),
    id_col: str = "doc_id",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, numbered consecutively from 0.

    Only the id is hashed, so text content, duplicate texts and source size have no effect. Any number of rows may
    share an id, including null; each gets its own slot, ordered by the tie-breaker columns in ``ties``. Empty input
    gives empty output, and existing ``shard`` or ``slot`` columns are replaced.
    """
    spark = docs.sparkSession
    shift = (
        64
        - max(
            len(ring.nodes) // 8, CELLS_PER_PARTITION * shuffle_partition_count(spark)
        ).bit_length()
    )
    ends = sorted(
        {
            *range(_MIN_INT64 + (1 << shift) - 1, -_MIN_INT64, 1 << shift),
            *(position for position, _ in ring.nodes),
        }
    )
    bounds = [
        (end >> shift, prev_end + 1, end)
        for prev_end, end in zip([_MIN_INT64 - 1, *ends], ends)
    ]
    segments_df = broadcast(
        literal_table(spark, bounds, "cell long, start long, segment long")
    )

    hashed_df = docs.select(struct("*").alias("row"), xxhash64(id_col).alias("point"))
    hashed_df = hashed_df.withColumn("cell", shiftright("point", shift)).join(
        segments_df, "cell"
    )
    hashed_df = hashed_df.filter("point BETWEEN start AND segment")
    segment_counts = dict(hashed_df.groupBy("segment").count().collect())
    assignments = list(ring.place(segment_counts))
    plan_df = literal_table(
        spark,
        assignments,
        "segment long, first_rank long, last_rank long, shard int, first_slot long",
    )

    order_cols = [col("point"), *(col("row")[name] for name in (id_col, *ties))]
    skewed_segments = [
        segment for segment, count in segment_counts.items() if count > SEGMENT_ROWS
    ]
    ranked_df = _rank_within_segments(
        hashed_df.select("row", "point", "segment"), order_cols, skewed_segments
    ).join(broadcast(plan_df), "segment")
    return ranked_df.filter("rank BETWEEN first_rank AND last_rank").select(
        *(col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns),
        "shard",
        expr("first_slot + rank - first_rank AS slot"),
    )


def _rank_within_segments(
    df: DataFrame, order_cols: Sequence[Column], skewed_segments: Sequence[int]
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its segment. ``skewed_segments`` are range-partitioned first."""

    def rank_within(*keys: str) -> Column:
        return row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)) - 1

    if not skewed_segments:
        return df.withColumn("rank", rank_within("segment"))
    is_skewed = col("segment").isin(skewed_segments)
    # Unique row ids let a range boundary fall between equal rows. Materialize ids and ranges so task retries see the same values.
    skewed_df = materialize_to_parquet(
        df.filter(is_skewed).withColumn("serial", monotonically_increasing_id())
    )
    skewed_df = materialize_to_parquet(
        skewed_df.repartitionByRange("segment", *order_cols, "serial").withColumn(
            "piece", spark_partition_id()
        )
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("segment").orderBy("piece")
    ) - col("count")
    offsets_df = (
        skewed_df.groupBy("segment", "piece").count().withColumn("before", rank_offset)
    )
    rank = col("before") + rank_within("segment", "piece")
    skewed_df = skewed_df.join(offsets_df, ["segment", "piece"]).select(
        *df.columns, rank.alias("rank")
    )
    return (
        df.filter(~is_skewed)
        .withColumn("rank", rank_within("segment"))
        .unionByName(skewed_df)
    )
