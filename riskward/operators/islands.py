"""Group rows into connected components (islands) that are too far apart to contain each other's nearest neighbours.

Imputation changes only a row's missing features. The distance between rows over the fully observed features,
typically the coordinates of different regions, is therefore a lower bound on their distance after imputation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, floor, lit, xxhash64

from riskward.kernels.points import to_matrix
from riskward.runtime.small import collect_if_small, create_local_df

# Rows are aggregated into grid tiles. The component search is skipped above this many non-empty tiles.
MAX_TILES = 2_048


@dataclass(frozen=True)
class TileComponents:
    """Non-empty tiles, the squared ``distances`` between their bounding boxes, and their component IDs (``island``)."""

    tile_of_row: Column
    tiles: list[int]
    loads: np.ndarray
    distances: np.ndarray
    island: np.ndarray

    @classmethod
    def chart(
        cls,
        df: DataFrame,
        fixed_cols: Sequence[Column],
        tile_width: float,
        load: Column,
    ) -> TileComponents | None:
        """Build a grid over ``fixed_cols`` with one component per tile. Return None if there are too many tiles."""
        tile = xxhash64(
            lit(0), *(floor(feature / tile_width) for feature in fixed_cols)
        )
        low, high = (
            array(*map(agg_fn, fixed_cols)).cast("array<double>")
            for agg_fn in (F.min, F.max)
        )
        bounds_df = df.groupBy(tile.alias("tile")).agg(
            F.sum(load).alias("load"), low.alias("low"), high.alias("high")
        )
        if (tiles := collect_if_small(bounds_df, MAX_TILES)) is None:
            return None
        distances = np.zeros((tiles.num_rows, tiles.num_rows))
        for lows, highs in zip(to_matrix(tiles["low"]).T, to_matrix(tiles["high"]).T):
            separation = np.maximum(lows[:, None] - highs, 0.0)
            distances += np.square(separation + separation.T)
        return cls(
            tile,
            tiles["tile"].to_pylist(),
            tiles["load"].to_numpy(),
            distances,
            np.arange(tiles.num_rows),
        )

    def __len__(self) -> int:
        return int(self.island.max()) + 1

    def heaviest_load(self) -> float:
        return np.bincount(self.island, self.loads).max()

    def clearances(self) -> np.ndarray:
        """Return each component's squared distance to the nearest other component, or infinity if there is none."""
        min_per_tile = np.where(
            self.island[:, None] == self.island, np.inf, self.distances
        ).min(axis=1)
        min_per_component = np.full(len(self), np.inf)
        np.minimum.at(min_per_component, self.island, min_per_tile)
        return min_per_component

    def merged(self, squared_radii: np.ndarray) -> TileComponents:
        """Merge each component with all others within its search radius. Renumber from 0 by descending load."""
        adjacency = (self.distances <= squared_radii[self.island, None]) | (
            self.island[:, None] == self.island
        )
        adjacency |= adjacency.T
        labels = self.island
        while (
            (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
            != labels
        ).any():
            labels = min_labels
        load_order = np.argsort(-np.bincount(labels, self.loads), kind="stable")
        return replace(self, island=np.argsort(load_order)[labels])

    def place(self, df: DataFrame) -> DataFrame:
        """Add each row's component ID as ``island``."""
        lookup_df = create_local_df(
            df.sparkSession,
            zip(self.tiles, self.island.tolist()),
            "tile bigint, island int",
        )
        return (
            df.withColumn("tile", self.tile_of_row)
            .join(broadcast(lookup_df), "tile")
            .drop("tile")
        )
