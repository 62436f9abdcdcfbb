"""Connected components on DataFrames, using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The edge count never grows, and the iteration count is logarithmic in the longest chain. Adjacency lists are never
collected: each step is a min with partial aggregation, plus a join whose skewed keys adaptive execution splits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskward.llm.frames import aggregate_for_skew_join
from riskward.runtime.scratch import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable from it. Component roots get no row.

    ``edges`` has two columns of the same orderable type. Self-loops, duplicates and null endpoints are ignored.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    oriented_edges = materialize_to_parquet(
        edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize_to_parquet(
            _small_star(_large_star(oriented_edges))
        )
    return oriented_edges.toDF("node", "component")


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return aggregate_for_skew_join(edges, "high", F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(_get_min_neighbours(edges, "low"), "low", "left").selectExpr(
        "high", "nvl(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_get_min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS inner"))
        .filter("`inner`")
        .isEmpty()
    )
