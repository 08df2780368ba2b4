"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
grows logarithmically with component size, and no step materialises a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyward.operators.skew import skew_aware_join
from tallyward.runtime.scratch import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with the minimum node of its `component`, given a two-column edge list."""
    edges = stage(
        input_edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = skew_aware_join(
        edges, _find_min_neighbours(edges).toDF("low", "least"), ["low"]
    )
    return edges_with_min.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = skew_aware_join(edges, _find_min_neighbours(edges), ["high"])
    return edges_with_min.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lesser)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(has_lesser) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
