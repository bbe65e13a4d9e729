"""Distributed connected components for graphs that need not fit on a single machine.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014) turn each component into a star centred on its smallest node. Neither step
increases the edge count, and a node's neighbours are only aggregated or joined, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from branchvoice.operators.joins import lookup_join
from branchvoice.session import materialize


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    edges = input_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))))
    return edges


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )
    return lookup_join(edges, min_neighbours, [join_key])


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = _with_min_neighbour(edges, "node")
    return joined.select(new_node.alias("node"), col("least").alias("root")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _with_min_neighbour(edges, "root")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("leads_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("leads_down").alias("down"), count("*").alias("all")
    )
    return degrees.filter("down = 1 AND all > 1").isEmpty()
