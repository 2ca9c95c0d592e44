"""Connected components of a graph given as an edge table.

Alternates the two star operations of Kiveris et al. ("Connected Components in
MapReduce and Beyond"): each links a node's neighbours to the smallest of them,
so that the edges turn into stars around each component's smallest node within
a number of passes that grows with the logarithm of the graph. Nodes with very
many neighbours are reduced by map-side combined minima; no neighbour list is
ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscan.session import checkpoint_root


def _relink(edges: DataFrame, large: bool) -> DataFrame:
    """One star operation over edges (a, b) with a > b."""
    both = edges.union(edges.select("b", "a")) if large else edges
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    lowest = lowest.select("a", F.least("a", "low").alias("low"))
    joined = both.join(lowest, "a")
    if large:
        linked = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        linked = joined.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b")))
    return linked.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links (a, b)`` to the smallest node it is connected with.

    Returns ``(node, component)`` for every node that has a link to another
    node, the smallest one included. Links with a null end and links of a node
    to itself are ignored; repeated and reversed links count once.
    """
    checkpoint_root(links.sparkSession)
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    state = None
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(found) == state or found[0] == 0:
            break
        state = tuple(found)
        edges = _relink(_relink(edges, large=True), large=False).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
