"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.workspace import materialize


def _to_smallest(links: DataFrame, keep: str) -> DataFrame:
    """Link each node's neighbours (those that pass ``keep``) to the smallest of the node and its neighbours."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(smallest, "u").where(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge; the component is its smallest node.

    ``edges`` has two columns of one orderable type.  Rounds of large-star and
    small-star steps turn the graph into stars around the smallest nodes; their
    number grows with the logarithm of the longest path, not with its length.
    Each step is a minimum per node (combined before the shuffle) and a join that
    adaptive execution can split, so a node with most of the edges is no hot spot.
    Each round is pinned in the shared folder.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    links, before = materialize(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, "v > u").where("u <> v").distinct()
        own = large.select("u", F.col("u").alias("v"))
        small = _to_smallest(large.union(own), "v <> m").distinct()
        links = materialize(small)
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
