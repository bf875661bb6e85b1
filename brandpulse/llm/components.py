"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.algorithms.lineage import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: ``node`` and ``component``, its smallest node.

    ``edges`` has columns ``a`` and ``b`` of one type that can be ordered.  Direction, repeated
    edges and loops do not matter; edges with a null end are ignored.  Every round renames
    each node to its smallest neighbour (or itself) and drops the edges that became loops, so
    a star or clique is gone after two rounds and the rounds grow with the logarithm of the
    longest path.  Minimums and ``distinct`` combine before each shuffle, and the joins read
    written tables on both sides, so adaptive execution can split the edges of a hub.  No edge
    or component reaches the driver; the loop only sees counts.
    """
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    edges, left = cut_lineage(edges.select("a", "b").distinct(), {"n": F.count(F.lit(1))})
    names = None
    while left["n"]:
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        smallest = both.groupBy(F.col("a").alias("old")).agg(F.min("b").alias("b"))
        smallest = cut_lineage(smallest.select("old", F.least("old", "b").alias("new")))
        if names is None:
            names = smallest.select(F.col("old").alias("node"), F.col("new").alias("component"))
        else:
            renamed = names.join(smallest, names["component"] == smallest["old"], "left")
            names = cut_lineage(renamed.select("node", F.coalesce("new", "component").alias("component")))
        ends = edges.join(smallest, edges["a"] == smallest["old"]).select(F.col("new").alias("a"), "b")
        ends = ends.join(smallest, ends["b"] == smallest["old"]).select("a", F.col("new").alias("b"))
        ends = ends.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        edges, left = cut_lineage(ends.distinct(), {"n": F.count(F.lit(1))})
    if names is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return names
