"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talonario.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns ``node`` and ``component``.

    ``edges`` holds undirected edges in its first two columns, of any one type that sorts.
    Repeated edges, loops and edges with a null end are allowed; nodes without an edge to another
    node are absent from the result.

    Links point from a node to a smaller one. In each round a node keeps the link to its smallest
    neighbour and hands the others on to it, and then every link skips ahead to where its target
    points. Links never grow in number, and chains halve in each round, until only stars are left.
    Each round is written to the shared folder, and no step gathers a component in one place: minima
    are combined before the shuffle, and the joins to them shuffle plain rows, so a node with very
    many neighbours is split by adaptive execution.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    links = stored(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                   .where(a.isNotNull() & b.isNotNull() & (a != b)), "component-links")
    while True:
        lowest = stored(links.groupBy("node").agg(F.min("low").alias("lowest"),
                                                  (F.min("low") < F.max("low")).alias("more")),
                        "component-minima")
        several = lowest.where("more")
        only_trees = several.isEmpty()
        kept = lowest.select("node", F.col("lowest").alias("low"))
        if not only_trees:
            kept = kept.unionAll(links.join(several, "node").where("low != lowest")
                                 .select(F.col("low").alias("node"), F.col("lowest").alias("low")))
        ahead = lowest.select(F.col("node").alias("low"), F.col("lowest").alias("next"))
        links = stored(kept.join(ahead, "low", "left")
                       .select("node", F.coalesce("next", "low").alias("low"),
                               F.col("next").isNotNull().alias("moved")), "component-links")
        if only_trees and links.where("moved").isEmpty():
            return links.select("node", F.col("low").alias("component")).unionAll(
                links.select("low", "low").distinct())
