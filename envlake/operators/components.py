"""Connected components of a graph given as a table of links.

Every round replaces the links of each node by links to its smallest neighbour, first towards larger and
then towards smaller nodes. Components are kept, paths shrink by a constant factor or better, and the links
end as one star around each component's smallest node. The number of rounds grows with the logarithm of the
longest path, and rounds go on until nothing changes. Each round is cut from the lineage by ``checkpoint()``
into the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envlake.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable."""
    ensure_checkpoint_dir(links.sparkSession)
    nodes = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    edges = nodes.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    state = None
    while state != (state := edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()):
        edges = _to_smaller(_to_larger(edges)).checkpoint()
    roots = edges.select(F.col("low").alias("node")).distinct()
    return (edges.where("high > low").select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(roots.join(edges.where("high > low").select(F.col("high").alias("node")), "node", "left_anti")
                         .select("node", F.col("node").alias("component"))))


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour (or itself)."""
    least = (edges.select(F.col("high").alias("at"), F.col("low").alias("other"))
             .unionByName(edges.select(F.col("low").alias("at"), F.col("high").alias("other")))
             .groupBy("at").agg(F.least(F.min("other"), F.col("at")).alias("least")))
    return (edges.join(least, edges["low"] == least["at"])
            .select("high", F.col("least").alias("low")).distinct())


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").select(F.greatest("low", "least").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()
