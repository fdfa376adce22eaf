"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringtrial.llm.tables import stage


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """``u, v`` and the smallest of u and its neighbours."""
    return edges.withColumn("m", F.least("u", F.min("v").over(Window.partitionBy("u"))))


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``u, v``; a component is named by its smallest node.

    Neighbours are hung on ever smaller nodes (alternating large and small
    stars) until each node hangs on its component's smallest; the number of
    passes grows with the logarithm of the number of nodes.  Each pass is
    staged in the shared folder.  Self-loops and repeated edges do no harm.
    """
    links = stage(edges.select("u", "v").where("u != v").distinct(), "components")
    seen = None
    while True:
        both = links.union(links.select("v", "u"))
        large = _smallest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        small = _smallest_neighbour(down)
        links = stage(
            small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u != v").distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = state
