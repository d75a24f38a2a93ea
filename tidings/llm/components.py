"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``m``, the least of u and all its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (u, v) with the least node it can reach: (node, root).

    Alternates two steps: link every node's larger neighbours to its least
    one, then its smaller neighbours and itself. Both are joins on the node
    with a pre-aggregated minimum, so no task gathers the neighbours of a
    node. Each step's edges go to the checkpoint folder. An edge with a null
    end is ignored.
    """
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        linked = _least_neighbour(large)
        small = (linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(linked.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        edges = small.checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
