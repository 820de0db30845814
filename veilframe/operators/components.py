"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond") contract the graph: each round hangs the
neighbours of every node below the smallest of them, so a chain of n nodes
takes about log n rounds and the number of links never grows.  Every round is
written to the shared checkpoint folder, which keeps plans short and lets a
job go on after losing executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.session import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Each neighbour larger than a node moves below the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
    return both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours move below the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    others = links.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return others.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every linked node but the smallest of its component, which names it.

    Links may repeat, point either way or lead from a node to itself; links
    with a null end are ignored.  Nodes without links do not appear.
    """
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & F.expr("node > low"))
    links, before = stored(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, low))")).first()
        if state == before:
            return links.select("node", F.col("low").alias("component"))
        before = state
        links = stored(_small_star(_large_star(links)), "links")
