"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point every smaller neighbour of a node, and the node, at the smallest of them."""
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v")
    least = down.groupBy("u").agg(F.min("v").alias("low"))
    moved = down.join(least, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionByName(least.select("u", F.col("low").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node``, ``root`` (the smallest node of the component).

    ``links`` has two columns of one orderable type. Alternating star contraction ends
    after about log^2 of the largest component's size in rounds; each round's links are
    checkpointed to the shared folder. Nodes without a link don't appear; links of a
    node to itself and repeated links change nothing. No links give an empty table.
    """
    left, right = links.columns
    current = links.select(F.col(left).alias("u"), F.col(right).alias("v")).filter("u != v").distinct().checkpoint()
    state = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == state or mark[0] == 0:
            break
        state = mark
        current = _small_star(_large_star(current)).checkpoint()
    return (current.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct())
