"""Connected components of large graphs by turning them into stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.session import pin


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node of `edges` (a, b): node, component (its smallest node).

    Each step ties the larger neighbours of every node to its smallest neighbour, and then
    the smaller ones. Stars around their smallest node stay as they are, so groups that
    arrive as stars take a step or two, and long chains a number of steps that grows with
    the logarithm of their length. Only the edges are written between steps. Loops and
    repeated edges are harmless; edges with a null end are ignored.
    """
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a is not null and b is not null")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ties = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    ties, before = pin(ties.distinct()), None
    digest = (F.count("*"), F.bit_xor(F.xxhash64("high", "low")))
    while (now := ties.agg(*digest).first()) != before:
        before = now
        lowest = ties.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("lowest"))
        up = ties.join(lowest.hint("rebalance"), "low", "left")
        up = up.select("high", F.coalesce("lowest", "low").alias("low")).distinct()
        lowest = up.groupBy("high").agg(F.min("low").alias("lowest"))
        down = up.join(lowest.hint("rebalance"), "high")
        ties = pin(down.select(F.explode(F.array("high", "low")).alias("high"), F.col("lowest").alias("low")).where("high <> low").distinct())
    found = nodes.join(ties, F.col("node") == F.col("high"), "left")
    return found.select("node", F.coalesce("low", "node").alias("component"))
