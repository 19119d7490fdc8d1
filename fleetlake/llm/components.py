"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``); ``root`` is the component's smallest node.

    In each round every node joins the neighbour (or itself) that comes first
    in a random order of the round, and links between joined nodes vanish. The
    graph shrinks by a constant factor on average, whatever its shape.
    """
    edges = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    names = stored(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                   .withColumn("name", F.col("node")), "components")
    edges = edges.where("a <> b")
    turn = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        order = [F.struct(F.xxhash64(c, F.lit(turn)).alias("at"), F.col(c).alias("to")) for c in ("a", "b")]
        joins = stored(both.groupBy("a").agg(F.min(F.least(*order)).alias("first"))
                       .select(F.col("a").alias("node"), F.col("first.to").alias("to")), "components")
        names = stored(names.join(joins.select(F.col("node").alias("name"), "to"), "name", "left")
                       .select("node", F.coalesce("to", "name").alias("name")), "components")
        moved = (edges.join(joins.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
                 .join(joins.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b").where("to_a <> to_b"))
        edges = stored(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
                       "links")
        turn += 1
    return names.join(names.groupBy("name").agg(F.min("node").alias("root")), "name").select("node", "root")
