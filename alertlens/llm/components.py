"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm.batches import stored


def _hang_greater(edges: DataFrame) -> DataFrame:
    """Link every node's greater neighbours to the smallest of the node and its neighbours."""
    near = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = near.groupBy("node").agg(F.min("near").alias("least"))
    return (near.where("near > node").join(least, "node")
            .select(F.col("near").alias("a"), F.least("node", "least").alias("b")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a`` and ``b``); root is the component's smallest node.

    Alternates two steps that hang each node's neighbours on the smallest of them, first all greater
    ones, then all smaller ones, until nothing changes.  That takes few steps even on long chains.  Each
    step is written out, so a lost executor costs one step at most.  Edges to a node itself give no row.
    """
    current = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a > b").distinct(), "component-edges")
    digest = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.min(F.xxhash64("b", "a")))
    before = current.select(digest).first()
    while True:
        current = stored(_hang_smaller(_hang_greater(current)), "component-edges")
        after = current.select(digest).first()
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
