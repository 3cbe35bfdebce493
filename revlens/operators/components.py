"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that has a link; root is the smallest node.

    ``links`` has columns ``a, b`` in any order; self links, repeats and nulls
    do no harm. Every round hangs each node's larger neighbours, then all of
    its smaller ones, on the smallest node it knows, until nothing moves; the
    number of rounds grows with the logarithm of the longest chain. Each
    round is written to the shared checkpoint folder, so a lost executor
    costs one round at most.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = larger.unionByName(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        linked = down.join(least, "a")
        after = materialize(
            linked.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
            .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        state = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
        if edges.agg(*state).first() == after.agg(*state).first():
            break
        edges = after
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
