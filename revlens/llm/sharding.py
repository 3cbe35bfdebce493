"""Placement of documents on the shards of a cluster by a weighted hash tree.

A cluster is a tree of regions, racks and shards. A document descends it one
level at a time; at every node each child draws ``-ln(u) / weight`` from a
hash of the document and the child's own name, and the smallest draw wins.
A child therefore gets documents in proportion to its weight, and a change
moves documents only into or out of subtrees whose weight changed. Only
DataFrame expressions are used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import materialize


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_cluster(shards: int) -> list[Shard]:
    """``shards`` equal shards, two to a rack and two racks to a region."""
    return [Shard(s // 4, s // 2, s) for s in range(shards)]


def with_new_region(cluster: list[Shard], weight: float = 1.0) -> list[Shard]:
    """``cluster`` and one more shard in a region of its own, so that only
    documents bound for the new shard move."""
    last = Shard(*map(max, zip(*cluster)))
    return [*cluster, Shard(last.region + 1, last.rack + 1, last.shard + 1, weight)]


def place(key: Column, cluster: list[Shard], level: int = 0) -> Column:
    """The shard number of ``key``: the winner of the draws at every level."""
    children: dict[int, list[Shard]] = {}
    for shard in cluster:
        children.setdefault(shard[level], []).append(shard)

    def draw(name: int, below: list[Shard]) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(name)), 11)
        return -F.log((bits + 0.5) / float(1 << 53)) / sum(s.weight for s in below)

    inside = {name: F.lit(name) if level == 2 else place(key, below, level + 1) for name, below in children.items()}
    if len(inside) == 1:
        return next(iter(inside.values()))
    best = F.array_min(F.array(*[F.struct(draw(name, below).alias("draw"), F.lit(name).alias("child"))
                                 for name, below in children.items()]))["child"]
    chosen = F
    for name, column in inside.items():
        chosen = chosen.when(best == name, column)
    return chosen


def shard_documents(documents: DataFrame, cluster: list[Shard], grown: list[Shard]) -> DataFrame:
    """One row per document: its shard in ``cluster`` and in ``grown``, and a
    gapless slot within its shard.

    ``size`` is the text's UTF-8 length plus one, ``text_crc32`` its checksum;
    a null text counts as empty. doc_id alone decides the shard, so repeated
    ids share one and a null id is a key like any other. Repeated rows get
    slots of their own. Other columns are ignored.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    placed = materialize(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32")).select(
        "*", F.lit("key").alias("law"), place(F.col("doc_id"), cluster).cast("int").alias("shard"),
        place(F.col("doc_id"), grown).cast("int").alias("grown_shard")))
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.withColumn("run", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(runs)).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "run").agg(F.count("*").alias("n")).select(
        "shard", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("at", F.row_number().over(within))
        .join(F.broadcast(starts), ["shard", "run"])  # a row for each shard and run
        .select("doc_id", "size", "text_crc32", "law", "shard", (F.col("start") + F.col("at") - 1).alias("slot"), "grown_shard"))
