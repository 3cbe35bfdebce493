"""Running sums and ranks over an ordering, without a one-task window.

``Window.partitionBy(g).orderBy(k)`` sends every row of a group to one task;
with two classes or a handful of models that is the whole table. Instead the
ordering key is cut into buckets (ranges of the key), each bucket is ranked
in its own window task, and every bucket adds the total of the buckets
before it, taken from a small table of bucket totals (groups x buckets rows).
The result is exact; only the work split depends on the buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_count(df: DataFrame) -> int:
    """Buckets for an ordering: a few for each shuffle partition, so window
    tasks grow in number with what the cluster is set up for."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def quantile_buckets(df: DataFrame, by: Sequence[str], key: str, buckets: int | None = None) -> DataFrame:
    """Add ``_bucket``: which of ~``buckets`` approximate-quantile ranges ``key`` is in.

    Equal keys always share a bucket, and buckets rise with the key.
    """
    buckets = buckets or bucket_count(df)
    fractions = [i / buckets for i in range(1, buckets)]
    keys = list(by) or ["_all"]
    if not by:
        df = df.withColumn("_all", F.lit(0))
    edges = df.groupBy(*keys).agg(F.percentile_approx(F.col(key), fractions, 10 * buckets).alias("_edges"))
    joined = df.join(F.broadcast(edges), keys, "left")  # a row for each group
    if not by:
        joined = joined.drop("_all")
    bucket = F.size(F.filter("_edges", lambda e: e < F.col(key)))
    return joined.withColumn("_bucket", bucket).drop("_edges")


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[Column], bucket: Column,
                   sums: Sequence[str] = (), seq_name: str | None = "_seq") -> DataFrame:
    """Inclusive running sums of ``sums`` (and a 1-based row sequence) per ``by``.

    ``order`` must be a total order within each group, and ``bucket`` a
    non-decreasing function of it (rows of one bucket are contiguous in the
    order). Each output column ``<c>_cum`` is the sum of ``c`` over rows up to
    and including this one.
    """
    by = list(by)
    df = df.withColumn("_b", bucket)
    totals = df.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_rows"),
                                       *[F.sum(c).alias(f"_tot_{c}") for c in sums])
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_b",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_off_rows"),
                            *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                              for c in sums])
    within = Window.partitionBy(*by, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranked = df.join(offsets, by + ["_b"], "left")
    cols = [(F.col(f"_off_{c}") + F.sum(c).over(within)).alias(f"{c}_cum") for c in sums]
    if seq_name:
        cols.append((F.col("_off_rows") + F.row_number().over(
            Window.partitionBy(*by, "_b").orderBy(*order))).alias(seq_name))
    keep = [c for c in df.columns if c != "_b"]
    return ranked.select(*keep, *cols)
