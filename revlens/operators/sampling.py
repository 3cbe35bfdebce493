"""Seeded sampling, splitting and fold assignment that does not depend on
partitioning.

Every random decision is a hash of (seed, purpose, row key) - see
``functions.hashing`` - so re-running on another cluster, after a retry or
with another partition count gives the same rows. Ranks that must be exact
(fold sizes) use the bucketed running count of ``ordering``: the hash is
uniform, so hash buckets are equally full whatever the data's skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.hashing import seeded_salt, unit_hash
from revlens.operators.ordering import bucket_count, running_totals


def sample_fraction(df: DataFrame, key: Sequence[str], fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Bernoulli sample without replacement: each row kept with ``fraction``."""
    return df.filter(unit_hash(seeded_salt(seed, "sample"), *key) < F.lit(fraction))


def sample_n(df: DataFrame, key: Sequence[str], cols: Sequence[str], n: int = 5, seed: int = 0) -> DataFrame:
    """``n`` independent uniform draws with replacement, numbered 1..n.

    Draw d takes the row with the smallest hash under its own salt, so the
    draws are independent and each is uniform over the rows. One global
    aggregation computes all draws with map-side combine.
    """
    row = F.struct(*[F.col(c) for c in cols])
    aggs = []
    for d in range(1, n + 1):
        u = F.struct(unit_hash(seeded_salt(seed, f"draw{d}"), *key).alias("u"), *[F.col(k) for k in key])
        aggs.append(F.min_by(row, u).alias(f"d{d}"))
    picked = df.agg(*aggs)
    draws = F.array(*[F.struct(F.lit(d).alias("draw"), F.col(f"d{d}").alias("row")) for d in range(1, n + 1)])
    out = picked.select(F.explode(draws).alias("x")).filter(F.col("x.row").isNotNull())
    return out.select(F.col("x.draw").cast("int").alias("draw"), *[F.col(f"x.row.{c}").alias(c) for c in cols])


def split_column(key: Sequence[str] | str, test_size: float = 0.2, seed: int = 42) -> Column:
    """'test' for a hash below ``test_size``, else 'train'; rows with equal keys agree."""
    keys = [key] if isinstance(key, str) else list(key)
    u = unit_hash(seeded_salt(seed, "split"), *keys)
    return F.when(u < F.lit(test_size), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, key: Sequence[str] | str, test_size: float = 0.2, seed: int = 42,
                     out: str = "split") -> DataFrame:
    """Shuffled, unstratified split by key; no shuffle of data is needed."""
    return df.withColumn(out, split_column(key, test_size, seed))


def seeded_rank(df: DataFrame, by: Sequence[str], key: Sequence[str], seed: int, purpose: str,
                buckets: int | None = None, out: str = "_rank") -> DataFrame:
    """Exact 1-based rank of rows within ``by`` in a seeded shuffle order.

    Order is (hash, key); hash buckets split each group into ``buckets``
    equally sized window tasks, and bucket offsets come from a small table.
    """
    buckets = buckets or bucket_count(df)
    u = unit_hash(seeded_salt(seed, purpose), *key)
    df = df.withColumn("_u", u)
    order = [F.col("_u")] + [F.col(k) for k in key]
    bucket = F.least(F.floor(F.col("_u") * buckets), F.lit(buckets - 1))
    ranked = running_totals(df, by, order, bucket, sums=(), seq_name=out)
    return ranked.drop("_u")


def stratified_folds(df: DataFrame, label: str, key: Sequence[str], k: int = 5, seed: int = 42,
                     out: str = "fold") -> DataFrame:
    """Fold 0..k-1 per row; within each label, fold sizes differ by at most one."""
    ranked = seeded_rank(df, [label], key, seed, "fold")
    return ranked.withColumn(out, ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def balance_classes(df: DataFrame, key: Sequence[str], label: str = "label", seed: int = 42) -> DataFrame:
    """Rows of the smaller of two classes repeated until both have equally many.

    Every row of the smaller class is repeated the same number of times, and
    the first of a seeded shuffle once more for what is left. The larger class
    stays as it is, and so does a table with a single class.
    """
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    if len(counts) < 2:
        return df
    small, large = sorted(counts, key=lambda c: (counts[c], c))
    times, rest = divmod(counts[large], counts[small])
    ranked = seeded_rank(df.filter(F.col(label) == small), [], key, seed, "balance")
    repeats = F.sequence(F.lit(1), F.lit(times) + (F.col("_rank") <= rest).cast("int"))
    more = ranked.withColumn("_repeat", F.explode(repeats)).drop("_repeat", "_rank")
    return df.filter(F.col(label) == large).unionByName(more)
