"""Profiling: schema and fill, missing values, descriptive statistics,
ranges and value counts. Each is one aggregation pass with partial
(map-side) aggregation; only a handful of result rows reach the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from revlens.functions.missing import is_missing_value


def _q(name: str) -> str:
    return f"`{name}`"


def _present(field) -> F.Column:
    c = F.col(_q(field.name))
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def _unpivot_counts(df: DataFrame, exprs: dict[str, F.Column], extra: Sequence[F.Column] = ()) -> DataFrame:
    """One aggregate row of named counts, turned into one row per name."""
    aliases = {name: f"c{i}" for i, name in enumerate(exprs)}
    agg = df.agg(*[e.alias(aliases[n]) for n, e in exprs.items()], *extra)
    entries = F.array(*[F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(n).alias("name"),
                                 F.col(aliases[n]).alias("value"))
                        for i, n in enumerate(exprs)])
    keep = [c for c in agg.columns if c not in aliases.values()]
    return agg.select(F.inline(entries), *keep)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: position (1-based), name, SQL type, non-missing count, rows.

    NaN counts as missing in floating-point columns; placeholder strings count
    as present here (they are values as stored).
    """
    fields = df.schema.fields
    exprs = {f.name: F.count_if(_present(f)).cast("bigint") for f in fields}
    types = F.create_map(*[x for f in fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    out = _unpivot_counts(df, exprs, [F.count(F.lit(1)).alias("total")])
    return out.select("position", "name", F.element_at(types, F.col("name")).alias("type"),
                      F.col("value").alias("non_null"), "total")


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: rows whose value is missing (NULL, NaN or a placeholder)."""
    exprs = {f.name: F.count_if(is_missing_value(F.col(_q(f.name)), f.dataType)).cast("bigint")
             for f in df.schema.fields}
    return _unpivot_counts(df, exprs).select("name", F.col("value").alias("missing"))


def describe_numeric(df: DataFrame, col: str, exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of one column.

    Exact quartiles interpolate linearly between neighbours. Spark's exact
    ``percentile`` keeps a count per distinct value, so its state stays small
    for tied data such as star ratings; ``exact=False`` uses a sketch.
    """
    c = F.col(col)
    if exact:
        q = F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    else:
        q = F.percentile_approx(c, [0.25, 0.5, 0.75], 10000).cast("array<double>")
    agg = df.agg(F.count(c).alias("n"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
                 F.min(c).alias("min"), q.alias("q"), F.max(c).alias("max"))
    return agg.select("n", "mean", F.when(F.col("n") > 1, F.col("std")).alias("std"), "min",
                      F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")


def approx_quartiles(df: DataFrame, col: str, accuracy: int = 10000) -> DataFrame:
    """One-pass quartiles from a mergeable sketch; each is a value that occurs,
    with rank error at most n / accuracy."""
    q = F.percentile_approx(F.col(col), [0.25, 0.5, 0.75], accuracy)
    return df.agg(q.alias("q")).select(F.col("q")[0].cast("double").alias("q25"),
                                      F.col("q")[1].cast("double").alias("q50"),
                                      F.col("q")[2].cast("double").alias("q75"))


def value_range(df: DataFrame, col: str) -> DataFrame:
    c = F.col(col)
    return df.agg(F.min(c).alias(f"min_{col}"), F.max(c).alias(f"max_{col}"), F.count(F.lit(1)).alias("n"))


def value_counts(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per value (and group); NULL values are left out."""
    return df.filter(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("n"))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def sort_rows(df: DataFrame, keys: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Rows ordered by ``keys``; NULLs always last, whatever the direction.

    A global sort samples the keys to pick range boundaries and then sorts
    each range in its own task, so it scales with the data.
    """
    asc = [ascending] * len(keys) if isinstance(ascending, bool) else list(ascending)
    order = [F.col(_q(k)).asc_nulls_last() if a else F.col(_q(k)).desc_nulls_last() for k, a in zip(keys, asc)]
    return df.orderBy(*order)


def head(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None,
         ascending: bool | Sequence[bool] = True) -> DataFrame:
    """The first ``n`` rows; with an order, a top-k (each task keeps its own
    best ``n`` rows, and only those are merged)."""
    return (sort_rows(df, order_by, ascending) if order_by else df).limit(n)
