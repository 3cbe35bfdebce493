"""Cleaning, labelling and combining review tables.

Every operator is lazy: it adds to the logical plan and leaves the physical
strategy (pushdown, pruning, partial aggregation) to Catalyst.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from revlens.functions.missing import is_missing_value
from revlens.functions.ratings import (label_sentiment_name, parse_rating_lenient, parse_rating_strict,
                                       rating_label, SENTIMENT_NAMES)


def _q(name: str) -> str:
    return f"`{name}`"


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project by literal name; dotted names are taken as flat names."""
    return df.select(*[F.col(_q(n)) for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns; with no mapping, dots become underscores."""
    if mapping is None:
        mapping = {c: c.replace(".", "_") for c in df.columns if "." in c}
    kept = set(df.columns) - set(mapping)
    if len(set(mapping.values())) != len(mapping) or kept & set(mapping.values()):
        raise ValueError("renaming would give two columns the same name")
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.drop(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Cast named columns. Text to double reads plain decimals; NaN becomes NULL.

    ``strict`` fails the job on the first unreadable non-empty value; otherwise
    unreadable values become NULL.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(_q(field.name))
        target = types.get(field.name)
        if target is not None:
            if target == "double" and isinstance(field.dataType, StringType):
                c = parse_rating_strict(c) if strict else parse_rating_lenient(c)
            else:
                c = c.cast(target) if strict else c.try_cast(target)
            if target in ("double", "float"):
                c = F.when(~F.isnan(c), c)
        out.append(c.alias(field.name))
    return df.select(*out)


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop a row when any listed column is missing (NULL, NaN or placeholder)."""
    names = list(subset) if subset else df.columns
    keep = F.lit(True)
    for n in names:
        keep = keep & ~is_missing_value(F.col(_q(n)), df.schema[n].dataType)
    return df.filter(keep)


def filter_max_rating(df: DataFrame, max_rating: float = 3, col: str = "rating") -> DataFrame:
    """Keep rows rated at most ``max_rating``; a missing rating fails the test."""
    return df.filter(F.col(col) <= F.lit(max_rating))


def map_values(df: DataFrame, col: str, mapping: Mapping, out: str) -> DataFrame:
    """Recode values through a small literal map; unmapped values become NULL."""
    keys = list(mapping)
    m = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(mapping[k]))])
    key = F.col(col)
    if all(isinstance(k, (int, float)) for k in keys):
        key = key.cast("double")
        m = F.create_map(*[x for k in keys for x in (F.lit(float(k)), F.lit(mapping[k]))])
    return df.withColumn(out, F.try_element_at(m, key))


def label_sentiment(df: DataFrame, rating: str = "rating", label: str = "label",
                    sentiment: str = "sentiment") -> DataFrame:
    """Ratings 1-3 -> 0/NEGATIVE, 4-5 -> 1/POSITIVE, anything else NULL."""
    return (df.withColumn(label, rating_label(rating))
            .withColumn(sentiment, label_sentiment_name(label)))


def encode_label(df: DataFrame, col: str, positive: str = SENTIMENT_NAMES[1],
                 negative: str = SENTIMENT_NAMES[0], out: str = "label") -> DataFrame:
    """Class name to 0/1 with ``positive`` as 1."""
    c = F.col(col)
    return df.withColumn(out, F.when(c == positive, 1).when(c == negative, 0).cast("int"))


def rating_lookup(spark: SparkSession) -> DataFrame:
    """The five-row rating lookup: integer ratings 1-5 to sentiment scores."""
    return spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1), (5, 1)],
                                 "rating_key BIGINT, sentiment_score BIGINT")


def lookup_join(df: DataFrame, lookup: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left join to a small lookup table; the right key is dropped.

    Keys compare numerically. Spark broadcasts the lookup if its size estimate
    allows it, so a handful of literal rows never makes ``df`` shuffle.
    """
    cond = F.col(left_on).cast("double") == F.col(right_on).cast("double")
    return df.join(lookup, cond, "left").drop(right_on)


def attach_text(df: DataFrame, texts: DataFrame, on: str = "title", text_col: str = "text",
                order_col: str = "review_id", matches: str = "first",
                out: str = "attached_text") -> DataFrame:
    """Attach text from ``texts`` rows that share the key ``on``.

    ``matches='first'`` keeps the row count: the right side is reduced to the
    text of its smallest ``order_col`` per key before a left join, so a key
    repeated on both sides never multiplies rows. ``matches='all'`` is the
    plain many-to-many left join.
    """
    if matches == "first":
        right = (texts.filter(F.col(on).isNotNull())
                 .groupBy(on).agg(F.min_by(text_col, order_col).alias(out)))
    elif matches == "all":
        right = texts.filter(F.col(on).isNotNull()).select(on, F.col(text_col).alias(out))
    else:
        raise ValueError("matches must be 'first' or 'all'")
    return df.join(right, on=on, how="left")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name; duplicates are kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def augment_minority(primary: DataFrame, extras: Sequence[DataFrame], max_rating: float = 3,
                     text: str = "text", rating: str = "rating") -> DataFrame:
    """All complete primary rows plus the complete low-rated supplement rows."""
    cleaned = [drop_missing(primary, [text, rating])]
    cleaned += [filter_max_rating(drop_missing(e, [text, rating]), max_rating, rating) for e in extras]
    return union_all(*cleaned)
