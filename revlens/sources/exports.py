"""Review exports: the primary export and its supplements.

Exports arrive with different column orders and sets, sometimes with dotted
names (``reviews.text``) and with ratings stored as numbers or as raw text.
``read_export`` reads one export by column *name*, so order never matters,
and ``review_rows`` brings any export to one standard shape:

    source, review_id, product_id, text, title, username, written, added,
    rating, _content

``rating`` is a double with NaN, placeholders and unreadable text as NULL.
``_content`` is a hash of the row's own values: the same wherever the files
lie and however they are split, and equal for identical copies of a row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from revlens.functions.missing import is_missing_text
from revlens.functions.ratings import rating_value

# The three exports of the labelling job: source name and table name.
EXPORTS = (
    ("main", "reviews_main"),
    ("extra_a", "reviews_extra_a"),
    ("extra_b", "reviews_extra_b"),
)
SOURCE_ORDER = {name: i for i, (name, _) in enumerate(EXPORTS)}

# Export column -> standard column.
STANDARD_NAMES = {
    "review_id": "review_id",
    "product_id": "product_id",
    "reviews_text": "text",
    "reviews_title": "title",
    "reviews_username": "username",
    "reviews_date": "written",
    "reviews_date_added": "added",
}


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def normalize_name(name: str) -> str:
    """``reviews.text`` -> ``reviews_text``; other names unchanged."""
    return name.replace(".", "_")


def with_normalized_names(df: DataFrame) -> DataFrame:
    mapping = {c: normalize_name(c) for c in df.columns if "." in c}
    clashes = set(mapping.values()) & (set(df.columns) - set(mapping))
    if clashes:
        raise ValueError(f"renaming dotted columns would collide: {sorted(clashes)}")
    return df.withColumnsRenamed(mapping) if mapping else df


def _utc_timestamps(t: DataType) -> DataType:
    if isinstance(t, TimestampNTZType):
        return TimestampType()
    if isinstance(t, ArrayType):
        return ArrayType(_utc_timestamps(t.elementType), t.containsNull)
    return t


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table whose zone-less timestamps are read as UTC instants.

    The exports store timestamps as UTC microseconds without a zone flag;
    reading them with a TIMESTAMP schema keeps the stored instant whatever
    the session time zone.
    """
    schema = spark.read.parquet(path).schema
    fixed = StructType([StructField(f.name, _utc_timestamps(f.dataType), f.nullable) for f in schema.fields])
    return spark.read.schema(fixed).parquet(path) if fixed != schema else spark.read.parquet(path)


def export_schema(spark: SparkSession, path: str) -> StructType:
    """The declared schema of an export (timestamps as UTC instants)."""
    schema = spark.read.parquet(path).schema
    return StructType([StructField(f.name, _utc_timestamps(f.dataType), f.nullable) for f in schema.fields])


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """One export, names normalized."""
    return with_normalized_names(read_table(spark, path))


def review_rows(export: DataFrame, source: str) -> DataFrame:
    """The standard review shape of one export (see the module docstring)."""
    raw = export.schema["reviews_rating"].dataType
    cols: list[Column] = [F.lit(source).alias("source")]
    for name, std in STANDARD_NAMES.items():
        if name in export.columns:
            cols.append(F.col(name).alias(std))
        else:
            cols.append(F.lit(None).alias(std))
    cols.append(rating_value("reviews_rating", raw_text=isinstance(raw, StringType)).alias("rating"))
    rows = export.select(*cols)
    return rows.withColumn("_content", F.xxhash64(*rows.columns))


def read_reviews(spark: SparkSession, data_dir: str,
                 sources: Iterable[str] = ("main", "extra_a", "extra_b")) -> dict[str, DataFrame]:
    """Standard review rows of each requested export, by source name."""
    tables = dict(EXPORTS)
    return {s: review_rows(read_export(spark, table_path(data_dir, tables[s])), s) for s in sources}


def is_complete(df_text: str = "text", df_rating: str = "rating") -> Column:
    """A review is complete when neither its text nor its rating is missing."""
    return ~is_missing_text(df_text) & F.col(df_rating).isNotNull()


def source_rank(c: str = "source") -> Column:
    """main < extra_a < extra_b, for tie-breaks between exports."""
    expr = F.lit(None).cast("int")
    for name, i in SOURCE_ORDER.items():
        expr = F.when(F.col(c) == name, F.lit(i)).otherwise(expr)
    return expr
