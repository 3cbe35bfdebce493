"""Batch ingest of the exports: validation with a quarantine, and a review
store kept by review_id where the newest export of each review wins."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.missing import is_missing_text
from revlens.functions.ratings import NEGATIVE_RATINGS, POSITIVE_RATINGS
from revlens.operators.prepare import union_all
from revlens.plans.sqlparts import MISSING_TOKENS_SQL, WITH_EXPORTS_SQL
from revlens.session import work_folder
from revlens.sources.exports import EXPORTS, read_reviews, source_rank

VALID_RATINGS = NEGATIVE_RATINGS + POSITIVE_RATINGS
STORE_SCHEMA = ("review_id long, product_id long, source string, text string, title string, rating double, "
                "written timestamp, added timestamp")
STORE_COLUMNS = ["review_id", "product_id", "source", "text", "title", "rating", "written", "added"]
STORE_BUCKETS = 64  # fixed for the life of a store


def quarantine_reason() -> Column:
    """The first failed check of a review row, or NULL when it is clean."""
    return (F.when(is_missing_text("text"), F.lit("missing_text"))
            .when(F.col("rating").isNull(), F.lit("missing_rating"))
            .when(~F.col("rating").isin(*VALID_RATINGS), F.lit("rating_out_of_range")))


def validate_reviews(rows: DataFrame) -> DataFrame:
    """Add ``status`` (clean or quarantined) and ``reason``."""
    reason = quarantine_reason()
    return (rows.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")))


def write_validated(validated: DataFrame, path: str) -> tuple[str, str]:
    """Write clean and quarantined rows as two tables in one job.

    A single write partitioned by status gives ``status=clean`` and
    ``status=quarantined``; the job commits atomically, so every input row
    lands exactly once even when tasks are retried.
    """
    validated.write.mode("errorifexists").partitionBy("status").parquet(path)
    return os.path.join(path, "status=clean"), os.path.join(path, "status=quarantined")


def review_ingest_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every export row; clean and quarantined rows become two tables."""
    rows = read_reviews(spark, data_dir)
    cols = ["source", "review_id", "product_id", "text", "title", "rating", "written", "added"]
    allrows = union_all(*[rows[s].select(*cols) for s, _ in EXPORTS])
    path = out_dir or work_folder(spark, "review-ingest")
    write_validated(validate_reviews(allrows), path)
    written = spark.read.parquet(path)
    return written.select("source", "review_id", "status", "reason")


REVIEW_INGEST_QUARANTINE_SQL = WITH_EXPORTS_SQL + f"""
SELECT source, review_id,
       CASE WHEN text IS NULL OR text IN ({MISSING_TOKENS_SQL}) OR rating IS NULL
                 OR rating NOT IN (1, 2, 3, 4, 5) THEN 'quarantined' ELSE 'clean' END AS status,
       CASE WHEN text IS NULL OR text IN ({MISSING_TOKENS_SQL}) THEN 'missing_text'
            WHEN rating IS NULL THEN 'missing_rating'
            WHEN rating NOT IN (1, 2, 3, 4, 5) THEN 'rating_out_of_range' END AS reason
FROM export_rows"""


def newest_per_review(rows: DataFrame) -> DataFrame:
    """One row per review_id: latest ``added``, ties to main, extra_a, extra_b.

    ``max_by`` aggregates map-side, so many copies of one review cost no more
    than one.
    """
    order = F.struct(F.col("added").alias("a"), (-source_rank()).alias("s"))
    best = F.max_by(F.struct(*[F.col(c) for c in STORE_COLUMNS if c != "review_id"]), order)
    return rows.groupBy("review_id").agg(best.alias("_w")).select(
        "review_id", *[F.col(f"_w.{c}").alias(c) for c in STORE_COLUMNS if c != "review_id"])


def _store_folders(spark: SparkSession, store: str) -> tuple[dict[int, str], int]:
    """The newest committed folder of each bucket, and the number of the newest
    version, committed or not (any Hadoop file system)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(store).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(path: str) -> list[str]:
        return sorted(st.getPath().getName() for st in fs.listStatus(hadoop_path(path)))

    versions = [n for n in names(store) if n[:1] == "v" and n[1:].isdigit()] if fs.exists(hadoop_path(store)) else []
    folders = {}
    for version in versions:
        inside = names(f"{store}/{version}")
        if "_SUCCESS" in inside:
            folders |= {int(n.split("=")[1]): f"{store}/{version}/{n}" for n in inside if n.startswith("bucket=")}
    return folders, max((int(n[1:]) for n in versions), default=0)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The reviews in the store, one row per review_id."""
    folders, _ = _store_folders(spark, store.rstrip("/"))
    if not folders:
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.parquet(*folders.values()).select(*STORE_COLUMNS)


def upsert_reviews(spark: SparkSession, store: str, incoming: DataFrame) -> str:
    """Merge ``incoming`` into the review store at ``store``; return the new version.

    Reviews lie in buckets by the hash of their id. A merge writes a new
    version folder that holds only the buckets with incoming reviews; the
    others are read from where they are. A failed merge leaves the store as it
    was, later merges pass it by, and a repeated merge of the same rows gives
    the same table.
    """
    store = store.rstrip("/")
    folders, newest = _store_folders(spark, store)
    bucket = F.pmod(F.hash("review_id"), F.lit(STORE_BUCKETS))
    rows = incoming.select(*STORE_COLUMNS)
    touched = [r["b"] for r in rows.select(bucket.alias("b")).distinct().collect()]  # at most STORE_BUCKETS numbers
    held = [folders[b] for b in touched if b in folders]
    if held:
        rows = spark.read.parquet(*held).select(*STORE_COLUMNS).unionByName(rows)
    target = f"{store}/v{newest + 1:06d}"
    newest_per_review(rows).withColumn("bucket", bucket).write.mode("errorifexists").partitionBy("bucket").parquet(target)
    return target


def review_store_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the three exports into the store, then merge them again (a no-op)."""
    rows = read_reviews(spark, data_dir)
    store = store or work_folder(spark, "review-store")
    incoming = union_all(*[rows[s].select(*STORE_COLUMNS) for s, _ in EXPORTS])
    upsert_reviews(spark, store, incoming)
    upsert_reviews(spark, store, incoming)
    return read_store(spark, store)


REVIEW_STORE_UPSERT_SQL = WITH_EXPORTS_SQL + """
SELECT review_id, product_id, source, text, title, rating, written, added
FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY added DESC,
             CASE source WHEN 'main' THEN 0 WHEN 'extra_a' THEN 1 ELSE 2 END) AS rk FROM export_rows)
WHERE rk = 1"""
