"""Samples, splits, folds and duplicate reports over the corpus and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators.prepare import union_all
from revlens.operators.sampling import sample_fraction, sample_n, stratified_folds, train_test_split
from revlens.plans.corpus import complete, corpus_rows
from revlens.plans.sqlparts import WITH_CORPUS_SQL, WITH_EXPORTS_SQL
from revlens.sources.exports import EXPORTS, read_reviews

# What a row says, wherever it is stored; identical copies share it.
ROW_KEY = ("source", "_content")


def number_copies(rows: DataFrame) -> DataFrame:
    """Add ``_copy``, numbering identical rows from 1, so each can be drawn on its own."""
    same = Window.partitionBy("review_id", *ROW_KEY).orderBy("_content")
    return rows.withColumn("_copy", F.row_number().over(same))


def review_sample_tenth(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """A reproducible 10% Bernoulli sample of the corpus."""
    rows = number_copies(corpus_rows(spark, data_dir))
    key = ["review_id", *ROW_KEY, "_copy"]
    return sample_fraction(rows, key, 0.1, seed).select("review_id", "source", "rating", "sentiment", "text")


def random_review_draws(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Five seeded draws with replacement of complete primary reviews."""
    main = number_copies(complete(read_reviews(spark, data_dir, ["main"])["main"]))
    return sample_n(main, ["review_id", *ROW_KEY, "_copy"], ["review_id", "rating", "text"], n=5, seed=seed)


def labelled_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Labelled corpus rows with ``split``: identical texts always share a side."""
    rows = corpus_rows(spark, data_dir).filter(F.col("label").isNotNull())
    return train_test_split(rows, "text", 0.2, seed)


def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of the labelled corpus by text, seed 42."""
    return labelled_split(spark, data_dir).select("review_id", "source", "label", "split")


TRAIN_TEST_ASSIGNMENT_SQL = WITH_CORPUS_SQL + """
SELECT review_id, source, label,
       CASE WHEN CAST(('0x' || substr(md5('42:split:' || text), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS split
FROM corpus WHERE label IS NOT NULL"""


def labelled_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    rows = corpus_rows(spark, data_dir).filter(F.col("label").isNotNull())
    return stratified_folds(rows, "label", ["review_id", *ROW_KEY], k, seed)


def stratified_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-balanced folds of the labelled corpus, seed 42."""
    return labelled_folds(spark, data_dir).select("review_id", "source", "label", "fold")


def repeated_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts found in two or more corpus rows, with how they spread."""
    rows = corpus_rows(spark, data_dir)
    out = rows.groupBy("text").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("review_id").alias("reviews"),
        sum(F.max((F.col("source") == s).cast("int")) for s, _ in EXPORTS).alias("sources"),
        (F.max(F.col("label") == 0) & F.max(F.col("label") == 1)).alias("_mixed"))
    return out.filter(F.col("rows") >= 2).select(
        "text", "rows", "reviews", "sources", F.coalesce(F.col("_mixed"), F.lit(False)).alias("mixed_labels"))


REPEATED_TEXT_GROUPS_SQL = WITH_CORPUS_SQL + """
SELECT text, COUNT(*) AS rows, COUNT(DISTINCT review_id) AS reviews, CAST(COUNT(DISTINCT source) AS INTEGER) AS sources,
       coalesce(bool_or(label = 0) AND bool_or(label = 1), false) AS mixed_labels
FROM corpus GROUP BY text HAVING COUNT(*) >= 2"""


def _all_equal(c: str):
    """True when every value of ``c`` in the group is the same, NULLs equal."""
    col = F.col(c)
    return (F.count(col) == 0) | ((F.count(col) == F.count(F.lit(1))) & (F.min(col) == F.max(col)))


def duplicate_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews present in more than one export row, and whether copies agree."""
    rows = read_reviews(spark, data_dir)
    allrows = union_all(*[r.select("review_id", "source", "text", "rating") for r in rows.values()])
    out = allrows.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("source").cast("int").alias("exports"),
        _all_equal("text").alias("same_text"), _all_equal("rating").alias("same_rating"))
    return out.filter(F.col("copies") > 1)


DUPLICATE_REVIEW_REPORT_SQL = WITH_EXPORTS_SQL + """
SELECT review_id, COUNT(*) AS copies, CAST(COUNT(DISTINCT source) AS INTEGER) AS exports,
       (COUNT(text) = 0 OR (COUNT(text) = COUNT(*) AND MIN(text) = MAX(text))) AS same_text,
       (COUNT(rating) = 0 OR (COUNT(rating) = COUNT(*) AND MIN(rating) = MAX(rating))) AS same_rating
FROM export_rows GROUP BY review_id HAVING COUNT(*) > 1"""
