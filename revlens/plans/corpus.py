"""The labelling job: clean the exports, add low-rated supplement reviews,
label every review from its stars, and the small reports around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.missing import is_missing_text
from revlens.operators.prepare import (attach_text, filter_max_rating, label_sentiment, lookup_join,
                                       rating_lookup, union_all)
from revlens.plans.sqlparts import (EXPORT_ROWS_SQL, TEXT_PRESENT_SQL, WITH_CORPUS_SQL, WITH_EXPORTS_SQL,
                                    pct_half_up_sql)
from revlens.sources.exports import (EXPORTS, is_complete, read_export, read_reviews, review_rows, source_rank,
                                     table_path, with_normalized_names)
from revlens.functions.ratings import parse_rating_lenient
from revlens.session import work_folder
from revlens.sources.csv import read_csv, write_csv


def complete(df: DataFrame) -> DataFrame:
    return df.filter(is_complete())


def corpus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented, labelled corpus in the standard review shape.

    Columns: source, review_id, product_id, text, title, username, written,
    added, rating, label, sentiment, _content. One row per complete primary
    row and per complete supplement row rated 3 or lower; copies stay.
    """
    return augment_and_label(read_reviews(spark, data_dir))


def augment_and_label(rows: dict[str, DataFrame]) -> DataFrame:
    """The labelled corpus of three exports in the standard review shape."""
    parts = [complete(rows["main"])]
    parts += [filter_max_rating(complete(rows[s]), 3) for s in ("extra_a", "extra_b")]
    return label_sentiment(union_all(*parts))


def pct_half_up(n: Column, total: Column) -> Column:
    """100 * n / total rounded half up to two decimals, exactly."""
    return (F.floor((n * 20000 + total) / (total * 2)) / 100).cast("double")


def augmented_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned primary rows plus low-rated supplement rows, labelled."""
    return corpus_rows(spark, data_dir).select(
        "review_id", "source", "text", "rating", "label", "sentiment")


AUGMENTED_CORPUS_SQL = WITH_CORPUS_SQL + """
SELECT review_id, source, text, rating, label, sentiment FROM corpus"""


def label_csv_exports(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The labelled corpus from CSV exports, as ``augmented_corpus`` has it.

    ``paths`` names the CSV file or folder of each source (main, extra_a,
    extra_b). Columns are found by name, dotted (``reviews.text``) or not, so
    their order never matters; every field arrives as text and is cast here.
    """
    rows = {source: review_rows(with_normalized_names(read_csv(spark, path, na_values=())), source)
            for source, path in paths.items()}
    return augment_and_label(rows).select(
        F.col("review_id").cast("bigint").alias("review_id"), "source", "text", "rating", "label", "sentiment")


def labelled_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled corpus as a folder of CSV parts and read it back.

    The export is what downstream tools receive: one header line, text
    quoted wherever it holds commas, quotes or line breaks. Reading the folder
    back (one task per written part, since multi-line records cannot be split)
    and casting by column name gives the corpus rows unchanged, which is the
    proof that the export loses nothing.
    """
    folder = work_folder(spark, "labelled-csv")
    write_csv(augmented_corpus(spark, data_dir), folder)
    back = read_csv(spark, folder, na_values=())
    return back.select(F.col("review_id").cast("bigint").alias("review_id"), "source", "text",
                       F.col("rating").cast("double").alias("rating"), F.col("label").cast("int").alias("label"),
                       "sentiment")


# The read-back equals the corpus exactly.
LABELLED_CSV_EXPORT_SQL = AUGMENTED_CORPUS_SQL


def class_share(df: DataFrame, col: str = "sentiment", by: tuple[str, ...] = ()) -> DataFrame:
    """Count and percentage (two decimals, half up) of each class, per group.

    The percentage divides by a window sum over the *aggregated* rows, which
    hold one row per group and class, never the row-level data.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by)) if by else F.sum("n").over(Window.partitionBy())
    return counts.withColumn("pct", pct_half_up(F.col("n"), total))


def augmented_class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of NEGATIVE and POSITIVE reviews after augmentation."""
    return class_share(corpus_rows(spark, data_dir)).select("sentiment", "n", "pct")


AUGMENTED_CLASS_SHARE_SQL = WITH_CORPUS_SQL + f"""
, counts AS (SELECT sentiment, COUNT(*) AS n FROM corpus WHERE sentiment IS NOT NULL GROUP BY sentiment)
SELECT sentiment, n, {pct_half_up_sql('n', '(SELECT SUM(n) FROM counts)')} AS pct FROM counts"""


def class_share_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and shares within each source of the corpus."""
    return class_share(corpus_rows(spark, data_dir), by=("source",)).select("source", "sentiment", "n", "pct")


CLASS_SHARE_BY_SOURCE_SQL = WITH_CORPUS_SQL + f"""
, counts AS (SELECT source, sentiment, COUNT(*) AS n FROM corpus WHERE sentiment IS NOT NULL
             GROUP BY source, sentiment)
SELECT source, sentiment, n, {pct_half_up_sql('n', 'SUM(n) OVER (PARTITION BY source)')} AS pct FROM counts"""


def export_columns_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The primary export projected to id, text, title and rating, unchanged."""
    df = read_export(spark, table_path(data_dir, "reviews_main"))
    return df.select("review_id", "reviews_text", "reviews_title", "reviews_rating")


EXPORT_COLUMNS_NORMALIZED_SQL = """
SELECT review_id, reviews_text, reviews_title, reviews_rating FROM reviews_main"""


def union_exports_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the three exports stacked by column name."""
    rows = read_reviews(spark, data_dir)
    cols = ["source", "review_id", "product_id", "text", "title", "username", "written", "added"]
    return union_all(*[rows[s].select(*cols) for s, _ in EXPORTS])


UNION_EXPORTS_BY_NAME_SQL = WITH_EXPORTS_SQL + """
SELECT source, review_id, product_id, text, title, username, written, added FROM export_rows"""


def rating_cast_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplement B's text ratings as numbers; unreadable values become NULL."""
    df = read_export(spark, table_path(data_dir, "reviews_extra_b"))
    return df.select("review_id", F.col("reviews_rating").alias("rating_raw"),
                     parse_rating_lenient("reviews_rating").alias("rating"))


RATING_CAST_LENIENT_SQL = """
SELECT review_id, reviews_rating AS rating_raw,
       CASE WHEN regexp_full_match(regexp_replace(reviews_rating, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'),
                                   '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(reviews_rating, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS DOUBLE) END AS rating
FROM reviews_extra_b"""


def complete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary rows whose text and rating are both present."""
    return complete(read_reviews(spark, data_dir, ["main"])["main"]).select("review_id", "text", "rating")


COMPLETE_REVIEWS_SQL = WITH_EXPORTS_SQL + f"""
SELECT review_id, text, rating FROM export_rows
WHERE source = 'main' AND {TEXT_PRESENT_SQL} AND rating IS NOT NULL"""


def low_rated_supplements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete supplement rows rated 3 or lower."""
    rows = read_reviews(spark, data_dir, ["extra_a", "extra_b"])
    return union_all(*[filter_max_rating(complete(rows[s]), 3).select("source", "review_id", "text", "rating")
                       for s in ("extra_a", "extra_b")])


LOW_RATED_SUPPLEMENTS_SQL = WITH_EXPORTS_SQL + f"""
SELECT source, review_id, text, rating FROM export_rows
WHERE source <> 'main' AND {TEXT_PRESENT_SQL} AND rating IS NOT NULL AND rating <= 3"""


def sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every primary row with its rating recoded to label and sentiment."""
    main = read_reviews(spark, data_dir, ["main"])["main"]
    return label_sentiment(main).select("review_id", "rating", "label", "sentiment")


SENTIMENT_LABELS_SQL = WITH_EXPORTS_SQL + """
SELECT review_id, rating,
       CAST(CASE WHEN rating IN (1, 2, 3) THEN 0 WHEN rating IN (4, 5) THEN 1 END AS INTEGER) AS label,
       CASE WHEN rating IN (1, 2, 3) THEN 'NEGATIVE' WHEN rating IN (4, 5) THEN 'POSITIVE' END AS sentiment
FROM export_rows WHERE source = 'main'"""


def rating_lookup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment score attached by a left join to the five-row rating lookup."""
    main = read_reviews(spark, data_dir, ["main"])["main"]
    joined = lookup_join(main, rating_lookup(spark), "rating", "rating_key")
    return joined.select("review_id", "rating", "sentiment_score")


RATING_LOOKUP_LABELS_SQL = WITH_EXPORTS_SQL + """
, lookup AS (SELECT * FROM (VALUES (1, 0), (2, 0), (3, 0), (4, 1), (5, 1)) AS t(rating_key, sentiment_score))
SELECT e.review_id, e.rating, CAST(l.sentiment_score AS BIGINT) AS sentiment_score
FROM export_rows e LEFT JOIN lookup l ON e.rating = CAST(l.rating_key AS DOUBLE)
WHERE e.source = 'main'"""


def title_text_rejoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each primary row with the text of the first complete row sharing its title.

    The right side is reduced to one row per title before the join, so
    repeated titles never multiply rows; AQE splits a hot title on the left.
    """
    main = read_reviews(spark, data_dir, ["main"])["main"]
    texts = complete(main).select("title", "text", "review_id")
    rows = main.select("review_id", "title", F.col("text").alias("own_text"))
    out = attach_text(rows, texts, on="title", text_col="text", order_col="review_id", matches="first")
    return out.select("review_id", "title", "own_text", "attached_text")


TITLE_TEXT_REJOIN_SQL = WITH_EXPORTS_SQL + f"""
, firsts AS (SELECT title, arg_min(text, review_id) AS attached_text FROM export_rows
             WHERE source = 'main' AND {TEXT_PRESENT_SQL} AND rating IS NOT NULL AND title IS NOT NULL
             GROUP BY title)
SELECT e.review_id, e.title, e.text AS own_text, f.attached_text
FROM export_rows e LEFT JOIN firsts f ON e.title = f.title WHERE e.source = 'main'"""


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct rating values of the corpus."""
    return corpus_rows(spark, data_dir).select("rating").distinct()


DISTINCT_RATINGS_SQL = WITH_CORPUS_SQL + "SELECT DISTINCT rating FROM corpus"


def review_preview_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` corpus rows by review_id, then source (a top-k)."""
    top = (corpus_rows(spark, data_dir)
           .select("review_id", "source", "rating", "sentiment", "text", source_rank().alias("_src"))
           .orderBy("review_id", "_src").limit(n))
    rank = F.row_number().over(Window.orderBy("review_id", "_src")).cast("int")
    return top.select(rank.alias("rank"), "review_id", "source", "rating", "sentiment", "text")


REVIEW_PREVIEW_HEAD_SQL = WITH_CORPUS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY review_id, CASE source WHEN 'main' THEN 0 WHEN 'extra_a' THEN 1 ELSE 2 END)
            AS INTEGER) AS rank, review_id, source, rating, sentiment, text
FROM corpus ORDER BY rank LIMIT 5"""
