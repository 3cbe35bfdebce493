"""Profiles and distributions of the review exports and the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.ratings import strip_outer_space
from revlens.functions.text import count_words
from revlens.operators.profile import (approx_quartiles, describe_numeric, null_counts, profile_columns,
                                       value_counts, value_range)
from revlens.operators.prepare import filter_max_rating, label_sentiment, union_all
from revlens.plans.corpus import complete, corpus_rows
from revlens.plans.sqlparts import MISSING_TOKENS_SQL, TEXT_PRESENT_SQL, WITH_CORPUS_SQL, WITH_EXPORTS_SQL
from revlens.sources.exports import read_reviews, read_table, table_path


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "products"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and fill of every column of the primary export."""
    return profile_columns(read_table(spark, table_path(data_dir, "reviews_main")))


# Columns of the primary export with their Spark SQL type names, in file order.
PRIMARY_EXPORT_COLUMNS = (
    ("review_id", "bigint"), ("product_id", "bigint"), ("reviews_date", "timestamp"),
    ("reviews_date_added", "timestamp"), ("reviews_date_seen", "array<timestamp>"),
    ("reviews_do_recommend", "boolean"), ("reviews_num_helpful", "bigint"), ("reviews_rating", "double"),
    ("reviews_text", "string"), ("reviews_title", "string"), ("reviews_username", "string"),
)


def _present_sql(name: str, typ: str) -> str:
    return f"{name} IS NOT NULL AND NOT isnan({name})" if typ == "double" else f"{name} IS NOT NULL"


def _missing_sql(name: str, typ: str) -> str:
    if typ == "double":
        return f"{name} IS NULL OR isnan({name})"
    if typ == "string":
        return f"{name} IS NULL OR {name} IN ({MISSING_TOKENS_SQL})"
    return f"{name} IS NULL"


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{n}' AS name, '{t}' AS type, "
    f"COUNT(*) FILTER (WHERE {_present_sql(n, t)}) AS non_null, COUNT(*) AS total FROM reviews_main"
    for i, (n, t) in enumerate(PRIMARY_EXPORT_COLUMNS))


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the primary export (NULL, NaN, placeholders)."""
    return null_counts(read_table(spark, table_path(data_dir, "reviews_main")))


MISSING_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS name, COUNT(*) FILTER (WHERE {_missing_sql(n, t)}) AS missing FROM reviews_main"
    for n, t in PRIMARY_EXPORT_COLUMNS)


def rating_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and interpolated quartiles of corpus ratings."""
    return describe_numeric(corpus_rows(spark, data_dir), "rating")


RATING_SUMMARY_STATS_SQL = WITH_CORPUS_SQL + """
SELECT COUNT(rating) AS n, AVG(rating) AS mean, CASE WHEN COUNT(rating) > 1 THEN stddev_samp(rating) END AS std,
       MIN(rating) AS min, quantile_cont(rating, 0.25) AS q25, quantile_cont(rating, 0.5) AS q50,
       quantile_cont(rating, 0.75) AS q75, MAX(rating) AS max
FROM corpus"""


def approx_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of complete primary ratings from a one-pass sketch."""
    return approx_quartiles(complete(read_reviews(spark, data_dir, ["main"])["main"]), "rating")


def rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest rating among complete primary reviews."""
    return value_range(complete(read_reviews(spark, data_dir, ["main"])["main"]), "rating")


RATING_RANGE_SQL = WITH_EXPORTS_SQL + f"""
SELECT MIN(rating) AS min_rating, MAX(rating) AS max_rating, COUNT(*) AS n FROM export_rows
WHERE source = 'main' AND {TEXT_PRESENT_SQL} AND rating IS NOT NULL"""


def rating_counts_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating distribution per product, with the product's name and brand.

    Counts are aggregated (map-side first, so hot products cost nothing
    extra) before the join, which then only sees one row per product and
    rating.
    """
    counts = value_counts(corpus_rows(spark, data_dir), "rating", by=("product_id",))
    products = _products(spark, data_dir).select("product_id", "name", "brand")
    return (counts.join(products, "product_id", "left")
            .select("product_id", "name", "brand", "rating", "n"))


RATING_COUNTS_BY_PRODUCT_SQL = WITH_CORPUS_SQL + """
SELECT c.product_id, p.name, p.brand, c.rating, c.n
FROM (SELECT product_id, rating, COUNT(*) AS n FROM corpus GROUP BY product_id, rating) c
LEFT JOIN products p ON c.product_id = p.product_id"""


def product_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled reviews per product and the share that is NEGATIVE."""
    labelled = corpus_rows(spark, data_dir).filter(F.col("label").isNotNull())
    counts = labelled.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"),
                                                F.count_if(F.col("label") == 0).alias("negative"))
    products = _products(spark, data_dir).select("product_id", "name")
    return (counts.join(products, "product_id", "left")
            .select("product_id", "name", "n", "negative", (F.col("negative") / F.col("n")).alias("neg_share")))


PRODUCT_SENTIMENT_SHARE_SQL = WITH_CORPUS_SQL + """
SELECT c.product_id, p.name, c.n, c.negative, c.negative / c.n AS neg_share
FROM (SELECT product_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE label = 0) AS negative
      FROM corpus WHERE label IS NOT NULL GROUP BY product_id) c
LEFT JOIN products p ON c.product_id = p.product_id"""


def brand_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled primary reviews per brand (case-blind) and the POSITIVE share.

    Reviews are first counted per product (partial aggregation absorbs hot
    products), so the join to the catalogue sees one row per product.
    """
    main = label_sentiment(read_reviews(spark, data_dir, ["main"])["main"])
    per_product = (main.filter(F.col("label").isNotNull()).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positive")))
    brands = _products(spark, data_dir).select(
        "product_id", F.lower(strip_outer_space("brand")).alias("brand"))
    joined = per_product.join(brands, "product_id", "left")
    out = joined.groupBy("brand").agg(F.sum("n").alias("n"), F.sum("positive").alias("positive"))
    return out.select("brand", "n", "positive", (F.col("positive") / F.col("n")).alias("pos_share"))


BRAND_SENTIMENT_SHARE_SQL = WITH_EXPORTS_SQL + """
, labelled AS (SELECT product_id, CASE WHEN rating IN (4, 5) THEN 1 ELSE 0 END AS pos FROM export_rows
               WHERE source = 'main' AND rating IN (1, 2, 3, 4, 5))
SELECT lower(regexp_replace(p.brand, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS brand, COUNT(*) AS n,
       CAST(SUM(pos) AS BIGINT) AS positive, SUM(pos) / COUNT(*) AS pos_share
FROM labelled l LEFT JOIN products p ON l.product_id = p.product_id
GROUP BY 1"""


def review_length_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters (code points) and words per review, per sentiment."""
    df = corpus_rows(spark, data_dir).filter(F.col("sentiment").isNotNull())
    return (df.groupBy("sentiment")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.length("text")).alias("avg_chars"),
                 F.max(F.length("text")).cast("bigint").alias("max_chars"),
                 F.avg(count_words("text")).alias("avg_words")))


REVIEW_LENGTH_BY_SENTIMENT_SQL = WITH_CORPUS_SQL + """
SELECT sentiment, COUNT(*) AS n, AVG(length(text)) AS avg_chars, CAST(MAX(length(text)) AS BIGINT) AS max_chars,
       AVG(len(regexp_extract_all(text, '[^\\s\\x{0B}\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+'))) AS avg_words
FROM corpus WHERE sentiment IS NOT NULL GROUP BY sentiment"""


def dated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled primary reviews with the UTC month in which they were written."""
    main = label_sentiment(complete(read_reviews(spark, data_dir, ["main"])["main"]))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("written") / 86400).cast("int"))
    return main.filter(F.col("label").isNotNull() & F.col("written").isNotNull()).withColumn("month", F.trunc(day, "month"))


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled primary reviews per UTC month written, and their POSITIVE share."""
    out = (dated_reviews(spark, data_dir).groupBy("month")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positive")))
    return out.select("month", "n", "positive", (F.col("positive") / F.col("n")).alias("pos_share"))


MONTHLY_SENTIMENT_TREND_SQL = WITH_EXPORTS_SQL + f"""
SELECT CAST(date_trunc('month', written) AS DATE) AS month, COUNT(*) AS n,
       COUNT(*) FILTER (WHERE rating IN (4, 5)) AS positive,
       COUNT(*) FILTER (WHERE rating IN (4, 5)) / COUNT(*) AS pos_share
FROM export_rows
WHERE source = 'main' AND {TEXT_PRESENT_SQL} AND rating IN (1, 2, 3, 4, 5) AND written IS NOT NULL
GROUP BY 1"""


def _log_likelihood(k: Column, n: Column) -> Column:
    """Of ``k`` successes in ``n`` trials at their own rate; 0 where all or none succeed."""
    return F.when((k > 0) & (k < n), k * F.log(k / n) + (n - k) * F.log((n - k) / n)).otherwise(0.0)


def product_sentiment_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month in which each product's POSITIVE share changed most, for better or worse.

    Every month after a product's first splits its reviews into earlier and
    later ones. The score is the likelihood ratio of two shares against one,
    so a large change among many reviews beats a larger one among few. Reviews
    are counted by product and month first; running sums see those counts only.
    """
    reviews = dated_reviews(spark, data_dir).select("review_id", "product_id", "month", "label").distinct()
    months = reviews.groupBy("product_id", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("k"))
    whole = Window.partitionBy("product_id")
    before = whole.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sides = months.select("product_id", "month", F.sum("n").over(before).alias("n1"), F.sum("k").over(before).alias("k1"),
                          F.sum("n").over(whole).alias("n"), F.sum("k").over(whole).alias("k")).filter("n1 IS NOT NULL")
    n1, k1, n, k = (F.col(c) for c in ("n1", "k1", "n", "k"))
    score = F.round(2 * (_log_likelihood(k1, n1) + _log_likelihood(k - k1, n - n1) - _log_likelihood(k, n)), 6)
    turn = F.struct("month", n1.alias("n_before"), (k1 / n1).alias("share_before"), (n - n1).alias("n_after"),
                    ((k - k1) / (n - n1)).alias("share_after"), "score")
    best = (sides.withColumn("score", score).filter("score > 0").groupBy("product_id")
            .agg(F.max_by(turn, F.struct("score", -F.unix_date("month"))).alias("turn")))
    return best.join(_products(spark, data_dir).select("product_id", "name"), "product_id", "left").select("product_id", "name", "turn.*")


PRODUCT_SENTIMENT_TURNS_SQL = WITH_EXPORTS_SQL + f"""
, reviews AS (SELECT DISTINCT review_id, product_id, CAST(date_trunc('month', written) AS DATE) AS month,
                     CASE WHEN rating IN (4, 5) THEN 1 ELSE 0 END AS label
              FROM export_rows
              WHERE source = 'main' AND {TEXT_PRESENT_SQL} AND rating IN (1, 2, 3, 4, 5) AND written IS NOT NULL)
, turns AS (SELECT DISTINCT product_id, month FROM reviews)
, sides AS (SELECT t.product_id, t.month, COUNT(*) FILTER (WHERE r.month < t.month) AS n1,
                   COUNT(*) FILTER (WHERE r.month < t.month AND label = 1) AS k1,
                   COUNT(*) FILTER (WHERE r.month >= t.month) AS n2,
                   COUNT(*) FILTER (WHERE r.month >= t.month AND label = 1) AS k2
            FROM turns t JOIN reviews r USING (product_id) GROUP BY ALL HAVING n1 > 0)
, parts AS (SELECT *, unnest([[1, k1, n1], [1, n1 - k1, n1], [1, k2, n2], [1, n2 - k2, n2],
                              [-1, k1 + k2, n1 + n2], [-1, n1 + n2 - k1 - k2, n1 + n2]]) AS p FROM sides)
, scored AS (SELECT product_id, month, n1, k1, n2, k2,
                    round(2 * SUM(CASE WHEN p[2] > 0 THEN p[1] * p[2] * ln(p[2] / p[3]) ELSE 0 END), 6) AS score
             FROM parts GROUP BY ALL)
SELECT s.product_id, p.name, s.month, n1 AS n_before, k1 / n1 AS share_before, n2 AS n_after, k2 / n2 AS share_after, score
FROM scored s LEFT JOIN products p USING (product_id) WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY s.product_id ORDER BY score DESC, s.month) = 1"""


def rating_distribution_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating counts for the primary export, each filtered supplement, and the corpus."""
    rows = read_reviews(spark, data_dir)
    stages = [complete(rows["main"]).select(F.lit("main").alias("stage"), "rating")]
    stages += [filter_max_rating(complete(rows[s]), 3).select(F.lit(s).alias("stage"), "rating")
               for s in ("extra_a", "extra_b")]
    per_stage = value_counts(union_all(*stages), "rating", by=("stage",))
    combined = per_stage.groupBy("rating").agg(F.sum("n").alias("n")).select(
        F.lit("combined").alias("stage"), "rating", "n")
    return union_all(per_stage.select("stage", "rating", "n"), combined)


RATING_DISTRIBUTION_BY_STAGE_SQL = WITH_CORPUS_SQL + """
SELECT CASE source WHEN 'main' THEN 'main' ELSE source END AS stage, rating, COUNT(*) AS n
FROM corpus GROUP BY 1, 2
UNION ALL
SELECT 'combined', rating, COUNT(*) FROM corpus GROUP BY rating"""
