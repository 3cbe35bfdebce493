"""Scoring reviews as they arrive, with a model that was fitted and saved once.

A service is one folder: the saved model, the scores, and the progress of the
stream. Starting it again continues where it stopped: the model is loaded, not
fitted, and Spark's file sink takes each arriving row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.functions.missing import is_missing_text
from revlens.operators.features import kept_terms
from revlens.operators.prepare import label_sentiment
from revlens.operators.saved import TextClassifier, fit_naive_bayes_classifier, load_classifier
from revlens.plans.corpus import complete
from revlens.plans.features import MAX_FEATURES, texts_scored_sql
from revlens.plans.sqlparts import TEXT_PRESENT_SQL
from revlens.session import work_folder
from revlens.sources.exports import read_reviews, table_path
from revlens.streaming.ingest import table_stream


def sentiment_model(spark: SparkSession, data_dir: str, folder: str) -> TextClassifier:
    """The model saved in ``folder``; fitted on the labelled primary reviews if there is none."""
    saved = load_classifier(spark, folder)
    if saved is None:
        labelled = label_sentiment(complete(read_reviews(spark, data_dir, ["main"])["main"]))
        rows = kept_terms(labelled.filter(F.col("label").isNotNull()))
        fit_naive_bayes_classifier(rows, MAX_FEATURES).save(spark, folder)
        rows.unpersist()
        saved = load_classifier(spark, folder)
    return saved


def start_scoring(model: TextClassifier, reviews: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Append the score of each arriving review that has a text to ``folder``."""
    scored = model.score(reviews.filter(~is_missing_text("text")).select("review_id", "text"))
    sentiment = F.when(F.col("score") > 0.5, "POSITIVE").otherwise("NEGATIVE").alias("sentiment")
    writer = (scored.select("review_id", "score", sentiment).writeStream.format("parquet").outputMode("append")
              .option("path", f"{folder}/scores").option("checkpointLocation", f"{folder}/progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_review_scoring(spark: SparkSession, data_dir: str, folder: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """All scores once every review of supplement B that has arrived is scored.

    Call it again with the same ``folder`` after a stop, or when more files
    have arrived; without one a new service starts.
    """
    folder = folder or work_folder(spark, "review-scoring")
    model = sentiment_model(spark, data_dir, f"{folder}/model")
    arriving = table_stream(spark, table_path(data_dir, "reviews_extra_b"), files_per_batch)
    start_scoring(model, arriving, folder).awaitTermination()
    return spark.read.schema("review_id BIGINT, score DOUBLE, sentiment STRING").parquet(f"{folder}/scores")


STREAM_REVIEW_SCORING_SQL = texts_scored_sql("source = 'main'", f"source = 'extra_b' AND {TEXT_PRESENT_SQL}") + """
SELECT review_id, score, CASE WHEN score > 0.5 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sentiment FROM tscored"""
