"""Text classifiers that outlive their session: save once, load anywhere.

A saved model is a folder. Each save writes its parts under a new name and
then adds one line to the folder's ``models`` table, so a save that was cut
short is never loaded, and a reader never finds a model half replaced.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.features import fit_tfidf, tokenize
from revlens.operators.models import FittedModel, class_counts, fit_naive_bayes, score_rows

MODELS = "name STRING, saved_at TIMESTAMP, kind STRING, shift DOUBLE, constant DOUBLE"


@dataclass
class TextClassifier:
    """Feature steps and a classifier fitted on them; ``score`` needs only a text."""

    steps: PipelineModel | None  # features, then the model; none if every text scores the same
    fitted: FittedModel

    def score(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """``df`` with ``score`` and ``prediction``; works on streams too."""
        columns = [c for c in df.columns if c not in ("score", "prediction")]
        if self.steps is None:
            return score_rows(self.fitted, df.select(*columns))
        features = PipelineModel(self.steps.stages[:-1]).transform(tokenize(df.select(*columns), text_col, "terms"))
        return score_rows(self.fitted, features).select(*columns, "score", "prediction")

    def save(self, spark: SparkSession, folder: str) -> None:
        name = f"model-{uuid.uuid4().hex}"
        if self.steps is not None:
            self.steps.save(f"{folder}/{name}")
        line = (name, self.fitted.kind, self.fitted.log_prior_shift, self.fitted.constant)
        spark.createDataFrame([line], "name STRING, kind STRING, shift DOUBLE, constant DOUBLE").select(
            "name", F.current_timestamp().alias("saved_at"), "kind", "shift", "constant").coalesce(1).write.mode(
            "append").parquet(f"{folder}/models")


def load_classifier(spark: SparkSession, folder: str) -> TextClassifier | None:
    """The model saved last in ``folder``, or None if there is none yet."""
    try:
        last = spark.read.schema(MODELS).parquet(f"{folder}/models").orderBy(F.desc("saved_at"), "name").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if last is None:
        return None
    steps = None if last["constant"] is not None else PipelineModel.load(f"{folder}/{last['name']}")
    return TextClassifier(steps, FittedModel(steps and steps.stages[-1], last["kind"], log_prior_shift=last["shift"],
                                             constant=last["constant"]))


def fit_naive_bayes_classifier(train: DataFrame, max_features: int = 5000, label: str = "label") -> TextClassifier:
    """Naive Bayes on TF-IDF of ``terms``.

    Training rows of one class, or without any term, give every text the share
    of POSITIVE rows; without rows the score is NaN.
    """
    tfidf = fit_tfidf(train, "terms", max_features)
    negative, positive = class_counts(train, label)
    if not (tfidf.terms and negative and positive):
        share = positive / (negative + positive) if negative + positive else float("nan")
        return TextClassifier(None, FittedModel(None, "naive_bayes", constant=share))
    fitted = fit_naive_bayes(tfidf.transform(train), "features", label)
    return TextClassifier(PipelineModel([*tfidf.pipeline(train.sparkSession).stages, fitted.model]), fitted)
