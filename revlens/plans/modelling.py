"""Sentiment models: split the labelled corpus, fit features and classifiers
on training rows only, and score or evaluate the test rows.

Training features are persisted around the iterative fits and released
afterwards; test rows are scored by a map-only transform.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.feature import IDF, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import evaluation as ev
from revlens.operators.features import fit_tfidf, hashing_tf, kept_terms
from revlens.operators.models import (fit_kernel_svm, fit_linear_svm, fit_logistic, fit_logistic_elastic_net,
                                      fit_naive_bayes, score_rows)
from revlens.operators.prepare import union_all
from revlens.operators.subsets import fit_kernel_svm_subsets, fit_logistic_subsets, fit_naive_bayes_subsets
from revlens.operators.validation import Fit, learning_curve
from revlens.operators.validation import learning_curve_summary as summarize_curve
from revlens.plans.corpus import corpus_rows
from revlens.plans.sampling import ROW_KEY, labelled_split
from revlens.session import materialize
from revlens.sources.exports import table_path

MAX_FEATURES = 5000
OUTPUT = ["review_id", "source", "label", "score", "prediction"]


def split_features(spark: SparkSession, data_dir: str, max_features: int = MAX_FEATURES):
    """(tfidf model, training rows with features, test rows with features, cached tables).

    The cached table (training features) serves the fits' repeated passes;
    callers release it once their result is saved.
    """
    rows = split_terms(spark, data_dir)
    tfidf, train_f, test_f = featured_split(rows, max_features)
    return tfidf, train_f, test_f, (train_f,)


def split_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenized labelled rows with their ``split``, saved."""
    return kept_terms(labelled_split(spark, data_dir).withColumn("_key", F.concat_ws(":", *ROW_KEY)))


def featured_split(rows: DataFrame, max_features: int = MAX_FEATURES):
    """(tfidf model fitted on the training rows, those rows with features, persisted, test rows with features)."""
    train = rows.filter(F.col("split") == "train")
    tfidf = fit_tfidf(train, "terms", max_features)
    train_f = tfidf.transform(train).drop("terms").persist(StorageLevel.MEMORY_AND_DISK)
    return tfidf, train_f, tfidf.transform(rows.filter(F.col("split") == "test"))


def _score_test(fitted, test_f: DataFrame, cached=()) -> DataFrame:
    """Test rows with score and prediction, saved; the fit's caches released."""
    return materialize(score_rows(fitted, test_f).select(*OUTPUT), *cached)


def logistic_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on TF-IDF; test rows with P(POSITIVE)."""
    _, train, test, cached = split_features(spark, data_dir)
    return _score_test(fit_logistic(train), test, cached)


def elastic_net_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression with a strong L1/L2 penalty, 10 iterations."""
    _, train, test, cached = split_features(spark, data_dir)
    return _score_test(fit_logistic_elastic_net(train), test, cached)


def linear_svm_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM (hinge loss, L2 0.1, 10 iterations); test rows with margins."""
    _, train, test, cached = split_features(spark, data_dir)
    return _score_test(fit_linear_svm(train), test, cached)


def kernel_svm_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """RBF-kernel SVM (Nystroem approximation, 256 landmarks); test margins."""
    _, train, test, cached = split_features(spark, data_dir)
    return _score_test(fit_kernel_svm(train, key="_key"), test, cached)


def hashed_feature_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on hashed term counts times IDF (no vocabulary cap).

    These features are not scaled to unit length, which makes the last digits
    of the loss slow to settle; the fit stops once they move by less than 1e-6.
    """
    rows = kept_terms(labelled_split(spark, data_dir))
    tf = hashing_tf(rows, "terms", out="tf")
    train = tf.filter(F.col("split") == "train")
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=0).fit(train)
    train_f = idf.transform(train).persist(StorageLevel.MEMORY_AND_DISK)
    test_f = idf.transform(tf.filter(F.col("split") == "test"))
    return _score_test(fit_logistic(train_f, tol=1e-6), test_f, (train_f,))


def fit_benchmark_models(train: DataFrame) -> dict:
    """The three classifiers of the benchmark, fitted on the same rows.

    The fits are independent Spark jobs and run at the same time: each
    iterative solver spends part of every step on the driver, and the others
    use the executors meanwhile.
    """
    fits = {
        "logistic_regression": lambda: fit_logistic(train),
        "naive_bayes": lambda: fit_naive_bayes(train),
        "svm_rbf": lambda: fit_kernel_svm(train, key="_key"),
    }
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        futures = {name: pool.submit(fit) for name, fit in fits.items()}
        return {name: f.result() for name, f in futures.items()}


def sentiment_model_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and class on the test rows: precision, recall, F1, support, accuracy."""
    return benchmark_report(split_terms(spark, data_dir))


def benchmark_report(rows: DataFrame) -> DataFrame:
    """Fit the three classifiers on the training rows' ``terms`` and judge them on the test rows; saved."""
    _, train, test = featured_split(rows)
    models = fit_benchmark_models(train)
    preds = union_all(*[score_rows(m, test).select(F.lit(name).alias("model"), "label", "score", "prediction")
                        for name, m in models.items()])
    report = ev.classification_report(preds, ["model"])
    acc = report.filter(F.col("row_name") == "accuracy").select("model", F.col("f1").alias("accuracy"))
    per_class = report.filter(F.col("row_name").isin("NEGATIVE", "POSITIVE"))
    out = per_class.join(acc, "model").select("model", F.col("row_name").alias("sentiment"), "precision",
                                              "recall", "f1", "support", "accuracy")
    return materialize(out, train)


def word_pairs(words: str) -> Column:
    """Every two neighbouring terms, joined by a space."""
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    pairs = F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(pairs, lambda pair: pair.isNotNull())  # the last term has no neighbour


def feature_sets(rows: DataFrame, stop_terms: DataFrame) -> dict[str, DataFrame]:
    """``rows`` with their ``terms`` as they are, without stop words, and with neighbouring pairs added.

    ``stop_terms`` is a hand-kept list with a column ``term``; its case does not matter.
    """
    stop = [r["term"] for r in stop_terms.select(F.lower("term").alias("term")).dropna().distinct().collect()]
    remover = StopWordsRemover(inputCol="terms", outputCol="_left", stopWords=stop, caseSensitive=True)
    return {
        "words": rows,
        "no_stop_words": remover.transform(rows).drop("terms").withColumnRenamed("_left", "terms"),
        "words_and_pairs": rows.withColumn("terms", F.concat("terms", word_pairs("terms"))),
    }


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the benchmark's models for each feature set.

    Every feature set has its own vocabulary and IDF from the training rows,
    and all are judged on the same test rows. Texts are tokenized once.
    """
    rows = split_terms(spark, data_dir)
    stop_terms = spark.read.parquet(table_path(data_dir, "stop_terms"))
    reports = [benchmark_report(changed).select(F.lit(name).alias("feature_set"), "model", "sentiment", "precision",
                                                "recall", "f1", "support")
               for name, changed in feature_sets(rows, stop_terms).items()]
    return union_all(*reports)


CURVE_MODELS = {"logistic_regression": fit_logistic_subsets, "naive_bayes": fit_naive_bayes_subsets}


def _curve(spark: SparkSession, data_dir: str, fits: Mapping[str, Fit], k: int, seed: int) -> DataFrame:
    rows = kept_terms(corpus_rows(spark, data_dir).filter(F.col("label").isNotNull()))
    return learning_curve(rows.select(*ROW_KEY, "review_id", "label", "terms"), fits, ["review_id", *ROW_KEY], "label", k, seed,
                          max_features=MAX_FEATURES)


def learning_curve_scores(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Training and validation accuracy per model, training size and fold.

    Every point has its own vocabulary, IDF and model on its subset of the
    labelled corpus; the 25 subsets of a model are fitted together.
    """
    return _curve(spark, data_dir, CURVE_MODELS, k, seed)


def svm_learning_curve(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """The same curve for the RBF-kernel SVM, on the same rows, folds and subsets."""
    return _curve(spark, data_dir, {"svm_rbf": fit_kernel_svm_subsets}, k, seed).drop("model")


def learning_curve_summary_of(curve: DataFrame) -> DataFrame:
    """Mean and population deviation over folds, per model and size."""
    return summarize_curve(curve)


def learning_curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning curves reduced to mean and spread per model and size."""
    return learning_curve_summary_of(learning_curve_scores(spark, data_dir))
