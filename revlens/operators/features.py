"""Text features: terms, a capped vocabulary, IDF, TF-IDF and hashed counts.

Fitting is a grouped aggregation (term totals and document frequencies)
followed by a top-k; only the vocabulary, at most ``max_features`` terms with
their weights, reaches the driver. Applying the features uses MLlib's
JVM transformers (``CountVectorizerModel``, ``ElementwiseProduct``,
``Normalizer``, ``HashingTF``), which work row by row without a shuffle.
Long-form output (one row per row and term) is read off the vectors in the
same task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.feature import (IDF, CountVectorizerModel, ElementwiseProduct, HashingTF, IDFModel, Normalizer,
                                SQLTransformer)
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.text import TERM_PATTERN, terms
from revlens.functions.vectors import vector_entries
from revlens.session import materialize

HASH_BUCKETS = 262144


def tokenize(df: DataFrame, col: str = "text", out: str = "terms") -> DataFrame:
    """Lower-case runs of two or more letters, digits or underscores."""
    return df.withColumn(out, terms(col))


def kept_terms(df: DataFrame, text_col: str = "text", out: str = "terms") -> DataFrame:
    """Tokenized rows without the raw text, saved as a table.

    A fit reads its rows several times (vocabulary, row count, transform);
    tokenizing long texts is the costly part, so it is done once. Term lists
    repeat the same words, so they are small in a table but large in memory;
    executors therefore keep none of them.
    """
    return materialize(tokenize(df, text_col, out).drop(text_col))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``group, term, total, df`` of each batch of ``group, weight, terms``."""
    for batch in batches:
        lists, weight = batch.column("terms"), batch.column("weight").to_numpy()
        group = batch.column("group").dictionary_encode(null_encoding="encode")
        found = lists.flatten().dictionary_encode(null_encoding="encode")
        row, size = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), max(len(found.dictionary), 1)
        term = found.indices.to_numpy().astype(np.int64)
        held = np.unique(row * size + term)  # a term counts once for each row that has it
        groups = group.indices.to_numpy().astype(np.int64) * size
        places = len(group.dictionary) * size
        total = np.bincount(groups[row] + term, weight[row], places)
        having = np.bincount(groups[held // size] + held % size, weight[held // size], places)
        at = np.unique(groups[held // size] + held % size)
        yield pa.RecordBatch.from_arrays(
            [group.dictionary.take(pa.array(at // size)), found.dictionary.take(pa.array(at % size)),
             pa.array(total[at].astype(np.int64)), pa.array(having[at].astype(np.int64))], ["group", "term", "total", "df"])


def term_statistics(df: DataFrame, terms_col: str = "terms", weight: str | None = None, by: Column | None = None) -> DataFrame:
    """Per term: total occurrences and rows containing it, in one aggregation.

    ``weight`` counts each row that many times. Every batch of rows is counted
    as a whole, so only one entry a batch and term is shuffled. With ``by``, a
    text, the terms of each ``group`` of rows are counted apart.
    """
    rows = df.select((by if by is not None else F.lit("")).cast("string").alias("group"),
                     F.coalesce(F.col(weight) if weight else F.lit(1), F.lit(0)).cast("bigint").alias("weight"), F.col(terms_col).alias("terms"))
    counts = rows.mapInArrow(_count_terms, "group string, term string, total bigint, df bigint")
    return counts.groupBy(*(["group"] if by is not None else []), "term").agg(F.sum("total").alias("total"), F.sum("df").alias("df"))


def fit_vocabulary(df: DataFrame, terms_col: str = "terms", max_features: int = 5000) -> DataFrame:
    """The ``max_features`` most frequent terms, ties by term; ``idx`` 0-based.

    A distributed top-k (TakeOrderedAndProject); the result is bounded by
    ``max_features`` rows.
    """
    stats = term_statistics(df, terms_col)
    top = stats.orderBy(F.desc("total"), F.asc("term")).limit(max_features)
    idx = F.row_number().over(Window.orderBy(F.desc("total"), F.asc("term"))) - 1
    return top.select("term", idx.cast("int").alias("idx"), "total", "df")


def fit_count_vectorizer(train: DataFrame, terms_col: str = "terms", max_features: int = 5000,
                         out: str = "tf") -> CountVectorizerModel:
    """Term counts over the ``max_features`` most frequent training terms.

    The vocabulary is chosen here (ties broken by term, so it is the same on
    every run) and handed to MLlib's ``CountVectorizerModel``, which counts
    each row's known terms and ignores the rest.
    """
    terms_ = [r["term"] for r in fit_vocabulary(train, terms_col, max_features).orderBy("idx").collect()]
    return CountVectorizerModel.from_vocabulary(terms_, inputCol=terms_col, outputCol=out)


def fit_idf(train: DataFrame, input_col: str = "tf", out: str = "features") -> IDFModel:
    """IDF weights ln((n + 1) / (df + 1)) fitted on training rows (one pass)."""
    return IDF(inputCol=input_col, outputCol=out, minDocFreq=0).fit(train)


def fit_text_pipeline(train: DataFrame, features: str = "tfidf", classifier=None, text_col: str = "text",
                      max_features: int = 5000, num_features: int = HASH_BUCKETS) -> PipelineModel:
    """A fitted feature pipeline (and classifier), applied with ``transform``.

    ``features='tfidf'``: terms, capped vocabulary counts, times (idf + 1),
    unit length. ``features='hashed'``: terms, hashed counts, times idf.
    Every stage is fitted on ``train`` only. ``classifier`` is an unfitted
    MLlib estimator reading ``features`` and ``label``; its model becomes the
    last stage.
    """
    spark = train.sparkSession
    tokens = SQLTransformer(statement=f"SELECT *, regexp_extract_all(lower(`{text_col}`), "
                                      f"'{TERM_PATTERN.replace(chr(92), chr(92) * 2)}', 0) AS terms FROM __THIS__")
    rows = tokens.transform(train)
    if features == "tfidf":
        stages = [tokens] + fit_tfidf(rows, "terms", max_features).pipeline(spark).stages
    elif features == "hashed":
        tf = HashingTF(numFeatures=num_features, inputCol="terms", outputCol="_tf")
        stages = [tokens, tf, fit_idf(tf.transform(rows), "_tf", "features")]
    else:
        raise ValueError(f"unknown features {features!r}")
    model = PipelineModel(stages=stages)
    if classifier is not None:
        fitted = classifier.fit(model.transform(train).withColumn("label", F.col("label").cast("double")))
        model = PipelineModel(stages=[*stages, fitted])
    return model


def idf_value(n_rows, df_col):
    """ln((n + 1) / (df + 1)), the smoothed inverse document frequency."""
    return F.log((F.lit(n_rows) + 1) / (F.col(df_col) + 1))


@dataclass
class TfidfModel:
    """A fitted vocabulary with IDF weights; ``transform`` adds ``features``.

    Features are term counts times (idf + 1), each row scaled to unit length.
    """

    terms: list[str]
    idf: list[float]
    n_rows: int
    terms_col: str = "terms"
    features_col: str = "features"

    def pipeline(self, spark: SparkSession) -> PipelineModel:
        cv = CountVectorizerModel.from_vocabulary(self.terms, inputCol=self.terms_col, outputCol="_tf")
        scale = ElementwiseProduct(scalingVec=DenseVector([v + 1.0 for v in self.idf]),
                                   inputCol="_tf", outputCol="_tfidf")
        norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol=self.features_col)
        return PipelineModel(stages=[cv, scale, norm])

    def transform(self, df: DataFrame) -> DataFrame:
        if not self.terms:
            return df.withColumn(self.features_col, array_to_vector(F.array().cast("array<double>")))
        out = self.pipeline(df.sparkSession).transform(df)
        return out.drop("_tf", "_tfidf")

    def entries(self, lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, term number and weight of every known term of a batch of term lists, by row; as ``transform``."""
        found, size = lists.flatten().dictionary_encode(), max(len(self.terms), 1)
        known = pc.fill_null(pc.index_in(found.dictionary, pa.array(self.terms, pa.string())), -1).to_numpy()
        term = known[found.indices.to_numpy()].astype(np.int64)
        row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))[term >= 0]
        at, count = np.unique(row * size + term[term >= 0], return_counts=True)
        row, term = at // size, at % size
        weight = count * (np.array(self.idf)[term] + 1)
        return row, term, weight / np.sqrt(np.bincount(row, weight * weight, len(lists)))[row]

    def vocabulary_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(t, i, float(v)) for i, (t, v) in enumerate(zip(self.terms, self.idf))]
        return spark.createDataFrame(rows, "term STRING, idx INT, idf DOUBLE")


def fit_tfidf(train: DataFrame, terms_col: str = "terms", max_features: int = 5000,
              weight: str | None = None) -> TfidfModel:
    """Fit vocabulary and IDF on ``train`` only (``weight`` counts each row that many times).

    Terms are counted in one pass; only the top ones reach the driver.
    """
    n_rows = train.agg(F.sum(weight) if weight else F.count(F.lit(1))).first()[0] or 0
    stats = term_statistics(train, terms_col, weight).filter(F.col("term").isNotNull())
    top = stats.orderBy(F.desc("total"), F.asc("term")).limit(max_features).collect()
    vocab = sorted(top, key=lambda r: (-r["total"], r["term"]))
    idf = [math.log((n_rows + 1) / (r["df"] + 1)) for r in vocab]
    return TfidfModel([r["term"] for r in vocab], idf, int(n_rows), terms_col)


def tfidf_long(df: DataFrame, model: TfidfModel, keep: list[str]) -> DataFrame:
    """One row per row and vocabulary term present: ``keep`` columns, term, weight."""
    feats = model.transform(df)
    vocab = F.broadcast(model.vocabulary_frame(df.sparkSession).select("term", "idx"))
    entries = feats.select(*keep, F.explode(vector_entries(model.features_col)).alias("e"))
    entries = entries.select(*keep, F.col("e.index").alias("idx"), F.col("e.value").alias("weight"))
    return entries.join(vocab, "idx").select(*keep, "term", "weight")


def hashing_tf(df: DataFrame, terms_col: str = "terms", num_features: int = HASH_BUCKETS,
               out: str = "tf") -> DataFrame:
    """Term counts folded into hashed buckets (MurmurHash3 x86 32, seed 42)."""
    return HashingTF(numFeatures=num_features, inputCol=terms_col, outputCol=out).transform(df)


def hashed_counts_long(df: DataFrame, keep: list[str], terms_col: str = "terms",
                       num_features: int = HASH_BUCKETS) -> DataFrame:
    """One row per row and non-empty bucket: ``keep`` columns, bucket, n."""
    tf = hashing_tf(df, terms_col, num_features, "_htf")
    entries = tf.select(*keep, F.explode(vector_entries("_htf")).alias("e"))
    return entries.select(*keep, F.col("e.index").alias("bucket"), F.col("e.value").cast("bigint").alias("n"))
