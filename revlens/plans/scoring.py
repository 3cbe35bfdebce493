"""Evaluation of stored model scores.

``model_scores`` holds the output of several sentiment models, re-scored
from time to time. ``scored_rows`` keeps the latest score of each review and
model and attaches the review's true class; every report here is built on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.ratings import rating_label
from revlens.operators import evaluation as ev
from revlens.operators.prepare import union_all
from revlens.operators.resampling import comparison_intervals
from revlens.plans.sqlparts import WITH_EXPORTS_SQL
from revlens.sources.exports import read_reviews, read_table, source_rank, table_path

MODELS = ("logistic_regression", "naive_bayes", "svm_rbf")
# Models whose score is a signed margin rather than a probability.
MARGIN_MODELS = ("svm_rbf",)


def review_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review_id with a usable rating: the first export that has one
    (main first), the label that follows from it, and the product."""
    rows = read_reviews(spark, data_dir)
    allrows = union_all(*[r.select("review_id", "source", "rating", "product_id") for r in rows.values()])
    usable = allrows.withColumn("label", rating_label("rating")).filter(F.col("label").isNotNull())
    best = F.min_by(F.struct("source", "label", "product_id"), source_rank())
    return usable.groupBy("review_id").agg(best.alias("_t")).select("review_id", "_t.source", "_t.label", "_t.product_id")


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest score of each (review_id, model); NULL scores dropped."""
    scores = read_table(spark, table_path(data_dir, "model_scores"))
    latest = (scores.groupBy("review_id", "model")
              .agg(F.max_by(F.struct("score", "predicted"), "scored_at").alias("_s")))
    return latest.select("review_id", "model", "_s.score", "_s.predicted").filter(F.col("score").isNotNull())


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest scores with label, prediction, and the defining export and product."""
    truth = review_truth(spark, data_dir).filter(F.col("label").isNotNull())
    j = latest_scores(spark, data_dir).join(truth, "review_id", "inner")
    pred = F.when(F.col("predicted") == "POSITIVE", 1).otherwise(0).cast("int")
    return j.select("review_id", "model", "label", "score", pred.alias("prediction"), "source", "product_id")


def scored_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest score per review and model with the review's true class."""
    return scored_rows(spark, data_dir).select("review_id", "model", "label", "score", "prediction")


SCORED_CTE_SQL = WITH_EXPORTS_SQL + """
, truth AS (
  SELECT review_id, source, product_id,
         CAST(CASE WHEN rating IN (1, 2, 3) THEN 0 WHEN rating IN (4, 5) THEN 1 END AS INTEGER) AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY
               CASE source WHEN 'main' THEN 0 WHEN 'extra_a' THEN 1 ELSE 2 END) AS rk FROM export_rows
        WHERE rating IN (1, 2, 3, 4, 5))
  WHERE rk = 1)
, latest AS (
  SELECT review_id, model, score, predicted
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id, model ORDER BY scored_at DESC) AS rk FROM model_scores)
  WHERE rk = 1 AND score IS NOT NULL)
, scored AS (
  SELECT l.review_id, l.model, t.label, l.score,
         CAST(CASE WHEN l.predicted = 'POSITIVE' THEN 1 ELSE 0 END AS INTEGER) AS prediction,
         t.source, t.product_id
  FROM latest l JOIN truth t ON l.review_id = t.review_id WHERE t.label IS NOT NULL)
"""

SCORED_TEST_ROWS_SQL = SCORED_CTE_SQL + "SELECT review_id, model, label, score, prediction FROM scored"

# Confusion cells per model, shared by the counting reports.
CELLS_SQL = SCORED_CTE_SQL + """
, cells AS (
  SELECT model, COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM scored GROUP BY model)
, st AS (
  SELECT *, tn + fp + fn + tp AS total, tn + fp AS s0, fn + tp AS s1,
         CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1
  FROM cells)
, st2 AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
         CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM st)
"""


def _scored(spark, data_dir):
    return scored_rows(spark, data_dir)


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, correct rows and accuracy per model."""
    return ev.accuracy(_scored(spark, data_dir), ["model"])


MODEL_ACCURACY_SQL = SCORED_CTE_SQL + """
SELECT model, COUNT(*) AS n, COUNT(*) FILTER (WHERE label = prediction) AS correct,
       COUNT(*) FILTER (WHERE label = prediction) / COUNT(*) AS accuracy
FROM scored GROUP BY model"""


def confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed (label, prediction) pairs per model, long form."""
    return ev.confusion_counts(_scored(spark, data_dir), ["model"])


CONFUSION_CELLS_SQL = SCORED_CTE_SQL + """
SELECT model, label, prediction, COUNT(*) AS n FROM scored GROUP BY model, label, prediction"""


def confusion_matrix_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full 2x2 confusion grid per model, NEGATIVE first, zeros filled."""
    return ev.confusion_matrix(_scored(spark, data_dir), ["model"])


CONFUSION_MATRIX_GRID_SQL = CELLS_SQL + """
SELECT model, 0 AS label, tn AS pred_negative, fp AS pred_positive FROM cells
UNION ALL SELECT model, 1, fn, tp FROM cells"""


def classification_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, plus summary rows, per model."""
    return ev.classification_report(_scored(spark, data_dir), ["model"])


CLASSIFICATION_REPORT_ROWS_SQL = CELLS_SQL + """
SELECT model, 'NEGATIVE' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM st2
UNION ALL SELECT model, 'POSITIVE', p1, r1, f1, s1 FROM st2
UNION ALL SELECT model, 'accuracy', NULL, NULL, (tn + tp) / total, total FROM st2
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM st2
UNION ALL SELECT model, 'weighted avg', (p0 * s0 + p1 * s1) / total, (r0 * s0 + r1 * s1) / total,
                 (f0 * s0 + f1 * s1) / total, total FROM st2"""


def weighted_prf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted precision, recall and F1 per model."""
    return ev.weighted_metrics(_scored(spark, data_dir), ["model"])


WEIGHTED_PRF_SQL = CELLS_SQL + """
SELECT model, (p0 * s0 + p1 * s1) / total AS precision, (r0 * s0 + r1 * s1) / total AS recall,
       (f0 * s0 + f1 * s1) / total AS f1 FROM st2"""


def balanced_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of per-class accuracy per model."""
    return ev.mean_class_accuracy(_scored(spark, data_dir), ["model"])


BALANCED_ACCURACY_SQL = SCORED_CTE_SQL + """
SELECT model, AVG(acc) AS balanced_accuracy
FROM (SELECT model, label, AVG(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS acc
      FROM scored GROUP BY model, label)
GROUP BY model"""


def _scored_by_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows of the reviews that all models scored.

    ``scored_rows`` comes out of a join on review_id, so the per-review count
    of models is a window over that same partitioning: no extra shuffle.
    """
    pred = _scored(spark, data_dir).filter(F.col("model").isin(*MODELS))
    n_models = F.count(F.lit(1)).over(Window.partitionBy("review_id"))
    return pred.withColumn("_m", n_models).filter(F.col("_m") == len(MODELS))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted metrics per model over reviews all models scored."""
    return ev.compare_models(_scored_by_all(spark, data_dir), ["model"])


def model_comparison_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same comparison with 95% intervals, and how surely each model leads."""
    return comparison_intervals(_scored_by_all(spark, data_dir))


MODEL_COMPARISON_SQL = SCORED_CTE_SQL.replace(
    "\n, scored AS (", "\n, scored_all AS (") + """
, scored AS (SELECT * FROM scored_all WHERE model IN ('logistic_regression', 'naive_bayes', 'svm_rbf')
             AND review_id IN (SELECT review_id FROM scored_all
                               WHERE model IN ('logistic_regression', 'naive_bayes', 'svm_rbf')
                               GROUP BY review_id HAVING COUNT(*) = 3))
, cells AS (
  SELECT model, COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM scored GROUP BY model)
, st AS (
  SELECT *, tn + fp + fn + tp AS total, tn + fp AS s0, fn + tp AS s1,
         CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1
  FROM cells)
, st2 AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
         CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM st)
SELECT model, total AS n, (tn + tp) / total AS accuracy, (p0 * s0 + p1 * s1) / total AS precision,
       (r0 * s0 + r1 * s1) / total AS recall, (f0 * s0 + f1 * s1) / total AS f1 FROM st2"""


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinned ROC curve points per model."""
    return ev.roc_curve(_scored(spark, data_dir), ["model"])


ROC_CURVE_POINTS_SQL = SCORED_CTE_SQL + """
, counts AS (SELECT model, score, SUM(label) AS pos, SUM(1 - label) AS neg FROM scored GROUP BY model, score)
, tot AS (SELECT model, SUM(pos) AS P, SUM(neg) AS N FROM counts GROUP BY model HAVING SUM(pos) > 0 AND SUM(neg) > 0)
, run AS (SELECT model, score, SUM(pos) OVER w AS pc, SUM(neg) OVER w AS nc,
                 row_number() OVER (PARTITION BY model ORDER BY score DESC) + 1 AS seq
          FROM counts WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING))
, pts AS (SELECT model, seq, score AS thr, pc, nc FROM run
          UNION ALL SELECT model, 1, CAST('inf' AS DOUBLE), 0, 0 FROM tot)
, nb AS (SELECT *, lag(pc) OVER w AS pp, lag(nc) OVER w AS pn, lead(pc) OVER w AS np, lead(nc) OVER w AS nn
         FROM pts WHERE model IN (SELECT model FROM tot) WINDOW w AS (PARTITION BY model ORDER BY seq))
, kept AS (SELECT * FROM nb WHERE NOT (pp IS NOT NULL AND np IS NOT NULL
                                       AND (nc - pn) * (np - pc) = (pc - pp) * (nn - nc)))
SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY seq) AS INTEGER) AS seq, thr AS threshold,
       nc / N AS fpr, pc / P AS tpr
FROM kept JOIN tot USING (model)"""


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per model, ties counted half."""
    return ev.roc_auc(_scored(spark, data_dir), ["model"])


ROC_AUC_BY_MODEL_SQL = SCORED_CTE_SQL + """
, counts AS (SELECT model, score, SUM(label) AS pos, SUM(1 - label) AS neg FROM scored GROUP BY model, score)
, run AS (SELECT model, pos, neg, SUM(pos) OVER (PARTITION BY model ORDER BY score DESC
                                                ROWS UNBOUNDED PRECEDING) AS pc FROM counts)
SELECT model, CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
                   THEN SUM(neg * (pc - pos / 2.0)) / (SUM(pos) * SUM(neg)) END AS auc
FROM run GROUP BY model"""


def approx_roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area per model from quantile sketches, one pass over the scores; null for one-class models."""
    return ev.roc_auc_binned(_scored(spark, data_dir), ["model"])


def score_histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin score histograms per model and true class, each over its own range."""
    return ev.score_histogram(_scored(spark, data_dir), ["model", "label"])


SCORE_HISTOGRAM_BINS_SQL = SCORED_CTE_SQL + """
, st0 AS (SELECT model, label, MIN(score) AS lo0, MAX(score) AS hi0 FROM scored GROUP BY model, label)
, st AS (SELECT model, label, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
                CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM st0)
, stw AS (SELECT *, (hi - lo) / 50 AS w FROM st)
, counts AS (SELECT s.model, s.label, CAST(least(floor((s.score - t.lo) / t.w) + 1, 50) AS INTEGER) AS bin,
                    COUNT(*) AS n
             FROM scored s JOIN stw t ON s.model = t.model AND s.label = t.label GROUP BY 1, 2, 3)
SELECT t.model, t.label, CAST(b.bin AS INTEGER) AS bin, t.lo + (b.bin - 1) * t.w AS left_edge,
       t.lo + b.bin * t.w AS right_edge, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM stw t CROSS JOIN range(1, 51) AS b(bin)
LEFT JOIN counts c ON c.model = t.model AND c.label = t.label AND c.bin = b.bin"""


def svm_margin_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """SVM margins rescaled to [0, 1] for plotting; not probabilities."""
    svm = _scored(spark, data_dir).filter(F.col("model").isin(*MARGIN_MODELS))
    return ev.minmax_scale(svm, "score", by=["model"]).select("review_id", "label", "score", "scaled")


SVM_MARGIN_MINMAX_SQL = SCORED_CTE_SQL + """
, mm AS (SELECT MIN(score) AS lo, MAX(score) AS hi FROM scored WHERE model = 'svm_rbf')
SELECT review_id, label, score, CASE WHEN hi <> lo THEN (score - lo) / (hi - lo) END AS scaled
FROM scored, mm WHERE model = 'svm_rbf'"""


def misclassified_reviews(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Per model, the ``k`` most confidently wrong predictions with review text.

    The per-model top-k is a ranked window with a limit, which Spark turns
    into a per-partition limit before the shuffle. Only those rows, at most
    ``k`` per model, are then joined to the exports for their text; adaptive
    execution sees how small they are and broadcasts them.
    """
    scored = _scored(spark, data_dir).filter(F.col("label") != F.col("prediction"))
    conf = F.when(F.col("model").isin(*MARGIN_MODELS), F.abs("score")).otherwise(F.abs(F.col("score") - 0.5))
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("_conf"), "review_id"))
    top = (scored.withColumn("_conf", conf).withColumn("rank", rank).filter(F.col("rank") <= k)
           .select("model", F.col("rank").cast("int").alias("rank"), "review_id", "label", "score", "source"))
    rows = read_reviews(spark, data_dir)
    texts = union_all(*[r.select("review_id", "source", "text") for r in rows.values()])
    joined = texts.join(top, ["review_id", "source"], "inner")
    out = joined.dropDuplicates(["model", "rank"])
    return out.select("model", "rank", "review_id", "label", "score", "text")


MISCLASSIFIED_REVIEWS_SQL = SCORED_CTE_SQL + """
, wrong AS (SELECT *, CASE WHEN model = 'svm_rbf' THEN abs(score) ELSE abs(score - 0.5) END AS conf
            FROM scored WHERE label <> prediction)
, top AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY conf DESC, review_id) AS rank FROM wrong)
, texts AS (SELECT DISTINCT source, review_id, text FROM export_rows)
SELECT t.model, CAST(t.rank AS INTEGER) AS rank, t.review_id, t.label, t.score, x.text
FROM top t JOIN texts x ON x.review_id = t.review_id AND x.source = t.source WHERE t.rank <= 100"""


def accuracy_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each model per product, with the product name."""
    acc = ev.accuracy(_scored(spark, data_dir), ["model", "product_id"])
    products = spark.read.parquet(table_path(data_dir, "products")).select("product_id", "name")
    return (acc.join(products, "product_id", "left")
            .select("model", "product_id", "name", "n", "accuracy"))


ACCURACY_BY_PRODUCT_SQL = SCORED_CTE_SQL + """
SELECT s.model, s.product_id, p.name, COUNT(*) AS n,
       COUNT(*) FILTER (WHERE s.label = s.prediction) / COUNT(*) AS accuracy
FROM scored s LEFT JOIN products p ON s.product_id = p.product_id
GROUP BY s.model, s.product_id, p.name"""
