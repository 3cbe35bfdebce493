"""Error bars for model comparisons, by resampling reviews."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 2000
METRICS = ("accuracy", "precision", "recall", "f1")


def _metrics(label: np.ndarray, right: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Accuracy and support-weighted precision, recall and F1 of each line of ``rows``,
    which says how often each combination of label and outcome occurs."""
    total = rows.sum(axis=1)
    share = lambda part, whole: np.where(whole > 0, part / np.maximum(whole, 1), 0.0)
    accuracy = share(rows[:, right].sum(axis=1), total)
    precision, f1 = 0.0, 0.0
    for c in (0, 1):
        hit, support = rows[:, right & (label == c)].sum(axis=1), rows[:, label == c].sum(axis=1)
        predicted = rows[:, right == (label == c)].sum(axis=1)
        precision = precision + share(support, total) * share(hit, predicted)
        f1 = f1 + share(support, total) * share(2 * hit, predicted + support)
    return np.stack([accuracy, precision, accuracy, f1])  # weighted recall is accuracy


def comparison_intervals(pred: DataFrame, key: str = "review_id", resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """model, metric, value, low, high, lead: 95% intervals of every metric, and the
    share of resamples in which no other model does better.

    ``pred`` has one row per ``key`` and model, with ``label`` and ``prediction``;
    every key has all models. A resample draws as many keys as there are,
    with replacement, and what matters of a key is only its label and which
    models are right. So keys are counted by that combination in one
    aggregation, and resamples are drawn from the counts, at most
    2^(models + 1) numbers, however many keys there are.
    """
    outcome = F.struct("model", (F.col("prediction") == F.col("label")).alias("right"))
    keys = pred.groupBy(key).agg(F.max("label").alias("label"), F.sort_array(F.collect_list(outcome)).alias("outcomes"))
    counts = sorted((r["label"], [tuple(o) for o in r["outcomes"]], r["count"]) for r in keys.groupBy("label", "outcomes").count().collect())
    schema = "model STRING, metric STRING, value DOUBLE, low DOUBLE, high DOUBLE, lead DOUBLE"
    if not counts:
        return pred.sparkSession.createDataFrame([], schema)
    label, seen = np.array([c[0] for c in counts]), np.array([[c[2] for c in counts]])
    drawn = np.random.default_rng(seed).multinomial(seen.sum(), seen[0] / seen.sum(), resamples)
    models = [model for model, _ in counts[0][1]]
    right = np.array([[r for _, r in c[1]] for c in counts]).T
    values = np.array([_metrics(label, r, seen)[:, 0] for r in right])
    spread = np.array([_metrics(label, r, drawn) for r in right])  # model x metric x resample
    low, high = np.quantile(spread, [0.025, 0.975], axis=2)
    lead = (spread >= spread.max(axis=0) - 1e-12).mean(axis=2)
    return pred.sparkSession.createDataFrame(
        [(model, metric, *(float(table[m, k]) for table in (values, low, high, lead)))
         for m, model in enumerate(models) for k, metric in enumerate(METRICS)], schema)
