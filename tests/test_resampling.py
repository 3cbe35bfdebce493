"""Intervals of compared models, and ROC areas from sketches, on made-up scores."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import evaluation as ev
from revlens.operators.resampling import comparison_intervals
from revlens.plans import scoring


def test_intervals_equal_a_plain_bootstrap(spark):
    rng, rows = np.random.default_rng(8), []
    label = (rng.random(400) < 0.8).astype(int)
    hits = {"a": rng.random(400) < 0.9, "b": rng.random(400) < 0.88}
    for model, hit in hits.items():
        rows += [(k, model, int(c), int(c if h else 1 - c)) for k, (c, h) in enumerate(zip(label, hit))]
    table = spark.createDataFrame(rows, "review_id INT, model STRING, label INT, prediction INT")
    found = {(r["model"], r["metric"]): r for r in comparison_intervals(table).collect()}
    again = comparison_intervals(table.repartition(7)).collect()
    assert {(r["model"], r["metric"]): r for r in again} == found
    for r in ev.compare_models(table).collect():
        assert all(found[r["model"], m]["value"] == pytest.approx(r[m]) for m in ("accuracy", "precision", "recall", "f1"))
    draws = rng.integers(0, 400, (3000, 400))
    shares = {model: hit[draws].mean(axis=1) for model, hit in hits.items()}
    for model, other in (("a", "b"), ("b", "a")):
        r = found[model, "accuracy"]
        assert (r["low"], r["high"]) == pytest.approx(np.quantile(shares[model], [0.025, 0.975]), abs=0.1 * (r["high"] - r["low"]) + 1 / 400)
        assert r["lead"] == pytest.approx((shares[model] >= shares[other]).mean(), abs=0.07)
        assert r[2:] == found[model, "recall"][2:]
    assert comparison_intervals(table.limit(0)).count() == 0


def test_intervals_hold_the_compared_values(spark, sf0001):
    values = {r["model"]: r for r in scoring.model_comparison(spark, sf0001).collect()}
    rows = scoring.model_comparison_intervals(spark, sf0001).collect()
    assert len(rows) == 4 * len(values)
    assert all(r["value"] == pytest.approx(values[r["model"]][r["metric"]]) and r["low"] <= r["value"] <= r["high"] for r in rows)


@pytest.mark.parametrize("spread", ["crowded", "far away", "ties"])
def test_sketched_roc_area_wherever_scores_lie(spark, spread):
    rng = random.Random(6)
    place = {"crowded": lambda s: 1 - 1e-5 * s, "far away": lambda s: s if s < 0.999 else -1e12 * s, "ties": lambda s: round(s, 1)}[spread]
    rows = [("m", place(rng.random() ** (1 + c)), c) for c in (0, 1, 1, 1) for _ in range(8000)] + [("one", 0.5, 1)]
    table = spark.createDataFrame(rows, "model STRING, score DOUBLE, label INT")
    exact = {r["model"]: r["auc"] for r in ev.roc_auc(table, ["model"]).collect()}
    found = {r["model"]: r["auc_approx"] for r in ev.roc_auc_binned(table, ["model"]).collect()}
    assert found["one"] is None and found["m"] == pytest.approx(exact["m"], abs=0.005)
