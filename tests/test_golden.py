"""Small hand-built cases with known answers."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from revlens.operators import evaluation as ev
from revlens.operators.features import fit_tfidf, hashed_counts_long, tfidf_long, tokenize
from revlens.operators.prepare import attach_text, cast_columns, drop_missing, label_sentiment
from revlens.operators.profile import describe_numeric
from revlens.operators.text import explode_words

# Made-up review texts and labels for the test.
TINY = [("Good good tablet", 1), ("bad tablet", 0), ("A good tablet!", 1)]


@pytest.fixture(scope="module")
def tiny(spark):
    df = spark.createDataFrame([(i, t, lab) for i, (t, lab) in enumerate(TINY)], "id INT, text STRING, label INT")
    return tokenize(df, "text", "terms")


def test_tfidf_weights(tiny):
    model = fit_tfidf(tiny, "terms", 5000)
    assert model.terms == ["good", "tablet", "bad"]
    assert model.idf == pytest.approx([0.287682, 0.0, 0.693147], abs=1e-6)
    got = {(r["id"], r["term"]): r["weight"] for r in tfidf_long(tiny, model, ["id"]).collect()}
    expected = {(0, "good"): 0.932192, (0, "tablet"): 0.361965, (1, "bad"): 0.861037, (1, "tablet"): 0.508542,
                (2, "good"): 0.789807, (2, "tablet"): 0.613356}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


# Made-up (label, score) pairs for the test.
METRIC_ROWS = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.6), (1, 0.4), (1, 0.35), (0, 0.3), (0, 0.1)]


@pytest.fixture(scope="module")
def metric_pred(spark):
    df = spark.createDataFrame(METRIC_ROWS, "label INT, score DOUBLE")
    return df.withColumn("prediction", (F.col("score") > 0.5).cast("int")).withColumn("model", F.lit("m"))


def test_counting_metrics(metric_pred):
    cells = ev.confusion_cells_wide(metric_pred, ["model"]).first()
    assert (cells["tn"], cells["fp"], cells["fn"], cells["tp"]) == (2, 1, 2, 3)
    assert ev.accuracy(metric_pred, ["model"]).first()["accuracy"] == pytest.approx(0.625)
    assert ev.mean_class_accuracy(metric_pred, ["model"]).first()[1] == pytest.approx(0.633333, abs=1e-6)
    w = ev.weighted_metrics(metric_pred, ["model"]).first()
    assert (w["precision"], w["recall"], w["f1"]) == pytest.approx((0.65625, 0.625, 0.630952), abs=1e-6)
    rep = {r["row_name"]: r for r in ev.classification_report(metric_pred, ["model"]).collect()}
    assert rep["accuracy"]["f1"] == pytest.approx(0.625) and rep["accuracy"]["precision"] is None
    assert rep["weighted avg"]["recall"] == pytest.approx(0.625)


def test_roc_points_and_auc(metric_pred):
    pts = ev.roc_curve(metric_pred, ["model"], drop_intermediate=False).orderBy("seq").collect()
    got = [x for r in pts for x in (r["fpr"], r["tpr"])]
    expected = [0, 0, 0, 0.2, 1 / 3, 0.4, 1 / 3, 0.6, 1 / 3, 0.8, 1 / 3, 1, 2 / 3, 1, 1, 1]
    assert got == pytest.approx(expected)
    assert pts[0]["threshold"] == math.inf
    thinned = ev.roc_curve(metric_pred, ["model"]).orderBy("seq").collect()
    assert [r["seq"] for r in thinned] == list(range(1, len(thinned) + 1))
    assert [x for r in thinned for x in (r["fpr"], r["tpr"])] == pytest.approx(
        [0, 0, 0, 0.2, 1 / 3, 0.4, 1 / 3, 1, 1, 1])
    assert ev.roc_auc(metric_pred, ["model"]).first()["auc"] == pytest.approx(0.766667, abs=1e-6)
    assert ev.roc_auc_binned(metric_pred, ["model"]).first()["auc_approx"] == pytest.approx(0.766667, abs=5e-3)


def test_auc_unchanged_by_minmax_scaling(metric_pred):
    scaled = ev.minmax_scale(metric_pred, "score", ["model"]).withColumn("score", F.col("scaled"))
    assert ev.roc_auc(scaled, ["model"]).first()["auc"] == pytest.approx(0.766667, abs=1e-6)


def test_one_class_auc_is_null_and_curve_empty(spark):
    df = spark.createDataFrame([(1, 0.2, 0), (1, 0.7, 1)], "label INT, score DOUBLE, prediction INT")
    assert ev.roc_auc(df, []).first()["auc"] is None
    assert ev.roc_curve(df, []).count() == 0


def test_all_positive_predictions_give_full_grid(spark):
    df = spark.createDataFrame([(0, 1), (1, 1), (1, 1)], "label INT, prediction INT")
    grid = {r["label"]: (r["pred_negative"], r["pred_positive"]) for r in ev.confusion_matrix(df, []).collect()}
    assert grid == {0: (0, 1), 1: (0, 2)}
    rep = {r["row_name"]: r for r in ev.classification_report(df, []).collect()}
    assert rep["NEGATIVE"]["precision"] == 0.0


def test_histogram_edges_and_constant(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,)], "score DOUBLE")
    bins = {r["bin"]: r["n"] for r in ev.score_histogram(df, []).collect() if r["n"]}
    assert bins == {1: 1, 26: 1, 50: 1}
    const = spark.createDataFrame([(0.3,), (0.3,)], "score DOUBLE")
    rows = ev.score_histogram(const, []).collect()
    assert len(rows) == 50 and sum(r["n"] for r in rows) == 2 and sum(1 for r in rows if r["n"]) == 1
    assert ev.minmax_scale(const, "score").filter(F.col("scaled").isNotNull()).count() == 0


def test_labels_have_no_neutral_class(spark):
    df = spark.createDataFrame([(x,) for x in (1.0, 3.0, 4.0, 5.0, 0.0, 4.5, float("nan"), None)], "rating DOUBLE")
    labels = [r["label"] for r in label_sentiment(df).collect()]
    assert labels == [0, 0, 1, 1, None, None, None, None]


def test_strict_and_lenient_casts(spark):
    df = spark.createDataFrame([("5",), ("x",), ("nan",), (None,)], "rating STRING")
    lenient = [r["rating"] for r in cast_columns(df, {"rating": "double"}, strict=False).collect()]
    assert lenient == [5.0, None, None, None]
    assert drop_missing(cast_columns(df, {"rating": "double"}, strict=False)).count() == 1
    with pytest.raises(Exception):
        cast_columns(df, {"rating": "double"}, strict=True).collect()


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (5.0,)], "rating DOUBLE")
    r = describe_numeric(df, "rating").first()
    assert (r["n"], r["mean"], r["q25"], r["q50"], r["q75"]) == (4, 3.0, 1.75, 3.0, 4.25)
    assert r["std"] == pytest.approx(1.825742, abs=1e-6)


def test_words_split_on_unicode_spaces(spark):
    df = spark.createDataFrame([(" a b c ",)], "text STRING")
    assert [r["word"] for r in explode_words(df).orderBy("position").collect()] == ["a", "b", "c"]


def test_attach_text_first_keeps_row_count(spark):
    left = spark.createDataFrame([(i, "t") for i in range(3)], "review_id INT, title STRING")
    right = spark.createDataFrame([(i, "t", f"x{i}") for i in range(3)], "review_id INT, title STRING, text STRING")
    assert attach_text(left, right, matches="all").count() == 9
    first = attach_text(left, right, matches="first").collect()
    assert len(first) == 3 and {r["attached_text"] for r in first} == {"x0"}


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain-Python MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail, k = data[4 * n:], 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_counts_match_plain_murmur3(spark):
    texts = ["Très bien, très BIEN", "good tablet good", "", "naïve café_au_lait 42 x"]
    df = tokenize(spark.createDataFrame(list(enumerate(texts)), "id INT, text STRING"), "text", "terms")
    got = Counter()
    for r in hashed_counts_long(df, ["id"]).collect():
        got[(r["id"], r["bucket"])] += r["n"]
    expected = Counter()
    for r in df.collect():
        for t in r["terms"]:
            expected[(r["id"], murmur3_32(t.encode("utf-8")) % 262144)] += 1
    assert got == expected


def _newton_logistic(x, y, C=1.0, iters=50):
    """Exact optimum of (1/2)||w||^2 + C * sum of log losses, intercept free."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1]) / C
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + reg @ w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(hess, grad)
    return w


def test_sort_rows_puts_nulls_last_and_head_is_top_k(spark):
    from revlens.operators.profile import head, sort_rows
    df = spark.createDataFrame([(3.0,), (None,), (1.0,), (5.0,)], "rating DOUBLE")
    assert [r[0] for r in sort_rows(df, ["rating"]).collect()] == [1.0, 3.0, 5.0, None]
    assert [r[0] for r in sort_rows(df, ["rating"], False).collect()] == [5.0, 3.0, 1.0, None]
    assert [r[0] for r in head(df, 2, ["rating"], False).collect()] == [5.0, 3.0]
