"""Properties of the jobs whose exact rows are left open: samples, splits,
folds, draws, one-pass approximations, model quality and streaming restarts.
Each is checked against a brute-force computation or a stated bound."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators.evaluation import roc_auc
from revlens.operators.sampling import sample_fraction, sample_n, stratified_folds, train_test_split
from revlens.plans import modelling, profiling, sampling, scoring
from revlens.plans.corpus import augmented_corpus, complete
from revlens.sources.exports import export_schema, read_reviews, table_path
from revlens.streaming.ingest import review_stream, start_labelled_ingest
from tests.compare import normalize_rows


@pytest.fixture(scope="module")
def keyed(spark):
    # Made-up rows for the test: keys with repeats, two classes.
    rows = [(i % 97, f"t{i % 13}", i % 3 == 0) for i in range(2000)]
    return spark.createDataFrame(rows, "k INT, text STRING, neg BOOLEAN").withColumn(
        "label", F.when(F.col("neg"), 0).otherwise(1)).withColumn("rid", F.monotonically_increasing_id())


def _as_set(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_sample_is_same_whatever_the_partitioning(keyed):
    a = sample_fraction(keyed, ["rid"], 0.1, seed=0)
    b = sample_fraction(keyed.repartition(7), ["rid"], 0.1, seed=0)
    assert _as_set(a, ["rid"]) == _as_set(b, ["rid"])
    n = keyed.count()
    assert abs(a.count() - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    other = sample_fraction(keyed, ["rid"], 0.1, seed=1)
    assert _as_set(other, ["rid"]) != _as_set(a, ["rid"])


def test_split_is_complete_disjoint_and_keeps_texts_together(keyed):
    split = train_test_split(keyed, "text", 0.2, 42)
    again = train_test_split(keyed.repartition(5), "text", 0.2, 42)
    assert _as_set(split, ["rid", "split"]) == _as_set(again, ["rid", "split"])
    assert split.count() == keyed.count()
    sides = split.groupBy("text").agg(F.countDistinct("split").alias("s"))
    assert sides.filter(F.col("s") > 1).count() == 0


def test_folds_keep_the_class_mix(keyed):
    folds = stratified_folds(keyed, "label", ["rid"], 5, 42)
    sizes = folds.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        counts = [r["count"] for r in sizes if r["label"] == lab]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    again = stratified_folds(keyed.repartition(3), "label", ["rid"], 5, 42)
    assert _as_set(folds, ["rid", "fold"]) == _as_set(again, ["rid", "fold"])


def test_draws_are_existing_rows_with_replacement_possible(spark):
    # Made-up rows: three rows, so five draws must repeat one.
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id INT, text STRING")
    draws = sample_n(df, ["id"], ["id", "text"], n=5, seed=0).collect()
    assert [r["draw"] for r in sorted(draws)] == [1, 2, 3, 4, 5]
    assert all((r["id"], r["text"]) in {(1, "a"), (2, "b"), (3, "c")} for r in draws)
    freq = np.zeros(3)
    for seed in range(60):
        for r in sample_n(df, ["id"], ["id"], n=5, seed=seed).collect():
            freq[r["id"] - 1] += 1
    assert freq.min() > 60, freq


def test_random_review_draws_come_from_complete_rows(spark, sf0001):
    draws = sampling.random_review_draws(spark, sf0001).collect()
    main = complete(read_reviews(spark, sf0001, ["main"])["main"])
    allowed = set(normalize_rows(main.select("review_id", "rating", "text").collect()))
    assert sorted(r["draw"] for r in draws) == [1, 2, 3, 4, 5]
    for r in draws:
        assert next(iter(normalize_rows([(r["review_id"], r["rating"], r["text"])]))) in allowed


def test_review_sample_tenth_size_and_membership(spark, sf001):
    sample = sampling.review_sample_tenth(spark, sf001)
    corpus = augmented_corpus(spark, sf001)
    n = corpus.count()
    got = sample.count()
    assert abs(got - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    cols = ["review_id", "source", "rating", "sentiment", "text"]
    assert not (normalize_rows(sample.select(*cols).collect()) - normalize_rows(corpus.select(*cols).collect()))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_bound(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    q = profiling.approx_rating_quartiles(spark, data_dir).first()
    ratings = sorted(r[0] for r in complete(read_reviews(spark, data_dir, ["main"])["main"]).select(
        "rating").collect())
    n = len(ratings)
    for p, value in zip((0.25, 0.5, 0.75), (q["q25"], q["q50"], q["q75"])):
        target = math.ceil(p * n)
        ranks = [i + 1 for i, r in enumerate(ratings) if r == value]
        assert ranks, f"{value} does not occur"
        assert min(abs(rk - target) for rk in ranks) <= 0.01 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_binned_auc_close_to_exact(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    exact = {r["model"]: r["auc"] for r in scoring.roc_auc_by_model(spark, data_dir).collect()}
    approx = {r["model"]: r["auc_approx"] for r in scoring.approx_roc_auc_binned(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for m, v in approx.items():
        assert v is None if exact[m] is None else abs(v - exact[m]) <= 0.005


def _quality(pred):
    rows = pred.collect()
    acc = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
    majority = max(sum(r["label"] == c for r in rows) for c in (0, 1)) / len(rows)
    auc = roc_auc(pred, []).first()["auc"]
    return acc, majority, auc


def test_logistic_model_beats_majority_and_ranks_well(spark, sf001):
    pred = modelling.logistic_sentiment_model(spark, sf001)
    split = sampling.train_test_assignment(spark, sf001)
    assert pred.count() == split.filter(F.col("split") == "test").count()
    acc, majority, auc = _quality(pred)
    assert acc > majority and auc > 0.8


@pytest.mark.parametrize("job", [modelling.linear_svm_sentiment_model, modelling.hashed_feature_logistic])
def test_other_models_rank_well(spark, sf001, job):
    _, _, auc = _quality(job(spark, sf001))
    assert auc > 0.8


def test_benchmark_report_is_consistent(spark, sf001):
    rows = modelling.sentiment_model_benchmark(spark, sf001).collect()
    assert {(r["model"], r["sentiment"]) for r in rows} == {
        (m, s) for m in ("logistic_regression", "naive_bayes", "svm_rbf") for s in ("NEGATIVE", "POSITIVE")}
    support = {m: sum(r["support"] for r in rows if r["model"] == m) for m in {r["model"] for r in rows}}
    assert len(set(support.values())) == 1
    n = next(iter(support.values()))
    positive_share = next(r["support"] for r in rows if r["sentiment"] == "POSITIVE") / n
    for m in support:
        mine = [r for r in rows if r["model"] == m]
        weighted_recall = sum(r["recall"] * r["support"] for r in mine) / n
        assert mine[0]["accuracy"] == pytest.approx(weighted_recall, abs=1e-12)
        assert mine[0]["accuracy"] > positive_share


def test_learning_curve_summary_follows_from_scores(spark):
    # Made-up learning-curve rows for the test.
    rows = [("m", 10, f, 0.5 + f / 10, 0.4 + f / 20) for f in range(5)]
    curve = spark.createDataFrame(rows, "model STRING, size BIGINT, fold INT, train_score DOUBLE, "
                                        "validation_score DOUBLE")
    s = modelling.learning_curve_summary_of(curve).first()
    t = np.array([r[3] for r in rows])
    v = np.array([r[4] for r in rows])
    assert (s["train_mean"], s["train_std"]) == pytest.approx((t.mean(), t.std()), abs=1e-12)
    assert (s["validation_mean"], s["validation_std"]) == pytest.approx((v.mean(), v.std()), abs=1e-12)


def test_learning_curve_sizes_nest_and_cover_folds(spark, sf0001):
    curve = modelling.learning_curve_scores(spark, sf0001).collect()
    assert len(curve) == 50
    sizes = sorted({r["size"] for r in curve})
    assert len(sizes) == 5 and sizes == sorted(sizes)
    assert {r["fold"] for r in curve} == set(range(5))
    assert all(0.0 <= r["validation_score"] <= 1.0 for r in curve)


def test_stream_ingest_survives_a_stop_between_batches(spark, sf001):
    """Split the primary export into several files, ingest one file per batch,
    stop after the first batch, restart, and compare with the batch job."""
    base = tempfile.mkdtemp(prefix="revlens-stream-test-")
    src = os.path.join(base, "src")
    main_path = table_path(sf001, "reviews_main")
    spark.read.parquet(main_path).repartition(4).write.parquet(src)
    schema = export_schema(spark, main_path)
    sink, ckpt = os.path.join(base, "sink"), os.path.join(base, "ckpt")

    first = start_labelled_ingest(review_stream(spark, src, "*.parquet", schema), sink, ckpt, available_now=False)
    while first.lastProgress is None:
        first.awaitTermination(0.5)
    first.stop()
    partial = spark.read.parquet(sink).count()
    second = start_labelled_ingest(review_stream(spark, src, "*.parquet", schema), sink, ckpt)
    second.awaitTermination()

    got = spark.read.parquet(sink)
    expected = augmented_corpus(spark, sf001).filter(F.col("source") == "main")
    cols = ["review_id", "text", "rating", "label", "sentiment"]
    assert 0 < partial <= got.count()
    assert normalize_rows(got.select(*cols).collect()) == normalize_rows(expected.select(*cols).collect())


def test_elastic_net_scores_are_probabilities_for_every_test_row(spark, sf001):
    pred = modelling.elastic_net_sentiment_model(spark, sf001)
    split = sampling.train_test_assignment(spark, sf001)
    rows = pred.collect()
    assert len(rows) == split.filter(F.col("split") == "test").count()
    assert all(0.0 <= r["score"] <= 1.0 and r["prediction"] == int(r["score"] > 0.5) for r in rows)


def test_kernel_svm_margins_give_predictions_for_every_test_row(spark, sf0001):
    pred = modelling.kernel_svm_sentiment_model(spark, sf0001)
    split = sampling.train_test_assignment(spark, sf0001)
    rows = pred.collect()
    assert len(rows) == split.filter(F.col("split") == "test").count()
    assert all(r["prediction"] == int(r["score"] > 0) for r in rows)


def test_roc_points_are_monotone_and_end_at_one(spark, sf0001):
    pts = scoring.roc_curve_points(spark, sf0001).collect()
    for model in {r["model"] for r in pts}:
        mine = sorted((r for r in pts if r["model"] == model), key=lambda r: r["seq"])
        assert [r["seq"] for r in mine] == list(range(1, len(mine) + 1))
        assert (mine[0]["fpr"], mine[0]["tpr"]) == (0.0, 0.0)
        assert (mine[-1]["fpr"], mine[-1]["tpr"]) == pytest.approx((1.0, 1.0))
        for a, b in zip(mine, mine[1:]):
            assert b["fpr"] >= a["fpr"] and b["tpr"] >= a["tpr"] and b["threshold"] < a["threshold"]


def test_histogram_bins_sum_to_rows(spark, sf0001):
    from revlens.plans.scoring import scored_rows
    bins = scoring.score_histogram_bins(spark, sf0001).collect()
    rows = scored_rows(spark, sf0001).groupBy("model", "label").count().collect()
    for r in rows:
        mine = [b for b in bins if b["model"] == r["model"] and b["label"] == r["label"]]
        assert len(mine) == 50 and sum(b["n"] for b in mine) == r["count"]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_fold_assignment_job_keeps_class_mix(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    folds = sampling.stratified_fold_assignment(spark, data_dir)
    labelled = augmented_corpus(spark, data_dir).filter(F.col("label").isNotNull()).count()
    assert folds.count() == labelled
    sizes = folds.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        counts = [r["count"] for r in sizes if r["label"] == lab]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
