"""Scoring arriving reviews: a saved model, stops and restarts, odd training rows."""

import math
import os
import shutil
from collections import Counter

import pytest

from revlens.operators.features import tokenize
from revlens.operators.saved import fit_naive_bayes_classifier, load_classifier
from revlens.streaming import scoring


def test_continues_after_a_stop_without_fitting_again(spark, sf0001, tmp_path, monkeypatch):
    parts = str(tmp_path / "parts")
    spark.read.parquet(f"{sf0001}/reviews_extra_b.parquet").repartition(4).write.parquet(parts)
    files = sorted(f for f in os.listdir(parts) if f.endswith(".parquet"))
    data, table = tmp_path / "data", tmp_path / "data" / "reviews_extra_b.parquet"
    table.mkdir(parents=True)
    (data / "reviews_main.parquet").symlink_to(f"{sf0001}/reviews_main.parquet")
    fits = []
    fit = scoring.fit_naive_bayes_classifier
    monkeypatch.setattr(scoring, "fit_naive_bayes_classifier", lambda *a: fits.append(1) or fit(*a))

    service = str(tmp_path / "service")
    seen = []
    for arrived in (files[:1], files[1:3], [], files[3:]):
        for name in arrived:
            shutil.copy(f"{parts}/{name}", table / name)
        seen.append(scoring.stream_review_scoring(spark, str(data), service, files_per_batch=1).count())
    assert len(fits) == 1
    assert 0 < seen[0] < seen[1] == seen[2] < seen[3]
    again = scoring.stream_review_scoring(spark, str(data), service).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, scoring.stream_review_scoring(spark, sf0001).collect()))


@pytest.mark.parametrize("rows, score", [
    ([("good", 1)], 1.0), ([("bad", 0)], 0.0), ([("a", 0), ("b", 1), ("c", 1), ("d", 1)], 0.75), ([], math.nan)])
def test_training_rows_that_teach_nothing(spark, tmp_path, rows, score):
    # Made-up rows: one class only, no term long enough to count, no rows.
    train = tokenize(spark.createDataFrame(rows, "text STRING, label INT"))
    fit_naive_bayes_classifier(train).save(spark, str(tmp_path))
    found = load_classifier(spark, str(tmp_path)).score(spark.createDataFrame([("good bad",)], "text STRING")).first()
    assert found["score"] == pytest.approx(score, nan_ok=True)


def test_the_last_whole_save_is_loaded(spark, tmp_path):
    folder = str(tmp_path / "models")
    assert load_classifier(spark, folder) is None
    text = spark.createDataFrame([("Good thing", 7.0), ("zzz", 7.0)], "text STRING, score DOUBLE")
    for rows in ([("good", 1), ("bad", 0), ("bad", 0)], [("good", 0), ("bad", 1), ("bad", 1)]):
        model = fit_naive_bayes_classifier(tokenize(spark.createDataFrame(rows, "text STRING, label INT")))
        model.save(spark, folder)
        saved = load_classifier(spark, folder).score(text)
        assert saved.columns == ["text", "score", "prediction"]
        assert saved.collect() == model.score(text).collect()
    assert saved.collect()[1]["score"] == pytest.approx(2 / 3)
    (tmp_path / "models" / "model-unfinished").mkdir()
    assert load_classifier(spark, folder).score(text).collect() == saved.collect()
