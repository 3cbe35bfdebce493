"""The benchmark's models with other terms."""

import pytest

from revlens.plans import modelling

KEY = ("model", "sentiment")


def test_terms_of_each_feature_set(spark):
    rows = spark.createDataFrame([(["the", "tablet", "is", "good"],), (["the"],), ([],)], "terms ARRAY<STRING>")
    stop = spark.createDataFrame([("The",), ("is",), (None,)], "term STRING")
    found = {name: [r["terms"] for r in df.collect()] for name, df in modelling.feature_sets(rows, stop).items()}
    assert found == {
        "words": [["the", "tablet", "is", "good"], ["the"], []],
        "no_stop_words": [["tablet", "good"], [], []],
        "words_and_pairs": [["the", "tablet", "is", "good", "the tablet", "tablet is", "is good"], ["the"], []],
    }


def test_comparison_holds_the_benchmark(spark, sf0001):
    rows = [r.asDict() for r in modelling.feature_set_comparison(spark, sf0001).collect()]
    assert len({(r["feature_set"], *(r[k] for k in KEY)) for r in rows}) == len(rows) == 18
    assert len({(r["sentiment"], r["support"]) for r in rows}) == 2
    benchmark = {tuple(r[k] for k in KEY): r for r in modelling.sentiment_model_benchmark(spark, sf0001).collect()}
    for r in rows:
        if r["feature_set"] == "words":
            same = benchmark[tuple(r[k] for k in KEY)]
            assert [r[m] for m in ("precision", "recall", "f1")] == pytest.approx([same[m] for m in ("precision", "recall", "f1")])
