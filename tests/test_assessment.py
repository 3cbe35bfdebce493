"""Closer looks at the models, checked against plain computations; class
balancing, the ranking of words with phrases, and labelling from CSV files."""

import csv
import math
from collections import Counter

import pytest

from revlens.operators.features import tokenize
from revlens.operators.sampling import balance_classes
from revlens.operators.text import words_and_phrases
from revlens.plans.corpus import label_csv_exports
from revlens.plans.sampling import labelled_split


@pytest.fixture(scope="module")
def split_rows(spark, sf0001):
    rows = tokenize(labelled_split(spark, sf0001)).select("review_id", "source", "label", "split", "terms").collect()
    return [r for r in rows if r["split"] == "train"], [r for r in rows if r["split"] == "test"]


def plain_features(train):
    """A function from terms to unit-length weights, from training rows only."""
    total, having = Counter(), Counter()
    for row in train:
        total.update(row["terms"])
        having.update(set(row["terms"]))
    known = sorted(total, key=lambda t: (-total[t], t))[:5000]
    idf = {t: math.log((len(train) + 1) / (having[t] + 1)) + 1 for t in known}

    def weigh(terms):
        weights = {t: n * idf[t] for t, n in Counter(terms).items() if t in idf}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / length for t, w in weights.items()}
    return weigh, len(known)


@pytest.mark.parametrize("small, large", [(3, 10), (4, 8), (5, 5), (0, 6)])
def test_classes_are_balanced_by_repeating_whole_rows(spark, small, large):
    rows = [(i, 0) for i in range(small)] + [(100 + i, 1) for i in range(large)]
    out = balance_classes(spark.createDataFrame(rows, "id INT, label INT"), ["id"])
    times = Counter(r["id"] for r in out.collect())
    assert all(times[100 + i] == 1 for i in range(large))
    repeats = [times[i] for i in range(small)]
    assert sum(repeats) == (large if small else 0)
    assert not repeats or max(repeats) - min(repeats) <= 1
    again = balance_classes(spark.createDataFrame(rows, "id INT, label INT").repartition(5), ["id"])
    assert Counter(r["id"] for r in again.collect()) == times


def test_words_inside_a_phrase_do_not_count_twice(spark):
    # Made-up review texts: 20 phrases, a plural, a word alone, two spellings.
    texts = ["touch screen"] * 20 + ["screens"] * 10 + ["touch"] * 5 + ["Nice"] * 8 + ["nice"] * 3
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    rows = [tuple(r) for r in words_and_phrases(df).orderBy("rank").collect()]
    assert rows == [(1, "touch screen", 20, 1.0), (2, "Nice", 11, 0.55), (3, "screen", 10, 0.5), (4, "touch", 5, 0.25)]


def test_labels_from_csv_exports_with_dotted_names(spark, tmp_path):
    # Made-up reviews whose text would break a careless reader.
    odd = 'Good, "really"\r\ngood \\ \tscreen\xa0'
    files = {
        "main": (["review_id", "reviews.text", "reviews.rating"], [[1, odd, "5.0"], [2, "fine", ""], [3, "N/A", "4.0"]]),
        "extra_a": (["reviews.rating", "review_id", "reviews.text"], [["2.0", 4, " "], ["5.0", 5, "great"]]),
        "extra_b": (["reviews.text", "reviews.rating", "review_id"], [["poor", " 3 ", 6], ["junk", "five", 7]]),
    }
    paths = {}
    for source, (names, rows) in files.items():
        paths[source] = str(tmp_path / f"{source}.csv")
        with open(paths[source], "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows([names, *rows])
    got = sorted(tuple(r) for r in label_csv_exports(spark, paths).collect())
    assert got == [(1, "main", odd, 5.0, 1, "POSITIVE"), (4, "extra_a", " ", 2.0, 0, "NEGATIVE"),
                   (6, "extra_b", "poor", 3.0, 0, "NEGATIVE")]
