"""Terms are counted a batch at a time, and term lists are not held in memory."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from revlens.operators.features import kept_terms, term_statistics

TEXTS = [("good good tablet", 2, "a"), ("bad tablet", 1, "a"), ("good", 3, "b"), ("", 5, "b"), (None, 1, "b")]


def _rows(spark):
    return spark.createDataFrame(TEXTS, "text string, times int, part string")


def test_term_lists_do_not_stay_in_memory(spark):
    held = spark.sparkContext._jsc.getPersistentRDDs
    before = held().size()
    rows = kept_terms(_rows(spark))
    assert rows.count() == len(TEXTS) and rows.storageLevel.useMemory is False
    assert held().size() == before


def test_counts_with_weights_and_groups(spark):
    rows = kept_terms(_rows(spark))
    counts = lambda df, *by: {tuple(r[c] for c in (*by, "term")): (r["total"], r["df"]) for r in df.collect()}
    assert counts(term_statistics(rows)) == {("good",): (3, 2), ("tablet",): (2, 2), ("bad",): (1, 1)}
    assert counts(term_statistics(rows, weight="times")) == {("good",): (7, 5), ("tablet",): (3, 3), ("bad",): (1, 1)}
    assert counts(term_statistics(rows, by=F.col("part")), "group") == {
        ("a", "good"): (2, 1), ("a", "tablet"): (2, 2), ("a", "bad"): (1, 1), ("b", "good"): (1, 1)}
