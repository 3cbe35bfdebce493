"""Whitened embeddings against a full eigendecomposition."""

import numpy as np
import pytest

from revlens.llm import whitening
from revlens.llm.whitening import whiten


def table(spark, vectors):
    rows = [(k, None if v is None else [None if c is None else int(c) for c in v], "other") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "id INT, embedding ARRAY<BIGINT>, whitened STRING")


@pytest.mark.parametrize("width", [8, 1])
def test_equals_an_eigendecomposition(spark, monkeypatch, width):
    monkeypatch.setattr(whitening, "WIDTH", width)
    rng = np.random.default_rng(4)
    x = (rng.standard_normal((300, 12)) @ np.diag(range(12, 0, -1)) * 40).astype(int) + 1_000_000
    # Unusable vectors: null, empty, holding null, and of another length.
    rows = whiten(table(spark, [*x, None, [], [1, None], [1, 2, 3]]).repartition(3), count=5).collect()
    assert {r["id"] for r in rows} == set(range(300))
    rows.sort(key=lambda r: r["id"])
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.array([r["whitened"] for r in rows])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert rows[0]["explained"] == pytest.approx(values[::-1][:5] / values.sum())
    assert rows[0]["identity_error"] < 1e-9 and rows[0]["n"] == 300
    assert [r["deviation"] for r in rows] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_equal_deviations_and_missing_directions(spark):
    corners = [[s * (k == c) * 10 for c in range(4)] + [7, 7] for k in range(4) for s in (1, -1)]
    rows = whiten(table(spark, corners * 2)).collect()
    assert np.cov(np.array([r["whitened"] for r in rows]).T, bias=True) == pytest.approx(np.eye(4))
    assert rows[0]["explained"] == pytest.approx([0.25] * 4)


def test_without_variance_or_rows(spark):
    rows = whiten(table(spark, [[5, 5]] * 3)).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in rows] == [(3, 0, [], [], None)] * 3
    assert whiten(table(spark, [None])).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    rows = whiten(table(spark, [[0, 0], [2 ** 40, 1], [-2 ** 40, -1]])).collect()
    assert {r["id"]: r["deviation"] for r in rows} == {0: 0, 1: None, 2: None}
