"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

For the centred rows X, products X v and X'u alternate from a random start and
build orthonormal bases in which X is a small upper bidiagonal matrix; its
singular values and vectors give the deviations and components of X. Here v
and u stand for blocks of ``WIDTH`` vectors, so that one pass over the rows
serves many of them and equal deviations are told apart.

A left vector has an entry for every row and is never stored: it is X w for a
short w, so that a pass computes X w and X'(X w) at once, and every inner
product for the full reorthogonalisation follows from short vectors. A pass
returns sums, added up across the cluster: their size depends on the length of
a vector, not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import materialize

WIDTH = 8
CHUNK = 4096
SETTLED = 1e-13


@dataclass
class Rows:
    """Vectors of whole numbers as packed bytes, with their sums."""

    packed: DataFrame
    n: int
    sums: np.ndarray

    def total(self, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``measure`` over chunks of centred rows."""
        sums, n, size = self.sums, self.n, len(self.sums)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = 0
            for batch in batches:
                for chunk in chunks(batch.column("vector"), size):
                    found = found + measure(centred(chunk, sums, n))
            if not np.isscalar(found):
                lines = pa.array(list(found), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), lines], ["line", "sums"])

        parts = self.packed.select("vector").mapInArrow(add, "line bigint, sums array<double>")
        width = len(measure(np.zeros((1, size)))[0])
        lines = parts.groupBy("line").agg(*[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width)])
        return np.array([row[1:] for row in lines.sort("line").collect()])


def centred(chunk: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """Distances from the mean. Whole parts go first, so nothing is rounded early."""
    base = sums // n
    return (chunk - base) - (sums - n * base) / n


def chunks(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Packed vectors as matrices of at most ``CHUNK`` rows."""
    for start in range(0, len(column), CHUNK):
        part = column[start:start + CHUNK]
        yield np.frombuffer(b"".join(part.to_pylist()), dtype=np.int64).reshape(len(part), size)


def pack(vectors: DataFrame, column: str) -> Rows:
    """The usable vectors: not null, no null entry, and as long as most are
    (the longest of equally frequent lengths)."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            ends, values = lists.offsets.to_numpy() * 8, lists.values.to_numpy().astype("<i8").tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([values[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())], ["row", "vector"])

    usable = vectors.where(F.forall(F.col(column), lambda c: c.isNotNull()) & (F.size(column) > 0))
    rows = usable.select(F.struct(*[c for c in vectors.columns if c != column]).alias("row"),
                         F.col(column).cast("array<bigint>").alias("vector"))
    saved = materialize(rows.mapInArrow(packed, f"row {rows.schema['row'].dataType.simpleString()}, vector binary"))
    lengths = saved.groupBy(F.octet_length("vector").alias("bytes")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("bytes")).first()
    if common is None:
        return Rows(saved, 0, np.zeros(0, np.int64))
    size = common["bytes"] // 8
    saved = saved.where(F.octet_length("vector") == common["bytes"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            found += sum((chunk.sum(axis=0) for chunk in chunks(batch.column("vector"), size)), np.zeros(size, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(found)], ["place", "part"])

    sums = saved.select("vector").mapInArrow(add, "place bigint, part bigint").groupBy("place").agg(F.sum("part").alias("s"))
    return Rows(saved, common["count"], np.array([r["s"] for r in sums.sort("place").collect()], dtype=np.int64))


def _orthonormal(block: np.ndarray, basis: np.ndarray, rng: np.random.Generator, scale: float) -> np.ndarray:
    """``block`` made orthonormal to ``basis`` and within itself, at most to a full basis.

    Directions that vanish are replaced by random ones: the search goes on
    where the start vectors could not reach.
    """
    found = basis
    for column in block.T:
        for attempt in range(3):
            if found.shape[1] == len(column):
                break
            column = column / (np.linalg.norm(column) or 1.0) if attempt else column
            before = np.linalg.norm(column)
            for _ in range(2):
                column = column - found @ (found.T @ column)
            if np.linalg.norm(column) > max(1e-10 * before, 0.0 if attempt else 1e-13 * scale):
                found = np.column_stack([found, column / np.linalg.norm(column)])
                break
            column = rng.standard_normal(len(column))
    return found[:, basis.shape[1]:]


def singular_vectors(rows: Rows, count: int, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """(deviations, components as columns) of the centred rows, largest first.

    Stops once the ``count`` largest have settled to double precision, or when
    the bases are complete.
    """
    size = len(rows.sums)
    rng = np.random.default_rng(seed)
    right = np.zeros((size, 0))  # v
    makes = np.zeros((size, 0))  # w, where u = X w
    pulled = np.zeros((size, 0))  # X'u
    small = np.zeros((0, 0))
    block = rng.standard_normal((size, min(WIDTH, size)))
    scale = 0.0
    while True:
        block = _orthonormal(block, right, rng, scale)
        right = np.column_stack([right, block])
        # What X v has in common with earlier u follows from X'u. Taken off twice, against rounding.
        new, shared = block, np.zeros((len(small), block.shape[1]))
        for _ in range(2):
            common = pulled.T @ new
            new, shared = new - makes @ common, shared + common

        def products(chunk: np.ndarray, new: np.ndarray = new) -> np.ndarray:
            u = chunk @ new
            return np.vstack([chunk.T @ u, u.T @ u])

        sums = rows.total(products)
        back, gram = sums[:size], sums[size:]
        values, turns = np.linalg.eigh((gram + gram.T) / 2)
        lengths = np.sqrt(np.maximum(values, 0.0))
        scale = max(scale, lengths.max())
        inverse = np.where(lengths > 1e-13 * scale, 1.0 / np.maximum(lengths, 1e-300), 0.0)
        makes = np.column_stack([makes, new @ turns * inverse])
        block_back = back @ turns * inverse
        pulled = np.column_stack([pulled, block_back])
        small = np.block([[small, shared], [np.zeros((len(lengths), len(small))), lengths[:, None] * turns.T]])
        left, deviations, turned = np.linalg.svd(small)
        # What X'u has beyond v tells how far each component still is from settled.
        beyond = block_back - right @ (right.T @ block_back)
        open_ = np.linalg.norm(beyond @ left[-len(lengths):, :count], axis=0)
        if right.shape[1] == size or (len(deviations) >= count and (open_ <= SETTLED * scale).all()):
            return deviations[:count], (right @ turned.T)[:, :count]
        block = beyond


def whiten(vectors: DataFrame, column: str = "embedding", count: int = 32) -> DataFrame:
    """``vectors`` projected on their ``count`` main components, each with unit variance.

    ``column`` holds arrays of whole numbers (scale and round others first), so
    sums are exact. Rows whose vector is null, empty, holds null or has another
    length than most are left out. Returns the other columns and, replaced if
    present:

    * ``n``, the number of vectors;
    * ``deviation``, the sum over dimensions of (n * x - sum)^2, null beyond 64 bits;
    * ``whitened``, one value a component, the largest variance first;
    * ``explained``, each component's share of the whole variance;
    * ``identity_error``, how far the covariance of ``whitened`` is from the identity.

    Components without variance are left out, so equal vectors give empty lists.
    Repeated rows count each time. An empty table stays empty.
    """
    added = ["n", "deviation", "whitened", "explained", "identity_error"]
    rows = pack(vectors.drop(*[c for c in added if c != column]), column)
    n, sums = rows.n, rows.sums
    project, explained, error = np.zeros((len(sums), 0)), np.zeros(0), None
    if n:
        variance = rows.total(lambda chunk: np.array([[float((chunk * chunk).sum())]]))[0, 0]
        deviations, components = singular_vectors(rows, min(count, len(sums)))
        kept = deviations > 1e-12 * max(deviations.max(), 1e-300) if variance else np.zeros(len(deviations), bool)
        project = components[:, kept] * (np.sqrt(n) / deviations[kept])
        explained = deviations[kept] ** 2 / variance if variance else np.zeros(0)
        if kept.any():
            covariance = rows.total(lambda chunk: (chunk @ project).T @ (chunk @ project)) / n
            error = float(np.abs(covariance - np.eye(len(covariance))).max())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for chunk in chunks(batch.column("vector"), len(sums)):
                values = (centred(chunk, sums, n) @ project).ravel()
                ends = np.arange(len(chunk) + 1, dtype=np.int32) * project.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row")[start:start + len(chunk)], pa.array(squares(chunk), pa.int64()), lists],
                    ["row", "deviation", "whitened"])
                start += len(chunk)

    def squares(chunk: np.ndarray) -> list[int | None]:
        base = sums // n
        apart = n * (chunk - base) - (sums - n * base)
        if (apart.astype(float) ** 2).sum(axis=1).max() < 2.0 ** 62:
            return (apart * apart).sum(axis=1).tolist()
        exact = [sum(v * v for v in line) for line in apart.tolist()]
        return [v if v < 2 ** 63 else None for v in exact]

    kind = rows.packed.schema["row"].dataType.simpleString()
    found = rows.packed.mapInArrow(apply, f"row {kind}, deviation bigint, whitened array<double>")
    return found.select("row.*", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                        F.lit(explained.tolist()).cast("array<double>").alias("explained"),
                        F.lit(error).cast("double").alias("identity_error"))
