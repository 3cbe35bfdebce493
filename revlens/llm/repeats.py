"""Removal of long byte strings that occur more than once in a corpus.

The contexts that may hold repeats are ordered by a difference-cover suffix
array; a string that repeats has an equal neighbour in that order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.passages import Pieces, Unit, covered, repeated_windows, with_spans
from revlens.llm.suffixes import suffix_array

REPEAT_BYTES = Unit(words=False, window=400, run=32, letter=50)


def equal_neighbours(pieces: Pieces, unit: Unit = REPEAT_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Whether each window occurs again; every smallest document is 0."""
    order = suffix_array(pieces.letters)
    window = np.full(len(pieces.letters), -1, dtype=np.int64)
    window[pieces.place] = np.arange(len(pieces.place))
    order = window[order]
    order = order[order >= 0]
    recurs = pieces.times[pieces.context] > 1
    same = pieces.content[order[1:]] == pieces.content[order[:-1]]
    recurs[order[1:][same]] = recurs[order[:-1][same]] = True
    return recurs, np.zeros(len(recurs), dtype=np.int64)


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data, runs = (text.as_py() or "").encode(), covered(spans.as_py())
            at, left = 0, hashlib.sha256()
            for start, end in runs:
                left.update(data[at:start])
                at = end
            left.update(data[at:])
            rows.append((len(data), sum(b - a for a, b in runs), runs, left.hexdigest()))
        columns = list(zip(*rows)) or [()] * 4
        pairs = pa.array([[{"start": a, "end": b} for a, b in runs] for runs in columns[2]],
                         pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        yield pa.record_batch([batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                               pairs, pa.array(columns[3], pa.string())], ["doc_id", "n_bytes", "n_removed", "removed", "kept_sha256"])


def remove_repeated_strings(documents: DataFrame, unit: Unit = REPEAT_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, removed, kept_sha256`` for every row.

    Every byte that a string of 400 bytes covers is removed if that string also
    starts anywhere else, in the same text or another one. ``removed`` holds
    the maximal runs as (start, end) in bytes; the digest is that of the bytes
    that stay. A null text is empty. Repeated rows are copies of one another.
    Other columns are ignored.
    """
    docs = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"), F.lit(0).cast("long").alias("doc"))
    spans = repeated_windows(docs, unit, lambda pieces: equal_neighbours(pieces, unit))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return with_spans(docs, spans).select("doc_id", "text", "spans").mapInArrow(
        _cut_batches, f"doc_id {kind}, n_bytes long, n_removed long, removed array<struct<start: bigint, end: bigint>>, kept_sha256 string")
