"""Removal of passages that an earlier document already has.

Each shard of contexts gets an FM-index. Backward search finds all places of
a passage in it, and with them the first document that has the passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.hashing import word_spans
from revlens.llm.passages import Pieces, Unit, covered, repeated_windows, with_spans
from revlens.llm.suffixes import FMIndex

PASSAGE_WORDS = Unit(words=True, window=50, run=6, letter=10)
LAST = (1 << 63) - 1


def first_documents(pieces: Pieces, unit: Unit = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Whether each window occurs again, and the smallest document that has it."""
    steps = unit.window // unit.letter
    index = FMIndex(pieces.letters)
    low, high = index.search([pieces.letters[pieces.place + k] for k in range(steps)])
    owner = np.full(len(pieces.letters) + 1, LAST, dtype=np.int64)
    owner[pieces.place] = pieces.least[pieces.context]
    intervals, which = np.unique(low * (len(owner) + 1) + high, return_inverse=True)
    bounds = np.stack([intervals // (len(owner) + 1), intervals % (len(owner) + 1)], axis=1).ravel()
    smallest = np.minimum.reduceat(np.r_[owner[index.order], LAST], bounds)[::2]
    return (high - low > 1) | (pieces.times[pieces.context] > 1), smallest[which]


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data, runs = (text.as_py() or "").encode(), covered(spans.as_py())
            start, end, _ = word_spans(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]))
            stays = np.ones(len(start), dtype=bool)
            for a, b in runs:
                stays[a:b] = False
            kept = b" ".join([data[a:b] for a, b in zip(start[stays].tolist(), end[stays].tolist())])
            rows.append((len(start), int((~stays).sum()), kept.decode(), hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*rows)) or [()] * 4
        types = (pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.record_batch([batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                              ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])


def remove_repeated_passages(documents: DataFrame, unit: Unit = PASSAGE_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept, kept_sha256`` for every row.

    Words are runs without ASCII white space. Every word that a passage of 50
    covers is removed if the passage also starts in a document with a smaller
    doc_id. ``kept`` joins the other words by one space. A null text has no
    words; a null doc_id is larger than all others. Rows with equal ids take
    nothing from one another. Other columns are ignored.
    """
    docs = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"),
                            F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"))
    spans = repeated_windows(docs, unit, lambda pieces: first_documents(pieces, unit)).where("least < doc")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return with_spans(docs, spans).select("doc_id", "text", "spans").mapInArrow(
        _cut_batches, f"doc_id {kind}, n_words long, n_removed long, kept string, kept_sha256 string")
