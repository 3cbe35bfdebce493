"""Language identification by rank-order n-gram profiles.

Each language is described by its most frequent letter n-grams in order. A
document goes to the language whose order its own most frequent n-grams
follow most closely (the sum of how far each is out of place).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_GRAMS = 300
SAMPLE_PER_LANGUAGE = 1000
LETTERS = 1000
GAP = LETTERS + 2
UNKNOWN = "und"


@cache
def letter_ids(alphabet: str) -> np.ndarray:
    """Code point to a small number: letters of ``alphabet``, other letters, and gaps."""
    table = np.full(0x110000, GAP, dtype=np.int32)
    table[[k for k in range(0x110000) if chr(k).isalpha()]] = LETTERS + 1
    for k, letter in enumerate(alphabet):
        table[ord(letter)] = k + 1
    return table


def top_grams(text: str, alphabet: str) -> np.ndarray:
    """Codes of the text's most frequent 1- to 3-letter grams, most frequent
    first, ties by code; empty if the text has no letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    ids = letter_ids(alphabet)[points]
    ids = np.r_[np.int32(GAP), ids, np.int32(GAP)]
    ids = ids[np.r_[True, (ids[1:] != GAP) | (ids[:-1] != GAP)]]
    if len(ids) < 2:
        return np.empty(0, np.int32)
    pairs = ids[:-1] * 1024 + ids[1:]
    grams, counts = np.unique(np.concatenate([ids[ids != GAP], pairs, pairs[:-1] * 1024 + ids[2:]]), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_GRAMS]]


def learn_profiles(documents: DataFrame, learn_from: Column, sample: int = SAMPLE_PER_LANGUAGE) -> tuple[str, dict[str, list[int]]]:
    """(alphabet, language to its grams in order of frequency).

    Learns from whole texts of at most ``sample`` documents a language, those
    with the smallest hash of their id, where ``learn_from`` holds and text and
    lang are not null.
    """
    rank = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = documents.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = (usable.select("doc_id", "lang").withColumn("at", F.row_number().over(rank))
              .where(F.col("at") <= sample).select("doc_id", "lang").distinct())
    texts = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])  # sample rows a language
    letters = (
        texts.select(F.explode(F.split(F.lower("text"), "")).alias("letter")).groupBy("letter").count()
        .where(F.length("letter") == 1).orderBy(F.desc("count"), "letter").limit(2 * LETTERS).collect())
    alphabet = "".join(r.letter for r in letters if r.letter.isalpha() and len(r.letter) == 1)[:LETTERS]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                grams = top_grams(text, alphabet)
                points = np.arange(PROFILE_GRAMS, PROFILE_GRAMS - len(grams), -1)
                yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int32()),
                                       pa.array(points, pa.int64())], ["lang", "gram", "points"])

    best = Window.partitionBy("lang").orderBy(F.desc("points"), "gram")
    ranked = (
        texts.select("lang", "text").mapInArrow(count, "lang string, gram int, points long")
        .groupBy("lang", "gram").agg(F.sum("points").alias("points"))
        .withColumn("at", F.row_number().over(best)).where(F.col("at") <= PROFILE_GRAMS).orderBy("lang", "at").collect())
    profiles: dict[str, list[int]] = {}
    for row in ranked:
        profiles.setdefault(row.lang, []).append(row.gram)
    return alphabet, profiles


def predictor(alphabet: str, profiles: dict[str, list[int]]) -> Callable[[str | None], tuple[str, float]]:
    """A function from text to (language, closeness from 0 to 1)."""
    names = sorted(profiles)
    known = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.empty(0, np.int64)
    ranks = np.full((len(names), len(known) + 1), PROFILE_GRAMS, dtype=np.int64)
    for k, name in enumerate(names):
        ranks[k, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def predict(text: str | None) -> tuple[str, float]:
        grams = top_grams(text or "", alphabet)
        if not len(grams) or not names:
            return UNKNOWN, 0.0
        at = np.searchsorted(known, grams)
        at[known[np.minimum(at, len(known) - 1)] != grams] = len(known)
        theirs = ranks[:, at]
        apart = np.where(theirs == PROFILE_GRAMS, PROFILE_GRAMS, np.abs(theirs - np.arange(len(grams)))).sum(axis=1)
        best = int(apart.argmin())
        return names[best], 1.0 - float(apart[best]) / (PROFILE_GRAMS * len(grams))

    return predict


def identify_language(documents: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` added (replacing columns
    of these names).

    Learns from rows where ``learn_from`` holds (default: all) and predicts
    every row from its whole text alone. Null texts and texts without letters,
    and all texts if nothing could be learned, are ``und`` with score 0.
    Repeated rows and null ids are predicted like any other.
    """
    alphabet, profiles = learn_profiles(documents, F.lit(True) if learn_from is None else learn_from)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = predictor(alphabet, profiles)
        for batch in batches:
            found = [one(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    kept = documents.drop("lang_pred", "score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(predict, f"{fields}, lang_pred string, score double")
