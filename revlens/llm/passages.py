"""Finding every repeated window of a corpus without gathering its windows.

A window is so many consecutive bytes or words of one document. Each takes
its key from the smallest hash of the short runs inside it, so equal windows
have equal keys wherever they stand, and neighbouring windows mostly share
one. A stretch of neighbours with one key is a context: only contexts whose
key occurs again are looked at closely, and equal contexts only once.

A short string that much of the corpus shares gives one key to very many
different contexts. These are cut again by the smallest hash of longer runs,
and at last into single windows, so no such key is ever held whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.hashing import BASE, mix, powers, prefix_hash, span_hash, text_chunks, word_spans
from revlens.llm.suffixes import dense_rank
from revlens.session import materialize

PLACE_BITS = np.uint64(22)


class Unit(NamedTuple):
    """What windows are made of, their length and that of the hashed runs."""
    words: bool
    window: int
    run: int
    letter: int  # units a letter of the indexes stands for; it divides the window


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values)
    if n < width:
        return values[:0]
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def contexts(data: np.ndarray, offsets: np.ndarray, unit: Unit) -> dict[str, np.ndarray]:
    """The contexts of some rows: row, first window, number of windows, key,
    hash of the content, and whether a window may recur inside."""
    line, first = unit_line(data, offsets, unit)
    n = int(first[-1])
    width = unit.window - unit.run + 1
    at = np.arange(max(0, n - unit.run + 1))
    runs = span_hash(line, at, at + unit.run)
    place = np.arange(len(runs), dtype=np.uint64)
    smallest = sliding_minimum(((runs >> PLACE_BITS) << PLACE_BITS) | (place & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))), width)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    windows = np.flatnonzero(row[:len(smallest)] == row[unit.window - 1:unit.window - 1 + len(smallest)])
    smallest, row = smallest[windows], row[windows]
    value = smallest >> PLACE_BITS
    new = np.ones(len(windows), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1]) | (unit.run == unit.window)
    at = np.flatnonzero(new)
    count = np.diff(np.r_[at, len(windows)])
    moved = np.zeros(len(windows) + 1, dtype=np.int64)
    np.cumsum(np.r_[False, (smallest[1:] != smallest[:-1]) & ~new[1:]][:len(windows)], out=moved[1:])
    begin = windows[at]
    return {
        "row": row[at], "start": (begin - first[row[at]]).astype(np.int32), "windows": count.astype(np.int32),
        "key": mix(value[at]).view(np.int64), "content": span_hash(line, begin, begin + count + unit.window - 1).view(np.int64),
        "loops": moved[at + count] > moved[at]}



def unit_line(data: np.ndarray, offsets: np.ndarray, unit: Unit) -> tuple[np.ndarray, np.ndarray]:
    """(prefix sums to hash any run of units, first unit of each row)."""
    sums = prefix_hash(data)
    if not unit.words:
        return sums, offsets
    start, end, first = word_spans(data, offsets)
    line = np.zeros(len(start) + 1, dtype=np.uint64)
    np.cumsum(span_hash(sums, start, end) * powers(BASE, len(start)), out=line[1:])
    return line, first


class Pieces(NamedTuple):
    """The contexts of some keys, laid out for an index.

    Letters are named by rank and stand so that the letter after one is the
    next that does not overlap it: a window is a few letters in a row.
    """
    letters: np.ndarray
    place: np.ndarray  # index in letters of each window's first letter
    context: np.ndarray  # number of each window's context
    content: np.ndarray  # hash of each window
    times: np.ndarray  # occurrences of each context
    least: np.ndarray  # smallest document of each context


def lay_out(column: pa.Array, windows: np.ndarray, times: np.ndarray, least: np.ndarray, unit: Unit) -> Pieces:
    _, data, offsets = next(text_chunks(column, 1 << 62))
    line, first = unit_line(data, offsets, unit)
    letters = windows + unit.window - unit.letter
    owner = np.repeat(np.arange(len(windows)), letters)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(letters) - letters, letters)
    begin = first[:-1][owner] + at
    lane, step = at % unit.letter, at // unit.letter
    place = np.repeat(np.cumsum(letters) - letters, letters) + lane * (letters // unit.letter)[owner] + np.minimum(
        lane, (letters % unit.letter)[owner]) + step
    ranks = np.empty(len(owner), dtype=np.int64)
    ranks[place] = dense_rank(span_hash(line, begin, begin + unit.letter))
    is_window = at < windows[owner]
    begin = begin[is_window]
    return Pieces(ranks, place[is_window], owner[is_window], span_hash(line, begin, begin + unit.window), times, least)


PIECE_UNITS = 1 << 20


def with_longer_runs(unit: Unit) -> Unit:
    """``unit`` with runs halfway to whole windows, or whole windows once few
    windows share a run."""
    gap = unit.window - unit.run
    return unit._replace(run=unit.window - gap // 2 if gap > unit.window // 8 else unit.window)


def repeated_windows(documents: DataFrame, unit: Unit, find: Callable[[Pieces], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``row_id, doc, start, end, least``: runs of windows that occur again.

    ``documents`` has columns row_id, doc and text. ``find`` gets the contexts
    of some keys and tells for each window whether it recurs, and the smallest
    ``doc`` that has it. ``end`` is that of the last window, in units.
    """
    return _repeated_windows(documents.select("row_id", "doc", F.lit(1).cast("long").alias("copies"), "text"), unit, find)


def _repeated_windows(documents: DataFrame, unit: Unit, find: Callable[[Pieces], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``repeated_windows`` of texts that each stand for so many ``copies``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, docs, copies = (batch.column(c).to_numpy() for c in ("row_id", "doc", "copies"))
            for begin, data, offsets in text_chunks(batch.column("text")):
                found = contexts(data, offsets, unit)
                row = begin + found.pop("row")
                found = {"row_id": ids[row], "doc": docs[row], "copies": copies[row]} | found
                yield pa.record_batch([pa.array(v) for v in found.values()], list(found))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, inner = batch.column("spans"), batch.column("spans").values
            ends = spans.offsets.to_numpy()
            start, windows = (inner.field(f).to_numpy().astype(np.int64) for f in ("start", "windows"))
            for row, text in enumerate(batch.column("text")):
                part = slice(ends[row], ends[row + 1])
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                low, high = start[part], start[part] + windows[part] + unit.window - 1
                if unit.words:
                    begin, end, _ = word_spans(data, np.array([0, len(data)]))
                    low, high = begin[low], end[high - 1]
                texts = pa.array([data[a:b].tobytes() for a, b in zip(low, high)], pa.binary())
                names = ["key", "content", "times", "least", "windows"]
                yield pa.record_batch([*[inner.field(f)[part.start:part.stop] for f in names], texts], [*names, "piece"])

    def look(table: pa.Table) -> pa.RecordBatch:
        get = {c: table.column(c).to_numpy() for c in ("key", "content", "times", "least", "windows")}
        pieces = lay_out(table.column("piece"), get["windows"].astype(np.int64), get["times"], get["least"], unit)
        recurs, least = find(pieces)
        new = np.ones(len(recurs), dtype=bool)
        new[1:] = (pieces.context[1:] != pieces.context[:-1]) | (recurs[1:] != recurs[:-1]) | (least[1:] != least[:-1])
        at = np.flatnonzero(new)
        end, first = np.r_[at[1:], len(recurs)], np.cumsum(get["windows"].astype(np.int64)) - get["windows"]
        end, at = end[recurs[at]], at[recurs[at]]
        owner = pieces.context[at]
        columns = (get["key"][owner], get["content"][owner], at - first[owner], end - first[owner], least[at])
        return pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], ["key", "content", "low", "high", "least"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index whole keys together, as many at a time as fit PIECE_UNITS."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys, sizes = batch.column("key").to_numpy(), batch.column("windows").to_numpy() + unit.window
            begin = size = 0
            for k in np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)]).tolist():
                size = int(sizes[begin:k].sum()) + sum(b.num_rows * unit.window for b in held)
                if size > PIECE_UNITS and (k or held[-1].column("key")[-1].as_py() != keys[0]):
                    yield look(pa.Table.from_batches([*held, batch[begin:k]]))
                    held, begin = [], k
            held.append(batch[begin:])
        if held and sum(b.num_rows for b in held):
            yield look(pa.Table.from_batches(held))

    same_key = Window.partitionBy("key")
    spans = documents.select("row_id", "doc", "copies", "text").mapInArrow(
        place, "row_id long, doc long, copies long, start int, windows int, key long, content long, loops boolean")
    spans = materialize(
        spans.withColumn("again", F.sum("copies").over(same_key))
        .withColumn("mixed", (F.min("content").over(same_key) != F.max("content").over(same_key)) | F.max("loops").over(same_key))
        .withColumn("crowded", F.lit(unit.run < unit.window) & F.col("mixed")
                    & (F.sum(F.col("windows") + unit.window).over(same_key) > PIECE_UNITS))
        .where("again > 1 or loops").drop("again", "loops"))
    distinct = spans.groupBy("key", "content").agg(
        F.sum("copies").alias("times"), F.min("doc").alias("least"), F.max("mixed").alias("mixed"), F.max("crowded").alias("crowded"),
        F.first("windows").alias("windows"), F.min(F.struct("row_id", "start")).alias("at"))

    def pieces(chosen: str) -> DataFrame:
        wanted = distinct.where(chosen).groupBy("at.row_id").agg(
            F.collect_list(F.struct("key", "content", "times", "least", "at.start", "windows")).alias("spans"))
        return wanted.join(documents.select("row_id", "text"), "row_id").select("spans", "text").mapInArrow(
            cut, "key long, content long, times long, least long, windows int, piece binary")

    whole = distinct.where("not mixed and times > 1").select(
        "key", "content", F.lit(0).cast("long").alias("low"), F.col("windows").cast("long").alias("high"), "least")
    partly = (
        pieces("mixed and not crowded").repartition("key").sortWithinPartitions("key")
        .mapInArrow(compare, "key long, content long, low long, high long, least long"))
    found = whole.unionByName(partly)
    if not spans.where("crowded").isEmpty():
        crowd = materialize(pieces("crowded").dropDuplicates(["key", "content"]))
        inner = _repeated_windows(
            crowd.select(F.col("content").alias("row_id"), F.col("least").alias("doc"), F.col("times").alias("copies"), F.col("piece").alias("text")),
            with_longer_runs(unit), find)
        found = found.unionByName(inner.join(crowd.select("key", F.col("content").alias("row_id")), "row_id").select(
            "key", F.col("row_id").alias("content"), F.col("start").cast("long").alias("low"),
            (F.col("end") - unit.window + 1).cast("long").alias("high"), "least"))
    return spans.join(found, ["key", "content"]).select(
        "row_id", "doc", (F.col("start") + F.col("low")).alias("start"),
        (F.col("start") + F.col("high") + unit.window - 1).alias("end"), "least")


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``documents`` with the (start, end) pairs of ``spans`` of each row."""
    gathered = spans.groupBy("row_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return documents.join(gathered, "row_id", "left")


def covered(spans: list[dict] | None) -> list[tuple[int, int]]:
    """The union of some spans as maximal runs, in order."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs
