"""Packing documents into training sequences of a fixed number of tokens.

Which lengths go together is a bin-packing problem over a histogram: however
many documents there are, lengths number at most ``limit``. It is solved by bin
completion (branch and bound): take the longest piece left, enumerate the
fillings of its sequence that no other filling dominates, the fullest first,
and go back when the room wasted so far rules out an improvement. A filling is
repeated for as long as its lengths last, so the plan stays a short table too.

The documents never leave the cluster: pieces are numbered among those of
equal length, and the plan says where each number goes.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm.tokens import byte_letters
from revlens.operators.sampling import seeded_rank
from revlens.session import materialize

LIMIT = 2048
SEARCH_STEPS = 20_000
CACHED_WORDS = 400_000


class WordIds(dict):
    """Token ids by word, as packed unsigned 32-bit integers; a new word is
    encoded when first asked for.

    White space never joins with a letter beside it, so a text's ids are those
    of its words in a row. Most words are Latin letters, perhaps with a mark at
    their end: each part goes straight to the merge list. All others take the
    tokenizer's whole way.
    """

    simple = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?]*)").fullmatch

    def __init__(self, definition: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merged = self.tokenizer.model.tokenize
        self.letters = str.maketrans(dict(zip(map(chr, range(256)), byte_letters())))

    def __missing__(self, word: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
            self[""] = b""
        found = self.simple(word)
        if not found:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif all(found.groups()):
            ids = None
        else:
            spelled = word.lower().encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.merged(spelled)]
        known = self[found[1]] + self[found[2]] if ids is None else array("I", ids).tobytes()
        self[word] = known
        return known

    def encode(self, text: str) -> bytes:
        if text.isascii():
            text = text.lower()  # fewer different words; the vocabulary has no upper case
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


def token_pieces(documents: DataFrame, tokenizer: str, limit: int = LIMIT, end: int = 0) -> DataFrame:
    """The token ids of each text, ``end`` after them, in pieces of at most ``limit``.

    ``tokenizer`` is the path of a lower-casing vocabulary file that splits texts
    at white space and that the Spark driver can read. One row per piece, with
    ``piece`` (from 0), ``start`` (tokens before it), ``length`` and ``ids``
    (packed unsigned 32-bit integers, little-endian) in place of ``text``.
    A null or empty text has the end token alone. Repeated rows stay.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordIds(definition.value)
        last = np.array([end], dtype="<u4").tobytes()
        for batch in batches:
            rows, pieces, starts, parts = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + last
                for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    parts.append(ids[at:at + 4 * limit])
            rest = batch.drop_columns(["text"]).take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array([len(p) // 4 for p in parts], pa.int64()), pa.array(parts, pa.binary())],
                [*rest.schema.names, "piece", "start", "length", "ids"])

    documents = documents.drop("piece", "start", "length", "ids")
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in documents.schema if f.name != "text")
    return documents.mapInArrow(cut, kept + "piece int, start bigint, length bigint, ids binary")


Filling = tuple[int, ...]


def is_dominated(filling: Filling, waste: int, left: Counter) -> bool:
    """Whether some length that is left could join ``filling``, or take the place of
    shorter ones, and still fit: then the other filling is at least as good."""
    several = single = 0  # bits at the sums of two or more lengths, and at single ones
    for length in filling:
        several |= (several | single) << length
        single |= 1 << length
    for length, count in left.items():
        window = ((1 << waste + 1) - 1) << max(length - waste, 0)
        window &= (1 << length + 1) - 1
        if count > filling.count(length) and (length <= waste or several & window or single & window & ~(1 << length)):
            return True
    return False


def fillings(room: int, left: Counter, waste: int, steps: Iterator[int]) -> Iterator[Filling]:
    """Undominated ways to complete a sequence that has the longest length left
    and ``room`` for more: longest lengths first, at most ``waste`` free, for as
    long as there are ``steps``."""
    longest = max(left)
    lengths = sorted((length for length in left if length <= room), reverse=True)

    def longer(filling: Filling, free: int, at: int) -> Iterator[tuple[Filling, int, int]]:
        for k in range(max(at, bisect_left(lengths, -free, key=neg)), len(lengths)):
            if left[lengths[k]] > filling.count(lengths[k]) + (lengths[k] == longest):
                yield (*filling, lengths[k]), free - lengths[k], k

    ways = [iter([((), room, 0)])]
    while ways:
        way = next(ways[-1], None)
        if way is None:
            ways.pop()
            continue
        if next(steps, None) is None:
            return
        filling, free, _ = way
        if free <= waste and not is_dominated(filling, free, left - Counter([longest])):
            yield filling
        ways.append(longer(*way))


def best_fit(lengths: dict[int, int], limit: int) -> list[tuple[Filling, int]]:
    """Best-fit decreasing: the longest length first, then always the longest that fits."""
    left, plan = Counter(lengths), []
    known = sorted(left)
    while known:
        filling, free, at = [], limit, len(known)
        while (at := min(at, bisect_right(known, free)) - 1) >= 0:
            if left[known[at]] > filling.count(known[at]):
                filling.append(known[at])
                free -= known[at]
                at += 1
        plan.append((tuple(filling), _take(left, filling)))
        known = [length for length in known if length in left]
    return plan


def _take(left: Counter, filling: Filling | list[int]) -> int:
    """Use ``filling`` as often as ``left`` allows, and say how often."""
    used = Counter(filling)
    times = min(left[length] // count for length, count in used.items())
    for length, count in used.items():
        left[length] -= times * count
        if not left[length]:
            del left[length]
    return times


def plan_sequences(lengths: dict[int, int], limit: int = LIMIT, steps: int = SEARCH_STEPS) -> list[tuple[Filling, int]]:
    """(filling, how many sequences have it) for a histogram of lengths.

    The best-fit plan is the first to beat. The search ends when a plan needs no
    more sequences than the tokens do, when all is searched, or after
    ``steps`` partial fillings; the best plan found so far is returned.
    """
    left, budget = Counter(lengths), iter(range(steps))
    total = sum(length * count for length, count in lengths.items())
    best = best_fit(lengths, limit)
    fewest = sum(times for _, times in best)
    path: list[tuple[Filling, int, int]] = []  # filling, times, room wasted up to there
    ways = [_completions(left, limit, (fewest - 1) * limit - total, budget)]
    while ways and fewest * limit - total >= limit:
        filling = next(ways[-1], None)
        if filling is None:
            ways.pop()
        else:
            times = _take(left, filling)
            wasted = (path[-1][2] if path else 0) + times * (limit - sum(filling))
            path.append((filling, times, wasted))
            spare = (fewest - 1) * limit - total - wasted
            if left and spare >= 0:
                ways.append(_completions(left, limit, spare, budget))
                continue
            if spare >= 0:
                best = [(f, t) for f, t, _ in path]
                fewest = sum(t for _, t in best)
        if path:  # go back
            filling, times, _ = path.pop()
            left.update({length: times * count for length, count in Counter(filling).items()})
    return best


def _completions(left: Counter, limit: int, spare: int, steps: Iterator[int]) -> Iterator[Filling]:
    """Sequences with the longest length left, fullest first, wasting at most ``spare``."""
    if not left:
        return
    longest, tried, waste = max(left), set(), 0
    most = min(spare, limit - longest)
    while waste <= most:
        for filling in fillings(limit - longest, left, waste, steps):
            if filling not in tried:
                tried.add(filling)
                yield (longest, *filling)
        waste = min(most, 4 * waste + 1) if waste < most else most + 1


def pack_pieces(pieces: DataFrame, limit: int = LIMIT, key: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of at
    most ``limit`` tokens as the search finds.

    ``length`` (1 to ``limit``) says how many tokens a piece has. ``key`` orders
    pieces of equal length by a seeded hash; repeated and null keys are fine.
    Offsets have no gaps. An empty table stays empty.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``limit`` rows
    slots, first, seen = [], 0, Counter()
    for filling, times in plan_sequences(lengths, limit):
        offset = 0
        for length, count in sorted(Counter(filling).items(), reverse=True):
            slots.append((length, seen[length], count, first, offset))
            seen[length] += times * count
            offset += count * length
        first += times
    # For each length, where every stretch of numbers goes. Its size depends on the plan alone.
    table = spark.createDataFrame(slots, "length bigint, since bigint, each bigint, first bigint, at bigint")
    plan = table.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("since", "each", "first", "at"))).alias("slots"))
    ranked = seeded_rank(pieces, ["length"], key, 42, "pack", out="nth").withColumn("nth", F.col("nth") - 1)
    slot = F.element_at(F.filter("slots", lambda s: s["since"] <= F.col("nth")), -1)
    placed = ranked.join(F.broadcast(plan), "length").withColumn("slot", slot).withColumn("nth", F.col("nth") - F.col("slot.since"))
    each = F.col("slot.each")
    return placed.select(*pieces.columns, (F.col("slot.first") + F.floor(F.col("nth") / each)).cast("bigint").alias("sequence_id"),
                         (F.col("slot.at") + F.col("nth") % each * F.col("length")).cast("bigint").alias("offset"))


def join_sequences(packed: DataFrame) -> DataFrame:
    """The packed ``ids`` of each whole sequence, at most ``limit`` tokens a row."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda found, part: F.concat(found, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
