"""Finding benchmark items in documents, even with small edits.

A random walk over a text's characters (the CGK embedding) turns few edits
into few differing symbols, so sampled symbols of the walk make hash keys
that a copied and an edited passage often share. Every word of a document
starts several independent walks, and so does every word of an item: a window
as long as the item is met wherever one of them agrees. The number of walks
follows from the share of edited items to be found. Hashes of an item's first bytes meet every exact copy,
however short the item. What meets is verified by exact edit distance.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.hashing import IS_SPACE, LOWER, mix, prefix_hash, span_hash, text_chunks
from revlens.session import materialize

STEPS = 32
SAMPLED = 14
MAX_EDITS = 0.15
# Walks from each word, so that an item of ITEM_WORDS words with MAX_EDITS edits is met with the chance RECALL. A walk
# passes about STEPS / 2 letters and surely agrees if none of them was edited.
RECALL, ITEM_WORDS = 0.99, 20
WALKS = math.ceil(math.log(1 - RECALL) / (ITEM_WORDS * math.log(1 - (1 - MAX_EDITS) ** (STEPS / 2))))
PREFIXES = np.array([1, 2, 4, 8, 16, 32])
GRAM = 4
BLOCK_BYTES = 8 << 20
FILTER_BITS = 22

_random = np.random.default_rng(5)
# For each walk: whether it moves on, by step and symbol, and the steps whose symbols are sampled.
MOVES = [(_random.integers(0, 2, (STEPS, 256)), frozenset(_random.choice(STEPS, SAMPLED, replace=False).tolist())) for _ in range(WALKS)]


def normalized(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with A-Z lower-cased and white space collapsed, and their offsets."""
    data = np.where(IS_SPACE[data], np.uint8(32), LOWER[data])
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    return data[keep], np.r_[0, np.cumsum(keep)][offsets]


def walk_keys(data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """A key for each start, walk by walk: sampled symbols of the random walk."""
    text = np.r_[data, np.zeros(STEPS + 1, np.uint8)]
    for walk, (moves, sampled) in enumerate(MOVES):
        at, key = starts.astype(np.int64), np.full(len(starts), walk + 1, dtype=np.uint64)
        for step in range(STEPS):
            symbol = text[at]
            if step in sampled:
                key *= np.uint64(0x9E3779B97F4A7C15)
                key += symbol
            at += moves[step][symbol]
        yield mix(key)


def prefix_keys(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Hashes of so many bytes from each start."""
    return span_hash(prefix_hash(data), starts, np.minimum(starts + sizes, len(data)))


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    start = np.zeros(len(data), dtype=bool)
    start[1:] = data[:-1] == 32
    start[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(start & (data != 32))


def edits(item: bytes, text: bytes) -> int:
    """The fewest edits that turn ``item`` into some part of ``text``, by one
    bit-parallel step for each byte of the text."""
    size, masks = len(item), defaultdict(int)
    for k, byte in enumerate(item):
        masks[byte] |= 1 << k
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, now = full, 0, size
    best = size
    for byte in text:
        same = masks[byte] if byte in masks else 0
        across = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(across | up) & full, up & across
        now += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(same | down | rise) & full, rise & (same | down)
        best = min(best, now)
    return best


def may_hold(item: bytes, text: bytes, most: float) -> bool:
    """False only if ``text`` surely has no part within ``most`` of the item's
    length in edits: each edit changes at most GRAM of the item's grams."""
    grams = {text[k:k + GRAM] for k in range(len(text) - GRAM + 1)}
    return sum(item[k:k + GRAM] not in grams for k in range(len(item) - GRAM + 1)) <= GRAM * most * len(item)


class ItemIndex:
    """The keys of all word starts of some items, and of the first bytes of each."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = pa.array([text for _, text in items], pa.string())
        self.ids, self.texts, keys, places = [k for k, _ in items], [], [], []
        self.prefixes: set[int] = set()
        for _, data, offsets in text_chunks(texts):
            data, offsets = normalized(data, offsets)
            starts = word_starts(data, offsets)
            row = np.searchsorted(offsets, starts, "right") - 1
            reach = np.minimum(offsets[row + 1] - starts, STEPS)
            usable = (reach >= STEPS // 2 + 4) | (starts == offsets[row])
            number = row + len(self.texts)
            for key in walk_keys(data, starts):
                keys.append(key[usable])
                places.append(np.stack([number, starts - offsets[row]], axis=1)[usable])
            first = np.flatnonzero(np.diff(row, prepend=-1))
            ends = offsets[row[first] + 1]
            ends = ends - (data[ends - 1] == 32)
            sizes = PREFIXES[np.searchsorted(PREFIXES, ends - starts[first], "right") - 1]
            keys.append(prefix_keys(data, starts[first], sizes))
            places.append(np.stack([number, starts - offsets[row]], axis=1)[first])
            self.prefixes.update(sizes.tolist())
            self.texts += [data[a:b].tobytes().strip() for a, b in zip(offsets[:-1], offsets[1:])]
        keys = np.concatenate(keys) if keys else np.empty(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.places = np.concatenate(places)[order] if places else np.empty((0, 2), np.int64)
        self.maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.maybe[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def search(self, data: np.ndarray, offsets: np.ndarray, most: float = MAX_EDITS) -> Iterator[tuple[int, int, int]]:
        """(row, item number, edits) of every item found in some texts."""
        data, offsets = normalized(data, offsets)
        starts = word_starts(data, offsets)
        found: dict[tuple[int, int], int] = {}
        tried = set()
        for key in chain(walk_keys(data, starts), (prefix_keys(data, starts, size) for size in sorted(self.prefixes))):
            met = np.flatnonzero(self.maybe[key >> np.uint64(64 - FILTER_BITS)])
            low, high = np.searchsorted(self.keys, key[met], "left"), np.searchsorted(self.keys, key[met], "right")
            met, low, high = (x[high > low] for x in (met, low, high))
            rows = np.searchsorted(offsets, starts[met], "right") - 1
            for k, row, a, b in zip(met.tolist(), rows.tolist(), low.tolist(), high.tolist()):
                for number, shift in self.places[a:b].tolist():
                    item = self.texts[number]
                    slack = int(len(item) * most) + 1
                    begin = int(starts[k]) - shift
                    if (row, number) in found and found[row, number] == 0 or (row, number, begin // (slack + 1)) in tried or not item:
                        continue
                    tried.add((row, number, begin // (slack + 1)))
                    text = data[max(int(offsets[row]), begin - 2 * slack):min(int(offsets[row + 1]), begin + len(item) + 2 * slack)].tobytes()
                    if not may_hold(item, text, most):
                        continue
                    apart = edits(item, text)
                    if apart <= most * len(item):
                        found[row, number] = min(apart, found.get((row, number), apart))
        return ((row, number, apart) for (row, number), apart in found.items())


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, most: float = MAX_EDITS) -> DataFrame:
    """``doc_id, item_id, edits`` for every item found in a document.

    An item is found where at most ``most`` of its length must be edited,
    case and white space aside. Null or empty texts and items match nothing;
    repeated documents and items each give their own rows. Exact copies that
    start at a word are always found, edited ones with about the chance RECALL.
    Items are taken in blocks of BLOCK_BYTES of text, each block against all
    documents; a block's result is saved and its items released before the next.
    """
    items = benchmark.select("item_id", "text").where("length(trim(text)) > 0")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    kinds = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}"

    def find(block: int) -> DataFrame:
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # about BLOCK_BYTES
        shared = documents.sparkSession.sparkContext.broadcast([(r.item_id, r.text) for r in chosen])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value)
            for batch in batches:
                for first, data, offsets in text_chunks(batch.column("text")):
                    hits = list(index.search(data, offsets, most))
                    yield pa.record_batch(
                        [batch.column("doc_id").take(pa.array([first + h[0] for h in hits], pa.int64())),
                         pa.array([index.ids[h[1]] for h in hits], pa.int64()), pa.array([h[2] for h in hits], pa.int64())],
                        ["doc_id", "item_id", "edits"])

        found = materialize(documents.select("doc_id", "text").mapInArrow(search, f"{kinds}, edits long"))
        shared.destroy()
        return found

    return reduce(DataFrame.unionByName, [find(k) for k in range(blocks)])
