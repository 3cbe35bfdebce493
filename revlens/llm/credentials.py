"""Secret scanning: fixed patterns plus automata inferred from credentials.

The fixed patterns find labelled credentials. From a bounded sample of these
a probabilistic automaton is inferred for each kind: the credentials form a
prefix tree whose states are merged while their statistics are compatible.
Every other candidate in a text is then scored by how likely an automaton is
to produce a string of its format.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 5000
SAMPLE_STRINGS = 1000
MERGE_CONFIDENCE = 0.05
SMALLEST_SAMPLE = 8

KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
# What a text holds, in Spark's regular expressions, if it has a match of the kind.
HOLDS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]{6}""",
    "access": "AKIA[A-Z0-9]{16}",
    "hex": "[0-9a-f]{24}",
}
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
CLASSES = {c: "a" for c in "ghijklmnopqrstuvwxyz"} | {c: "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"} | {
    c: "x" for c in "abcdef"} | {c: "0" for c in "0123456789"}
END = "$"


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, order of the kind, end, kind) of every fixed-pattern match."""
    spans = []
    for order, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        if kind == "assign" and "=" not in text and ":" not in text:
            continue
        spans += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(spans)


def form(string: str) -> str:
    """The string's character classes: hex letters, other letters by case, digits, punctuation."""
    return "".join(CLASSES.get(c, c) for c in string)


class Automaton:
    """A probabilistic automaton over character classes."""

    def __init__(self, strings: list[str], confidence: float = MERGE_CONFIDENCE):
        self.next: dict[int, dict[str, int]] = defaultdict(dict)
        self.count: dict[int, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        states = 1
        for string in strings:
            state = 0
            for symbol in form(string):
                self.count[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = states
                    states += 1
                state = self.next[state][symbol]
            self.count[state][END] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_states()
        self.total = {s: sum(c.values()) for s, c in self.count.items()}
        scores = sorted(self.score(s) for s in strings)
        self.threshold = scores[len(scores) // 20] if scores else math.inf

    def _merge_states(self) -> None:
        """Visit the tree from its root; merge each state into the first kept one
        that it is compatible with, or keep it."""
        kept, waiting = [0], [(0, symbol) for symbol in sorted(self.next[0])]
        while waiting:
            parent, symbol = waiting.pop(0)
            state = self.next[parent][symbol]
            if state in kept:
                continue
            same = next((k for k in kept if self._compatible(k, state)), None)
            if same is None:
                kept.append(state)
                waiting += [(state, s) for s in sorted(self.next[state])]
            else:
                self.next[parent][symbol] = same
                self._fold(same, state)
                waiting += [(same, s) for s in sorted(self.next[same]) if self.next[same][s] not in kept]

    def _compatible(self, a: int, b: int) -> bool:
        """Whether no share of symbols or ends differs by more than chance, here or below."""
        pairs, seen = [(a, b)], set()
        while pairs:
            a, b = pairs.pop()
            if a == b or (a, b) in seen:
                continue
            seen.add((a, b))
            x, y = self.count[a], self.count[b]
            n, m = sum(x.values()), sum(y.values())
            if n and m:
                most = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
                if any(abs(x.get(s, 0) / n - y.get(s, 0) / m) > most for s in {*x, *y}):
                    return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the counts of ``state`` and all below it to ``into``."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            if into == state:
                continue
            for symbol, n in self.count.pop(state, {}).items():
                self.count[into][symbol] += n
            for symbol, below in self.next.pop(state, {}).items():
                if symbol in self.next[into]:
                    pairs.append((self.next[into][symbol], below))
                else:
                    self.next[into][symbol] = below

    def score(self, string: str) -> float:
        """Mean log-likelihood of a symbol; minus infinity if the automaton
        cannot produce the string."""
        state, total = 0, 0.0
        symbols = form(string)
        for symbol in [*symbols, END]:
            n = self.count.get(state, {}).get(symbol, 0)
            if not n:
                return -math.inf
            total += math.log(n / self.total[state])
            state = self.next.get(state, {}).get(symbol, 0)
        return total / (len(symbols) + 1)


def infer_automata(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> list[Automaton]:
    """One automaton for each kind with enough credentials.

    Each kind is learned from its own sample, so a frequent kind never crowds
    out a rare one: the ``sample`` documents with the smallest hash of their id
    among those that hold the kind, and at most SAMPLE_STRINGS of their values.
    """

    def learn(kind: str) -> list[str]:
        pattern, group, _ = KINDS[kind]

        def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = {pattern.match(text[a:b])[group] for text in batch.column("text").to_pylist()
                         for a, _, b, name in pattern_spans(text) if name == kind}
                yield pa.record_batch([pa.array(sorted(found), pa.string())], ["value"])

        chosen = (documents.where(F.col("text").rlike(HOLDS[kind])).select(F.xxhash64("doc_id").alias("at"), "text")
                  .orderBy("at", "text").limit(sample))
        found = chosen.select("text").mapInArrow(values, "value string").distinct()
        return sorted(r.value for r in found.orderBy(F.xxhash64("value"), "value").limit(SAMPLE_STRINGS).collect())

    samples = [learn(kind) for kind in sorted(KINDS)]
    return [Automaton(s) for s in samples if len(s) >= SMALLEST_SAMPLE]


def all_spans(text: str, automata: list[Automaton]) -> list[tuple[int, int, int, str]]:
    """The fixed-pattern spans and, as ``format``, what else an automaton accepts."""
    spans = pattern_spans(text)
    more = []
    for m in CANDIDATE.finditer(text) if automata else ():
        if not any(a < m.end() and m.start() < b for a, _, b, _ in spans) and any(x.score(m[0]) >= x.threshold for x in automata):
            more.append((m.start(), len(KINDS), m.end(), "format"))
    return sorted(spans + more)


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end) in code points,
    in order of start; ``format`` marks those that only an automaton found.

    Null and empty texts have none. Every row is scanned on its own, so
    repeated rows and null ids do no harm. Other columns are ignored.
    """
    automata = infer_automata(documents)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": kind, "start": a, "end": b} for a, _, b, kind in all_spans(text.as_py() or "", automata)]
                     for text in batch.column("text")]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def mask(text: str, spans: list[tuple[int, int, int, str]], sign: str = "[secret]") -> str:
    """``text`` with ``sign`` for each run of overlapping spans."""
    parts, at = [], 0
    for start, _, end, _ in spans:
        if start >= at or not parts:
            parts += [text[at:start], sign]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``[secret]``.

    All rows and columns stay; null texts stay null.
    """
    automata = infer_automata(documents)

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() for text in batch.column("text")]
            masked = pa.array([text and mask(text, all_spans(text, automata)) for text in texts], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", masked)

    return documents.mapInArrow(change, documents.schema)
