"""Streaming byte-pair encoding and decoding with a given vocabulary file.

The encoding of a text's start is final except near its end: whatever
follows, the next token boundary is one of the last ``lookahead`` positions,
where ``lookahead`` is the longest token the merge list can build, and before
a boundary the encoding is that of the text up to it. Tokens on which all
these positions agree are emitted and forgotten, so memory stays bounded
however long a word is.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

SHORT_WORD = 48
CACHED_WORDS = 400_000


def byte_letters() -> list[str]:
    """The printable stand-in for each byte used by byte-level vocabularies:
    printable Latin-1 stands for itself, the rest follows from code point 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Encoder:
    """Text to token ids, for lower-casing vocabularies with word-end marks."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model.get("end_of_word_suffix") or ""
        self.ids = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: k for k, pair in enumerate(pairs)}
        self.letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}"))
        self.lookahead = max(self._symbols(token) for token in self.ids)
        self.known: dict[str, bytes] = {}
        self.adjacent: dict[tuple[str, str], bool] = {}

    def _symbols(self, token: str) -> int:
        return len(token.removesuffix(self.end)) if self.end else len(token)

    def _base(self, token: str) -> list[str]:
        """The single symbols a token is built from."""
        if self.end and token.endswith(self.end):
            head = token.removesuffix(self.end)
            return [*head[:-1], head[-1:] + self.end]
        return [*token]

    def merge(self, parts: list[str]) -> list[str]:
        """Apply merges by rank, leftmost first."""
        rank, none = self.rank.get, len(self.rank)
        ranks = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), none)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), none)
        return parts

    def _follows(self, a: str, b: str) -> bool:
        """Whether ``a, b`` is how their joint text is encoded."""
        if (known := self.adjacent.get((a, b))) is None:
            if len(self.adjacent) > CACHED_WORDS:
                self.adjacent.clear()
            known = self.adjacent[a, b] = self.merge(self._base(a) + self._base(b)) == [a, b]
        return known

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word, each emitted as soon as it is final.

        ``last`` holds, for each of the latest positions, the last token of
        the encoding up to there and the position it starts at.
        """
        last: dict[int, tuple[str, int]] = {}
        recent: list[str] = []
        done = position = 0
        for symbol in symbols:
            position += 1
            recent = [*recent[-self.lookahead + 1:], symbol]
            for length in range(min(len(recent), position - done), 0, -1):
                token, start = "".join(recent[-length:]), position - length
                if token in self.ids and (start in last or start == done) and self.merge(self._base(token)) == [token] and (
                        start == done and start not in last or self._follows(last[start][0], token)):
                    last[position] = token, start
                    break
            if position - done > 4 * self.lookahead:
                live = {p for p in last if p > position - self.lookahead}
                while len(live) > 1:
                    live.remove(furthest := max(live))
                    live.add(last[furthest][1] if furthest in last else done)
                yield from self._until(last, settled := live.pop(), done)
                keep = last.get(settled)
                last = {p: t for p, t in last.items() if p > settled}
                if keep:
                    last[settled] = keep
                done = settled
        yield from self._until(last, position, done)

    @staticmethod
    def _until(last: dict[int, tuple[str, int]], position: int, done: int) -> list[str]:
        tokens = []
        while position > done:
            token, position = last[position]
            tokens.append(token)
        return tokens[::-1]

    def word(self, word: str) -> bytes:
        """The ids of one word as packed 32-bit integers."""
        if (known := self.known.get(word)) is None:
            symbols = [self.letters[b] for b in word.encode()]
            symbols[-1] += self.end
            tokens = self.merge(symbols) if len(symbols) <= SHORT_WORD else self.stream(symbols)
            known = array("i", [self.ids[t] for t in tokens]).tobytes()
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            self.known[word] = known
        return known

    def forget(self) -> None:
        """Drop the remembered words: a worker lives on after its task, for others that need the memory."""
        self.known.clear()
        self.adjacent.clear()

    def encode(self, text: str) -> np.ndarray:
        parts = self.split_special.split(text) if self.split_special and "<" in text else [text]
        packed = []
        for part in parts:
            if part in self.special:
                packed.append(array("i", [self.special[part]]).tobytes())
                continue
            # Letters are lower-cased one by one, so a final sigma stays plain.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            known, word = self.known, self.word
            packed += [known.get(w) or word(w) for w in self.words.findall(plain)]
        return np.frombuffer(b"".join(packed), dtype=np.int32)


class Decoder:
    """Token ids back to text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.end = spec["model"].get("end_of_word_suffix") or ""
        tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max(tokens.values()) + 1)
        for token, k in tokens.items():
            self.tokens[k] = token
        self.special = {t["id"] for t in spec["added_tokens"]}
        self.bytes = {letter: b for b, letter in enumerate(byte_letters())}

    def pieces(self, ids: list[int]) -> str:
        """The vocabulary's own spelling of each token, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def text(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text piece by piece. The only state is the start of a
        character whose bytes are still arriving."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for k in ids:
            token = self.tokens[k]
            if k in self.special:
                yield state.decode(b"", True) + token
                state.reset()
            elif self.end and token.endswith(self.end):
                yield state.decode(bytes(self.bytes[c] for c in token.removesuffix(self.end))) + " "
            else:
                yield state.decode(bytes(self.bytes[c] for c in token))
        yield state.decode(b"", True)


@cache
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


@cache
def _decoder(definition: str) -> Decoder:
    return Decoder(definition)


def _types(df: DataFrame) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.schema)


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` with the token ids of ``text`` in place of the text.

    ``tokenizer`` is the path of a vocabulary file that the Spark driver can
    read. A null text has no tokens. Rows and other columns stay as they are;
    an ``ids`` column is replaced.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        try:
            for batch in batches:
                ids = [encoder.encode(text.as_py() or "") for text in batch.column("text")]
                ends = np.r_[0, np.cumsum([len(i) for i in ids])].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids or [np.empty(0, np.int32)])))
                rest = batch.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*rest.columns, lists], [*rest.schema.names, "ids"])
        finally:
            encoder.forget()

    documents = documents.drop("ids")
    return documents.mapInArrow(encode, _types(documents.drop("text")) + "ids array<int>")


def decode_texts(encoded: DataFrame, tokenizer: str, pieces: bool = False) -> DataFrame:
    """``encoded`` with ``text`` decoded from ``ids``: readable text or, with
    ``pieces``, the vocabulary's spelling of the tokens joined by spaces."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(definition.value)
        for batch in batches:
            ends, ids = batch.column("ids").offsets.to_numpy(), batch.column("ids").values.to_numpy()
            rows = (ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:]))
            texts = [decoder.pieces(row) if pieces else "".join(decoder.text(row)) for row in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    encoded = encoded.drop("text")
    return encoded.mapInArrow(decode, _types(encoded) + "text string")
