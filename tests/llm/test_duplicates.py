"""Near copies, repeated strings and passages against brute force."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest

from revlens.llm.excerpts import PASSAGE_WORDS, first_documents, remove_repeated_passages
from revlens.llm.jaccard import _dealt_by_rarest, near_duplicate_components, rarest_shingles, spanning_links
from revlens.llm.passages import PIECE_UNITS, repeated_windows
from revlens.llm.repeats import REPEAT_BYTES, equal_neighbours, remove_repeated_strings
from revlens.llm.suffixes import FMIndex, suffix_array

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("letters", [1, 2, 5])
@pytest.mark.parametrize("size", [1, 3, 4, 7, 50, 301])
def test_suffix_array_and_backward_search(size, letters):
    text = np.random.default_rng(size).integers(1, letters + 1, size)
    order = suffix_array(text).tolist()
    assert order == sorted(range(size), key=lambda k: text[k:].tolist())
    if size > 2:
        low, high = FMIndex(text).search([text[:-1], text[1:]])
        pairs = list(zip(text[:-1].tolist(), text[1:].tolist()))
        assert (high - low).tolist() == [pairs.count(p) for p in pairs]


def test_spanning_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(4)
    sets = [np.sort(rng.choice(40, rng.integers(20, 36), replace=False)).astype(np.uint64) for _ in range(60)]
    root = list(range(60))
    for a, b in combinations(range(60), 2):
        both = len(np.intersect1d(sets[a], sets[b]))
        if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            root = [root[a] if r == root[b] else r for r in root]
    found = list(range(60))
    for a, b in spanning_links(np.concatenate(sets), np.array([len(s) for s in sets])):
        assert found[a] != found[b]
        found = [found[a] if r == found[b] else r for r in found]
    assert len(set(found)) == len(set(root)) < 60


def test_near_copies(documents, odd_rows):
    rows = near_duplicate_components(documents(odd_rows)).collect()
    assert len(rows) == len(odd_rows)
    sets = {doc_id: shingles(text) for doc_id, text in odd_rows}
    got = {r.doc_id: r for r in rows}
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    assert {k: r.component_id for k, r in got.items()} == {
        5: 2, 2: 2, 9: 2, None: 2, 7: 7, 3: 3, 4: 4, 8: 8, 10: 8, 11: 11, 12: 12, 13: 13}


def test_similar_sets_share_one_of_their_rarest_shingles():
    rng = np.random.default_rng(5)
    sets = [np.sort(rng.choice(40, rng.integers(1, 36), replace=False)).astype(np.uint64) for _ in range(150)]
    sizes = np.array([len(s) for s in sets])
    for common in ([], [3, 8, 9, 30]):
        keys, owners = rarest_shingles(np.concatenate(sets), sizes, np.array(common, np.uint64), np.arange(len(common)) + 5)
        near = 0
        for a, b in combinations(range(len(sets)), 2):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 75 * (sizes[a] + sizes[b] - both):
                near += 1
                assert np.isin(keys[owners == a], keys[owners == b]).any()
        assert near


def test_texts_that_only_share_a_phrase_are_not_listed_together(spark):
    """Made-up texts around one long phrase; every fiftieth is a near copy of the text ahead of it."""
    rng = random.Random(3)
    phrase, rows = [f"p{k}" for k in range(30)], []
    for k in range(500):
        own = [*own[:-1], "changed"] if k % 50 == 1 else [f"w{rng.randrange(10 ** 6)}" for _ in range(40)]
        rows.append((k, " ".join([*phrase, *own])))
    lists = _dealt_by_rarest(spark.createDataFrame(rows, "member long, text string"), 1 << 17).collect()
    assert {(r.hub, r.member) for r in lists} == {(k - k % 50, k) for k in range(500) if k % 50 < 2}


def test_near_copies_of_no_documents(documents):
    assert near_duplicate_components(documents([])).collect() == []


def test_repeated_strings(documents, odd_rows):
    texts = [(text or "").encode() for _, text in odd_rows]
    seen = {}
    for data in texts:
        for k in range(len(data) - 399):
            seen[data[k:k + 400]] = seen.get(data[k:k + 400], 0) + 1
    want = []
    for (doc_id, _), data in zip(odd_rows, texts):
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 399):
            gone[k:k + 400] |= seen[data[k:k + 400]] > 1
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        want.append((str(doc_id), len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    rows = remove_repeated_strings(documents(odd_rows)).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.kept_sha256) for r in rows) == sorted(want)


def test_repeated_passages(documents, odd_rows):
    words = [WORD.findall(text or "") for _, text in odd_rows]
    order = [1 << 70 if doc_id is None else doc_id for doc_id, _ in odd_rows]
    first = {}
    for doc, each in zip(order, words):
        for k in range(len(each) - 49):
            first[tuple(each[k:k + 50])] = min(doc, first.get(tuple(each[k:k + 50]), doc))
    want = []
    for (doc_id, _), doc, each in zip(odd_rows, order, words):
        gone = {j for k in range(len(each) - 49) if first[tuple(each[k:k + 50])] < doc for j in range(k, k + 50)}
        want.append((str(doc_id), len(each), len(gone), " ".join(w for k, w in enumerate(each) if k not in gone)))
    rows = remove_repeated_passages(documents(odd_rows)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in rows) == sorted(want)


@pytest.mark.parametrize("unit, find, size, shared", [(REPEAT_BYTES, equal_neighbours, 9000, 300), (PASSAGE_WORDS, first_documents, 25000, 40)])
def test_a_line_that_all_texts_share_is_not_gathered(spark, unit, find, size, shared):
    """Texts of random units around one line; every hundredth also has the units before the line from the text ahead of it."""
    rng = random.Random(9)
    join = " ".join if unit.words else "".join
    letters = [f"{a}{b}" for a in "abcdefghijklm" for b in "nopqrstuvwxyz"] if unit.words else "abcdefghijklmnopqrstuvwxyz"
    draw = lambda n: rng.choices(letters, k=n)
    line, around, rows = draw(shared), unit.window - shared + 5, []
    for k in range(size):
        before = before if k % 100 == 1 else draw(around)
        rows.append((k, k, join([*before, *line, *draw(around)])))

    def bounded(pieces):
        assert len(pieces.letters) <= 2 * PIECE_UNITS
        return find(pieces)

    table = spark.createDataFrame(rows, "row_id long, doc long, text string").repartition(8)
    got = {}
    for r in repeated_windows(table, unit, bounded).collect():
        got.setdefault(r.row_id, set()).update(range(r.start, r.end - unit.window + 1))
    assert {k: v - {6} for k, v in got.items()} == {k: set(range(6)) for k in range(size) if k % 100 < 2}
