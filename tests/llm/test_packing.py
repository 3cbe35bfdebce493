"""Packed sequences: token ids as the tokenizers library has them, plans no
longer than an exact search finds, and nothing lost on the way."""

import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from revlens.llm.packing import WordIds, best_fit, join_sequences, pack_pieces, plan_sequences, token_pieces


def fewest_sequences(lengths, limit):
    """Exact, by the best way to reach every subset."""
    reached = [(0, limit)]
    for subset in range(1, 1 << len(lengths)):
        ways = []
        for k, length in enumerate(lengths):
            if subset >> k & 1:
                count, used = reached[subset ^ 1 << k]
                ways.append((count, used + length) if used + length <= limit else (count + 1, length))
        reached.append(min(ways))
    return reached[-1][0]


def test_plans_are_as_short_as_an_exact_search_finds():
    rng = random.Random(7)
    better = 0
    for _ in range(60):
        limit = rng.choice([20, 50, 100])
        lengths = [rng.randint(limit // 6, limit * 2 // 3) for _ in range(9)]
        plan = plan_sequences(Counter(lengths), limit)
        used = Counter()
        for filling, times in plan:
            assert sum(filling) <= limit
            used.update({k: n * times for k, n in Counter(filling).items()})
        assert used == Counter(lengths)
        needed = sum(times for _, times in plan)
        assert needed == fewest_sequences(lengths, limit)
        better += needed < sum(times for _, times in best_fit(Counter(lengths), limit))
    assert plan_sequences({}) == []
    assert better  # the search improves on best fit


def test_ids_equal_the_tokenizers_library(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    library, words, rng = Tokenizer.from_str(definition), WordIds(definition), random.Random(2)
    letters = [chr(c) for c in [*range(1, 0x3000), *range(0x1F300, 0x1F700)]] + list(" .,aA'sStT\n\t") * 200
    texts = ["", "ΣΑΣ H̱. İx! ab..., x.' <|endoftext|>. Don't a\x1cb\x85c ①. ß. É"] + ["".join(rng.choices(letters, k=40)) for _ in range(500)]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_token_has_its_place(documents, odd_rows, tokenizer):
    rows = [*odd_rows, (20, "long " * 70_000)]
    pieces = token_pieces(documents(rows).repartition(3), tokenizer, limit=64)
    packed = pack_pieces(pieces, limit=64)
    found = packed.collect()
    assert Counter((r["doc_id"], r["piece"], r["ids"]) for r in found) == Counter((r["doc_id"], r["piece"], r["ids"]) for r in pieces.collect())
    library = Tokenizer.from_file(tokenizer)
    want = Counter((k, len(library.encode(text or "", add_special_tokens=False).ids) + 1) for k, text in rows)
    sizes = Counter()
    for r in found:
        assert len(r["ids"]) == 4 * r["length"] and r["start"] == 64 * r["piece"]
        sizes[r["doc_id"]] += r["length"]
    assert sizes == sum((Counter({k: size * times}) for (k, size), times in want.items()), Counter())
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["ids"]))
    joined = {r["sequence_id"]: bytes(r["ids"]) for r in join_sequences(packed).collect()}
    for k, parts in sequences.items():
        parts.sort()
        assert [at for at, _ in parts] == [sum(len(ids) // 4 for _, ids in parts[:n]) for n in range(len(parts))]
        assert joined[k] == b"".join(map(bytes, (ids for _, ids in parts))) and len(joined[k]) <= 4 * 64


def test_empty_table(documents, tokenizer):
    assert pack_pieces(token_pieces(documents([]), tokenizer)).count() == 0
