"""Suffix order of integer sequences by a difference cover, and an FM-index."""

from __future__ import annotations

import numpy as np


def dense_rank(*columns: np.ndarray) -> np.ndarray:
    """Ranks from 1 of the tuples that the columns form, equal for equal ones."""
    key = columns[0]
    for column in columns[1:]:
        top = int(column.max(initial=0)) + 1
        if int(key.max(initial=0)) >= (1 << 62) // top:
            key = np.unique(key, return_inverse=True)[1]
        key = key * top + column
    return np.unique(key, return_inverse=True)[1] + 1


def suffix_array(letters: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order.

    ``letters`` are positive. Suffixes at positions 1 and 2 modulo 3 are named
    by their first three letters; if names repeat, the sequence of names is
    ordered the same way. The other suffixes follow from one letter and a
    name, and are merged in.
    """
    n = len(letters)
    if n < 4:
        padded = [*letters.tolist(), 0]
        return np.array(sorted(range(n), key=lambda k: padded[k:]), dtype=np.int64)
    text = np.r_[letters, 0, 0, 0, 0].astype(np.int64)
    ones, twos, zeros = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sample = np.r_[ones, twos]
    names = dense_rank(text[sample], text[sample + 1], text[sample + 2])
    if names.max() < len(sample):
        order = suffix_array(names)
        names = np.empty(len(sample), dtype=np.int64)
        names[order] = np.arange(1, len(sample) + 1)
    else:
        order = np.argsort(names, kind="stable")
    rank = np.zeros(n + 4, dtype=np.int64)
    rank[sample] = names
    sampled = sample[order]
    sampled = sampled[sampled < n]

    base = len(sample) + 2
    single = text * base + np.r_[rank[1:], 0]
    zeros = zeros[np.argsort(single[zeros], kind="stable")]
    after_ones = np.searchsorted(single[sampled[sampled % 3 == 1]], single[zeros])
    both = np.r_[zeros, sampled[sampled % 3 == 2]]
    double = dense_rank(text[both], text[both + 1], rank[both + 2])
    after_twos = np.searchsorted(double[len(zeros):], double[:len(zeros)])
    result = np.empty(n, dtype=np.int64)
    place = np.arange(len(zeros)) + after_ones + after_twos
    rest = np.ones(n, dtype=bool)
    rest[place] = False
    result[place], result[rest] = zeros, sampled
    return result


class FMIndex:
    """Backward search over a sequence; the last column is kept as a wavelet
    tree with one bit row for each bit of a letter."""

    def __init__(self, letters: np.ndarray):
        self.order = np.r_[len(letters), suffix_array(letters)]  # the empty suffix comes first
        column = np.where(self.order > 0, letters[self.order - 1], 0)
        self.before = np.r_[0, 1 + np.cumsum(np.bincount(letters, minlength=int(letters.max()) + 1))]
        self.levels = max(1, int(letters.max()).bit_length())
        self.zeros = []
        for level in range(self.levels - 1, -1, -1):
            bit = (column >> level) & 1
            self.zeros.append(np.r_[0, np.cumsum(bit == 0)].astype(np.int32))
            column = np.r_[column[bit == 0], column[bit == 1]]

    def rank(self, letter: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each letter occurs in the last column before ``end``."""
        start = np.zeros(len(letter), dtype=np.int64)
        for level, zeros in zip(range(self.levels - 1, -1, -1), self.zeros):
            one = ((letter >> level) & 1).astype(bool)
            low, high = zeros[start], zeros[end]
            start = np.where(one, start - low + zeros[-1], low)
            end = np.where(one, end - high + zeros[-1], high)
        return end - start

    def search(self, patterns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The interval of suffixes that start with each pattern; ``patterns``
        holds the first letters, the second ones and so on."""
        low = np.zeros(len(patterns[0]), dtype=np.int64)
        high = np.full(len(patterns[0]), len(self.order), dtype=np.int64)
        for letter in reversed(patterns):
            low, high = self.before[letter] + self.rank(letter, low), self.before[letter] + self.rank(letter, high)
        return low, high
