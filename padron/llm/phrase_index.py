"""A compressed full-text index over word sequences (FM-index).

The index holds the Burrows-Wheeler transform of a sequence in a wavelet
matrix. Searching a phrase takes one step per word, from its last word to its
first, whatever the length of the text; all phrases are searched side by side
with NumPy. Positions are stored for a sample of suffixes only and found by
walking back to the next stored one.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of a symbol before any position, in one step per bit of the largest symbol."""

    def __init__(self, symbols: np.ndarray, limit: int):
        self.levels = []
        for bit in range(max(1, int(limit).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            zeros_before = np.zeros(len(symbols) + 1, np.int64)
            np.cumsum(~ones, out=zeros_before[1:])
            self.levels.append((bit, zeros_before))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its position."""
        low, high = np.zeros_like(positions), positions
        for bit, zeros_before in self.levels:
            one = (symbols >> bit) & 1 == 1
            zeros = zeros_before[-1]
            low_zero, high_zero = zeros_before[low], zeros_before[high]
            low = np.where(one, zeros + low - low_zero, low_zero)
            high = np.where(one, zeros + high - high_zero, high_zero)
        return high - low


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order. Every 0 counts as a symbol of its own, smaller than all
    others and ordered by position, so no comparison runs past one."""
    ends = sequence == 0
    ranks = np.where(ends, np.cumsum(ends) - 1, sequence.astype(np.int64) + int(ends.sum()))
    order, width, size = np.argsort(ranks, kind="stable"), 1, len(sequence)
    while True:
        follow = np.full(size, -1, np.int64)
        if width < size:
            follow[:-width] = ranks[width:]
        order = np.lexsort((follow, ranks))
        new = np.zeros(size, np.int64)
        a, b = order[1:], order[:-1]
        np.cumsum((ranks[a] != ranks[b]) | (follow[a] != follow[b]), out=new[1:])
        ranks = np.empty(size, np.int64)
        ranks[order] = new
        if not size or new[-1] == size - 1:
            return order
        width *= 2


class PhraseIndex:
    """Index of a sequence of symbols 1, 2, ... in which every 0 ends a passage.

    The sequence has to end with 0. Phrases hold no 0, so no occurrence crosses one.
    """

    def __init__(self, sequence: np.ndarray, sample_every: int = 8):
        order = suffix_order(sequence)
        before = sequence[order - 1]                      # the transform: what precedes each suffix
        absent = int(sequence.max(initial=1)) + 1         # stands for all symbols that the sequence lacks
        self.matrix = WaveletMatrix(before, absent)
        counts = np.bincount(sequence, minlength=absent + 1)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.before = before
        # The first suffix of a passage is always stored, so no walk crosses a 0.
        stored = (before == 0) | (order % sample_every == 0)
        self.stored, self.places = stored, order[stored]
        self.stored_before = np.concatenate([[0], np.cumsum(stored)])

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; phrases: one row each, equal lengths."""
        symbols = np.minimum(phrases, len(self.first) - 2).astype(np.int64)
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        alive = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = symbols[alive, column]
            base = self.first[symbol]
            low[alive] = base + self.matrix.rank(symbol, low[alive])
            high[alive] = base + self.matrix.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where each of the suffixes starts in the sequence."""
        places, steps = np.zeros(len(suffixes), np.int64), 0
        at, open_ = suffixes.astype(np.int64), np.arange(len(suffixes))
        while len(open_):
            done = self.stored[at]
            places[open_[done]] = self.places[self.stored_before[at[done]]] + steps
            at, open_ = at[~done], open_[~done]
            symbol = self.before[at].astype(np.int64)
            at = self.first[symbol] + self.matrix.rank(symbol, at)
            steps += 1
        return places
