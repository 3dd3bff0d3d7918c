"""A hidden Markov model over symbol sequences, in NumPy.

Before each symbol the state moves by the transition matrix; then it emits the
symbol. All sequences take each step together. Long ones are cut into pieces;
the states before a piece and what follows it are found first, so that all
results are those of whole sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

PIECE = 16384
SYMBOLS_AT_ONCE = 1 << 17


@dataclass
class Model:
    start: np.ndarray       # (states)
    move: np.ndarray        # (states, states)
    emit: np.ndarray        # (states, symbols)


@dataclass
class Steps:
    """Pieces of sequences, longest first, and their symbols in the order of the steps."""

    owner: np.ndarray       # sequence of each piece
    first: np.ndarray       # whether a piece begins its sequence
    before: np.ndarray      # per piece, the distribution of states before it
    after: np.ndarray       # per piece, how likely the rest of the sequence is after each state
    sizes: np.ndarray
    symbols: np.ndarray
    offsets: np.ndarray     # step t takes symbols from offsets[t] up to offsets[t + 1], of as many pieces
    step: np.ndarray        # of each symbol

    def ranges(self) -> list[tuple[int, int]]:
        return list(zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()))

    def piece(self) -> np.ndarray:
        """Piece of each symbol."""
        return np.arange(len(self.symbols)) - self.offsets[self.step]


def in_steps(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), "right")
    offsets = np.concatenate([[0], np.cumsum(active)])
    step = np.repeat(np.arange(len(active)), active)
    return symbols[starts[np.arange(len(step)) - offsets[step]] + step], offsets, step


def passages(model: Model, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each piece the matrix that leads from the states before it to those after it, up to a factor."""
    order = np.argsort(-sizes, kind="stable")
    flat, offsets, _ = in_steps(symbols, starts[order], sizes[order])
    states = len(model.start)
    through = np.tile(np.eye(states), (len(sizes), 1, 1))
    for low, high in zip(offsets[:-1], offsets[1:]):
        moved = (through[:high - low].reshape(-1, states) @ model.move).reshape(-1, states, states)
        moved *= model.emit.T[flat[low:high], None]
        through[:high - low] = moved / moved.max(axis=(1, 2), keepdims=True)
    return through[np.argsort(order)]


def batches(model: Model, symbols: np.ndarray, bounds: np.ndarray, use: np.ndarray | None = None) -> Iterator[Steps]:
    """The sequences between `bounds`, or those to use, in batches of bounded size."""
    counts = -(-np.diff(bounds) // PIECE) * (1 if use is None else use)
    owner = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = bounds[owner] + PIECE * number
    sizes = np.minimum(PIECE, bounds[1:][owner] - starts)
    before, after = np.tile(model.start, (len(owner), 1)), np.ones((len(owner), len(model.start)))
    long = np.flatnonzero(counts[owner] > 1)
    if len(long):
        through = dict(zip(long.tolist(), passages(model, symbols, starts[long], sizes[long])))
        for k in long[number[long] > 0].tolist():
            states = before[k - 1] @ through[k - 1]
            before[k] = states / states.sum()
        for k in long[number[long] > 0][::-1].tolist():
            weights = through[k] @ after[k]
            after[k - 1] = weights / weights.max()
    order = np.argsort(-sizes, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // SYMBOLS_AT_ONCE)) + 1):
        if len(part):
            yield Steps(owner[part], number[part] == 0, before[part], after[part], sizes[part],
                        *in_steps(symbols, starts[part], sizes[part]))


def forward(model: Model, emit: np.ndarray, steps: Steps) -> tuple[np.ndarray, np.ndarray]:
    """States after each symbol, and the probability of the symbol given all before it."""
    states, scale, now = np.empty_like(emit), np.empty(len(emit)), steps.before
    for low, high in steps.ranges():
        now = now[:high - low] @ model.move
        now *= emit[low:high]
        scale[low:high] = total = now.sum(axis=1)
        now /= total[:, None]
        states[low:high] = now
    return states, scale


def expected_counts(model: Model, symbols: np.ndarray, bounds: np.ndarray, use: np.ndarray | None = None) -> Model:
    """One Baum-Welch step: expected starts, moves and emissions of the sequences, not normalised."""
    start, moves, emitted = np.zeros_like(model.start), np.zeros_like(model.move), np.zeros(model.emit.shape)
    by_symbol = np.ascontiguousarray(model.emit.T)
    for steps in batches(model, symbols, bounds, use):
        ahead = by_symbol[steps.symbols]
        states, scale = forward(model, ahead, steps)
        ahead /= scale[:, None]
        last = states[steps.offsets[steps.sizes - 1] + np.arange(len(steps.sizes))]
        backward = steps.after / (last * steps.after).sum(axis=1, keepdims=True)
        weights = np.empty_like(states)
        for low, high in reversed(steps.ranges()):
            now = backward[:high - low]
            weights[low:high] = now
            ahead[low:high] *= now
            backward[:high - low] = ahead[low:high] @ model.move.T
        start += (steps.before * backward)[steps.first].sum(axis=0)
        # The states before the first step stand in front of those after each step.
        places = np.concatenate([[0], len(steps.sizes) + steps.offsets[:-2]])
        moves += np.concatenate([steps.before, states])[places[steps.step] + steps.piece()].T @ ahead
        weights *= states
        for k, row in enumerate(emitted):
            row += np.bincount(steps.symbols, weights[:, k], len(row))
    return Model(start, moves * model.move, emitted)


def log_likelihoods(model: Model, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each sequence by the scaled forward recursion."""
    total = np.zeros(len(bounds) - 1)
    by_symbol = np.ascontiguousarray(model.emit.T)
    for steps in batches(model, symbols, bounds):
        _, scale = forward(model, by_symbol[steps.symbols], steps)
        total += np.bincount(steps.owner[steps.piece()], np.log10(scale), len(total))
    return total
