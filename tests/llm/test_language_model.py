"""Exact likelihoods, and held-out documents that the model predicts better than word frequencies."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from padron.llm import hidden_markov
from padron.llm.language_model import score_documents


def test_likelihood_sums_over_all_paths(monkeypatch):
    monkeypatch.setattr(hidden_markov, "PIECE", 3)
    rng = np.random.default_rng(2)
    share = lambda *shape: (lambda m: m / m.sum(axis=-1, keepdims=True))(rng.random(shape))
    model = hidden_markov.Model(share(2), share(2, 2), share(2, 4))
    symbols, bounds = rng.integers(0, 4, 9), np.array([0, 7, 7, 9])
    for found, low, high in zip(hidden_markov.log_likelihoods(model, symbols, bounds), bounds[:-1], bounds[1:]):
        total = 0.0
        for path in itertools.product(range(2), repeat=int(high - low) + 1):
            weight = model.start[path[0]]
            for a, b, symbol in zip(path, path[1:], symbols[low:high]):
                weight *= model.move[a, b] * model.emit[b, symbol]
            total += weight
        assert found == pytest.approx(np.log10(total))


@pytest.mark.parametrize("piece", [2, 3, 100])
def test_expected_counts_sum_over_all_paths(monkeypatch, piece):
    monkeypatch.setattr(hidden_markov, "PIECE", piece)
    monkeypatch.setattr(hidden_markov, "SYMBOLS_AT_ONCE", 5)
    rng = np.random.default_rng(3)
    share = lambda *shape: (lambda m: m / m.sum(axis=-1, keepdims=True))(rng.random(shape))
    model = hidden_markov.Model(share(2), share(2, 2), share(2, 4))
    symbols, bounds, use = rng.integers(0, 4, 17), np.array([0, 7, 7, 9, 12, 17]), np.array([True, True, True, False, True])
    start, move, emit = np.zeros(2), np.zeros((2, 2)), np.zeros((2, 4))
    for low, high in zip(bounds[:-1][use], bounds[1:][use]):
        weights = {}
        for path in itertools.product(range(2), repeat=int(high - low) + 1):
            steps = zip(path, path[1:], symbols[low:high])
            weights[path] = model.start[path[0]] * np.prod([model.move[a, b] * model.emit[b, s] for a, b, s in steps])
        for path, weight in weights.items():
            weight /= sum(weights.values())
            start[path[0]] += weight * (high > low)
            for a, b, symbol in zip(path, path[1:], symbols[low:high]):
                move[a, b] += weight
                emit[b, symbol] += weight
    found = hidden_markov.expected_counts(model, symbols, bounds, use)
    for ours, expected in ((found.start, start), (found.move, move), (found.emit, emit)):
        assert ours == pytest.approx(expected)


def test_held_out_texts_gain_from_states(texts):
    random.seed(4)
    languages = [[f"{p}{k}" for k in range(200)] for p in ("en", "fr", "de")]      # made-up languages
    rows = [(k, " ".join(random.choices(languages[k % 3], k=150))) for k in range(90)] + [(90, None), (91, "EN1  en1")]
    found = {r.doc_id: r for r in score_documents(texts(rows), F.col("doc_id") % 5 == 1).collect()}
    held_out = [r for r in found.values() if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)
    assert found[90].n_tokens == 1 and found[91].n_known == 3
    learned = [t for k, t in rows if k % 5 != 1]
    assert found[0].train_tokens == sum(len((t or "").split()) + 1 for t in learned)


def test_states_know_rare_words_too(texts):
    """Made-up languages of more words than the first model tells apart, all with the same last letters."""
    random.seed(6)
    languages = [[f"{p}{k}ing" for k in range(6000)] for p in ("en", "fr", "de")]
    rows = [(k, " ".join(random.choices(languages[k % 3], k=400))) for k in range(450)]
    found = score_documents(texts(rows), F.col("doc_id") % 5 == 1).where("held_out").collect()
    gain = sum(r.score - r.base_score for r in found) / sum(r.n_tokens for r in found)
    assert gain > 0.3


def test_no_training_documents(texts):
    rows = score_documents(texts([(1, "a b"), (2, None)]), F.lit(True)).collect()
    assert {(r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {(3, 0, 0), (1, 0, 0)}
    assert score_documents(texts([]), F.lit(False)).collect() == []
