"""Label probabilities of the language model against a sum over all label sequences."""

from __future__ import annotations

import itertools

import numpy as np

from churnwise.llm import language


def test_word_probabilities_equal_a_sum_over_all_sequences():
    random = np.random.default_rng(5)
    sizes, labels = np.array([4, 1, 6, 0, 3]), 3
    firsts = np.cumsum(sizes) - sizes
    emissions = random.normal(0, 2, (sizes.sum(), labels)).astype(np.float32)
    transitions = random.normal(0, 1, (labels, labels))
    found = language._forward_backward(emissions, transitions, firsts, sizes)[2]
    want = np.zeros_like(found, dtype=float)
    for first, size in zip(firsts, sizes, strict=True):
        for path in itertools.product(range(labels), repeat=int(size)):
            score = sum(emissions[first + t, label] for t, label in enumerate(path))
            score += sum(transitions[a, b] for a, b in itertools.pairwise(path))
            for t, label in enumerate(path):
                want[first + t, label] += np.exp(score)
    assert np.abs(found - want / want.sum(axis=1, keepdims=True)).max() < 1e-5
