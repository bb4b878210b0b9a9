from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from foliolake.llm.chains import Lattice
from foliolake.llm.crf import Crf
from foliolake.llm.strings import Strings, lengths_to_bounds


@pytest.mark.parametrize("lengths", [[], [0], [1], [3, 0, 6, 1, 6, 2]])
def test_viterbi_and_marginals_match_brute_force(lengths):
    rng = np.random.default_rng(1)
    bounds = lengths_to_bounds(lengths)
    scores = rng.normal(size=(3, sum(lengths)))
    transitions = rng.normal(size=(3, 3))
    best_states = []
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = list(product(range(3), repeat=end - start))
        path_scores = [
            scores[path, range(start, end)].sum()
            + sum(transitions[t] for t in pairwise(path))
            for path in paths
        ]
        best_states += paths[np.argmax(path_scores)]
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum(), strict=True
        ):
            marginals[path, range(start, end)] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    assert Lattice(bounds).viterbi(scores, transitions).tolist() == best_states
    for actual, expected in zip(
        Lattice(bounds).marginals(scores, transitions),
        (marginals, transition_counts),
        strict=True,
    ):
        assert actual == pytest.approx(expected)


def test_crf_learns_from_context_features_and_transitions():
    sentences = [
        ("x open x x x".split(), [0, 0, 1, 1, 1]),
        ("x x x x".split(), [0] * 4),
        ("x open".split(), [0, 0]),
    ]
    model = Crf.fit(
        sentences * 20, lambda words: words.hashes()[None], n_states=2, reach=1, l2=0.01
    )
    ids, vocabulary = Strings.of("x x open x x x x open x x".split()).distinct()
    bounds = lengths_to_bounds([6, 2, 2])
    states = Lattice(bounds).viterbi(
        model.scores(vocabulary, ids, bounds), model.transitions
    )
    assert states.tolist() == [0, 0, 0, 1, 1, 1, 0, 0, 0, 0]
