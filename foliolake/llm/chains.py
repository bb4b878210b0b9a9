"""Batched Viterbi and forward-backward algorithms.

Scores have shape (states, tokens); ``offsets`` holds the token offsets of the sequence boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np

from foliolake.llm.strings import lengths_to_bounds, parent_indices, concat_ranges


class Lattice:
    """Packs sequences in time-major order, longest first, so that each time step is a contiguous slice."""

    def __init__(self, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        step_offsets = lengths_to_bounds(batch_sizes)
        self._token = offsets[longest_first][
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ] + parent_indices(step_offsets)
        self._column = np.empty_like(self._token)
        self._column[self._token] = np.arange(len(self._token))
        spans = list(pairwise(step_offsets.tolist()))
        self._layers = [slice(*span) for span in spans]
        # Each step pairs the tokens that have a successor with those successors.
        self._steps = [
            (slice(a, a + end - b), slice(b, end))
            for (a, _), (b, end) in pairwise(spans)
        ]

    def viterbi(
        self,
        scores: np.ndarray,
        transitions: np.ndarray,
        step_fn: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> np.ndarray:
        """Return the state of each token on the highest-scoring path.

        Pass ``step_fn`` to compute each state's best incoming score faster than by evaluating all ``transitions``.
        """
        transition_scores = transitions[:, :, None]
        step_fn = step_fn or (
            lambda prev_scores: (prev_scores[:, None] + transition_scores).max(axis=0)
        )
        best_scores = scores.take(self._token, axis=1)
        for prev_slice, next_slice in self._steps:
            best_scores[:, next_slice] += step_fn(best_scores[:, prev_slice])
        states = np.empty(best_scores.shape[1], np.intp)
        for step, layer in reversed(list(enumerate(self._layers))):
            if step < len(self._steps):
                prev_slice, next_slice = self._steps[step]
                best_scores[:, prev_slice] += transitions.take(
                    states[next_slice], axis=1
                )
            states[layer] = best_scores[:, layer].argmax(axis=0)
        return states[self._column]

    def marginals(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal state probabilities for each token and the expected transition counts."""
        emissions = scores.take(self._token, axis=1).astype(np.float64)
        emissions = np.exp(emissions - emissions.max(axis=0))
        transition_weights = np.exp(transitions.astype(np.float64))
        forward = emissions / emissions.sum(axis=0)
        backward = np.ones_like(emissions)
        for prev_slice, next_slice in self._steps:
            unnormalized = (transition_weights.T @ forward[:, prev_slice]) * emissions[
                :, next_slice
            ]
            scale = unnormalized.sum(axis=0)
            forward[:, next_slice] = unnormalized / scale
            emissions[:, next_slice] /= scale
        pairwise_sums = np.zeros_like(transition_weights)
        for prev_slice, next_slice in reversed(self._steps):
            weighted_backward = emissions[:, next_slice] * backward[:, next_slice]
            backward[:, prev_slice] = transition_weights @ weighted_backward
            pairwise_sums += forward[:, prev_slice] @ weighted_backward.T
        return (forward * backward).take(
            self._column, axis=1
        ), pairwise_sums * transition_weights
