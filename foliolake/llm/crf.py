"""A linear-chain conditional random field (CRF) over features of words and their context windows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from foliolake.llm.chains import Lattice
from foliolake.llm.strings import Strings, lengths_to_bounds, parent_indices

# Maps distinct words to their feature hashes: one row per feature, one column per word.
FeatureExtractor = Callable[[Strings], np.ndarray]
# A sequence of words and their state labels.
Sentence = tuple[Sequence[str], Sequence[int]]

# Initial bias of state 0, in nats, so that an untrained model tags nothing.
BACKGROUND_BIAS = 4.0
# Features seen fewer times than this are dropped to avoid overfitting.
MIN_FEATURE_COUNT = 3
EPOCHS, LEARNING_RATE = 80, 0.2


def _context_word_ids(
    word_ids: np.ndarray, bounds: np.ndarray, reach: int
) -> list[np.ndarray]:
    """Return the word ids at each offset from ``-reach`` to ``reach``, with -1 outside the sequence."""
    padded_ids, padded_seq_ids = (
        np.pad(values, reach, constant_values=-1)
        for values in (word_ids, parent_indices(bounds))
    )
    shifts = [slice(offset, offset + len(word_ids)) for offset in range(2 * reach + 1)]
    return [
        np.where(
            padded_seq_ids[shift] == padded_seq_ids[shifts[reach]],
            padded_ids[shift],
            -1,
        )
        for shift in shifts
    ]


def _sum_by_key(keys: np.ndarray, values: np.ndarray, n_keys: int) -> np.ndarray:
    """Sum the rows of ``values`` by key."""
    flat_indices = (keys[:, None] % n_keys) * values.shape[1] + np.arange(
        values.shape[1]
    )
    return np.bincount(
        flat_indices.ravel(), values.ravel(), n_keys * values.shape[1]
    ).reshape(n_keys, values.shape[1])


@dataclass(frozen=True)
class Crf:
    """A linear-chain CRF with emission weights indexed as ``weights[offset, feature, state]``.

    Features follow the order of the sorted hashes in ``attributes``. A trailing zero row covers unknown features.
    """

    describe: FeatureExtractor
    attributes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def _rows(self, vocabulary: Strings) -> np.ndarray:
        """Return the weight row indices of each word's features, plus a trailing padding column."""
        hashes = self.describe(vocabulary)
        feature_ids = np.searchsorted(self.attributes, hashes)
        feature_ids[np.append(self.attributes, np.uint64(0))[feature_ids] != hashes] = (
            len(self.attributes)
        )
        return np.pad(
            feature_ids, ((0, 0), (0, 1)), constant_values=len(self.attributes)
        )

    def _emissions(
        self, feature_ids: np.ndarray, context_ids: list[np.ndarray]
    ) -> np.ndarray:
        scores = np.tile(self.bias, (len(context_ids[0]), 1))
        for weights, word_ids in zip(self.weights, context_ids, strict=True):
            scores += sum(weights.take(ids, axis=0) for ids in feature_ids).take(
                word_ids, axis=0
            )
        return scores.T

    def scores(
        self, vocabulary: Strings, word_ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the emission score of each state at each token, for decoding with a ``Lattice``."""
        return self._emissions(
            self._rows(vocabulary),
            _context_word_ids(word_ids, bounds, len(self.weights) // 2),
        )

    @classmethod
    def fit(
        cls,
        sentences: Sequence[Sentence],
        featurize: FeatureExtractor,
        n_states: int,
        reach: int,
        l2: float,
    ) -> Crf:
        """Maximise the L2-regularised conditional log-likelihood with Adam. Training is deterministic."""
        word_ids, vocabulary = Strings.of(
            [word for words, _ in sentences for word in words]
        ).distinct()
        bounds = lengths_to_bounds([len(words) for words, _ in sentences])
        labels = np.fromiter(
            chain.from_iterable(states for _, states in sentences), np.int64
        )
        observed_counts = np.zeros((n_states, n_states))
        same_sentence = np.diff(parent_indices(bounds)) == 0
        np.add.at(
            observed_counts, (labels[:-1][same_sentence], labels[1:][same_sentence]), 1
        )

        features, feature_counts = np.unique(
            featurize(vocabulary)[:, word_ids], return_counts=True
        )
        features = features[feature_counts >= MIN_FEATURE_COUNT]
        weights = np.zeros((2 * reach + 1, len(features) + 1, n_states), np.float32)
        bias = np.eye(n_states, dtype=np.float32)[0] * BACKGROUND_BIAS
        model = cls(
            featurize,
            features,
            weights,
            bias,
            np.zeros((n_states, n_states), np.float32),
        )
        feature_ids = model._rows(vocabulary)
        context_ids = _context_word_ids(word_ids, bounds, reach)
        lattice = Lattice(bounds)

        def compute_gradients() -> list[np.ndarray]:
            residuals, expected_counts = lattice.marginals(
                model._emissions(feature_ids, context_ids), model.transitions
            )
            residuals[labels, np.arange(len(labels))] -= 1
            token_grads = np.ascontiguousarray(residuals.T)
            word_grads = [
                _sum_by_key(ids, token_grads, feature_ids.shape[1])
                for ids in context_ids
            ]
            weight_grads = np.array(
                [
                    sum(_sum_by_key(ids, grad, weights.shape[1]) for ids in feature_ids)
                    for grad in word_grads
                ]
            )
            weight_grads[:, -1] = 0
            return [
                weight_grads + l2 * weights,
                residuals.sum(axis=1),
                expected_counts - observed_counts + l2 * model.transitions,
            ]

        parameters = [weights, bias, model.transitions]
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        for epoch in range(1, EPOCHS + 1):
            for param, (first_moment, second_moment), grad in zip(
                parameters, moments, compute_gradients(), strict=True
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.1 * (grad**2 - second_moment)
                step_size = (
                    LEARNING_RATE * (1 - epoch / (EPOCHS + 1)) / np.sqrt(1 - 0.9**epoch)
                )
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return model
