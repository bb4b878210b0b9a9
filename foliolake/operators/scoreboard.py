"""Per-task top-k cosine similarity search for a set of questions over a stream of chunk batches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from foliolake.operators.matrices import BLOCK_ROWS, VectorBlock, iter_vector_blocks

# Rounding in a matrix product varies by position, so candidates this close to the cutoff are also rescored pairwise.
SCORE_TOLERANCE = 1e-9
MIN_SCORE_SENTINEL = -2.0


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. See ``retrieve_top_k`` for a description of the fields."""

    k: int
    eps: float
    width: int
    within: str | None

    def best_matches(
        self, questions: pa.Table, chunks: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` chunks per question, adding ``score`` and ``question_id`` and dropping the embedding."""
        question_blocks = list(
            iter_vector_blocks(
                questions.to_batches(), self.width, keep_zero=self.eps > 0
            )
        )
        if not question_blocks:
            return
        batches, matrices, norms = zip(*question_blocks, strict=True)
        accumulator = _TopKAccumulator(
            self,
            VectorBlock(
                pa.concat_batches(batches), np.vstack(matrices), np.concatenate(norms)
            ),
        )
        for block in iter_vector_blocks(chunks, self.width, keep_zero=self.eps > 0):
            accumulator.offer(block)
        yield from accumulator.leaders()


class _TopKAccumulator:
    """Tracks each question's current top-k chunks and the score threshold for new candidates."""

    def __init__(self, config: SearchConfig, questions: VectorBlock):
        self._search, self._questions = config, questions
        self._best: pa.Table | None = None
        self._floors = np.full(len(questions.matrix), MIN_SCORE_SENTINEL)
        self._askers_by_value = defaultdict(list)
        if config.within:
            for question_index, values in enumerate(
                questions.rows[config.within].to_pylist()
            ):
                for value in set(values or []) - {None}:
                    self._askers_by_value[value].append(question_index)

    def offer(self, chunks: VectorBlock) -> None:
        """Score a block of chunks and merge its candidates into the current top k."""
        question_indices, chunk_indices = self._contenders(chunks)
        if not len(question_indices):
            return
        candidates = pa.table(chunks.rows.drop_columns("embedding").take(chunk_indices))
        candidates = candidates.append_column(
            "score", [self._exact_scores(question_indices, chunks, chunk_indices)]
        )
        candidates = candidates.append_column("_asker", [question_indices])
        self._keep_best(
            candidates
            if self._best is None
            else pa.concat_tables([self._best, candidates])
        )

    def leaders(self) -> list[pa.RecordBatch]:
        """Return the current top-k matches, each with its ``question_id``."""
        if self._best is None:
            return []
        question_ids = self._questions.rows["question_id"].take(self._best["_asker"])
        return (
            self._best.drop_columns("_asker")
            .append_column("question_id", question_ids)
            .to_batches()
        )

    def _allowed(self, chunks: VectorBlock) -> np.ndarray:
        """Return a boolean mask of the (question, chunk) pairs that pass the ``within`` filter."""
        if not self._search.within:
            return np.ones((len(self._floors), 1), bool)
        values = chunks.rows[self._search.within].dictionary_encode(
            null_encoding="encode"
        )
        value_mask = np.zeros((len(self._floors), len(values.dictionary)), bool)
        for value_index, value in enumerate(values.dictionary.to_pylist()):
            value_mask[self._askers_by_value.get(value, []), value_index] = True
        return value_mask[:, values.indices.to_numpy()]

    def _contenders(self, chunks: VectorBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the question and chunk indices of top-k candidates, selected with a single matrix product."""
        allowed = self._allowed(chunks)
        eps = self._search.eps
        active = np.flatnonzero(allowed.any(axis=1))
        norm_products = np.outer(
            self._questions.norms[active] + eps, chunks.norms + eps
        )
        approx_scores = np.where(
            allowed[active],
            self._questions.matrix[active] @ chunks.matrix.T / norm_products,
            -np.inf,
        )
        kth = -min(self._search.k, len(chunks.matrix))
        cutoffs = np.maximum(
            np.partition(approx_scores, kth, axis=1)[:, kth], self._floors[active]
        )
        row_indices, chunk_indices = np.nonzero(
            approx_scores >= cutoffs[:, None] - SCORE_TOLERANCE
        )
        return active[row_indices], chunk_indices

    def _exact_scores(
        self,
        question_indices: np.ndarray,
        chunks: VectorBlock,
        chunk_indices: np.ndarray,
    ) -> np.ndarray:
        """Compute each pair's cosine similarity, summing in a fixed order so that equal vectors tie exactly."""
        questions, eps = self._questions, self._search.eps
        batch_slices = [
            slice(start, start + BLOCK_ROWS)
            for start in range(0, len(question_indices), BLOCK_ROWS)
        ]
        dots = [
            (
                questions.matrix[question_indices[s]] * chunks.matrix[chunk_indices[s]]
            ).sum(axis=1)
            for s in batch_slices
        ]
        return np.concatenate(dots) / (
            (questions.norms[question_indices] + eps)
            * (chunks.norms[chunk_indices] + eps)
        )

    def _keep_best(self, matches: pa.Table) -> None:
        ranked = matches.sort_by(
            [
                ("_asker", "ascending"),
                ("score", "descending"),
                ("chunk_id", "ascending"),
            ]
        )
        question_indices = ranked["_asker"].to_numpy()
        ranks = (
            np.arange(len(question_indices))
            - np.searchsorted(question_indices, question_indices)
            + 1
        )
        is_kth = ranks == self._search.k
        self._floors[question_indices[is_kth]] = ranked["score"].to_numpy()[is_kth]
        self._best = ranked.filter(ranks <= self._search.k)
