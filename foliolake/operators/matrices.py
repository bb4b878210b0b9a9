"""Moving vectors between Arrow batches and NumPy inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows per matrix; at 1,024 doubles each, a block takes 8 MB.
BLOCK_ROWS = 1024


class VectorBlock(NamedTuple):
    """Some rows, their vectors as a matrix of doubles, and the length of each."""

    rows: pa.RecordBatch
    matrix: np.ndarray
    norms: np.ndarray


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """An Arrow column of lists of ``width`` numbers as a matrix of doubles; a null value becomes NaN."""
    return np.asarray(pc.list_flatten(vectors)).astype(np.float64).reshape(-1, width)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """The Euclidean length of each row. Equal rows get equal lengths wherever they stand."""
    return np.sqrt(np.square(matrix).sum(axis=1))


def iter_vector_blocks(
    batches: Iterable[pa.RecordBatch], width: int, keep_zero: bool = False
) -> Iterator[VectorBlock]:
    """Yield the rows with a usable ``embedding`` in blocks.

    Usable means ``width`` finite values that, unless ``keep_zero`` is set, aren't all zero.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(start, BLOCK_ROWS)
            rows = rows.filter(pc.equal(pc.list_value_length(rows["embedding"]), width))
            matrix = as_matrix(rows["embedding"], width)
            norms = row_norms(matrix)
            usable = np.isfinite(norms) & (keep_zero | (norms > 0))
            if not usable.all():
                rows = rows.filter(usable)
                matrix = matrix[usable]
                norms = norms[usable]
            if rows.num_rows:
                yield VectorBlock(rows, matrix, norms)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of ``matrix`` as an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
