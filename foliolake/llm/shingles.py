"""Executor-side helpers for the Jaccard similarity join: shingling, set partitioning and exact intersections."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from foliolake.llm.corpus import Columns
from foliolake.llm.strings import (
    Strings,
    Words,
    lengths_to_bounds,
    is_visible,
    parent_indices,
    concat_ranges,
    extend_hashes,
    mix64,
)

# Maximum number of indicator matrix cells per multiplication block.
MATRIX_CELLS = 2**22


def _lower_ascii(character: str) -> str:
    return character.lower() if character.isascii() else character


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    words = Words.split(Strings.of(texts), is_visible)
    encoded_words = (
        words.vocabulary.translate(_lower_ascii)
        .to_binary()
        .to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded_words), np.uint64, len(encoded_words)
    )

    # Zero-pad short texts so each produces one shingle, distinct from any full-width shingle.
    bounds = lengths_to_bounds(
        np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    )
    padded = np.zeros(bounds[-1] + width - 1, np.uint64)
    padded[concat_ranges(bounds[:-1], words.counts)] = word_hashes[words.ids]
    hashes = padded[: bounds[-1]]
    for offset in range(1, width):
        hashes = extend_hashes(hashes, padded[offset : offset + bounds[-1]])

    sets = []
    for start, end in zip(
        bounds[:-1], np.maximum(bounds[1:] - width + 1, bounds[:-1]), strict=True
    ):
        sorted_hashes = np.sort(hashes[start:end])
        sets.append(
            np.concatenate(
                (
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                )
            )
        )
    return sets


def unpack_sets(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Deserialize shingle sets from a binary column."""
    return [np.frombuffer(packed, np.uint64) for packed in column.to_pylist()]


@dataclass(frozen=True)
class Partitioning:
    """Scheme for partitioning sets into comparable segments, given a Jaccard threshold of ``percent``.

    Sets are bucketed into size bands. A pair is compared in the smaller set's band, so each set is indexed in its
    own band and at most the one below. All sets in a band hash their shingles into the same number of segments.
    """

    percent: int

    @property
    def band_tops(self) -> np.ndarray:
        """The inclusive upper bound of each size band."""
        upper_bounds = [1]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                max(
                    (upper_bounds[-1] + 1) * 3 // 2,
                    (upper_bounds[-1] + 1) * 100 // self.percent,
                )
            )
        return np.array(upper_bounds)

    def probes_needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of each size and a similar set, plus one."""
        return sizes * (100 - self.percent) // self.percent + 1

    def signatures(self, sets: list[np.ndarray], deletions: bool) -> Columns:
        """Build index entries by hashing each segment and, if ``deletions`` is set, its single-deletion variants.

        ``row`` is the index of the set and ``bands`` is the number of bands it is indexed in. ``segments`` and
        ``needed`` are its segment count and required probe count in the current band.
        """
        upper_bounds = self.band_tops
        sizes = np.array([len(members) for members in sets], np.int64)
        min_band = np.searchsorted(upper_bounds, -(-sizes * self.percent // 100))
        n_bands = np.where(
            sizes > 0, np.searchsorted(upper_bounds, sizes) - min_band + 1, 0
        )
        row = parent_indices(lengths_to_bounds(n_bands))
        band = concat_ranges(min_band, n_bands)
        # Add a few extra segments so probing can skip those that are empty or contain only boilerplate.
        n_segments = self.probes_needed(upper_bounds[band]) * 11 // 10 + 2
        slot_bounds = lengths_to_bounds(n_segments)
        slot_to_entry = parent_indices(slot_bounds)
        segment_ids = np.arange(slot_bounds[-1]) - slot_bounds[slot_to_entry]

        shingles = np.concatenate(
            [np.empty(0, np.uint64), *(sets[index] for index in row)]
        )
        shingle_to_entry = parent_indices(lengths_to_bounds(sizes[row]))
        shingle_to_slot = slot_bounds[shingle_to_entry] + (
            (shingles >> np.uint64(33)).astype(np.int64) * n_segments[shingle_to_entry]
            >> 31
        )
        mixed_hashes = mix64(shingles)
        signature = extend_hashes(mix64(band[slot_to_entry]), segment_ids)
        np.add.at(signature, shingle_to_slot, mixed_hashes)

        slots = np.arange(len(signature))
        if deletions:
            signature = np.concatenate(
                (signature, signature[shingle_to_slot] - mixed_hashes)
            )
            slots = np.concatenate((slots, shingle_to_slot))
        entry_columns = {
            "row": row,
            "size": sizes[row],
            "bands": n_bands[row],
            "band": band,
            "segments": n_segments,
            "needed": self.probes_needed(np.minimum(sizes[row], upper_bounds[band])),
        }
        return {
            "signature": signature.view(np.int64),
            "whole": np.arange(len(slots)) < len(segment_ids),
            "segment": segment_ids[slots],
            **{
                name: values[slot_to_entry[slots]]
                for name, values in entry_columns.items()
            },
        }


def intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every (left, right) pair of sets by multiplying indicator matrices."""
    vocabulary = np.sort(np.concatenate(min(left, right, key=len)))

    def to_coo_indices(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        shingles = np.concatenate(sets)
        column_indices = np.minimum(
            np.searchsorted(vocabulary, shingles), len(vocabulary) - 1
        )
        is_match = vocabulary[column_indices] == shingles
        return (
            parent_indices(lengths_to_bounds([len(members) for members in sets]))[
                is_match
            ],
            column_indices[is_match],
        )

    (left_rows, left_columns), (right_rows, right_columns) = to_coo_indices(
        left
    ), to_coo_indices(right)
    is_shared = (
        np.bincount(left_columns, minlength=len(vocabulary))
        * np.bincount(right_columns, minlength=len(vocabulary))
        > 0
    )
    rows = np.concatenate((left_rows, right_rows + len(left)))
    columns = np.concatenate((left_columns, right_columns))
    rows = rows[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]

    counts = np.zeros((len(left), len(right)), np.int64)
    n_columns = int(is_shared.sum())
    block_size = MATRIX_CELLS // (len(left) + len(right))
    for block_start in range(0, n_columns, block_size):
        in_block = (columns >= block_start) & (columns < block_start + block_size)
        matrix = np.zeros(
            (len(left) + len(right), min(block_size, n_columns - block_start)),
            np.float32,
        )
        matrix[rows[in_block], columns[in_block] - block_start] = 1
        counts += (matrix[: len(left)] @ matrix[len(left) :].T).astype(np.int64)
    return counts


def spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to at most one (node, root) edge per node, preserving its connected components."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]
