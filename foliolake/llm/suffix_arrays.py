"""Executor-side helpers for substring deduplication: suffix arrays, longest previous factors and minimizers."""

from __future__ import annotations

import numpy as np

from foliolake.llm.strings import HASH_BASE


def prefix_ranks(data: np.ndarray, depth: int) -> list[np.ndarray]:
    """Rank suffixes by prefix doubling. Table ``j`` ranks the first ``2 ** j`` bytes; the last covers ``depth``."""
    rank_tables = [np.concatenate((data, np.zeros(2 * depth, np.uint8)))]
    width = 1
    while width < depth:
        ranks = rank_tables[-1].astype(np.uint64)
        keys = ranks << np.uint64(min(8 * width, 32))
        keys[:-width] |= ranks[width:]
        if width >= 4:
            order = np.argsort(keys)
            sorted_keys = keys[order]
            keys[order] = np.concatenate(
                ([0], np.cumsum(sorted_keys[1:] != sorted_keys[:-1]))
            )
        rank_tables.append(keys.astype(np.uint32))
        width *= 2
    return rank_tables


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's nearest previous smaller value, or -1. Values must be distinct."""
    # Sparse table: level j holds the minimum of the 2 ** j values ending at each index. A sentinel bounds the search.
    minima = [np.concatenate(([-1], values)).astype(np.int32)]
    while 2 ** len(minima) <= len(values):
        width = 2 ** (len(minima) - 1)
        next_level = minima[-1].copy()
        np.minimum(minima[-1][width:], minima[-1][:-width], out=next_level[width:])
        minima.append(next_level)
    result = np.arange(len(values))
    pending_idx = np.flatnonzero(minima[0][:-1] > values)
    positions = pending_idx.copy()
    pending_values = values[pending_idx]
    for level in reversed(range(len(minima))):
        positions -= (minima[level].take(positions) > pending_values) << level
    result[pending_idx] = positions
    return result - 1


def _common_prefix_lengths(
    rank_tables: list[np.ndarray], a: np.ndarray, b: np.ndarray, depth: int
) -> np.ndarray:
    lengths = np.full(len(a), depth)
    mismatch_idx = np.flatnonzero(rank_tables[-1].take(a) != rank_tables[-1].take(b))
    a = a[mismatch_idx]
    b = b[mismatch_idx]
    lcp = np.zeros(len(mismatch_idx), np.int64)
    for level in reversed(range(len(rank_tables) - 1)):
        lcp += (
            rank_tables[level].take(a + lcp) == rank_tables[level].take(b + lcp)
        ) << level
    lengths[mismatch_idx] = np.minimum(lcp, depth)
    return lengths


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length (capped at ``depth``) and index in ``starts`` of each suffix's longest earlier match.

    In suffix order, the best earlier match is the nearest suffix on either side that starts earlier (Crochemore
    and Ilie, 2008). ``starts`` must be ascending, and each offset must be followed by at least ``depth`` bytes.
    """
    rank_tables = prefix_ranks(data, depth)
    suffix_array = np.argsort(
        rank_tables[-1][starts].astype(np.int64) << 32 | np.arange(len(starts))
    )
    prev_smaller_idx = previous_smaller(suffix_array)
    next_smaller_idx = len(starts) - 1 - previous_smaller(suffix_array[::-1])[::-1]
    lengths = np.zeros(len(starts), np.int64)
    sources = np.full(len(starts), -1)
    for neighbour in (prev_smaller_idx, next_smaller_idx):
        in_bounds = (neighbour >= 0) & (neighbour < len(starts))
        current = suffix_array[in_bounds]
        earlier = suffix_array[neighbour[in_bounds]]
        lcp = _common_prefix_lengths(
            rank_tables, starts[current], starts[earlier], depth
        )
        is_longer = lcp > lengths[current]
        lengths[current[is_longer]], sources[current[is_longer]] = (
            lcp[is_longer],
            earlier[is_longer],
        )
    return lengths, sources


def ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` bytes by repeatedly doubling the hashed width."""
    hashes = (data + np.uint64(1)) * np.uint64(HASH_BASE)
    width = 1
    while width < length:
        step = min(width, length - width)
        mixed = hashes[:-step] >> np.uint64(29)
        mixed ^= hashes[:-step]
        mixed *= np.uint64(HASH_BASE)
        mixed += hashes[step:]
        hashes, width = mixed, width + step
    return hashes


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
