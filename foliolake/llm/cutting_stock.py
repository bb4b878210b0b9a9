"""Solve the cutting-stock problem on a histogram of sizes by column generation (Gilmore and Gomory, 1961).

``demand[i]`` items of size ``i + 1`` are packed into bins of capacity ``len(demand)``. A pattern gives the number of
items of each size in one bin. Running time depends on the number of sizes, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

# Stop once the bin count is within this relative gap of the lower bound.
OPTIMALITY_GAP = 1e-3
# Iteration limit. The patterns still cover every item if the search stops early.
MAX_PRICING_ROUNDS = 200
# The dual prices oscillate. Smoothing them towards the best duals so far generates far fewer patterns.
DAMPING = 0.9
POOL_PER_SIZE = 3
EPSILON = 1e-7

Pattern = tuple[int, ...]


def _max_bins(pattern: np.ndarray, item_counts: np.ndarray) -> int:
    return int((item_counts[pattern > 0] // pattern[pattern > 0]).min())


def price_patterns(values: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack pricing problem. Row ``i`` is the best pattern with an item of size ``i + 1``."""
    capacity = len(values)
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, capacity))
    for bin_size in range(1, capacity + 1):
        candidate_values = values[:bin_size] + best_values[bin_size - 1 :: -1]
        item = int(candidate_values.argmax())
        if candidate_values[item] > best_values[bin_size - 1]:
            best_values[bin_size], best_patterns[bin_size] = (
                candidate_values[item],
                best_patterns[bin_size - item - 1],
            )
            best_patterns[bin_size, item] += 1
        else:
            best_values[bin_size], best_patterns[bin_size] = (
                best_values[bin_size - 1],
                best_patterns[bin_size - 1],
            )
    return best_patterns[capacity - 1 :: -1] + np.eye(capacity)


def first_fit_decreasing(demand: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield patterns and their bin counts, always packing the largest remaining item that fits."""
    remaining = demand.copy()
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_capacity = len(remaining)
        while (
            candidates := np.flatnonzero((remaining - pattern)[:free_capacity])
        ).size:
            item = candidates[-1]
            pattern[item] = min(remaining[item], free_capacity // (item + 1))
            free_capacity -= pattern[item] * (item + 1)
        n_bins = _max_bins(pattern, remaining)
        remaining -= n_bins * pattern
        yield pattern, n_bins


def solve_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation for the fewest bins, returning patterns (as rows) and their fractional bin counts.

    Uses the revised simplex method, starting from one pattern per size plus the first-fit decreasing patterns.
    Knapsack pricing generates more candidates; one enters the basis if its value at the current duals exceeds 1.
    """
    capacity = len(demand)
    items_per_bin = capacity // np.arange(1, capacity + 1)
    patterns = np.diag(items_per_bin).astype(float)
    basis_inverse = np.diag(1 / items_per_bin)
    # Perturb the demand for every size to prevent cycling on degenerate solutions.
    bin_counts = basis_inverse @ (
        demand + np.random.default_rng(0).uniform(1e-6, 2e-6, capacity)
    )
    duals = basis_inverse.sum(axis=0)
    pool = np.vstack(
        [patterns, *(pattern for pattern, _ in first_fit_decreasing(demand))]
    )
    # No pattern's value exceeds 1 at feasible duals, so they give a lower bound on the number of bins.
    feasible_duals = np.arange(1, capacity + 1) / capacity
    for _ in range(MAX_PRICING_ROUNDS):
        if duals @ demand <= (1 + OPTIMALITY_GAP) * (feasible_duals @ demand):
            break
        smoothed_duals = np.where(
            demand > 0, DAMPING * feasible_duals + (1 - DAMPING) * duals, 0
        )
        new_patterns = price_patterns(smoothed_duals)[demand > 0]
        feasible_duals = max(
            feasible_duals,
            smoothed_duals / (new_patterns @ smoothed_duals).max(),
            key=demand.dot,
        )
        pool = np.vstack(
            (
                new_patterns,
                pool[np.argsort(-(pool @ smoothed_duals))[: POOL_PER_SIZE * capacity]],
            )
        )
        for _ in range(capacity):
            pattern_values = pool @ duals
            entering = int(pattern_values.argmax())
            if pattern_values[entering] <= 1 + EPSILON:
                break
            direction = basis_inverse @ pool[entering]
            ratios = np.where(
                direction > EPSILON, bin_counts / np.maximum(direction, EPSILON), np.inf
            )
            leaving = int(ratios.argmin())
            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            bin_counts = np.maximum(bin_counts - ratios[leaving] * direction, 0)
            duals -= (pattern_values[entering] - 1) * pivot_row
            basis_inverse[leaving], bin_counts[leaving], patterns[leaving] = (
                pivot_row,
                ratios[leaving],
                pool[entering],
            )
    return patterns.astype(np.int64), bin_counts


def plan_bins(demand: np.ndarray) -> dict[Pattern, int]:
    """Return bin counts per pattern that meet the demand exactly. Each pattern is a tuple of item sizes.

    The fractional solution is rounded down, then up where enough items remain, largest fractional part first.
    The few remaining items are packed with first-fit decreasing.
    """
    remaining = demand.astype(np.int64)
    plan: Counter[Pattern] = Counter()

    def allocate_bins(pattern: np.ndarray, requested_bins: float) -> None:
        if n_bins := min(int(requested_bins), _max_bins(pattern, remaining)):
            plan[
                tuple(np.repeat(np.arange(1, len(remaining) + 1), pattern).tolist())
            ] += n_bins
            remaining[:] -= n_bins * pattern

    patterns, bin_counts = solve_relaxation(demand)
    for pattern, n_bins in zip(patterns, bin_counts, strict=True):
        allocate_bins(pattern, n_bins)
    for index in np.argsort(-(bin_counts % 1), kind="stable"):
        allocate_bins(patterns[index], round(bin_counts[index] % 1))
    for pattern, n_bins in first_fit_decreasing(remaining):
        allocate_bins(pattern, n_bins)
    return dict(plan)
