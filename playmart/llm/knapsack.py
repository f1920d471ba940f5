"""Bounded knapsack selection of document counts per length to meet a total length budget."""

from __future__ import annotations

import numpy as np

MAX_WIDENED_RESERVE = 1 << 18


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each length to select to meet ``budget``.

    ``lengths`` must be ascending, and ``counts`` gives the documents available at each length.

    Most of the budget is filled by sampling every length at the same rate, which preserves the
    length distribution. Only a reserve of about twice the maximum length is solved by dynamic
    programming, so the DP table does not grow with the corpus. If there is no exact fit, the
    reserve is increased until it reaches the budget or ``MAX_WIDENED_RESERVE``.
    """
    reserve = 2 * int(lengths[-1])
    while True:
        fraction = max(budget - reserve, 0) / int(lengths @ counts)
        # Rounding cumulative counts keeps the total error below the maximum document length.
        cumulative_counts = np.floor(
            np.cumsum(counts) * fraction + rng.random()
        ).astype(np.int64)
        selected = np.diff(cumulative_counts, prepend=0)
        selected += nearest_sum(
            lengths, counts - selected, budget - int(lengths @ selected), rng
        )
        if lengths @ selected == budget or reserve >= min(budget, MAX_WIDENED_RESERVE):
            return selected
        reserve *= 4


def nearest_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve a bounded knapsack for the total closest to ``budget``; ties go to the lower total."""
    limit = budget + min(budget, int(lengths.max()))
    items = _binary_split_counts(np.minimum(counts, limit // lengths))
    rng.shuffle(items)

    reachable = np.zeros(limit + 1, bool)
    backpointers = np.zeros(limit + 1, np.int32)
    reachable[0] = True
    for item_idx, (length_idx, size) in enumerate(items):
        if reachable[budget]:
            break
        weight = size * lengths[length_idx]
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, item_idx

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        length_idx, size = items[backpointers[total]]
        selected[length_idx] += size
        total -= size * lengths[length_idx]
    return selected


def _binary_split_counts(counts: np.ndarray) -> list[tuple[int, int]]:
    """Split each count into items of size 1, 2, 4, ... whose subsets sum to any smaller count."""
    items = []
    for length_idx, remaining in enumerate(counts.tolist()):
        size = 1
        while remaining:
            items.append((length_idx, min(size, remaining)))
            remaining -= min(size, remaining)
            size *= 2
    return items
