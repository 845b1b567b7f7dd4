"""Histogram-based sequence packing: plan which lengths to combine, and how often (Krell et al., 2021)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

Combination = tuple[int, ...]


def plan_combinations(
    histogram: np.ndarray, depth: int, size_classes: int = 256
) -> Counter[Combination]:
    """Return the number of sequences for each combination of lengths, using every item exactly once.

    ``histogram[length]`` counts the items of each length from 1, and its last index is the sequence capacity. With
    lengths rounded up into ``size_classes`` buckets, all combinations of up to ``depth`` sizes that exactly fill a
    sequence are fitted to the histogram by non-negative least squares, and their counts are rounded. Remaining
    items are packed greedily by actual length with no depth limit, first into the fitted sequences' spare capacity.
    """
    window = len(histogram) - 1
    remaining = histogram.copy()
    length_to_size = -(-np.arange(window + 1) * min(size_classes, window) // window)

    def allocate(lengths: Combination, n_requested: int) -> int:
        length_counts = Counter(lengths)
        n_allocated = min(
            [
                n_requested,
                *(
                    int(remaining[length]) // count
                    for length, count in length_counts.items()
                ),
            ]
        )
        for length, count in length_counts.items():
            remaining[length] -= n_allocated * count
        return n_allocated

    fitted_plan: Counter[Combination] = Counter()
    for sizes, n_requested in _fit_combinations(
        np.bincount(length_to_size, weights=histogram), depth
    ):
        while n_requested and (
            lengths := _select_longest_by_size(remaining, length_to_size, sizes)
        ):
            n_allocated = allocate(lengths, n_requested)
            fitted_plan[lengths] += n_allocated
            n_requested -= n_allocated

    plan: Counter[Combination] = Counter()
    for lengths, n_requested in fitted_plan.items():
        while n_requested:
            filler_lengths = _fill_largest_first(remaining, window - sum(lengths))
            n_allocated = allocate(filler_lengths, n_requested)
            plan[lengths + filler_lengths] += n_allocated
            n_requested -= n_allocated
    while lengths := _fill_largest_first(remaining, window):
        plan[lengths] += allocate(lengths, int(remaining.max()))
    return plan


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``||matrix @ x - target||``, using the Lawson-Hanson active-set method.

    The solution has no more positive entries than the matrix has rows, so rounding it introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-8 * np.abs(target).max(initial=1.0)
    for _ in range(3 * len(solution)):
        gradient = np.where(
            active, 0.0, (target - matrix[:, active] @ solution[active]) @ matrix
        )
        if gradient.max() <= tolerance:
            break
        active[gradient.argmax()] = True
        while True:
            columns = matrix[:, active]
            current = solution[active]
            unconstrained = np.linalg.solve(columns.T @ columns, columns.T @ target)
            if (unconstrained >= 0).all():
                break
            step = (
                current[unconstrained < 0]
                / (current - unconstrained)[unconstrained < 0]
            ).min()
            solution[active] = current + step * (unconstrained - current)
            active[active] = (unconstrained >= 0) | (
                solution[active] > 1e-3 * tolerance
            )
            solution[~active] = 0.0
        solution[active] = unconstrained
    return solution


def _fit_combinations(
    histogram: np.ndarray, depth: int
) -> Iterator[tuple[Combination, int]]:
    """Yield the size combinations that best fit the histogram, with their counts, most frequent first."""
    capacity = len(histogram) - 1
    exact_fits = [
        sizes
        for sizes in _enumerate_exact_fits(capacity, capacity, depth)
        if all(histogram[size] for size in sizes)
    ]
    packing_matrix = np.zeros((capacity + 1, len(exact_fits)))
    for column, sizes in enumerate(exact_fits):
        packing_matrix[:, column] = np.bincount(sizes, minlength=capacity + 1)
    fitted_counts = non_negative_least_squares(packing_matrix, histogram)
    for column in np.argsort(-fitted_counts, kind="stable")[
        : np.count_nonzero(fitted_counts)
    ]:
        yield exact_fits[column], round(fitted_counts[column])


def _enumerate_exact_fits(
    capacity: int, max_size: int, depth: int
) -> Iterator[Combination]:
    """Yield each integer partition of ``capacity`` into at most ``depth`` descending sizes of at most ``max_size``."""
    if capacity == 0:
        yield ()
    elif depth:
        for size in range(min(capacity, max_size), (capacity - 1) // depth, -1):
            yield from (
                (size, *rest)
                for rest in _enumerate_exact_fits(capacity - size, size, depth - 1)
            )


def _select_longest_by_size(
    histogram: np.ndarray, length_to_size: np.ndarray, sizes: Combination
) -> Combination:
    """Return the longest available length for each of ``sizes``, or an empty tuple if a size class is exhausted."""
    remaining, lengths = histogram.copy(), []
    for size in sizes:
        available = np.flatnonzero((length_to_size == size) & (remaining > 0))
        if not len(available):
            return ()
        lengths.append(int(available[-1]))
        remaining[available[-1]] -= 1
    return tuple(lengths)


def _fill_largest_first(histogram: np.ndarray, capacity: int) -> Combination:
    available, lengths = np.flatnonzero(histogram), []
    while len(available := available[available <= capacity]):
        length = int(available[-1])
        available = available[:-1]
        count = min(int(histogram[length]), capacity // length)
        lengths += [length] * count
        capacity -= length * count
    return tuple(lengths)
