"""Sequence packing plans computed from a length histogram alone (Krell et al., 2021).

All length combinations that fill the window are enumerated up to a maximum depth. Non-negative
least squares finds the repeat counts that best match the histogram. The counts are rounded, and the
remaining pieces are packed greedily. Time and memory depend on the window size, not the data size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

LENGTH_CLASSES = 256


@dataclass(frozen=True)
class PackingPattern:
    """The piece lengths packed into one sequence, and the number of such sequences."""

    lengths: tuple[int, ...]
    repeats: int
    is_residual: bool


def plan_packing(histogram: np.ndarray, max_depth: int = 3) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[n]`` pieces of each length n.

    The histogram's last index is the window size. For the least-squares step, adjacent lengths are
    grouped into at most ``LENGTH_CLASSES`` bins, and each length is rounded up to its bin's maximum.
    A combination has at most ``max_depth`` pieces.
    """
    remaining = np.array(histogram, np.int64)
    window = len(remaining) - 1
    n_bins = min(window, LENGTH_CLASSES)
    bin_by_length = -(-np.arange(window + 1) * n_bins // window)
    lengths_by_bin = [
        np.flatnonzero(bin_by_length == index) for index in range(n_bins + 1)
    ]

    combinations = list(integer_partitions(n_bins, max_depth, n_bins))
    packing_matrix = np.zeros((len(combinations), n_bins + 1))
    for row, combination in zip(packing_matrix, combinations):
        np.add.at(row, list(combination), 1)
    repeats = np.rint(
        nonnegative_least_squares(packing_matrix, np.bincount(bin_by_length, remaining))
    ).astype(np.int64)

    patterns = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        slots = [lengths_by_bin[bin_index] for bin_index in combinations[index]]
        pending_repeats = int(repeats[index])
        while pending_repeats and (lengths := _pick_longest_lengths(slots, remaining)):
            patterns.append(
                PackingPattern(
                    lengths,
                    _consume_lengths(remaining, lengths, pending_repeats),
                    is_residual=False,
                )
            )
            pending_repeats -= patterns[-1].repeats
    while remaining.any():
        lengths = _greedy_fill(remaining)
        patterns.append(
            PackingPattern(
                lengths,
                _consume_lengths(remaining, lengths, remaining.max()),
                is_residual=True,
            )
        )
    return patterns


def integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield non-increasing partitions of ``total`` into at most ``max_parts`` parts <= ``max_value``."""
    if total == 0:
        yield ()
    elif max_parts:
        for first in range(min(total, max_value), (total - 1) // max_parts, -1):
            for rest in integer_partitions(total - first, max_parts - 1, first):
                yield first, *rest


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``||x @ matrix - target||`` (Lawson and Hanson, 1974).

    The active-set method gives a sparse solution, which matters here: thousands of tiny counts
    would all round to zero.
    """
    active, values = np.zeros(0, int), np.zeros(0)
    tolerance = 1e-9 * max(np.abs(target).max(), 1)
    for _ in range(20 * len(target)):
        neg_gradient = matrix @ (target - values @ matrix[active])
        neg_gradient[active] = 0
        if neg_gradient.max() <= tolerance:
            break
        active = np.append(active, neg_gradient.argmax())
        values = np.append(values, 0)
        while True:
            active_rows = matrix[active]
            unconstrained = np.linalg.solve(
                active_rows @ active_rows.T + 1e-12 * np.eye(len(active)),
                active_rows @ target,
            )
            infeasible = np.flatnonzero(unconstrained < 0)
            if not len(infeasible):
                values = unconstrained
                break
            steps = values[infeasible] / (
                values[infeasible] - unconstrained[infeasible]
            )
            keep_mask = np.arange(len(active)) != infeasible[steps.argmin()]
            active = active[keep_mask]
            values = (values + steps.min() * (unconstrained - values)).clip(0)[
                keep_mask
            ]
    solution = np.zeros(len(matrix))
    solution[active] = values
    return solution


def _pick_longest_lengths(
    slots: Sequence[np.ndarray], remaining: np.ndarray
) -> tuple[int, ...]:
    """Return the longest available length for each slot, or ``()`` if any slot cannot be filled."""
    remaining, lengths = remaining.copy(), []
    for slot in slots:
        available = slot[remaining[slot] > 0]
        if not len(available):
            return ()
        lengths.append(int(available[-1]))
        remaining[available[-1]] -= 1
    return tuple(lengths)


def _greedy_fill(remaining: np.ndarray) -> tuple[int, ...]:
    """Fill a sequence longest piece first, preferring one or two pieces that complete it exactly."""
    remaining, capacity, lengths = remaining.copy(), len(remaining) - 1, []
    while len(candidates := np.flatnonzero(remaining[: capacity + 1])):
        gaps = capacity - candidates
        exact_fits = candidates[(gaps == 0) | (remaining[gaps] > (gaps == candidates))]
        length = int(exact_fits[-1] if lengths and len(exact_fits) else candidates[-1])
        lengths.append(length)
        remaining[length] -= 1
        capacity -= length
    return tuple(lengths)


def _consume_lengths(
    remaining: np.ndarray, lengths: Sequence[int], max_repeats: int
) -> int:
    """Subtract ``lengths`` from ``remaining`` in place up to ``max_repeats`` times; return the count."""
    required = Counter(lengths)
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // count for length, count in required.items()),
        )
    )
    for length, count in required.items():
        remaining[length] -= count * repeats
    return repeats
