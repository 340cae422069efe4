"""Plan which piece lengths to pack into each training sequence, using only the length histogram.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The problem has
one row per length and one column per combination, so its size does not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Pack(NamedTuple):
    """A packing pattern for ``repeats`` sequences, each with one piece per entry in ``lengths``."""

    lengths: tuple[int, ...]
    repeats: int
    solved: bool


def plan_packs(histogram: np.ndarray, depth: int) -> list[Pack]:
    """Plan packs that use exactly ``histogram[n]`` pieces of each length ``n``, from 1 to a window.

    Combinations of up to ``depth`` lengths that exactly fill a window get their repeat counts from
    a non-negative least-squares (NNLS) fit, rounded and capped by the available pieces. The
    remaining pieces are packed greedily.
    """
    window = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    combinations = list(_exact_fit_combinations(window, depth, window, remaining > 0))
    padded = np.array([c + (0,) * (depth - len(c)) for c in combinations], int).reshape(
        -1, depth
    )
    repeats = np.rint(solve_repeats(padded, remaining)).astype(np.int64)
    packs = [
        _allocate_pack(remaining, combinations[i], int(repeats[i]), solved=True)
        for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]
    ]
    while remaining.any():
        lengths = _pack_longest_first(remaining)
        packs.append(
            _allocate_pack(remaining, lengths, int(remaining.max()), solved=False)
        )
    return [pack for pack in packs if pack.repeats]


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat count of each combination that best fits the histogram.

    Each row of ``combinations`` is a zero-padded list of lengths. Uses the Lawson-Hanson active-set
    method. Residuals are weighted by length, because short leftover pieces are easy to pack.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    target = weights * histogram
    tolerance = 1e-9 * target.max()
    selected, coeffs = np.zeros(0, int), np.zeros(0)
    columns = np.zeros((0, len(histogram)))
    gram = np.zeros((0, 0))
    for _ in range(3 * len(combinations)):
        neg_gradient = (weights * (target - coeffs @ columns))[combinations.T].sum(
            axis=0
        )
        best_idx = neg_gradient.argmax()
        if neg_gradient[best_idx] <= tolerance or best_idx in selected:
            break
        column = weights * np.bincount(combinations[best_idx], minlength=len(histogram))
        selected = np.append(selected, best_idx)
        coeffs = np.append(coeffs, 0)
        columns = np.vstack([columns, column])
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns @ column
        while (unconstrained := np.linalg.solve(gram, columns @ target)).min(
            initial=0
        ) < 0:
            # Step towards the unconstrained solution until a coefficient hits zero, then drop it.
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = coeffs[infeasible] / (
                coeffs[infeasible] - unconstrained[infeasible]
            )
            keep_mask = np.arange(len(selected)) != infeasible[step_sizes.argmin()]
            coeffs = np.maximum(
                coeffs + step_sizes.min() * (unconstrained - coeffs), 0
            )[keep_mask]
            selected = selected[keep_mask]
            columns = columns[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        coeffs = unconstrained
    return np.bincount(selected, coeffs, len(combinations))


def _exact_fit_combinations(
    capacity: int, depth: int, max_length: int, is_available: np.ndarray
) -> Iterator[tuple[int, ...]]:
    """Yield each descending tuple of up to ``depth`` available lengths that sum to ``capacity``."""
    if capacity == 0:
        yield ()
        return
    for length in range(min(capacity, max_length), (capacity - 1) // depth, -1):
        if is_available[length]:
            for rest in _exact_fit_combinations(
                capacity - length, depth - 1, length, is_available
            ):
                yield length, *rest


def _pack_longest_first(remaining: np.ndarray) -> tuple[int, ...]:
    """Fill one window greedily, always adding the longest remaining piece that fits."""
    lengths: list[int] = []
    capacity = len(remaining) - 1
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_pieces = min(capacity // length, int(remaining[length]))
        lengths += [length] * n_pieces
        capacity -= length * n_pieces
    return tuple(lengths)


def _allocate_pack(
    remaining: np.ndarray, lengths: tuple[int, ...], max_repeats: int, solved: bool
) -> Pack:
    """Allocate up to ``max_repeats`` sequences, deducting their pieces from ``remaining`` in place."""
    unique_lengths, counts = np.unique(lengths, return_counts=True)
    repeats = min(max_repeats, int((remaining[unique_lengths] // counts).min()))
    remaining[unique_lengths] -= repeats * counts
    return Pack(lengths, repeats, solved)
