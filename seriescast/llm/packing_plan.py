"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

Lengths are binned, and every pattern that fills a sequence with a few bins is enumerated. The repeat count of each
pattern is fitted to the histogram and rounded down. Residual pieces are packed with best-fit decreasing. Runtime and
plan size depend on the sequence capacity, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

N_BINS = 64
MAX_PATTERN_DEPTH = 4


class SequenceGroup(NamedTuple):
    """Sequences that share a layout. ``content`` lists ``(length, count)`` pairs of pieces in placement order."""

    free: int
    n_sequences: int
    content: tuple[tuple[int, int], ...]


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[SequenceGroup]:
    """Return sequence groups that hold exactly ``histogram[length]`` pieces of each length from 1 to ``capacity``."""
    length_counts = np.zeros(capacity + 1, np.int64)
    length_counts[list(histogram)] = list(histogram.values())
    n_bins = min(N_BINS, capacity)
    length_to_bin = np.rint(np.arange(capacity + 1) * n_bins / capacity).astype(int)
    groups = []
    for pattern, repeats in fit_patterns(np.bincount(length_to_bin, length_counts)):
        groups += _allocate_pattern(pattern, repeats, length_counts, length_to_bin)
    return _pack_residuals(groups, length_counts)


def enumerate_patterns(
    total: int, max_depth: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield the integer partitions of ``total`` into at most ``max_depth`` descending parts no larger than ``max_part``."""
    if total == 0:
        yield ()
    elif max_depth * max_part >= total:
        for first in range(min(total, max_part), 0, -1):
            yield from (
                (first, *rest)
                for rest in enumerate_patterns(total - first, max_depth - 1, first)
            )


def fit_patterns(bin_counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Return ``(pattern, repeats)`` pairs fitted to the piece count of each bin. Bin 0 is left for filling gaps."""
    n_bins = len(bin_counts) - 1
    candidates = list(enumerate_patterns(n_bins, MAX_PATTERN_DEPTH, n_bins))
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=n_bins + 1) for pattern in candidates], float
    ).T
    # Weight longer bins more heavily, because long residual pieces are harder to pack than short ones.
    weights = np.sqrt(np.arange(n_bins + 1))
    repeats = np.floor(
        nnls(packing_matrix * weights[:, None], bin_counts * weights) + 1e-6
    )
    return [(candidates[i], int(repeats[i])) for i in np.flatnonzero(repeats)]


def nnls(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize ``||matrix @ x - target||`` subject to ``x >= 0`` using the Lawson-Hanson active-set method."""
    x = np.zeros(matrix.shape[1])
    norms = np.linalg.norm(matrix, axis=0)
    for _ in range(30 * len(target)):
        passive_set = np.flatnonzero(x)
        dual = (target - matrix[:, passive_set] @ x[passive_set]) @ matrix / norms
        dual[passive_set] = 0
        if dual.max() <= 1e-10 * np.linalg.norm(target):
            break
        passive_set = np.append(passive_set, dual.argmax())
        while (
            (solution := np.linalg.lstsq(matrix[:, passive_set], target)[0]) < 0
        ).any():
            step_sizes = np.divide(
                x[passive_set],
                x[passive_set] - solution,
                out=np.full(len(passive_set), np.inf),
                where=solution < 0,
            )
            x[passive_set] += step_sizes.min() * (solution - x[passive_set])
            x[passive_set[step_sizes.argmin()]] = 0
            passive_set = np.delete(passive_set, step_sizes.argmin())
        x[passive_set] = solution
    return x


def _allocate_pattern(
    pattern: tuple[int, ...],
    repeats: int,
    length_counts: np.ndarray,
    length_to_bin: np.ndarray,
) -> Iterator[SequenceGroup]:
    """Assign concrete lengths to a pattern's slots while pieces are available, decrementing ``length_counts`` in place.

    Each slot gets the most frequent remaining length in its bin. The last slot of a multi-slot pattern instead gets the
    longest length that still fits, which compensates for the rounding error from binning.
    """
    capacity = len(length_counts) - 1
    while repeats:
        remaining_counts, free_space, selected_counts = (
            length_counts.copy(),
            capacity,
            Counter(),
        )
        for slot, target_bin in enumerate(pattern, 1):
            candidates = np.flatnonzero(remaining_counts[: free_space + 1])
            if slot < len(pattern) or slot == 1:
                candidates = candidates[length_to_bin[candidates] == target_bin]
                candidates = candidates[
                    np.argsort(remaining_counts[candidates], kind="stable")
                ]
            if not len(candidates):
                break
            length = int(candidates[-1])
            selected_counts[length] += 1
            remaining_counts[length] -= 1
            free_space -= length
        if not selected_counts:
            return
        n_sequences = int(
            min(
                repeats,
                *(length_counts[length] // n for length, n in selected_counts.items()),
            )
        )
        length_counts -= n_sequences * (length_counts - remaining_counts)
        repeats -= n_sequences
        yield SequenceGroup(free_space, n_sequences, tuple(selected_counts.items()))


def _pack_residuals(
    groups: list[SequenceGroup], length_counts: np.ndarray
) -> list[SequenceGroup]:
    """Pack the remaining pieces with best-fit decreasing, filling a whole group of identical sequences at a time."""
    capacity = len(length_counts) - 1
    groups = sorted([*groups, SequenceGroup(capacity, int(length_counts.sum()), ())])
    for length in map(int, np.flatnonzero(length_counts)[::-1]):
        n_remaining = int(length_counts[length])
        while n_remaining:
            group = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(group.free // length, n_remaining)
            n_filled = min(group.n_sequences, n_remaining // per_sequence)
            insort(
                groups,
                SequenceGroup(
                    group.free - per_sequence * length,
                    n_filled,
                    (*group.content, (length, per_sequence)),
                ),
            )
            if n_filled < group.n_sequences:
                insort(groups, group._replace(n_sequences=group.n_sequences - n_filled))
            n_remaining -= n_filled * per_sequence
    return [group for group in groups if group.content]
