"""Compute a packing plan (length combinations and their repeat counts) from a length histogram.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination". The problem size
depends only on the maximum sequence length, not on the number of pieces.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

# Lengths are rounded up into at most this many buckets when choosing combinations.
NUM_LENGTH_BUCKETS = 256

Pattern = tuple[tuple[int, ...], int]


def iter_exact_fit_combinations(
    capacity: int, max_depth: int, max_length: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of up to ``max_depth`` lengths that sum to ``capacity``,
    with no length above ``max_length``."""
    if capacity == 0:
        yield ()
    elif max_depth:
        for first in range(min(capacity, max_length), (capacity - 1) // max_depth, -1):
            for rest in iter_exact_fit_combinations(
                capacity - first, max_depth - 1, first
            ):
                yield first, *rest


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find x >= 0 minimising ``|matrix @ x - target|`` with the Lawson-Hanson active-set method.

    The solution has no more nonzero entries than the matrix has rows, so rounding error is small.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.empty(0, np.int64)
    tolerance = 1e-9 * max(np.abs(target).max(), 1)
    for _ in range(30 * len(target)):
        neg_gradient = (
            target - matrix[:, passive_set] @ solution[passive_set]
        ) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            unconstrained = np.linalg.solve(columns.T @ columns, target @ columns)
            if not (infeasible := unconstrained < 0).any():
                solution[passive_set] = unconstrained
                break
            step_sizes = current[infeasible] / (
                current[infeasible] - unconstrained[infeasible]
            )
            solution[passive_set] = np.maximum(
                current + step_sizes.min() * (unconstrained - current), 0
            )
            solution[passive_set[infeasible][step_sizes.argmin()]] = 0
            passive_set = passive_set[(solution[passive_set] > 0) | ~infeasible]
    return solution


def _allocate_pattern(
    remaining: Counter, lengths: list[int], max_repeats: int
) -> Pattern:
    """Allocate a combination up to ``max_repeats`` times, deducting pieces from ``remaining``."""
    length_counts = Counter(lengths)
    repeats = min(
        max_repeats,
        *(remaining[length] // count for length, count in length_counts.items()),
    )
    remaining.subtract(
        {length: count * repeats for length, count in length_counts.items()}
    )
    return tuple(lengths), repeats


def _pack_least_squares(
    remaining: Counter, max_seq_len: int, max_depth: int
) -> Iterator[Pattern]:
    """Solve for each bucket combination's repeat count, round it, and assign actual lengths."""
    bucket_width = -(-max_seq_len // NUM_LENGTH_BUCKETS)
    num_buckets = max_seq_len // bucket_width
    bucket_lengths = defaultdict(list)
    for length in sorted(remaining, reverse=True):
        bucket_lengths[-(-length // bucket_width)].append(length)
    combinations = list(
        iter_exact_fit_combinations(num_buckets, max_depth, num_buckets)
    )
    packing_matrix = np.array(
        [np.bincount(buckets, minlength=num_buckets + 1) for buckets in combinations],
        float,
    ).T
    histogram = np.array(
        [
            sum(map(remaining.get, bucket_lengths[bucket]))
            for bucket in range(num_buckets + 1)
        ],
        float,
    )
    repeats = np.rint(nonnegative_least_squares(packing_matrix, histogram)).astype(
        np.int64
    )

    for combination, pending_repeats in zip(combinations, repeats.tolist()):
        while pending_repeats:
            lengths = []
            for bucket in combination:
                lengths += [
                    size
                    for size in bucket_lengths[bucket]
                    if remaining[size] > lengths.count(size)
                ][:1]
            if len(lengths) < len(combination):
                break
            yield (pattern := _allocate_pattern(remaining, lengths, pending_repeats))
            pending_repeats -= pattern[1]


def _pack_first_fit_decreasing(
    remaining: Counter, max_seq_len: int
) -> Iterator[Pattern]:
    """Pack pieces with first-fit decreasing, allocating identical sequences in bulk."""
    while available := sorted(+remaining):
        lengths, capacity = [], max_seq_len
        while num_candidates := bisect_right(available, capacity):
            length = available.pop(num_candidates - 1)
            count = min(remaining[length], capacity // length)
            lengths += [length] * count
            capacity -= length * count
        yield _allocate_pattern(remaining, lengths, remaining[lengths[0]])


def plan_sequences(
    histogram: Mapping[int, int], max_seq_len: int, max_depth: int = 3
) -> list[Pattern]:
    """Return length combinations and repeat counts that cover ``histogram`` exactly.

    Non-negative least squares selects among combinations of up to ``max_depth`` pieces that fill a
    sequence. Pieces left over after rounding, or that fit no such combination, are packed greedily.
    """
    if not all(0 < length <= max_seq_len for length in histogram):
        raise ValueError(f"every piece must have 1 to {max_seq_len} tokens")
    remaining = Counter(histogram)
    return [
        *_pack_least_squares(remaining, max_seq_len, max_depth),
        *_pack_first_fit_decreasing(remaining, max_seq_len),
    ]
