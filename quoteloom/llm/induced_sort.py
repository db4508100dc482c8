"""Build a shard's suffix array by induced sorting (SA-IS; Nong, Zhang and Chan) and its PLCP array.

A text is an array of non-negative integers terminated by a unique zero sentinel.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quoteloom.llm.batches import lengths_to_offsets, concat_ranges

_PENDING = -1
_MAX_SCAN_BATCH_SIZE = 1 << 15
_COMPARISON_BATCH_SIZE = 1 << 21


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Classify the suffixes: true for S-type, false for L-type."""
    run_ends = np.append(np.flatnonzero(text[:-1] != text[1:]), len(text) - 1)
    symbols = text[run_ends]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(run_ends, prepend=-1)
    )


def _run_induction_pass(
    order: np.ndarray, predecessor_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan ``order``, inserting each suffix's predecessor at the head of the predecessor's bucket.

    ``predecessor_buckets`` is negative for suffixes that induce nothing in this pass. All entries
    up to the next pending slot are final, so they are processed as one vectorized batch.
    """
    indices = np.arange(_MAX_SCAN_BATCH_SIZE)
    cursor, batch_size = 0, 64
    while cursor < len(order):
        batch = order[cursor : cursor + batch_size]
        if batch[first_pending := batch.argmin()] == _PENDING:
            batch = batch[:first_pending]
        cursor = cursor + len(batch)
        batch_size = min(2 * len(batch) + 256, _MAX_SCAN_BATCH_SIZE)
        buckets = predecessor_buckets.take(batch)
        inducing = (buckets >= 0).nonzero()[0]
        sort_keys = buckets.take(inducing).astype(np.int64) << 16 | inducing
        sort_keys.sort()
        buckets = sort_keys >> 16
        ranks = indices[: len(sort_keys)]
        slots = np.maximum.accumulate(heads.take(buckets) - ranks) + ranks
        order[slots] = batch[sort_keys & 0xFFFF] - 1
        heads[buckets] = slots + 1


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from leftmost S-type (LMS) ones sorted by first symbol."""
    bounds = lengths_to_offsets(np.bincount(text))
    lms_symbols = text[lms_positions]
    l_counts = np.bincount(text[~is_s_type], minlength=len(bounds) - 1)
    is_l_slot = np.zeros(len(text), bool)
    is_l_slot[concat_ranges(bounds[:-1], l_counts)] = True

    # Suffix 0 has no predecessor, so it is a placeholder for slots the first pass leaves empty.
    order = np.where(is_l_slot, np.int32(_PENDING), np.int32(0))
    lms_counts = np.bincount(lms_symbols, minlength=len(bounds) - 1)
    order[concat_ranges(bounds[1:] - lms_counts, lms_counts)] = lms_positions
    prev_symbols = np.roll(text, 1)
    prev_is_s_type = np.roll(is_s_type, 1)
    _run_induction_pass(
        order, np.where(prev_is_s_type, -1, prev_symbols), bounds[:-1].copy()
    )

    # Induce the S-type suffixes by running the same pass in reverse. The sentinel keeps its slot.
    is_l_slot[0], prev_is_s_type[0] = True, False
    reversed_order = np.where(is_l_slot, order, _PENDING)[::-1].copy()
    _run_induction_pass(
        reversed_order,
        np.where(prev_is_s_type, len(bounds) - 2 - prev_symbols, -1),
        len(text) - bounds[:0:-1],
    )
    return reversed_order[::-1]


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to substrings that are already in sorted order."""
    differs = np.append(False, lengths[1:] != lengths[:-1])
    candidates = np.flatnonzero(~differs)[1:]
    if len(candidates):
        sizes = lengths[candidates]
        positions = concat_ranges(starts[candidates], sizes)
        prev_positions = positions + np.repeat(
            starts[candidates - 1] - starts[candidates], sizes
        )
        mismatches = text.take(positions) != text.take(prev_positions)
        differs[candidates] = np.logical_or.reduceat(
            mismatches, lengths_to_offsets(sizes)[:-1]
        )
    return np.cumsum(differs, dtype=np.int32)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of ``text`` in lexicographic suffix order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    text = text.astype(np.int32, copy=False)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))

    lms_by_symbol = (
        np.sort(text[lms_positions].astype(np.int64) << 32 | lms_positions) & 0xFFFFFFFF
    )
    lms_order = lms_indices.take(_induced_sort(text, is_s_type, lms_by_symbol))
    lms_order = lms_order[lms_order >= 0]
    lengths = np.diff(lms_positions, append=len(text) - 1) + 1
    ranks = _rank_substrings(text, lms_positions[lms_order], lengths[lms_order])
    if ranks[-1] + 1 < len(ranks):
        reduced_text = np.empty_like(ranks)
        reduced_text[lms_order] = ranks
        lms_order = build_suffix_array(reduced_text)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def build_plcp_array(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the permuted longest common prefix (PLCP) array, indexed by text position.

    Each value is the length of the prefix a suffix shares with the one before it in ``order``.
    Only irreducible values (Kärkkäinen, Manzini and Puglisi) are computed by direct comparison. If
    both suffixes are preceded by the same symbol, the value is the previous position's minus one.
    """
    prev_suffix = np.empty_like(order)
    prev_suffix[order] = np.roll(order, 1)
    prev_symbols = np.roll(text, 1)
    active = np.flatnonzero(prev_symbols != prev_symbols.take(prev_suffix))
    padded = np.append(text, np.zeros(256, text.dtype))
    match_ends = np.arange(len(text), dtype=np.int32)
    offset = 0
    while len(active):
        stride = min(max(_COMPARISON_BATCH_SIZE // len(active), 8), 256)
        windows = sliding_window_view(padded[offset:], stride)
        mismatches = windows[active] != windows[prev_suffix[active]]
        match_ends[active] = active + offset + mismatches.argmax(axis=1)
        active = active[~mismatches.any(axis=1)]
        offset = offset + stride
    return np.maximum.accumulate(match_ends) - np.arange(len(text), dtype=np.int32)
