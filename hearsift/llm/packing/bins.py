"""Bin packing within one partition: a heuristic and a lower bound on the optimal bin count."""

import numpy as np

# Maximum number of steps in the staircase functions that `lower_bound` evaluates.
_MAX_STEPS = 12


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's 0-based bin, placing items longest first in the fullest bin they fit.

    Items of equal length keep their input order. Bins are indexed by remaining capacity, and a
    bitmask tracks which capacities are present, so finding the best fit needs no scan of the bins.
    """
    order = np.argsort(-lengths, kind="stable")
    bins_by_remaining: list[list[int]] = [[] for _ in range(capacity + 1)]
    remaining_mask, assignments, num_bins = 0, [], 0
    for length in lengths[order].tolist():
        if fit_mask := remaining_mask >> length:
            remaining = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_remaining[remaining].pop()
            if not bins_by_remaining[remaining]:
                remaining_mask ^= 1 << remaining
        else:
            remaining = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins_by_remaining[remaining - length].append(bin_id)
        remaining_mask |= 1 << (remaining - length)
        assignments.append(bin_id)
    bins = np.empty(len(lengths), np.int64)
    bins[order] = assignments
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A *dual feasible function* maps lengths so that any items that fit in one bin still fit, so the
    sum of the mapped lengths gives a bound. This evaluates the identity and staircase functions
    that round lengths down to multiples of 1/k of a bin (Fekete and Schepers, "New classes of fast
    lower bounds for bin packing problems", 2001). Each is combined with every cutoff: items shorter
    than the cutoff are ignored, and items that leave less free space than it count as a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    cutoffs = np.arange(capacity // 2 + 1)
    full_bins = len(lengths) - np.cumsum(counts)[capacity - cutoffs]

    functions = [sizes]
    for steps in range(1, _MAX_STEPS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        functions.append(np.where(remainder == 0, sizes * steps, quotient * capacity))

    bound = min(len(lengths), 1)
    for mapped_sizes in functions:
        prefix_sums = np.concatenate([[0], np.cumsum(counts * mapped_sizes)])
        range_sums = prefix_sums[capacity - cutoffs + 1] - prefix_sums[cutoffs]
        bound = max(
            bound, int((full_bins - (-range_sums // mapped_sizes[capacity])).max())
        )
    return bound
