"""Bin packing of a bounded number of sizes inside one task: best-fit decreasing and its lower bound."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each size, and the room left in each bin.

    Largest first, each size enters the bin with the least room that still holds it, found in an
    index ordered by room; a new bin opens where none does. Equal sizes keep their order. A size
    above ``capacity`` gets a bin of its own, with negative room.
    """
    bin_of, room = np.empty(len(sizes), dtype=np.int64), []
    least = int(sizes.min()) if len(sizes) else 0
    by_room: list[tuple[int, int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        at = bisect_left(by_room, (size, -1))
        if at < len(by_room):
            _, chosen = by_room.pop(at)
            room[chosen] -= size
        else:
            chosen = len(room)
            room.append(capacity - size)
        if room[chosen] >= least:
            insort(by_room, (room[chosen], chosen))
        bin_of[item] = chosen
    return bin_of, np.array(room, dtype=np.int64)


def fewest_bins(sizes: np.ndarray, capacity: int) -> float:
    """A lower bound on the bins that any packing of ``sizes`` needs, before rounding up.

    The best over the dual feasible functions that, for a threshold t up to half the capacity,
    count sizes above ``capacity - t`` as whole bins and drop those below t.
    """
    if not len(sizes):
        return 0.0
    ordered = np.sort(np.minimum(sizes, capacity))
    sums = np.concatenate([[0], np.cumsum(ordered)])
    half = capacity // 2
    thresholds = np.unique(np.concatenate([[0], ordered[ordered <= half], capacity + 1 - ordered[ordered > half + 1]]))
    thresholds = thresholds[thresholds <= half]
    low = np.searchsorted(ordered, thresholds, side="left")
    high = np.searchsorted(ordered, capacity - thresholds, side="right")
    return float(((len(ordered) - high) + (sums[high] - sums[low]) / capacity).max())


def even_bins(sizes: np.ndarray, n_bins: int) -> np.ndarray:
    """A bin below ``n_bins`` for each size, under the least capacity at which best-fit decreasing needs no more.

    The capacity is found by bisection, starting from an even share or the largest size.
    """
    if not len(sizes):
        return np.empty(0, dtype=np.int64)
    low = max(int(sizes.max()), -(-int(sizes.sum()) // n_bins))
    high = low + int(sizes.max())
    best, room = best_fit_decreasing(sizes, high)
    while len(room) > n_bins:
        high *= 2
        best, room = best_fit_decreasing(sizes, high)
    while low < high:
        middle = (low + high) // 2
        found, room = best_fit_decreasing(sizes, middle)
        if len(room) <= n_bins:
            best, high = found, middle
        else:
            low = middle + 1
    return best
