"""Plan a bin packing from a histogram of item lengths.

Identical items and bins are processed in bulk, so runtime and plan size depend only on the bin
capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of identical bins, each holding the same number of items of each length."""

    copies: int
    contents: dict[int, int]


def plan_bins(counts: dict[int, int], capacity: int) -> list[BinGroup]:
    """Fix bins known to be in an optimal packing, then pack the rest with best-fit decreasing."""
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"Lengths must be between 1 and {capacity}")
    fixed_bins, remaining_counts = fix_dominant_bins(counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining_counts, capacity)


def fix_dominant_bins(
    counts: dict[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Reduce the problem, preserving optimality, and return the fixed bins and remaining counts.

    Implements the procedure of Martello and Toth, "Lower Bounds and Reduction Procedures for the
    Bin Packing Problem" (1990). A set remains dominant as other items are removed, so it is fixed
    as many times as the item counts allow.
    """
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(counts)] = list(counts.values())
    fixed_bins, prev_group_count = [], None
    while prev_group_count != len(fixed_bins):
        prev_group_count = len(fixed_bins)
        for length in np.flatnonzero(remaining_counts)[::-1].tolist():
            while (
                remaining_counts[length]
                and (
                    dominant_items := _find_dominant_items(
                        remaining_counts, length, capacity
                    )
                )
                is not None
            ):
                contents = Counter([length, *dominant_items])
                num_bins = int(
                    min(
                        remaining_counts[item_length] // count
                        for item_length, count in contents.items()
                    )
                )
                remaining_counts[list(contents)] -= [
                    num_bins * count for count in contents.values()
                ]
                fixed_bins.append(BinGroup(num_bins, dict(contents)))
    return fixed_bins, {
        length: int(remaining_counts[length])
        for length in np.flatnonzero(remaining_counts).tolist()
    }


def _find_dominant_items(
    remaining_counts: np.ndarray, length: int, capacity: int
) -> list[int] | None:
    """Return up to two items that form a dominant set with this item, or None if none is found."""
    free_space = capacity - length
    lengths = np.arange(free_space + 1)
    # The dominance checks use at most three items, so cap each length's count at three.
    candidates = np.repeat(
        lengths, np.minimum(remaining_counts[: free_space + 1] - (lengths == length), 3)
    )
    if (
        len(candidates) < 2
        or candidates[-1] == free_space
        or candidates[:2].sum() > free_space
    ):
        return candidates[-1:].tolist()
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None
    # At most two more items fit. Pair each candidate with the longest preceding one that fits.
    partner_indices = np.minimum(
        np.searchsorted(candidates, free_space - candidates, "right"),
        np.arange(len(candidates)),
    )
    partner_lengths = np.append(0, candidates)[partner_indices]
    if candidates[-1] >= (candidates + partner_lengths).max():
        return candidates[-1:].tolist()
    return (
        [int(candidates[-1]), int(partner_lengths[-1])]
        if partner_lengths[-1] == partner_lengths.max()
        else None
    )


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[BinGroup]:
    """Assign each item, longest first, to the fullest bin with enough remaining capacity."""
    open_bins = [(capacity, BinGroup(sum(counts.values()), {}))]
    for length, num_unpacked in sorted(counts.items(), reverse=True):
        while num_unpacked:
            free_space, group = open_bins.pop(
                bisect_left(open_bins, length, key=_get_remaining_capacity)
            )
            # The selected bin stays the best fit for this length until no more items fit.
            items_per_bin = min(free_space // length, num_unpacked)
            bins_used = min(group.copies, num_unpacked // items_per_bin)
            num_unpacked -= bins_used * items_per_bin
            updated_group = BinGroup(
                bins_used, {**group.contents, length: items_per_bin}
            )
            insort(
                open_bins,
                (free_space - items_per_bin * length, updated_group),
                key=_get_remaining_capacity,
            )
            if bins_used < group.copies:
                insort(
                    open_bins,
                    (free_space, BinGroup(group.copies - bins_used, group.contents)),
                    key=_get_remaining_capacity,
                )
    return [group for _, group in open_bins if group.contents]


def _get_remaining_capacity(entry: tuple[int, BinGroup]) -> int:
    return entry[0]
