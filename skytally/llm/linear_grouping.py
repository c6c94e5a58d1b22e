"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + ε in linear
time", 1981), with ε = 1/4: an item is *large* if it exceeds a quarter of the bin capacity.
"""

from bisect import bisect_left, insort

import numpy as np

from skytally.llm.arrays import concat_ranges, stable_argsort

_TOLERANCE = 1e-7


def pack_bins(lengths: np.ndarray, capacity: int, groups: int) -> np.ndarray:
    """Return a zero-based bin index for each item. Items of equal length are placed in input order.

    Large items are sorted, split into `groups` groups of equal size, and rounded up to their group's maximum length.
    The configuration LP is solved for the rounded sizes, and the resulting slots are filled with the actual items.
    Small items, and large items left over from rounding the LP solution down, are packed best-fit into the actual
    remaining capacity.
    """
    bins = np.full(len(lengths), -1)
    descending_order = stable_argsort(capacity - lengths)
    # Exclude items that fill a whole bin: they cannot share it and would only use up groups.
    large_items = descending_order[
        (4 * lengths[descending_order] > capacity)
        & (lengths[descending_order] < capacity)
    ]
    if len(large_items):
        group_size = -(-len(large_items) // groups)
        rounded_lengths = lengths[
            large_items[np.arange(len(large_items)) // group_size * group_size]
        ]
        sizes, first_indices, demand = np.unique(
            rounded_lengths, return_index=True, return_counts=True
        )
        configurations, multiplicities = solve_configuration_lp(sizes, demand, capacity)
        slots = np.repeat(
            configurations, np.floor(multiplicities + _TOLERANCE).astype(int), axis=0
        )
        slot_bins = np.nonzero(slots >= 0)[0]
        slot_size_indices = slots[slots >= 0]
        assigned_items = large_items[
            concat_ranges(
                first_indices, np.bincount(slot_size_indices, minlength=len(sizes))
            )
        ]
        bins[assigned_items] = slot_bins[stable_argsort(slot_size_indices)]
    _best_fit(descending_order[bins[descending_order] < 0], lengths, bins, capacity)
    return bins


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the configuration LP using the simplex method with column generation.

    `sizes` must be large-item sizes in ascending order. Returns the configurations (rows of three indices into
    `sizes`, with -1 for an empty slot) and their fractional multiplicities.
    """
    n_sizes = len(sizes)
    slot_sizes = np.append(0, sizes)
    first, second = np.nonzero(np.triu(slot_sizes[:, None] + slot_sizes <= capacity))
    largest_third = (
        np.searchsorted(
            slot_sizes, capacity - slot_sizes[first] - slot_sizes[second], "right"
        )
        - 1
    )

    basis = np.column_stack([np.arange(1, n_sizes + 1), np.zeros((n_sizes, 2), int)])
    basis_inverse = np.eye(n_sizes)
    # Perturb the demands, as equal ones make nearly every pivot degenerate. The noise is too small to add an item.
    multiplicities = demand + np.random.default_rng(0).uniform(1e-4, 1e-3, n_sizes)
    while True:
        dual_prices = np.append(0, basis_inverse.sum(axis=0))
        column_values = (
            dual_prices[first]
            + dual_prices[second]
            + np.maximum.accumulate(dual_prices)[largest_third]
        )
        best = column_values.argmax()
        if column_values[best] <= 1 + _TOLERANCE:
            return basis - 1, multiplicities
        entering = (
            first[best],
            second[best],
            dual_prices[: largest_third[best] + 1].argmax(),
        )
        direction = sum(basis_inverse[:, slot - 1] for slot in entering if slot)
        ratios = np.divide(
            multiplicities,
            direction,
            out=np.full(n_sizes, np.inf),
            where=direction > _TOLERANCE,
        )
        leaving = ratios.argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        changed_rows = np.flatnonzero(direction)
        basis_inverse[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
        multiplicities = np.maximum(multiplicities - ratios[leaving] * direction, 0)
        basis[leaving], basis_inverse[leaving], multiplicities[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )


def _best_fit(
    items: np.ndarray, lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> None:
    """Assign each item in order to the fullest bin it fits in, or to a new bin. Updates `bins` in place."""
    loads = np.bincount(bins[bins >= 0], lengths[bins >= 0]).astype(int).tolist()
    open_bins = sorted((capacity - load, bin_id) for bin_id, load in enumerate(loads))
    n_bins = len(loads)
    for item, length in zip(items.tolist(), lengths[items].tolist()):
        best_index = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(best_index)
            if best_index < len(open_bins)
            else (capacity, n_bins)
        )
        bins[item], n_bins = bin_id, max(n_bins, bin_id + 1)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
