"""Compute a bin packing plan from a length histogram using linear grouping.

The plan consists of *lots* (groups of sequences with the same layout), so its size and cost depend
on the capacity rather than the number of pieces.

See Fernandez de la Vega and Lueker, "Bin Packing Can Be Solved within 1 + ε in Linear Time"
(1981), and Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem" (1961).
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops once the solution is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-3
_EPSILON = 1e-9


class Lot(NamedTuple):
    """A group of ``count`` sequences with the same layout and ``free`` unused tokens each.

    ``contents`` lists the layout as (piece length, pieces per sequence) pairs.
    """

    free: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def extended(self, count: int, length: int, per_sequence: int = 1) -> "Lot":
        """Return a lot of ``count`` sequences with ``per_sequence`` more pieces of ``length``."""
        return Lot(
            self.free - length * per_sequence,
            count,
            (*self.contents, (length, per_sequence)),
        )


def plan_packing(
    histogram: Mapping[int, int], capacity: int, num_groups: int, max_small_length: int
) -> list[Lot]:
    """Plan the packing of ``histogram[length]`` pieces of each length.

    Pieces no longer than ``max_small_length`` are excluded from the LP and only fill gaps.
    """
    inventory = [
        list(entry)
        for entry in sorted(histogram.items())
        if max_small_length < entry[0] < capacity
    ]
    unassigned = Counter(histogram) - Counter(dict(inventory))
    sizes, demands = _linear_groups(inventory, num_groups)
    lots = []
    for configuration, count in _solve_configuration_lp(sizes, demands, capacity):
        slot_sizes = np.repeat(sizes, configuration).tolist()
        for lot in _fill_slots(Lot(capacity, count), slot_sizes, inventory):
            if len(lot.contents) == len(slot_sizes):
                lots.append(lot)
            else:
                for length, _ in lot.contents:
                    unassigned[length] += lot.count
    return best_fit(lots, unassigned + Counter(dict(inventory)), capacity)


def _linear_groups(
    inventory: list[list[int]], num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split pieces, longest first, into equal-count groups and round up to each group's maximum.

    Returns the rounded sizes in descending order and the number of pieces of each size.
    """
    lengths, counts = np.array(inventory[::-1], np.int64).reshape(-1, 2).T
    total = counts.sum()
    group_starts = np.arange(0, total, max(1, -(-total // num_groups)))
    sizes, first_idx = np.unique(
        -lengths[np.searchsorted(counts.cumsum(), group_starts, "right")], True
    )
    return -sizes, np.diff(group_starts[first_idx], append=total)


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the configuration LP using the simplex method with column generation.

    Returns a (piece count per size, usage count rounded down) pair for each configuration used.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes).astype(float)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Randomly perturb the demands, since ties can cause degenerate pivots and cycling.
    primal = basis_inv @ (
        demands * (1 + _EPSILON * np.random.default_rng(0).uniform(1, 100, len(sizes)))
    )
    lower_bound = sizes @ demands / capacity
    while True:
        duals = basis_inv.sum(axis=0)
        candidates = _solve_knapsack(sizes, duals, capacity)
        lower_bound = max(lower_bound, primal.sum() / (candidates @ duals).max())
        if primal.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            counts = (
                np.floor(np.maximum(basis_inv @ demands, 0) + 1e-6)
                .astype(np.int64)
                .tolist()
            )
            return [
                (configuration.astype(int), count)
                for configuration, count in zip(basis, counts)
                if count
            ]
        directions = candidates @ basis_inv.T
        gains = (directions.sum(axis=1) - 1) / np.linalg.norm(directions, axis=1)
        for column in candidates[np.argsort(-gains, kind="stable")]:
            if column @ duals > 1 + _OPTIMALITY_GAP / 2:
                nonzero_idx = np.flatnonzero(column)
                direction = basis_inv[:, nonzero_idx] @ column[nonzero_idx]
                positive_idx = np.flatnonzero(direction > 1e-7)
                leaving = positive_idx[
                    np.argmin(primal[positive_idx] / direction[positive_idx])
                ]
                pivot_row = basis_inv[leaving] / direction[leaving]
                step = primal[leaving] / direction[leaving]
                direction[leaving] -= 1
                changed_idx = np.flatnonzero(np.abs(direction) > _EPSILON)
                basis_inv[changed_idx] -= np.outer(direction[changed_idx], pivot_row)
                primal = primal - step * direction
                duals = duals - direction.sum() * pivot_row
                basis[leaving] = column


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value configuration containing each size (unbounded knapsack).

    ``sizes`` must be in descending order.
    """
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    first_fitting_idx = np.searchsorted(-sizes, -np.arange(capacity + 1)).tolist()
    for subcapacity in range(sizes[-1], capacity - sizes[-1] + 1):
        start = first_fitting_idx[subcapacity]
        candidate_values = values[start:] + best_value[subcapacity - sizes[start:]]
        best_idx = candidate_values.argmax()
        if candidate_values[best_idx] > 0:
            best_value[subcapacity], best_item[subcapacity] = (
                candidate_values[best_idx],
                start + best_idx,
            )
    configurations = np.eye(len(sizes))
    remaining = capacity - sizes
    while len(rows := np.flatnonzero(best_item[remaining] >= 0)):
        items = best_item[remaining[rows]]
        configurations[rows, items] += 1
        remaining[rows] -= sizes[items]
    return configurations


def _fill_slots(
    empty_lot: Lot, slot_sizes: list[int], inventory: list[list[int]]
) -> list[Lot]:
    """Fill a configuration's slots by consuming ``inventory``, an ascending [length, count] list.

    Each slot gets the longest piece that leaves room for the remaining slots, which recovers
    capacity lost to rounding. A slot stays empty if no piece fits.
    """
    lots, reserved = [empty_lot], sum(slot_sizes)
    for slot_size in slot_sizes:
        pending = lots
        lots = []
        reserved = reserved - slot_size
        for lot in pending:
            remaining = lot.count
            while (
                remaining
                and (idx := bisect_left(inventory, [lot.free - reserved + 1]) - 1) >= 0
            ):
                length, available = inventory[idx]
                assigned = min(remaining, available)
                lots.append(lot.extended(assigned, length))
                inventory[idx][1] -= assigned
                if assigned == available:
                    del inventory[idx]
                remaining -= assigned
            if remaining:
                lots.append(lot._replace(count=remaining))
    return lots


def best_fit(lots: list[Lot], histogram: Mapping[int, int], capacity: int) -> list[Lot]:
    """Pack pieces using best-fit decreasing, opening a new sequence when none has room."""
    lots = sorted(lots)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            idx = bisect_left(lots, (length,))
            lot = lots.pop(idx) if idx < len(lots) else Lot(capacity, count)
            per_sequence = min(lot.free // length, count)
            num_sequences = min(lot.count, count // per_sequence)
            insort(lots, lot.extended(num_sequences, length, per_sequence))
            if lot.contents and num_sequences < lot.count:
                insort(lots, lot._replace(count=lot.count - num_sequences))
            count -= num_sequences * per_sequence
    return lots
