"""Travelling salesman (TSP) solvers, vectorised over batches of small, equal-sized point sets.

The solvers take ``costs`` indexed by set, source node and destination node. The first and last
nodes are fixed; for a round trip, both are the depot.
"""

import sys

import numpy as np
from pyspark import cloudpickle

EXACT_STOPS = 8
COST_UNIT_M = 10
_INFINITE_COST = 2**62
_HILBERT_BITS = 31
_COST_CHUNK_SIZE = 16_000

# These functions run in tasks. Pickle them by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_cost_matrices(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute each set's pairwise distances in integer cost units, from coordinates in metres."""
    x, y = x.astype(float), y.astype(float)
    costs = np.empty((*x.shape, x.shape[1]), np.int64)
    step = max(_COST_CHUNK_SIZE // x.size, 1)
    for start in range(0, x.shape[1], step):
        chunk = slice(start, start + step)
        dx, dy = (coords[:, chunk, None] - coords[:, None, :] for coords in (x, y))
        costs[:, chunk] = np.floor(np.sqrt(dx**2 + dy**2) / COST_UNIT_M)
    return costs


def solve_paths(costs: np.ndarray) -> np.ndarray:
    """Return each set's node order: optimal up to ``EXACT_STOPS``, else no worse than greedy."""
    if costs.shape[1] - 2 <= EXACT_STOPS:
        return _solve_held_karp(costs)
    return _improve_two_opt(costs, _solve_nearest_neighbour(costs))


def hilbert_index(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return each point's index on a Hilbert curve, which preserves spatial locality."""
    grid_size = 1 << _HILBERT_BITS
    x, y = (np.clip(coords + grid_size // 2, 0, grid_size - 1) for coords in (x, y))
    index = np.zeros(len(x), np.int64)
    for bit in reversed(range(_HILBERT_BITS)):
        x_bit, y_bit = x >> bit & 1, y >> bit & 1
        index = index << 2 | 3 * x_bit ^ y_bit
        flip_mask = x_bit * (grid_size - 1)
        x, y = np.where(y_bit, x, y ^ flip_mask), np.where(y_bit, y, x ^ flip_mask)
    return index


def _solve_held_karp(costs: np.ndarray) -> np.ndarray:
    """Find optimal paths by dynamic programming over subsets of stops (Held and Karp, 1962)."""
    n_sets, end = len(costs), costs.shape[1] - 1
    # Minimum path cost, indexed by visited-node bitmask, set and last node.
    min_costs = {1: np.tile(np.where(np.arange(end), _INFINITE_COST, 0), (n_sets, 1))}
    for visited in range(3, 1 << end, 2):
        min_costs[visited] = np.full((n_sets, end), _INFINITE_COST)
        for last in range(1, end):
            if visited >> last & 1:
                candidate_costs = min_costs[visited ^ 1 << last] + costs[:, :end, last]
                min_costs[visited][:, last] = candidate_costs.min(axis=1)
    dp_table = np.stack(list(min_costs.values()))
    set_ids = np.arange(n_sets)
    paths = np.full((n_sets, end + 1), end)
    visited = np.full(n_sets, (1 << end) - 1)
    for pos in reversed(range(end)):
        costs_to_next = costs[set_ids, :end, paths[:, pos + 1]]
        paths[:, pos] = (dp_table[visited >> 1, set_ids] + costs_to_next).argmin(axis=1)
        visited ^= 1 << paths[:, pos]
    return paths


def _solve_nearest_neighbour(costs: np.ndarray) -> np.ndarray:
    """Greedily visit the nearest unvisited stop, breaking ties by lowest node index."""
    n_sets, end = len(costs), costs.shape[1] - 1
    set_ids = np.arange(n_sets)
    paths = np.full((n_sets, end + 1), end)
    paths[:, 0], visited_penalty = 0, np.zeros((n_sets, end), np.int64)
    for pos in range(1, end):
        visited_penalty[set_ids, paths[:, pos - 1]] = _INFINITE_COST
        paths[:, pos] = (
            costs[set_ids, paths[:, pos - 1], :end] + visited_penalty
        ).argmin(axis=1)
    return paths


def _improve_two_opt(costs: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Reverse segments of each path until no reversal reduces its cost (2-opt).

    Costs are symmetric, so a reversal only changes the two edges at the ends of the segment.
    """
    n_nodes = paths.shape[1]
    flat_costs = costs.ravel()
    active = np.arange(len(paths))
    while len(active):
        active_paths = paths[active]
        set_ids = active[:, None]
        edge_costs = costs[set_ids, active_paths[:, :-1], active_paths[:, 1:]]
        set_offsets = set_ids * n_nodes**2
        improved = np.zeros(len(active), bool)
        for first in range(1, n_nodes - 2):
            row_offsets = set_offsets + active_paths[:, first - 1 : first + 1] * n_nodes
            entry_costs = flat_costs.take(
                row_offsets[:, :1] + active_paths[:, first:-1]
            )
            exit_costs = flat_costs.take(
                row_offsets[:, 1:] + active_paths[:, first + 1 :]
            )
            best_spans = (edge_costs[:, first:] - entry_costs - exit_costs).argmax(
                axis=1
            )
            for i in best_spans.nonzero()[0].tolist():
                nodes = active_paths[i]
                lengths = edge_costs[i]
                span = best_spans.item(i)
                last = first + span
                nodes[first : last + 1] = nodes[last : first - 1 : -1]
                lengths[first:last] = lengths[last - 1 : first - 1 : -1]
                lengths[first - 1], lengths[last] = (
                    entry_costs[i, span],
                    exit_costs[i, span],
                )
                improved[i] = True
        paths[active] = active_paths
        active = active[improved]
    return paths
