"""Tests for coordinate-based tour planning against brute-force and greedy baselines."""

import math
import random
import tracemalloc
from itertools import groupby, pairwise, permutations

import numpy as np
import pytest

from doorstep.functions.tours import hilbert_index, build_cost_matrices, solve_paths
from doorstep.operators.touring import plan_tours
from doorstep.schema import STOPS_SCHEMA
from tests.support import MONDAY, assert_same_rows, frame, collect_rows

DEPOT = (0, 0)


def leg_cost(start, end) -> int:
    return math.isqrt((start[0] - end[0]) ** 2 + (start[1] - end[1]) ** 2) // 10


def tour_cost(points) -> int:
    return sum(leg_cost(*pair) for pair in pairwise([DEPOT, *points, DEPOT]))


def greedy_tour_cost(points) -> int:
    unvisited, path = list(points), [DEPOT]
    while unvisited:
        path.append(min(unvisited, key=lambda point: leg_cost(path[-1], point)))
        unvisited.remove(path[-1])
    return tour_cost(path[1:])


def validate_tours(rows: list[dict]) -> list[tuple[list, int]]:
    """Validate each tour's numbering and cost, and return its points in file order and its cost."""

    def van_day_key(row):
        return row["van_id"], row["route_date"]

    def get_points(stops, sort_col):
        return [
            (stop["x_m"], stop["y_m"])
            for stop in sorted(stops, key=lambda stop: stop[sort_col])
        ]

    tours = []
    for _, group in groupby(sorted(rows, key=van_day_key), van_day_key):
        stops = list(group)
        assert sorted(stop["stop_no"] for stop in stops) == list(
            range(1, len(stops) + 1)
        )
        assert {stop["total_cost"] for stop in stops} == {
            tour_cost(get_points(stops, "stop_no"))
        }
        tours.append((get_points(stops, "row_seq"), stops[0]["total_cost"]))
    return tours


def random_stops(sizes, max_coord=9000) -> list[tuple]:
    rng = random.Random(1)
    vans = [f"V{n}" for n, size in enumerate(sizes) for _ in range(size)]
    return [
        (
            n,
            van,
            MONDAY.date(),
            rng.randint(-max_coord, max_coord),
            rng.randint(-max_coord, max_coord),
        )
        for n, van in enumerate(vans)
    ]


@pytest.mark.parametrize("reach", [9000, 20])
def test_short_tours_are_optimal(spark, reach):
    stops = random_stops([1, 2, 3, 5, 5, 7, 8], reach)
    null_coord_stop = (99, "V0", MONDAY.date(), None, 4)
    rows = collect_rows(
        plan_tours(frame(spark, [*stops, null_coord_stop], STOPS_SCHEMA))
    )
    assert len(rows) == len(stops)
    for points, cost in validate_tours(rows):
        assert cost == min(map(tour_cost, permutations(points)))


def test_longer_tours_beat_greedy_baseline(spark):
    stops_df = frame(
        spark, random_stops([9, 12, 12, 12, 15, 15, 20, 20, 40, 150]), STOPS_SCHEMA
    )
    tours = validate_tours(collect_rows(plan_tours(stops_df)))
    assert all(cost <= greedy_tour_cost(points) for points, cost in tours)
    assert sum(cost for _, cost in tours) <= 0.95 * sum(
        greedy_tour_cost(points) for points, _ in tours
    )


def test_large_van_day_is_planned_in_chunks(spark, as_if_huge):
    stops_df = frame(spark, random_stops([1001, 6]), STOPS_SCHEMA)
    rows = collect_rows(plan_tours(stops_df, piece_stops=250))
    assert all(
        cost <= greedy_tour_cost(points) for points, cost in validate_tours(rows)
    )
    assert_same_rows(plan_tours(stops_df.repartition(5), piece_stops=250), rows)


def test_empty_input_returns_no_tours(spark):
    assert plan_tours(frame(spark, [], STOPS_SCHEMA)).isEmpty()


def test_consecutive_hilbert_indices_are_adjacent_cells():
    x, y = np.indices((16, 16)).reshape(2, -1)
    order = np.argsort(hilbert_index(x, y))
    assert set(np.abs(np.diff(x[order])) + np.abs(np.diff(y[order]))) == {1}


def reference_two_opt(points) -> list[int]:
    def cost(start, end):
        return leg_cost(points[start], points[end])

    def reversal_gain(first, last):
        before = path[first - 1]
        head = path[first]
        tail = path[last]
        after = path[last + 1]
        return (
            cost(before, head)
            + cost(tail, after)
            - cost(before, tail)
            - cost(head, after)
        )

    end = len(points) - 1
    path = [0]
    previous_path = None
    while unvisited := [node for node in range(1, end) if node not in path]:
        path.append(min(unvisited, key=lambda node: cost(path[-1], node)))
    path.append(end)
    while path != previous_path:
        previous_path = path.copy()
        for first in range(1, end - 1):
            gains = [reversal_gain(first, last) for last in range(first, end)]
            segment = slice(first, first + gains.index(max(gains)) + 1)
            path[segment] = path[segment][::-1]
    return path


@pytest.mark.parametrize("reach", [9000, 40])
def test_batched_solver_matches_reference_two_opt(reach):
    points = np.random.default_rng(reach).integers(-reach, reach, (12, 60, 2))
    paths = solve_paths(build_cost_matrices(points[..., 0], points[..., 1]))
    assert paths.tolist() == [
        reference_two_opt(point_set) for point_set in points.tolist()
    ]


def test_build_cost_matrices_peak_memory_stays_near_output_size():
    x, y = np.random.default_rng(0).integers(-9000, 9000, (2, 4, 1000))
    tracemalloc.start()
    costs = build_cost_matrices(x, y)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 1.25 * costs.nbytes
