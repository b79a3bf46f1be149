"""Routing tests that use brute-force search over stop permutations as a reference."""

import random
from decimal import ROUND_HALF_EVEN, Decimal
from itertools import pairwise, permutations

import pytest

from doorstep.operators import routing
from tests.support import collect_by_key, frame, make_record, collect_rows


def _scale_distance(distance: float) -> int:
    return int(Decimal(str(distance)).quantize(Decimal("0.1"), ROUND_HALF_EVEN) * 100)


def _route_cost(route, distances) -> int:
    scaled = [0, *map(_scale_distance, distances)]
    return scaled[route[1]] + sum(
        abs(scaled[a] - scaled[b]) for a, b in pairwise(route)
    )


def _make_stops_df(spark, fleet: dict[str, list[float]]):
    stops = [
        (van, distance) for van, distances in fleet.items() for distance in distances
    ]
    records = [
        make_record(n, van_id=van, distance_km=km) for n, (van, km) in enumerate(stops)
    ]
    return routing.get_routable_stops(frame(spark, records).repartition(3))


@pytest.fixture(scope="module")
def fleet():
    rng = random.Random(11)
    edge_cases = [-3.0, -0.05, 0.0, 2.25, 2.35, 2.4]
    return {
        f"VAN-{n}": [
            rng.choice([*edge_cases, rng.randrange(3000) / 100])
            for _ in range(1 + n % 6)
        ]
        for n in range(120)
    }


def test_route_cost_matches_brute_force_minimum(spark, fleet):
    routes = collect_rows(routing.build_routes(_make_stops_df(spark, fleet)))
    assert len(routes) == len(fleet)
    for row in routes:
        distances = fleet[row["van_id"]]
        tours = [[0, *order, 0] for order in permutations(range(1, len(distances) + 1))]
        assert row["route"] in tours
        min_cost = min(_route_cost(tour, distances) for tour in tours)
        assert row["total_cost"] == _route_cost(row["route"], distances) == min_cost


def test_arc_costs_sum_to_route_cost(spark, fleet):
    stops_df = _make_stops_df(spark, fleet)
    arc_costs = {
        (arc["van_id"], arc["from_node"], arc["to_node"]): arc["arc_cost"]
        for arc in collect_rows(routing.compute_arc_costs(stops_df))
    }
    for row in collect_rows(routing.build_routes(stops_df)):
        costs = [arc_costs[row["van_id"], a, b] for a, b in pairwise(row["route"])]
        assert sum(costs) == row["total_cost"]


def test_route_savings_use_dispatch_order_as_baseline(spark, fleet):
    dispatched_costs = collect_by_key(
        routing.compute_route_savings(_make_stops_df(spark, fleet)),
        "van_id",
        "dispatched_cost",
    )
    assert dispatched_costs == {
        van: _route_cost([*range(len(distances) + 1), 0], distances)
        for van, distances in fleet.items()
    }


def test_route_legs_have_expected_order_and_costs(spark):
    legs = collect_rows(
        routing.build_route_legs(_make_stops_df(spark, {"VAN-1": [5, 2, 9]})).orderBy(
            "leg_no"
        )
    )
    assert [
        (leg["to_row_seq"], leg["leg_cost"], leg["running_cost"]) for leg in legs
    ] == [
        (1, 400, 400),
        (0, 300, 700),
        (2, 400, 1100),
        (None, 900, 2000),
    ]


def test_busiest_route_breaks_ties_by_van_id_and_truncates_to_max_stops(spark):
    stops_df = _make_stops_df(
        spark, {"VAN-2": [1] * 4, "VAN-1": [5, 2, 9, 1], "VAN-0": [3]}
    )
    [row] = collect_rows(routing.build_busiest_route(stops_df, max_stops=3))
    assert (row["van_id"], row["n_stops"], row["total_cost"]) == ("VAN-1", 4, 2000)
    assert row["route"] == [0, 2, 1, 3, 0]


def test_distance_rounding_matches_decimal_half_even(spark):
    distances = [n / 100 for n in range(-500, 10_000)]
    reach_by_distance = collect_by_key(
        _make_stops_df(spark, {"VAN-1": distances}), "distance_km", "reach"
    )
    assert reach_by_distance == {
        distance: _scale_distance(distance) for distance in distances
    }


def test_large_van_day_route_includes_all_stops(spark, at_any_size):
    distances = [7.0 if n % 2 else n % 37 / 2 for n in range(600)]
    [row] = collect_rows(
        routing.build_routes(_make_stops_df(spark, {"VAN-0": distances}))
    )
    assert row["route"] == [
        0,
        *sorted(range(1, 601), key=lambda node: distances[node - 1]),
        0,
    ]
    assert row["total_cost"] == _route_cost(row["route"], distances)


def test_route_parts_respect_size_limit_and_concatenate_to_full_routes(
    spark, fleet, at_any_size
):
    stops_df = _make_stops_df(
        spark, fleet | {"hired": [n * 7 % 31 for n in range(150)]}
    )
    nodes_by_van = {}
    for part in collect_rows(
        routing.build_route_parts(stops_df, part_stops=4).orderBy("part_no")
    ):
        assert 1 <= len(part["nodes"]) <= 4
        nodes_by_van.setdefault(part["van_id"], []).extend(part["nodes"])
    full_routes = collect_by_key(routing.build_routes(stops_df), "van_id", "route")
    assert {van: [0, *nodes, 0] for van, nodes in nodes_by_van.items()} == full_routes
