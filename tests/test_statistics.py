"""Tests for statistics, chart tables and planning metrics against hand-computed results."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from doorstep.functions.numbers import round_half_even
from doorstep.operators import distributions, expectations, kpis, statistics, trends
from doorstep.schema import ANALYSIS_SCHEMA, ZONES_SCHEMA
from tests.support import collect_by_key, frame, make_record, collect_rows


def _make_values_df(spark, *values):
    rows = [("a", "A", value) for value in values]
    return frame(spark, rows, "delivery_id string, g string, x double")


def test_round_half_even_rounds_ties_to_even(spark):
    ties_df = _make_values_df(spark, 2.25, 2.35, -0.25, None)
    rounded_df = ties_df.withColumn("r", round_half_even(col("x"), 1))
    assert collect_by_key(rounded_df, "x", "r") == {
        2.25: 2.2,
        2.35: 2.4,
        -0.25: -0.2,
        None: None,
    }


@pytest.mark.parametrize(
    ("values", "counts", "span"),
    [
        ([0, 1, 9, None], [2, 0, 1], (0, 9)),
        ([0.1, 0.2, 0.3, 0.4], [1, 1, 2], (0.1, 0.4)),
        ([5, 5], [0, 2, 0], (4.5, 5.5)),
    ],
)
def test_histogram_bins_include_lower_edge_and_last_bin_includes_both(
    spark, values, counts, span
):
    bins = collect_rows(
        distributions.compute_histogram(
            _make_values_df(spark, *values), "x", bins=3
        ).orderBy("bin_no")
    )
    assert [row["n_deliveries"] for row in bins] == counts
    assert (bins[0]["lower_edge"], bins[-1]["upper_edge"]) == span


def test_density_curve_matches_full_kde_despite_skipping_distant_points(spark):
    values = np.append(np.random.default_rng(1).normal(20, 2, 3000).round(1), 480)
    curve = collect_rows(
        distributions.compute_density_curve(
            _make_values_df(spark, *values), "x"
        ).orderBy("point_no")
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    z = (np.linspace(values.min(), values.max(), 200)[:, None] - values) / bandwidth
    expected = np.exp(-z * z / 2).mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    assert [row["density"] for row in curve] == pytest.approx(
        expected, rel=1e-9, abs=1e-12
    )
    assert distributions.compute_density_curve(
        _make_values_df(spark, 3, 3), "x"
    ).isEmpty()


def test_box_plot_whiskers_do_not_end_inside_iqr(spark):
    quartiles_df = distributions.with_box_quartiles(
        _make_values_df(spark, 1, 2, 3, 10), "g", "x"
    )
    [box] = collect_rows(distributions.compute_box_statistics(quartiles_df, "g", "x"))
    assert (box["q1"], box["q3"], box["whisker_low"], box["whisker_high"]) == (
        1.75,
        4.75,
        1,
        4.75,
    )
    assert collect_by_key(
        distributions.get_box_fliers(quartiles_df, "g", "x"), "x", "side"
    ) == {10: "high"}


def test_correlations_use_complete_pairs_and_are_null_for_constants(spark):
    rows = [(1, 1, 0.1), (2, 3, 0.1), (3, 2, 0.1), (None, 9, 0.7), (7, None, None)]
    matrix_df = statistics.compute_correlations(
        frame(spark, rows, "x int, y int, c double"), ["x", "y", "c"]
    )
    cells = {
        row["var_x"] + row["var_y"]: (row["n_pairs"], row["r"])
        for row in collect_rows(matrix_df)
    }
    assert cells["xy"] == cells["yx"] == (3, pytest.approx(0.5))
    assert (cells["xc"], cells["cc"], len(cells)) == ((3, None), (4, 1.0), 9)


def test_rolling_window_skips_missing_dates(spark):
    costs = zip([1, 2, 3, 5, 6, 9, 10], [10, 20, 30, 40, 50, 60, None])
    rows = [
        {"delivery_date": date(2025, 1, day), "transport_cost": cost}
        for day, cost in costs
    ]
    trend = collect_rows(
        trends.compute_cost_trend(frame(spark, rows, ANALYSIS_SCHEMA)).orderBy(
            "delivery_date"
        )
    )
    assert [row["rolling_mean"] for row in trend] == [
        None,
        None,
        None,
        None,
        30,
        40,
        None,
    ]


def test_fit_tariffs_recovers_coefficients_when_identifiable(spark):
    shipments = [(1, 5), (2, 1), (7, 3), (4, 4)]
    rows = [("priced", km, kg, 45 + 3.2 * km + 1.8 * kg) for km, kg in shipments]
    rows += [("flat", km, kg, 79.9) for km, kg in shipments]
    rows += [("collinear", km, 2 * km, 50 + km) for km, _ in shipments]
    rows += [("too_few", km, kg, 50 + km) for km, kg in shipments[:2]]
    schema = "zone_id string, distance_km double, package_weight_kg double, transport_cost double"
    fits = collect_rows(expectations.fit_tariffs(frame(spark, rows, schema)))
    assert {fit["zone_id"]: list(fit.values())[2:] for fit in fits} == {
        "priced": pytest.approx([45, 3.2, 1.8]),
        "flat": [pytest.approx(79.9), 0, 0],
        "collinear": [None] * 3,
        "too_few": [None] * 3,
    }


def test_expected_values_propagate_nulls_instead_of_using_lower_bound(spark):
    zones_df = frame(spark, [("North Zone 1", 14.0, 1.9)], ZONES_SCHEMA)
    records = [
        make_record(0, distance_km=14.0, package_weight_kg=5.0),
        make_record(1, distance_km=0.1, package_weight_kg=-90.0),
        make_record(2, distance_km=None),
        make_record(3, zone_id="Unknown"),
    ]
    planned_df = expectations.with_expected_values(
        frame(spark, records), zones_df
    ).orderBy("row_seq")
    assert [
        [row[name] for name in expectations.EXPECTED_VALUE_COLUMNS]
        for row in collect_rows(planned_df)
    ] == [
        pytest.approx([1.9, 57, 98.8, 0.105]),
        pytest.approx([1.9, 4, 15, 0.105]),
        pytest.approx([1.9, None, None, 0.105]),
        pytest.approx([None, None, 64.6, None]),
    ]


def test_vans_with_equal_on_time_rates_share_a_rank(spark):
    minutes_by_van = {"early": 5, "on_the_dot": 120, "late": 121, "pending": None}
    records = [
        make_record(n, minutes, van_id=van)
        for n, (van, minutes) in enumerate(minutes_by_van.items())
    ]
    ranks = collect_by_key(
        kpis.compute_weekly_scorecards(frame(spark, records)), "van_id", "on_time_rank"
    )
    assert ranks == {"early": 1, "on_the_dot": 1, "late": 3, "pending": None}
