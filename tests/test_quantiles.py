"""Tests for exact quantiles against NumPy, and approximations against their documented error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from doorstep.operators import quantiles
from doorstep.plans.cleaning import approx_segment_fences
from doorstep.plans.quality import approx_distinct_profile
from doorstep.plans.statistics import approx_zone_summary_stats
from doorstep.session import TASK_ROWS_KEY, configured
from tests.support import frame, collect_rows

QUANTILES = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "highest": 1.0}

_rng = np.random.default_rng(5)
GROUPS = {
    "single": [7.5],
    "pair": [-1.0, 1.0],
    "constant": [4.0] * 90,
    "mostly_equal": [4.0] * 70 + [*_rng.normal(4, 0.001, 50)],
    "one_cell": [*(20 + _rng.random(400) * 1e-9), 20.01],
    "neighbouring_doubles": [1 + n * 2**-52 for n in range(100)],
    "around_zero": [0.0, -0.0, 5e-324, -5e-324] * 10 + [*_rng.normal(0, 1e-12, 80)],
    "all_magnitudes": [
        sign * 10.0**power for sign in (-1, 1) for power in range(-300, 301, 7)
    ],
    "long_tail": [*_rng.lognormal(3, 1, 500)],
}


def _compute_group_quantiles(spark, grid_size):
    rows = [(key, float(value)) for key, values in GROUPS.items() for value in values]
    rows += [(None, 1.0), ("pair", None), ("no_values", None)]
    df = frame(spark, rows, "key string, value double")
    quantiles_df = quantiles.exact_quantiles(
        df, ["key"], col("value"), QUANTILES, grid_size
    )
    return {row.pop("key"): row for row in collect_rows(quantiles_df)}


def test_exact_quantiles_match_numpy(spark, at_any_size):
    actual = _compute_group_quantiles(spark, quantiles.COARSE_GRID_SIZE)
    assert set(actual) == set(GROUPS)
    for key, values in GROUPS.items():
        expected = {name: np.quantile(values, p) for name, p in QUANTILES.items()}
        assert actual[key] == pytest.approx(
            {"n": len(values)} | expected, rel=1e-14, abs=0
        )


@pytest.mark.parametrize("grid", [1, quantiles.FINE_GRID_SIZE])
def test_distributed_quantiles_equal_single_task_result_for_any_grid_size(spark, grid):
    single_task_result = _compute_group_quantiles(spark, grid)
    with configured(spark, {TASK_ROWS_KEY: 8}):
        assert _compute_group_quantiles(spark, grid) == single_task_result


def test_median_of_all_null_column_is_none(spark, at_any_size):
    assert quantiles.exact_median(frame(spark, [(None,)] * 50, "x double"), "x") is None


def _assert_near_rank(estimate, values, probability):
    sorted_values = sorted(values)
    last_index = len(values) - 1
    low = math.floor((probability - 0.005) * last_index)
    high = math.ceil((probability + 0.005) * last_index)
    assert sorted_values[low] <= estimate <= sorted_values[high]


def test_sketches_merged_across_partitions_stay_within_error_bound(spark):
    df = spark.range(0, 2_000_000, numPartitions=32)
    [actual] = collect_rows(
        quantiles.approx_quantiles(df, [], col("id") / 2e6, quantiles.QUARTILES)
    )
    assert actual == pytest.approx({"n": 2_000_000} | quantiles.QUARTILES, abs=0.005)
