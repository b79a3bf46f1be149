"""Tests that sampling, splits and defect injection are exact in size, deterministic and preserve other rows."""

import math
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, desc, expr

from doorstep.operators import defects, sampling
from doorstep.operators.defects import DEFAULT_DEFECT_PLAN
from doorstep.plans import draws
from tests.support import (
    collect_by_key,
    frame,
    make_record,
    collect_rows,
    read_stored_rows,
)

SAMPLE_SIZES = {
    "weight": 15,
    "outcome": 10,
    "window": 6,
    "copy": 8,
    "short": 5,
    "long": 4,
    "label": 20,
}


def _drawn(df, size, seed=42) -> set[int]:
    return set(
        collect_by_key(sampling.exact_sample(df, size, seed, key="id"), "id", "id")
    )


@pytest.mark.parametrize("size", [0, 1, 100, 101, 2500, 4999, 5000, 9000])
def test_sample_has_exact_size_and_is_independent_of_partitioning(spark, size):
    df = spark.range(5000)
    sampled_ids = _drawn(df, size)
    assert len(sampled_ids) == min(size, 5000)
    assert (
        _drawn(df.repartition(3).sortWithinPartitions(desc("id")), size) == sampled_ids
    )


def test_holdout_from_large_table_is_exact_and_uniform(spark):
    split_df = sampling.with_random_holdout(spark.range(2_000_003), key="id")
    quarters_df = (
        split_df.filter("is_test")
        .groupBy(expr("id div 500001").alias("quarter"))
        .count()
    )
    counts = collect_by_key(quarters_df, "quarter", "count").values()
    assert sum(counts) == 400_001
    assert all(count == pytest.approx(100_000, rel=0.015) for count in counts)


def test_different_seeds_produce_independent_samples(spark):
    df = spark.range(5000)
    assert 150 < len(_drawn(df, 1000, seed=1) & _drawn(df, 1000, seed=2)) < 250


def test_sampled_records_are_unchanged_and_uniformly_distributed(spark, small_dir):
    records = sorted(
        read_stored_rows(small_dir, "deliveries"), key=lambda r: r["row_seq"]
    )
    indices = [
        records.index(row)
        for row in collect_rows(draws.exact_size_sample(spark, small_dir))
    ]
    assert len(set(indices)) == len(indices) == 1000
    assert all(
        180 <= n <= 320
        for n in Counter(4 * i // len(records) for i in indices).values()
    )


def test_scatter_sample_has_at_most_200_non_null_points_per_zone(spark, medium_dir):
    columns = ("delivery_id", "zone_id", "distance_km", "delivery_time_min")
    points = [
        tuple(r[c] for c in columns)
        for r in read_stored_rows(medium_dir, "analysis_deliveries")
    ]
    eligible = {point for point in points if None not in point}
    sample = [
        tuple(row) for row in draws.scatter_sample_by_zone(spark, medium_dir).collect()
    ]
    assert set(sample) < eligible
    zone_counts = Counter(point[1] for point in eligible)
    assert Counter(point[1] for point in sample) == {
        z: min(n, 200) for z, n in zone_counts.items()
    }


def test_stratified_sample_is_uniform_and_independent_of_partitioning(spark):
    points_df = spark.range(6000).withColumn("zone", col("id") % 3)

    def sample_by_zone(df):
        return collect_by_key(
            sampling.sample_per_group(df, ["zone"], 200, key="id"), "id", "zone"
        )

    sample = sample_by_zone(points_df)
    assert (
        sample_by_zone(points_df.repartition(5).sortWithinPartitions(desc("id")))
        == sample
    )
    assert all(
        80 <= n <= 120
        for n in Counter(z for n, z in sample.items() if n < 3000).values()
    )


def test_sampling_candidates_matches_sampling_full_table(spark):
    df = spark.range(50_000)
    sample_specs = [(15, 1), (300, 2)]
    candidates_df = sampling.find_sample_candidates(df, 50_000, sample_specs, key="id")
    assert candidates_df.count() < 1000
    assert all(
        _drawn(candidates_df, *spec) == _drawn(df, *spec) for spec in sample_specs
    )


def _apply_defects(record: dict, defect_names) -> dict:
    """Return a copy of the record with the named defects applied."""
    dispatch_time = record["dispatch_time"]
    zone = record["zone_id"]
    overrides = {
        "weight": {"package_weight_kg": None},
        "outcome": {"delivery_outcome": None},
        "window": {"promised_window_end": None},
        "copy": {},
        "short": {
            "delivered_time": dispatch_time and dispatch_time + timedelta(minutes=1)
        },
        "long": {
            "delivered_time": dispatch_time and dispatch_time + timedelta(minutes=420)
        },
        "label": {"zone_id": zone and zone.replace("North", "N.")},
    }
    return record | {
        column: value
        for name in defect_names
        for column, value in overrides[name].items()
    }


def test_long_duration_defect_takes_precedence_over_short(spark, tmp_path):
    frame(spark, [make_record(1), make_record(2)]).write.parquet(
        f"{tmp_path}/deliveries.parquet"
    )
    injected = collect_by_key(
        draws.inject_bad_durations(spark, str(tmp_path)), "row_seq", "injected_min"
    )
    assert injected == {1: 420, 2: 420}


def test_cleaning_handles_injected_defects(spark, small_dir):
    report = collect_rows(draws.cleaning_recovery_check(spark, small_dir))
    assert {row["defect"]: row["n_injected"] for row in report} == SAMPLE_SIZES
    for row in report:
        assert row["n_missed"] <= (
            row["n_injected"] if row["defect"] in ("short", "long") else 0
        )


def test_abbreviation_without_alias_is_reported_as_missed(spark):
    valid_df = frame(spark, [make_record(n, 10 + n % 5) for n in range(12)])
    zones_df = frame(spark, [("North Zone 1",)], "zone_id string")
    empty_aliases_df = frame(spark, [], "alias_label string, zone_id string")
    missed = collect_by_key(
        defects.evaluate_recovery(valid_df, empty_aliases_df, zones_df),
        "defect",
        "n_missed",
    )
    assert 12 - DEFAULT_DEFECT_PLAN.window.size == missed["label"]
