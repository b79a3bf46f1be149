"""Carrier KPI and plan-versus-actual queries."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import expectations, kpis
from doorstep.operators.cleaning import drop_outliers
from doorstep.operators.rescans import deduplicate_scans
from doorstep.plans.inputs import (
    load_analysis_table,
    load_cleaned_records,
    raw_records,
    load_standardized_records,
    load_zones,
)


def delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPIs on cleaned deliveries: overall and by depot, zone and depot-zone."""
    return kpis.compute_network_kpis(
        load_cleaned_records(spark, data_dir, "depot_id", *kpis.KPI_INPUT_COLUMNS)
    )


def van_weekly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each van's weekly KPIs and its rank in the fleet by on-time rate."""
    return kpis.compute_weekly_scorecards(
        deduplicate_scans(raw_records(spark, data_dir))
    )


def expected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's expected congestion, duration, cost and failure risk."""
    records = load_standardized_records(spark, data_dir)
    expected_df = expectations.with_expected_values(
        records, load_zones(spark, data_dir)
    )
    return expected_df.select(
        "row_seq", "zone_id", "base_distance_km", *expectations.EXPECTED_VALUE_COLUMNS
    )


def zone_plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and actual duration, cost and failure rate for each zone."""
    input_cols = (
        "distance_km",
        "package_weight_kg",
        "transport_cost",
        "first_attempt_success",
    )
    inliers_df = drop_outliers(load_cleaned_records(spark, data_dir, *input_cols))
    return expectations.compare_plan_to_actual(inliers_df, load_zones(spark, data_dir))


def top_cost_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 deliveries per depot by cost in excess of the tariff."""
    return expectations.get_top_cost_overruns(
        deduplicate_scans(raw_records(spark, data_dir))
    )


def zone_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of cost on distance and weight per zone, with a fixed base cost."""
    return expectations.fit_tariffs(load_analysis_table(spark, data_dir))


def zone_congestion_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's observed and planned congestion factors."""
    records = load_standardized_records(spark, data_dir)
    return expectations.estimate_congestion(records, load_zones(spark, data_dir))
