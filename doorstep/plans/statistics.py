"""Query plans for descriptive statistics and chart data."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.jobs.analysis import COST_BOX_PLOT, SCATTER_COLUMNS
from doorstep.operators import distributions, statistics, trends
from doorstep.plans.inputs import load_analysis_table, raw_records


def duration_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw zone labels by mean duration, ascending."""
    return statistics.rank_zones_by_duration(raw_records(spark, data_dir))


def duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean duration per dispatch hour."""
    return statistics.mean_duration_by_hour(raw_records(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight summary statistics for the five numeric measures, one row per statistic."""
    return statistics.transpose_summary(
        statistics.compute_summary(load_analysis_table(spark, data_dir))
    )


def approx_zone_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per zone, using approximate quartiles."""
    return statistics.compute_approx_summary(
        load_analysis_table(spark, data_dir), ["zone_id"]
    )


def time_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean recorded delivery time per zone."""
    return statistics.mean_delivery_time_by_zone(load_analysis_table(spark, data_dir))


def cost_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by mean transport cost, descending, for the bar chart."""
    return statistics.rank_zones_by_cost(load_analysis_table(spark, data_dir))


def median_cost_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by median cost, ascending. The median is robust to high-cost outliers."""
    return statistics.rank_zones_by_median_cost(load_analysis_table(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the measures for the heat map."""
    return statistics.compute_correlations(load_analysis_table(spark, data_dir))


def rolling_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean cost and its five-day rolling average for the trend line."""
    return trends.compute_cost_trend(load_analysis_table(spark, data_dir))


def zone_rolling_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-day rolling averages of cost and delivery time per zone."""
    return trends.compute_zone_trends(load_analysis_table(spark, data_dir))


def delivery_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of delivery times with 30 equal-width bins."""
    return distributions.compute_histogram(
        load_analysis_table(spark, data_dir), "delivery_time_min"
    )


def delivery_time_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate overlaid on the delivery time histogram."""
    return distributions.compute_density_curve(
        load_analysis_table(spark, data_dir), "delivery_time_min"
    )


def distance_time_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per distinct zone, distance and delivery time for the scatter plot."""
    return distributions.compute_scatter_points(
        load_analysis_table(spark, data_dir), SCATTER_COLUMNS
    )


def cost_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and flier counts of cost per zone, ranked by median."""
    quartiles_df = distributions.with_box_quartiles(
        load_analysis_table(spark, data_dir), **COST_BOX_PLOT
    )
    return distributions.compute_box_statistics(quartiles_df, **COST_BOX_PLOT)


def cost_box_fliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries whose cost is outside their zone's IQR fences."""
    quartiles_df = distributions.with_box_quartiles(
        load_analysis_table(spark, data_dir), **COST_BOX_PLOT
    )
    return distributions.get_box_fliers(quartiles_df, **COST_BOX_PLOT)
