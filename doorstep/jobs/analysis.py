"""Analysis job: write the analysis dataset, its statistics and the tables for six charts.

Each result is written to the output directory as CSV with a header, named after its result key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doorstep.operators import distributions, statistics, trends
from doorstep.operators.missing import fill_with_median
from doorstep.operators.statistics import SUMMARY_LABELS
from doorstep.schema import ANALYSIS_SCHEMA
from doorstep.sources import files
from doorstep.sources.csv_tables import read_csv, write_reports

SCATTER_COLUMNS = ("zone_id", "distance_km", "delivery_time_min")
COST_BOX_PLOT = {"key": "zone_id", "column": "transport_cost"}


def run(spark: SparkSession, input_path: str, output_dir: str) -> dict[str, DataFrame]:
    """Analyse the Parquet table at ``input_path``, overwriting the outputs of any previous run.

    Missing weights are imputed with the median first, and every result uses the imputed table.
    """
    files.require_non_empty_input(spark, input_path, "analysis table")
    df = spark.read.schema(ANALYSIS_SCHEMA).parquet(input_path)
    time_col = "delivery_time_min"
    time_stats = distributions.compute_column_stats(df, time_col)
    n_rows = time_stats.n_rows
    imputed = fill_with_median(df, "package_weight_kg", n_rows)
    with_quartiles = distributions.with_box_quartiles(
        imputed, **COST_BOX_PLOT, n_rows=n_rows
    )
    histogram = distributions.compute_histogram(imputed, time_col, extent=time_stats)
    density = distributions.compute_density_curve(imputed, time_col, extent=time_stats)
    headers = ["variable", *SUMMARY_LABELS.values()]
    reports = {
        "dataset": lambda: imputed,
        "summary": lambda: statistics.compute_summary(imputed, n_rows=n_rows).toDF(
            *headers
        ),
        "time_by_zone": lambda: statistics.mean_delivery_time_by_zone(imputed),
        "time_histogram": lambda: histogram.orderBy("bin_no"),
        "time_density": lambda: density.orderBy("point_no"),
        "cost_by_zone": lambda: statistics.rank_zones_by_cost(imputed),
        "distance_time_points": lambda: distributions.compute_scatter_points(
            imputed, SCATTER_COLUMNS
        ),
        "cost_boxes": lambda: distributions.compute_box_statistics(
            with_quartiles, **COST_BOX_PLOT
        ),
        "cost_fliers": lambda: distributions.get_box_fliers(
            with_quartiles, **COST_BOX_PLOT
        ),
        "correlations": lambda: statistics.compute_correlations(imputed),
        "cost_trend": lambda: trends.compute_cost_trend(imputed),
    }
    return write_reports(spark, reports, output_dir)


def read_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the summary written by ``run``, mapping its CSV headers back to column names."""
    schema = StructType().add("variable", "string")
    for header in SUMMARY_LABELS.values():
        schema.add(header, "long" if header == "count" else "double")
    return read_csv(spark, f"{output_dir}/summary", schema).toDF(
        "variable", *SUMMARY_LABELS
    )
