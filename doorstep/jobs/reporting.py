"""Build all reports from the raw CSV exports in one run, so that they describe the same data.

The output directory contains:

- ``cleaning``: all outputs of the cleaning job, including the quarantine and the audit;
- ``analysis_deliveries.parquet``: the cleaned records in the nine-column analysis schema;
- ``analysis``: all outputs of the analysis job for that table;
- ``kpis``: delivery KPIs at carrier, depot and zone level, as CSV with a header.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from doorstep.jobs import analysis, cleaning
from doorstep.operators.cleaning import build_analysis_view
from doorstep.operators.kpis import kpi_value_exprs, compute_network_kpis
from doorstep.operators.statistics import SUMMARY_LABELS
from doorstep.sources.csv_tables import read_csv, write_csv
from doorstep.sources.tables import table_path, write_table


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    aliases: DataFrame | None = None,
) -> DataFrame:
    """Write the reports, overwriting earlier runs, and return the metrics read back from them.

    The result has one row per ``section`` (report), ``item`` and ``measure``, with its ``amount``.
    """
    cleaning_result = cleaning.run(spark, input_dir, f"{output_dir}/cleaning", aliases)
    extract_path = table_path(output_dir, "analysis_deliveries")
    write_table(build_analysis_view(cleaning_result.cleaned), extract_path)
    analysis_reports = analysis.run(spark, extract_path, f"{output_dir}/analysis")
    kpis = compute_network_kpis(cleaning_result.cleaned)
    write_csv(kpis, f"{output_dir}/kpis")

    def read_report(path: str, report: DataFrame) -> DataFrame:
        return read_csv(spark, f"{output_dir}/{path}", report.schema)

    summary, correlations, trend = (
        read_report(f"analysis/{name}", analysis_reports[name])
        for name in ("summary", "correlations", "cost_trend")
    )
    kpi_groups = read_report("kpis", kpis).filter(col("grain") != "depot_zone")
    # An empty label is read back as null; ``concat_ws`` converts it to an empty string again.
    label = concat(lit(":"), concat_ws("", "depot_id", "zone_id"))
    group_key = concat_ws("", "grain", when(col("grain") != "all", label))
    sections = {
        "cleaning_audit": read_report("cleaning/audit", cleaning_result.audit).select(
            lit("all"), "*"
        ),
        "delivery_kpis": _figures(
            kpi_groups, group_key, "n_deliveries", *kpi_value_exprs()
        ),
        "summary_stats": _figures(summary, col("variable"), *SUMMARY_LABELS.values()),
        "correlation_matrix": correlations.select("var_x", "var_y", "r"),
        "rolling_cost_trend": _figures(
            trend, col("delivery_date"), "daily_mean", "rolling_mean"
        ),
    }
    section_dfs = (df.select(lit(name), "*") for name, df in sections.items())
    return reduce(DataFrame.union, section_dfs).toDF(
        "section", "item", "measure", "amount"
    )


def _figures(report: DataFrame, item: Column, *measures: str) -> DataFrame:
    amounts = [col(name).cast("double") for name in measures]
    return report.select(item.cast("string").alias("item"), *amounts).unpivot(
        "item", None, "measure", "amount"
    )
