"""Cleaning job: turn raw CSV exports into a cleaned table, quality reports and zone features.

``run`` writes the following as CSV with a header, alongside the ingestion tables in ``ingest``:

- ``cleaned``: the records that pass cleaning, with their duration and outlier flag;
- ``quality_before``, ``audit`` and ``quality_after``: metrics for the input, each cleaning stage
  and the output;
- ``zone_features``: volume, speed and failed attempts per zone, standardised for clustering.

``run_by_header`` does the same for well-formed files, which may contain multiline records.
``write_cleaned_table`` and ``write_analysis_table`` each write one Parquet table from records
that are already loaded.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from doorstep.functions.numbers import total
from doorstep.jobs import ingest
from doorstep.operators.cleaning import (
    REQUIRED_COLUMNS,
    build_analysis_view,
    audit,
    clean,
    build_zone_profiles,
)
from doorstep.operators.labels import build_default_aliases
from doorstep.operators.quality import compute_metrics, compute_quality_metrics
from doorstep.schema import ANALYSIS_SCHEMA, CLEANED_COLUMNS, RECORD_COLUMNS
from doorstep.sources.csv_tables import write_reports
from doorstep.sources.tables import table_path, write_table


@dataclass(frozen=True)
class CleaningResult:
    """The loaded ``records`` and the job's output tables, each named after its directory."""

    records: DataFrame
    cleaned: DataFrame
    quality_before: DataFrame
    audit: DataFrame
    quality_after: DataFrame
    zone_features: DataFrame


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    aliases: DataFrame | None = None,
    labels_first: bool = False,
) -> CleaningResult:
    """Clean the exports in ``input_dir``, overwriting the outputs of any previous run."""
    loaded = ingest.run(spark, input_dir, f"{output_dir}/ingest")
    rejection_metrics = compute_metrics(
        loaded.ledger, {"rejected_lines": total("n_rejected")}
    )
    records = ingest.in_file_order(loaded)
    return _clean_and_report(
        records, rejection_metrics, output_dir, aliases, labels_first
    )


def run_by_header(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    aliases: DataFrame | None = None,
    labels_first: bool = False,
) -> CleaningResult:
    """Like ``run``, but match columns by name and allow line breaks in quoted fields."""
    loaded = ingest.load_by_header(spark, input_dir, f"{output_dir}/ingest")
    rejection_metrics = compute_metrics(loaded.refused, {"refused_files": count("*")})
    records = loaded.records.drop("file_columns")
    return _clean_and_report(
        records, rejection_metrics, output_dir, aliases, labels_first, is_stored=True
    )


def write_cleaned_table(
    records: DataFrame, aliases: DataFrame, output_dir: str
) -> DataFrame:
    """Clean ``records``, overwrite the ``cleaned_deliveries`` table and return it."""
    cleaned = clean(records, aliases).select("row_seq", *CLEANED_COLUMNS)
    return write_table(cleaned, table_path(output_dir, "cleaned_deliveries"))


def write_analysis_table(
    records: DataFrame, aliases: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite and return the ``analysis_deliveries`` table, the input of the analysis job."""
    input_columns = [
        name
        for name in records.columns
        if name in (*REQUIRED_COLUMNS, *ANALYSIS_SCHEMA.names)
    ]
    cleaned = clean(records.select(*input_columns), aliases)
    return write_table(
        build_analysis_view(cleaned), table_path(output_dir, "analysis_deliveries")
    )


def _clean_and_report(
    records: DataFrame,
    rejection_metrics: DataFrame,
    output_dir: str,
    aliases: DataFrame | None,
    labels_first: bool,
    is_stored: bool = False,
) -> CleaningResult:
    spark = records.sparkSession
    aliases = build_default_aliases(spark) if aliases is None else aliases
    cleaned = clean(records, aliases, labels_first, is_stored)
    reports = {
        "cleaned": lambda: cleaned.select(*CLEANED_COLUMNS),
        "quality_before": lambda: compute_quality_metrics(
            records, RECORD_COLUMNS
        ).unionByName(rejection_metrics),
        "audit": lambda: audit(records, cleaned),
        "quality_after": lambda: compute_quality_metrics(cleaned, CLEANED_COLUMNS),
        "zone_features": lambda: build_zone_profiles(cleaned),
    }
    outputs = write_reports(spark, reports, output_dir) | {"cleaned": cleaned}
    return CleaningResult(records, **outputs)
