"""Profiling and data quality checks on the raw records, before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.jobs import validation as validation_job
from doorstep.operators import labels, quality, rescans, top, validation
from doorstep.plans.inputs import aliases, raw_records, load_zones
from doorstep.schema import RECORD_COLUMNS
from doorstep.scratch import create_scratch_dir

PREVIEW_ROWS = 5


def first_rows_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ``PREVIEW_ROWS`` records in file order."""
    return top.first_n_rows(raw_records(spark, data_dir), PREVIEW_ROWS)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, duplicate IDs, distinct zone labels and nulls per column."""
    return quality.compute_quality_metrics(raw_records(spark, data_dir), RECORD_COLUMNS)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's exact null count and approximate distinct count."""
    return quality.profile_columns(raw_records(spark, data_dir), RECORD_COLUMNS)


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid records separately and return one row per rule violation."""
    result = validation_job.run(
        raw_records(spark, data_dir), create_scratch_dir(spark, "validation")
    )
    return validation.explode_violations(result.failing)


def promised_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose promised window is missing or differs from the standard window."""
    return validation.find_irregular_windows(raw_records(spark, data_dir))


def rescan_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each duplicated delivery's scans are identical, and which columns differ."""
    return rescans.find_rescan_conflicts(raw_records(spark, data_dir))


def unmapped_zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that match no zone after standardization, as candidates for the alias table."""
    records = raw_records(spark, data_dir)
    return labels.find_unmapped_labels(
        records, aliases(spark, data_dir), load_zones(spark, data_dir)
    )
