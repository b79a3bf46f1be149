"""Queries for the full cleaning pipeline and its individual stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from doorstep.jobs.cleaning import write_analysis_table, write_cleaned_table
from doorstep.operators import cleaning, labels, missing, outliers, rescans, validation
from doorstep.plans.inputs import aliases, load_cleaned_records, raw_records
from doorstep.schema import RECORD_COLUMNS
from doorstep.scratch import create_scratch_dir


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls, deduplicate, flag outliers and standardize zones; return the written table."""
    records = raw_records(spark, data_dir)
    output_dir = create_scratch_dir(spark, "cleaning")
    return write_cleaned_table(records, aliases(spark, data_dir), output_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit metrics for each cleaning stage and the remaining null counts."""
    cleaned_df = load_cleaned_records(spark, data_dir, *RECORD_COLUMNS)
    return cleaning.audit(raw_records(spark, data_dir), cleaned_df)


def zone_features_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's volume, duration and failure rate after cleaning, with z-scores."""
    return cleaning.build_zone_profiles(
        load_cleaned_records(spark, data_dir, "first_attempt_success")
    )


def analysis_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the nine-column table for statistics and charts, built from raw records."""
    records = raw_records(spark, data_dir)
    output_dir = create_scratch_dir(spark, "cleaning")
    return write_analysis_table(records, aliases(spark, data_dir), output_dir)


def outcome_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing delivery outcomes within each van."""
    was_missing = isnull("delivery_outcome").alias("was_missing")
    records = raw_records(spark, data_dir).select(
        "row_seq", "van_id", "dispatch_time", "delivery_outcome", was_missing
    )
    return missing.fill_outcomes(records).drop("dispatch_time")


def weight_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing package weights with the exact median."""
    weight_col = "package_weight_kg"
    records = raw_records(spark, data_dir).withColumn("was_missing", isnull(weight_col))
    return missing.fill_with_median(records, weight_col).select(
        "row_seq", weight_col, "was_missing"
    )


def missing_values_handled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the first stage: impute nulls and drop records with no promised window end."""
    return missing.handle_missing(raw_records(spark, data_dir))


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each delivery."""
    return rescans.deduplicate_scans(raw_records(spark, data_dir))


def segment_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration quartiles and IQR fences per zone label and four-hour bucket."""
    return outliers.compute_duration_fences(
        outliers.with_timing_columns(raw_records(spark, data_dir))
    )


def approx_segment_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences from approximate quartiles and count the durations outside them."""
    return outliers.estimate_fences(
        outliers.with_timing_columns(raw_records(spark, data_dir))
    )


def flag_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw records whose duration is an outlier for their zone and dispatch hour bucket."""
    flagged_df = outliers.flag_outliers(
        outliers.with_timing_columns(raw_records(spark, data_dir))
    )
    timing_cols = ("duration_min", "dispatch_hour_bucket")
    return flagged_df.select("row_seq", "zone_id", *timing_cols, "is_outlier")


def outlier_flags_labels_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cleaned record's outlier flag with one computed on standardized zones."""
    flag_cols = ("is_outlier", "is_outlier_labels_first")
    flagged_df = outliers.flag_outliers(
        load_cleaned_records(spark, data_dir), flag_cols[1]
    )
    return flagged_df.select("row_seq", "zone_id", "duration_min", *flag_cols)


def standardize_zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw and standardized zone label, and whether they differ."""
    labels_df = raw_records(spark, data_dir).selectExpr(
        "row_seq", "zone_id AS raw_label", "zone_id"
    )
    changed = ~col("raw_label").eqNullSafe(col("zone_id"))
    return labels.standardize_zones(labels_df, aliases(spark, data_dir)).withColumn(
        "changed", changed
    )


def rule_based_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing IDs, promised windows and outcomes from each record's other fields."""
    window_cols = ("promised_window_start", "promised_window_end")
    repaired_df = validation.repair_records(raw_records(spark, data_dir))
    return repaired_df.select(
        "row_seq", "delivery_id", *window_cols, "delivery_outcome", "n_repaired"
    )
