"""Reproducible sampling, train/test splitting and defect injection for testing the cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from doorstep.functions.nulls import all_not_null
from doorstep.jobs import drill
from doorstep.jobs.analysis import SCATTER_COLUMNS
from doorstep.operators import defects, sampling
from doorstep.operators.defects import DEFAULT_DEFECT_PLAN
from doorstep.plans.inputs import (
    aliases,
    load_analysis_table,
    load_cleaned_records,
    raw_records,
    load_zones,
)
from doorstep.schema import RECORD_COLUMNS
from doorstep.scratch import create_scratch_dir, stage_to_parquet

SAMPLE_SIZE = 1000
POINTS_PER_ZONE = 200


def exact_size_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of exactly ``SAMPLE_SIZE`` records."""
    return sampling.exact_sample(raw_records(spark, data_dir), SAMPLE_SIZE)


def scatter_sample_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to ``POINTS_PER_ZONE`` rows per zone to keep the data small enough to plot."""
    points_df = load_analysis_table(spark, data_dir).select(
        "delivery_id", *SCATTER_COLUMNS
    )
    non_null_df = points_df.filter(all_not_null(*SCATTER_COLUMNS))
    return sampling.sample_per_group(
        non_null_df, ["zone_id"], POINTS_PER_ZONE, key="delivery_id"
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records, with exactly 20% flagged as the test set."""
    records = raw_records(spark, data_dir).select("row_seq", "delivery_id")
    return sampling.with_random_holdout(records)


def inject_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set a known number of weights, outcomes and promised window ends to null."""
    return defects.inject_nulls(raw_records(spark, data_dir))


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a known number of exact duplicates to the records."""
    return defects.append_copies(raw_records(spark, data_dir))


def inject_bad_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a known number of outlier durations and record them in ``injected_min``."""
    injected_min = when(col("long_drawn"), DEFAULT_DEFECT_PLAN.long_min).when(
        col("short_drawn"), DEFAULT_DEFECT_PLAN.short_min
    )
    corrupted_df = defects.distort_durations(raw_records(spark, data_dir))
    return corrupted_df.withColumn("injected_min", injected_min).drop(
        "short_drawn", "long_drawn"
    )


def inject_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abbreviate the zone label on a known number of records."""
    return defects.abbreviate_labels(raw_records(spark, data_dir))


def inject_all_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject each defect type in sequence and also export the result as CSV input for cleaning."""
    return drill.run(raw_records(spark, data_dir), create_scratch_dir(spark, "drill"))


def cleaning_recovery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject defects into valid records and count those that cleaning misses, by defect type."""
    zones_df = load_zones(spark, data_dir)
    valid_df = defects.filter_valid_records(
        load_cleaned_records(spark, data_dir, *RECORD_COLUMNS), zones_df
    )
    return defects.evaluate_recovery(
        stage_to_parquet(valid_df), aliases(spark, data_dir), zones_df
    )
