"""Input loaders shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators.cleaning import REQUIRED_COLUMNS, clean
from doorstep.operators.labels import standardize_zones
from doorstep.scratch import create_scratch_dir
from doorstep.sources.exports import unpack_exports
from doorstep.sources.tables import read_table


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw delivery records, one row per scan."""
    return read_table(spark, data_dir, "deliveries")


def load_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the analysis table, one row per delivery."""
    return read_table(spark, data_dir, "analysis_deliveries")


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone alias lookup table."""
    return read_table(spark, data_dir, "zone_aliases")


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zones and their planning parameters."""
    return read_table(spark, data_dir, "zones")


def load_standardized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records and standardize their zone labels."""
    return standardize_zones(raw_records(spark, data_dir), aliases(spark, data_dir))


def load_cleaned_records(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load and clean the records, selecting ``columns`` in addition to ``REQUIRED_COLUMNS``."""
    selected_cols = dict.fromkeys((*REQUIRED_COLUMNS, *columns))
    return clean(
        raw_records(spark, data_dir).select(*selected_cols), aliases(spark, data_dir)
    )


def stage_csv_exports(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived CSV exports into a scratch directory and return its path."""
    archive_df = read_table(spark, data_dir, "delivery_csv_lines")
    return unpack_exports(archive_df, f"{create_scratch_dir(spark, 'archive')}/exports")
