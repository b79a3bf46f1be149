"""Standardise zone labels, find unmapped labels and assign ordinal codes.

Aliases and zones are stored tables, so Spark broadcasts them automatically based on file size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from doorstep.functions.text import strip_whitespace
from doorstep.operators.lookup import MeasuredTable, lookup_join
from doorstep.operators.ordered import with_row_number
from doorstep.scratch import checkpoint
from doorstep.sources.tables import literal_table

UNKNOWN_ZONE_CODE = -1

# Abbreviations of the northern zones, used when a job is given no alias table.
DEFAULT_ALIASES = {
    "N. Zone 1": "North Zone 1",
    "N. Zone 2": "North Zone 2",
    "N Zone 1": "North Zone 1",
    "N Zone 2": "North Zone 2",
}


def build_default_aliases(spark: SparkSession) -> DataFrame:
    """Return ``DEFAULT_ALIASES`` as an alias table."""
    return literal_table(
        spark, [*DEFAULT_ALIASES.items()], "alias_label string, zone_id string"
    )


def standardize_zones(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Trim ``zone_id`` and map exact alias matches to their canonical label, non-recursively."""
    alias_lookup = aliases.select(col("alias_label"), col("zone_id").alias("_standard"))
    return (
        df.withColumn("zone_id", strip_whitespace(col("zone_id")))
        .join(alias_lookup, col("zone_id") == col("alias_label"), "left")
        .withColumn("zone_id", coalesce("_standard", "zone_id"))
        .select(*df.columns)
    )


def find_unmapped_labels(
    records: DataFrame, aliases: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return standardised labels that match no zone, with usage counts and dispatch time range."""
    labelled = records.withColumn("raw_label", col("zone_id")).filter(
        col("zone_id").isNotNull()
    )
    return (
        standardize_zones(labelled, aliases)
        .join(zones, "zone_id", "left_anti")
        .groupBy("zone_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("raw_label").alias("n_spellings"),
            count_distinct("van_id").alias("n_vans"),
            F.min("dispatch_time").alias("first_dispatch"),
            F.max("dispatch_time").alias("last_dispatch"),
        )
    )


def build_zone_code_table(df: DataFrame) -> DataFrame:
    """Assign each distinct ``zone_id`` a zero-based ``zone_code`` in code point order."""
    labels = checkpoint(df.select("zone_id").distinct().dropna())
    numbered = with_row_number(labels, [], ["zone_id"], "zone_code")
    return numbered.withColumn("zone_code", (col("zone_code") - 1).cast("int"))


def with_zone_codes(df: DataFrame, codes: DataFrame | MeasuredTable) -> DataFrame:
    """Add ``zone_code`` from a code table; null or unmatched labels get -1."""
    return lookup_join(df, codes, ["zone_id"]).fillna({"zone_code": UNKNOWN_ZONE_CODE})
