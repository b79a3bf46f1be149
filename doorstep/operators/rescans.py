"""Deduplication and conflict detection for deliveries that were scanned more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_first, struct

from doorstep.functions.text import join_matching_names
from doorstep.operators.lookup import lookup_join
from doorstep.operators.sieve import BloomFilter
from doorstep.operators.top import first_per_group
from doorstep.schema import RECORD_COLUMNS
from doorstep.scratch import stage_to_parquet


def recency_key(*tie_breakers: str) -> Column:
    """Return a sort key that is largest for the latest scan, as defined by ``deduplicate_scans``."""
    delivered_time = col("delivered_time")
    return struct(
        delivered_time.isNull().alias("is_pending"), delivered_time, *tie_breakers
    )


def deduplicate_scans(records: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest record for each ``delivery_id``, treating all null ids as one key.

    Records are ordered by ``delivered_time``, and a null counts as the latest. Ties go to the
    largest ``tie_breakers``, by default ``row_seq``.
    """
    tie_order = [desc(name) for name in tie_breakers or ["row_seq"]]
    return first_per_group(
        records, ["delivery_id"], [desc_nulls_first("delivered_time"), *tie_order]
    )


def build_duplicate_id_filter(records: DataFrame) -> BloomFilter:
    """Build a Bloom filter of the duplicate ids, including null. Only the ids are shuffled.

    Records that the filter rules out are unique, so they can bypass ``deduplicate_scans``.
    """
    duplicate_ids = records.groupBy("delivery_id").count().filter(col("count") > 1)
    return BloomFilter(stage_to_parquet(duplicate_ids.select("delivery_id")))


def find_rescan_conflicts(records: DataFrame) -> DataFrame:
    """Report the scan count, version count, differing columns and retained row of each duplicate id.

    Duplicates are detected from the id column alone, so only their records are shuffled in full.
    """
    scan_counts = records.groupBy("delivery_id").count().dropna()
    duplicate_ids = scan_counts.filter(col("count") > 1).select("delivery_id")
    versions = (
        lookup_join(records, duplicate_ids, ["delivery_id"], "left_semi")
        .groupBy(*RECORD_COLUMNS)
        .agg(count("*").alias("n_scans"), F.max("row_seq").alias("row_seq"))
    )
    conflict_flags = {
        name: _has_multiple_values(name)
        for name in RECORD_COLUMNS
        if name != "delivery_id"
    }
    return versions.groupBy("delivery_id").agg(
        F.sum("n_scans").alias("n_scans"),
        count("*").alias("n_versions"),
        join_matching_names(conflict_flags).alias("differing_columns"),
        F.max(recency_key("row_seq"))["row_seq"].alias("kept_row_seq"),
    )


def _has_multiple_values(column: str) -> Column:
    """Build an aggregate that checks for multiple distinct values without collecting them.

    Null counts as a value.
    """
    return (F.min(column) < F.max(column)) | count(column).between(1, count("*") - 1)
