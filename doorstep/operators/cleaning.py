"""The cleaning pipeline, its audit metrics, and the analysis view of the cleaned data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, to_date, when

from doorstep.functions.numbers import round_half_even, total
from doorstep.operators.features import build_scaled_profiles
from doorstep.operators.labels import standardize_zones
from doorstep.operators.missing import handle_missing
from doorstep.operators.outliers import flag_outliers, with_timing_columns
from doorstep.operators.quality import (
    compute_label_metrics,
    compute_metrics,
    null_count_exprs,
)
from doorstep.operators.rescans import deduplicate_scans, build_duplicate_id_filter
from doorstep.operators.sieve import BloomFilter, should_use_bloom_filter
from doorstep.schema import ANALYSIS_SCHEMA, CLEANED_COLUMNS
from doorstep.scratch import stage_to_parquet
from doorstep.session import get_max_task_rows

# Columns that determine whether a record is kept and whether it is an outlier.
REQUIRED_COLUMNS = (
    "row_seq",
    "delivery_id",
    "zone_id",
    "dispatch_time",
    "delivered_time",
    "promised_window_end",
)


def clean(
    records: DataFrame,
    aliases: DataFrame,
    standardize_first: bool = False,
    is_stored: bool = False,
) -> DataFrame:
    """Impute nulls, drop unusable records, deduplicate scans, flag outliers and standardise zones.

    Adds ``duration_min``, ``dispatch_hour_bucket``, ``is_outlier`` and ``raw_label``, the original
    zone label. Outliers are flagged but not dropped. They are detected per raw label, or per
    standardised zone if ``standardize_first`` is set.

    ``records`` needs only ``REQUIRED_COLUMNS``. Prune any other columns you don't need, because
    the deduplicated records are staged to scratch storage so that computing the outlier bounds
    does not repeat a shuffle. Set ``is_stored`` if ``records`` is read directly from Parquet files
    that outlive the result; for a large table, only imputed and re-scanned records are then staged.
    """
    n_rows = records.count()
    imputed_df = handle_missing(records, n_rows)
    if n_rows <= get_max_task_rows(records.sparkSession):
        deduped_df = stage_to_parquet(
            with_timing_columns(deduplicate_scans(imputed_df))
        )
    else:
        rescanned_df, unique_df = build_duplicate_id_filter(records).split(imputed_df)
        if is_stored:
            deduped_df = with_timing_columns(
                unique_df.unionByName(stage_to_parquet(deduplicate_scans(rescanned_df)))
            )
        else:
            deduped_df = stage_to_parquet(
                with_timing_columns(
                    unique_df.unionByName(deduplicate_scans(rescanned_df))
                )
            )
    deduped_df = deduped_df.withColumn("raw_label", col("zone_id"))
    if standardize_first:
        return flag_outliers(standardize_zones(deduped_df, aliases), n_rows=n_rows)
    return standardize_zones(flag_outliers(deduped_df, n_rows=n_rows), aliases)


def drop_outliers(cleaned_df: DataFrame) -> DataFrame:
    """Drop records flagged as duration outliers."""
    return cleaned_df.filter(~col("is_outlier"))


def build_zone_profiles(cleaned_df: DataFrame) -> DataFrame:
    """Compute each zone's volume, speed and failed attempts with z-scores, excluding outliers."""
    return build_scaled_profiles(drop_outliers(cleaned_df), "zone_id")


def audit(records: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Return metric rows for each stage of ``clean`` and for the remaining null counts."""
    usable_count = count("promised_window_end")
    input_metrics = {
        "rows_in": count("*"),
        "dropped_no_window_end": count("*") - usable_count,
        "duplicates_removed": usable_count - cleaned_df.count(),
    }
    output_metrics = {
        "rows_out": count("*"),
        "outliers_flagged": total(col("is_outlier").cast("int")),
    }
    label_cols = {"labels_before": "raw_label", "labels_after": "zone_id"}
    return compute_metrics(records, input_metrics).unionByName(
        compute_label_metrics(
            cleaned_df, output_metrics | null_count_exprs(CLEANED_COLUMNS), label_cols
        )
    )


def with_cleaning_status(records: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Return every record with its status in ``fate``: ``kept``, ``no_window_end`` or ``duplicate``.

    Kept records have their cleaned values.
    """
    kept_df = cleaned_df.select("row_seq", *CLEANED_COLUMNS, lit("kept").alias("fate"))
    drop_reason = when(isnull("promised_window_end"), "no_window_end").otherwise(
        "duplicate"
    )
    if should_use_bloom_filter(records):
        # Anti-join on row_seq alone first, to avoid shuffling the full rows of kept records.
        dropped_keys_df = stage_to_parquet(
            records.select("row_seq").join(kept_df, "row_seq", "left_anti")
        )
        is_dropped = col("row_seq").eqNullSafe(col("_gone"))
        dropped_df = (
            BloomFilter(dropped_keys_df)
            .candidates(records)
            .join(dropped_keys_df.toDF("_gone"), is_dropped, "left_semi")
        )
    else:
        dropped_df = records.join(kept_df, "row_seq", "left_anti")
    return kept_df.unionByName(
        dropped_df.withColumn("fate", drop_reason), allowMissingColumns=True
    )


def build_analysis_view(cleaned_df: DataFrame) -> DataFrame:
    """Project cleaned records with a delivery ID to the nine columns for statistics and charts."""
    derived_cols = {
        "delivery_date": to_date("dispatch_time"),
        "delivery_time_min": round_half_even(col("duration_min"), 1),
    }
    return (
        cleaned_df.dropna(subset="delivery_id")
        .withColumns(derived_cols)
        .select(*ANALYSIS_SCHEMA.names)
    )
