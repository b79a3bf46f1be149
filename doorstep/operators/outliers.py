"""Detect duration outliers per zone and time of day using Tukey's fences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, first, lit

from doorstep.functions.times import duration_min, hour_bucket
from doorstep.operators.lookup import lookup_join
from doorstep.operators.quantiles import (
    OUTER_QUARTILES,
    SKETCH_SIZE,
    approx_quantiles,
    exact_quantiles,
)

SEGMENT_KEYS = ("zone_id", "dispatch_hour_bucket")
FENCE_COLUMNS = ("lower_fence", "upper_fence")
IQR_FACTOR = 1.5


def with_fences(quartiles: DataFrame, factor: float = IQR_FACTOR) -> DataFrame:
    """Add Tukey fences ``factor`` interquartile ranges below ``q1`` and above ``q3``."""
    q1, q3 = col("q1"), col("q3")
    margin = factor * (q3 - q1)
    return quartiles.withColumns(
        {"lower_fence": q1 - margin, "upper_fence": q3 + margin}
    )


def with_timing_columns(records: DataFrame) -> DataFrame:
    """Add ``duration_min`` and ``dispatch_hour_bucket``, which the functions below require."""
    bucket = hour_bucket(col("dispatch_time"))
    return records.withColumns(
        {"duration_min": duration_min(), "dispatch_hour_bucket": bucket}
    )


def compute_duration_fences(
    records: DataFrame,
    factor: float = IQR_FACTOR,
    segment: Sequence[str] = SEGMENT_KEYS,
    n_rows: int | None = None,
) -> DataFrame:
    """Compute the count, exact quartiles and fences of the durations in each segment."""
    duration = col("duration_min")
    quartiles = exact_quantiles(
        records, segment, duration, OUTER_QUARTILES, n_rows=n_rows
    )
    return with_fences(quartiles, factor)


def estimate_fences(
    records: DataFrame, factor: float = IQR_FACTOR, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Compute fences from approximate quartiles, with an exact count of durations outside them."""
    duration = col("duration_min")
    quartiles = approx_quantiles(
        records, SEGMENT_KEYS, duration, OUTER_QUARTILES, sketch_size
    )
    fences = with_fences(quartiles, factor)
    stat_exprs = [
        first(name).alias(name) for name in fences.columns if name not in SEGMENT_KEYS
    ]
    return (
        lookup_join(
            records.select(*SEGMENT_KEYS, "duration_min"), fences, SEGMENT_KEYS, "inner"
        )
        .groupBy(*SEGMENT_KEYS)
        .agg(*stat_exprs, count_if(_is_outside_fences()).alias("n_outliers"))
    )


def flag_outliers(
    records: DataFrame,
    flag_column: str = "is_outlier",
    factor: float = IQR_FACTOR,
    segment: Sequence[str] = SEGMENT_KEYS,
    n_rows: int | None = None,
) -> DataFrame:
    """Flag durations outside their segment's fences, and records with no duration or fences."""
    fences = compute_duration_fences(records, factor, segment, n_rows).select(
        *segment, *FENCE_COLUMNS
    )
    joined = lookup_join(records, fences, segment)
    return joined.withColumn(
        flag_column, coalesce(_is_outside_fences(), lit(True))
    ).drop(*FENCE_COLUMNS)


def _is_outside_fences() -> Column:
    return ~col("duration_min").between(*map(col, FENCE_COLUMNS))
