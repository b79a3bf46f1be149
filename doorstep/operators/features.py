"""Build model input features for records, zones and vans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hour,
    lit,
    stddev_pop,
    struct,
    to_date,
    weekday,
    when,
)

from doorstep.functions.numbers import fraction_true
from doorstep.functions.times import duration_min, hour_bucket, mean_minutes
from doorstep.scratch import checkpoint

PROFILE_COLUMNS = ("avg_daily_volume", "avg_duration", "failed_attempt_rate")
PROFILE_Z_SCORE_COLUMNS = tuple(f"{name}_z" for name in PROFILE_COLUMNS)


def time_feature_exprs() -> dict[str, Column]:
    """Return expressions for the duration and the dispatch date, hour, hour bucket and weekday."""
    dispatch_time = col("dispatch_time")
    return {
        "duration_min": duration_min(),
        "dispatch_date": to_date(dispatch_time),
        "dispatch_hour": hour(dispatch_time),
        "dispatch_hour_bucket": hour_bucket(dispatch_time),
        "dispatch_weekday": weekday(dispatch_time),
    }


def with_z_scores(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``<column>_z`` z-score for each column, using the population standard deviation.

    A constant column scores 0 and nulls stay null. ``df`` is read twice.
    """
    stat_exprs = [
        struct(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
        for name in columns
    ]
    z_scores = {}
    for name, (mean, stddev) in zip(columns, df.agg(*stat_exprs).first()):
        value = col(name)
        z_score = (value - mean) / stddev if stddev else lit(0.0)
        z_scores[f"{name}_z"] = when(value.isNotNull(), z_score)
    return df.withColumns(z_scores)


def build_scaled_profiles(records: DataFrame, key: str) -> DataFrame:
    """Compute volume, mean duration and failed attempt rate per ``key``, with their z-scores.

    Despite its name, ``avg_daily_volume`` is the total number of records with a non-null id;
    reports depend on that name.
    """
    profiles = (
        records.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count("delivery_id").alias("avg_daily_volume"),
            mean_minutes(duration_min()).alias("avg_duration"),
            fraction_true(~col("first_attempt_success")).alias("failed_attempt_rate"),
        )
    )
    return with_z_scores(checkpoint(profiles), PROFILE_COLUMNS)
