"""Descriptive statistics: grouped means, summaries and correlations."""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    hour,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from doorstep.functions.nulls import all_not_null
from doorstep.functions.numbers import round_half_even, zero_if_tiny
from doorstep.functions.times import duration_min, mean_minutes
from doorstep.operators.ordered import with_sort_position
from doorstep.operators.quantiles import (
    FINE_GRID_SIZE,
    QUARTILES,
    SKETCH_SIZE,
    approx_quantile_exprs,
    exact_quantiles,
)
from doorstep.schema import MEASURE_COLUMNS

# Maps summary column names to their labels in reports.
SUMMARY_LABELS = {
    "n": "count",
    "mean": "mean",
    "std": "std",
    "min_value": "min",
    "q1": "25%",
    "median": "50%",
    "q3": "75%",
    "max_value": "max",
}

# Values equal to this many decimals are tied, so floating-point summation order cannot affect ranks.
RANKING_DECIMALS = 6


def mean_duration_by(records: DataFrame, key_name: str, key: Column) -> DataFrame:
    """Compute the row count and mean duration, to one decimal, for each non-null value of ``key``."""
    mean = round_half_even(mean_minutes(duration_min()), 1)
    return (
        records.filter(key.isNotNull())
        .groupBy(key.alias(key_name))
        .agg(count("*").alias("n_rows"), mean.alias("avg_duration_min"))
    )


def rank_zones_by_duration(records: DataFrame) -> DataFrame:
    """Rank the raw zone labels by mean duration, fastest first."""
    means = mean_duration_by(records, "zone_id", col("zone_id"))
    return with_sort_position(means, col("avg_duration_min"), "zone_id")


def mean_duration_by_hour(records: DataFrame) -> DataFrame:
    """Compute the mean duration for each dispatch hour of the day."""
    return mean_duration_by(records, "dispatch_hour", hour("dispatch_time"))


def mean_delivery_time_by_zone(deliveries: DataFrame) -> DataFrame:
    """Compute the mean recorded delivery time of each zone."""
    time_col = "delivery_time_min"
    return (
        deliveries.filter(all_not_null("zone_id"))
        .groupBy("zone_id")
        .agg(
            count(time_col).alias("n_timed"),
            avg(time_col).alias("avg_delivery_time_min"),
        )
    )


def rank_zones_by_cost(deliveries: DataFrame) -> DataFrame:
    """Rank zones by mean transport cost, highest first."""
    by_zone = deliveries.filter(all_not_null("zone_id")).groupBy("zone_id")
    means = by_zone.agg(avg("transport_cost").alias("avg_cost"))
    return with_sort_position(
        means, -round_half_even(col("avg_cost"), RANKING_DECIMALS), "zone_id"
    )


def rank_zones_by_median_cost(deliveries: DataFrame) -> DataFrame:
    """Rank zones by exact median transport cost, lowest first."""
    cost = col("transport_cost")
    medians = exact_quantiles(deliveries, ["zone_id"], cost, {"median_cost": 0.5})
    return with_sort_position(
        medians, round_half_even(col("median_cost"), RANKING_DECIMALS), "zone_id"
    )


def compute_summary(
    df: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS, n_rows: int | None = None
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per ``variable``.

    ``DataFrame.summary`` is not used because its quartiles are approximate and not interpolated.
    """
    doubles = df.select(*[col(name).cast("double") for name in measures])
    values = doubles.unpivot([], list(measures), "variable", "value")
    n_rows = df.count() if n_rows is None else n_rows
    quartiles = exact_quantiles(
        values, ["variable"], col("value"), QUARTILES, FINE_GRID_SIZE, n_rows
    )
    basic_stats = _aggregate_by_measure(df, [], measures, _basic_stat_exprs)
    summary = basic_stats.join(quartiles.drop("n"), "variable", "left")
    return summary.select("variable", *SUMMARY_LABELS)


def transpose_summary(
    summary: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Transpose the output of ``compute_summary`` to one row per statistic and column per measure."""
    labelled = summary.withColumnsRenamed(SUMMARY_LABELS)
    unpivoted = labelled.unpivot("variable", None, "statistic", "value")
    return (
        unpivoted.groupBy("statistic")
        .pivot("variable", list(measures))
        .agg(F.first("value"))
    )


def compute_approx_summary(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURE_COLUMNS,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Compute summary statistics for every group in a single pass, with approximate quartiles."""

    def build_agg_exprs(value: Column) -> list[Column]:
        return _basic_stat_exprs(value) + approx_quantile_exprs(
            value, QUARTILES, sketch_size
        )

    return (
        _aggregate_by_measure(
            df.filter(all_not_null(*keys)), keys, measures, build_agg_exprs
        )
        .filter("n > 0")
        .withColumn("std", zero_if_tiny(col("std"), 1e-9))
        .select(*keys, "variable", *SUMMARY_LABELS)
    )


def compute_correlations(
    df: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of measures, over rows where both are non-null.

    ``r`` is null if either measure is constant on those rows, where Spark's ``corr`` would fail.
    """

    def build_pair_sql(var_x: str, var_y: str) -> str:
        # Sort the pair so that symmetric entries use identical aggregates, which Spark computes once.
        first, second = sorted((var_x, var_y))
        x = f"if(`{second}` IS NULL, NULL, double(`{first}`))"
        y = f"if(`{first}` IS NULL, NULL, double(`{second}`))"
        pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
        r = "1D" if first == second else pearson
        return f"""struct(
            '{var_x}' AS var_x, '{var_y}' AS var_y, count({x}) AS n_pairs,
            if(min({x}) < max({x}) AND min({y}) < max({y}), {r}, NULL) AS r)"""

    pairs_sql = ", ".join(build_pair_sql(*pair) for pair in product(measures, repeat=2))
    return (
        df.agg(expr(f"array({pairs_sql})").alias("cells"))
        .select(inline("cells"))
        .withColumn("r", expr("if(abs(r) > 1, signum(r), r)"))
        .withColumn("r_label", round_half_even(col("r"), 2))
    )


def _aggregate_by_measure(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    build_agg_exprs: Callable[[Column], list[Column]],
) -> DataFrame:
    """Aggregate all measures in a single pass and return one row per group and ``variable``."""
    measure_structs = [
        struct(lit(name).alias("variable"), *build_agg_exprs(col(name).cast("double")))
        for name in measures
    ]
    return (
        df.groupBy(*keys)
        .agg(array(*measure_structs).alias("_each"))
        .select(*keys, inline("_each"))
    )


def _basic_stat_exprs(value: Column) -> list[Column]:
    n = count(value)
    min_value = F.min(value)
    max_value = F.max(value)
    stddev = when(min_value < max_value, stddev_samp(value)).when(n > 1, 0.0)
    return [
        n.alias("n"),
        avg(value).alias("mean"),
        stddev.alias("std"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    ]
