"""Compute the data for histograms, density curves, scatter plots and box plots."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    when,
)

from doorstep.functions.nulls import all_not_null
from doorstep.functions.numbers import round_half_even, zero_if_tiny
from doorstep.operators.lookup import lookup_join
from doorstep.operators.ordered import with_sort_position
from doorstep.operators.outliers import with_fences
from doorstep.operators.quantiles import QUARTILES, exact_quantiles
from doorstep.operators.statistics import RANKING_DECIMALS
from doorstep.sources.tables import literal_table

BINS = 30
CURVE_POINTS = 200

# Values within this tolerance of a bin edge or Tukey fence are treated as equal to it.
_TOLERANCE = 1e-9
# A Gaussian kernel underflows to exactly zero this many bandwidths from its centre.
_KERNEL_CUTOFF = 40

_HISTOGRAM_SCHEMA = (
    "bin_no int, lower_edge double, upper_edge double, n_deliveries bigint"
)
_CURVE_SCHEMA = "point_no int, x double, density double, curve_height double"


def compute_column_stats(rows: DataFrame, column: str) -> Row:
    """Compute ``n_rows`` and a column's ``n``, ``deviation``, ``low`` and ``high`` in one pass."""
    agg_funcs = {"n": count, "deviation": stddev_samp, "low": F.min, "high": F.max}
    agg_exprs = [func(column).alias(name) for name, func in agg_funcs.items()]
    return rows.agg(count("*").alias("n_rows"), *agg_exprs).first()


def compute_histogram(
    rows: DataFrame, column: str, bins: int = BINS, extent: Row | None = None
) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. If all values
    are equal, the range is extended by 0.5 on each side.
    """
    *_, low, high = extent or compute_column_stats(rows, column)
    if low is None:
        return literal_table(rows.sparkSession, [], _HISTOGRAM_SCHEMA)
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins

    assigned_bin = least(floor((col(column) - low + _TOLERANCE) / width), lit(bins - 1))
    binned = rows.filter(all_not_null(column)).select(
        assigned_bin.alias("slot"), lit(1).alias("amount")
    )
    index = col("slot")
    return _sum_by_slot(binned, bins).select(
        (index + 1).cast("int").alias("bin_no"),
        (low + index * width).alias("lower_edge"),
        when(index < bins - 1, low + (index + 1) * width)
        .otherwise(high)
        .alias("upper_edge"),
        col("amount").alias("n_deliveries"),
    )


def compute_density_curve(
    rows: DataFrame,
    column: str,
    n_points: int = CURVE_POINTS,
    bins: int = BINS,
    extent: Row | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on an evenly spaced grid, using Scott's rule.

    ``curve_height`` is scaled to overlay ``compute_histogram`` with the same ``bins``. Each
    distinct value is processed once and contributes only to grid points within the kernel cutoff.
    """
    _, n, stddev, low, high = extent or compute_column_stats(rows, column)
    if low == high:
        return literal_table(rows.sparkSession, [], _CURVE_SCHEMA)
    bandwidth = stddev * n**-0.2
    step = (high - low) / (n_points - 1)

    grid_index = floor((col(column) - low) / step)
    radius = math.ceil(_KERNEL_CUTOFF * bandwidth / step) + 1
    support_indices = sequence(
        greatest(grid_index - radius, lit(0)),
        least(grid_index + radius, lit(n_points - 1)),
    )
    x = when(col("slot") < n_points - 1, low + col("slot") * step).otherwise(high)
    z = (x - col(column)) / bandwidth
    kernels = (
        rows.filter(all_not_null(column))
        .groupBy(column)
        .count()
        .withColumn("slot", explode(support_indices))
        .select("slot", (col("count") * exp(-z * z / 2)).alias("amount"))
    )
    density = zero_if_tiny(
        col("amount") / (n * bandwidth * math.sqrt(2 * math.pi)), 1e-12
    )
    return _sum_by_slot(kernels, n_points).select(
        (col("slot") + 1).cast("int").alias("point_no"),
        x.alias("x"),
        density.alias("density"),
        (density * (n * (high - low) / bins)).alias("curve_height"),
    )


def compute_scatter_points(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the deliveries at each distinct point, excluding points with a null coordinate."""
    return (
        rows.filter(all_not_null(*columns))
        .groupBy(*columns)
        .agg(count("*").alias("n_deliveries"))
    )


def with_box_quartiles(
    rows: DataFrame, key: str, column: str, n_rows: int | None = None
) -> DataFrame:
    """Add each group's quartiles, dropping rows where ``key`` or ``column`` is null.

    ``side`` is ``low`` or ``high`` for a flier (a value outside the fences) and null otherwise.
    """
    value = col(column)
    quartiles = with_fences(
        exact_quantiles(rows, [key], value, QUARTILES, n_rows=n_rows)
    )
    side = when(col("lower_fence") - value > _TOLERANCE, "low").when(
        value - col("upper_fence") > _TOLERANCE, "high"
    )
    return lookup_join(
        rows.filter(value.isNotNull()), quartiles, [key], "inner"
    ).withColumn("side", side)


def compute_box_statistics(rows: DataFrame, key: str, column: str) -> DataFrame:
    """Aggregate the output of ``with_box_quartiles`` into one box per group, ranked by median.

    Whiskers end at the most extreme values inside the fences, but never within the box.
    """
    inlier_value = when(col("side").isNull(), col(column))
    box_stats = rows.groupBy(key, "n", *QUARTILES).agg(
        least(F.min(inlier_value), "q1").alias("whisker_low"),
        greatest(F.max(inlier_value), "q3").alias("whisker_high"),
        count("side").alias("n_fliers"),
    )
    return with_sort_position(
        box_stats, round_half_even(col("median"), RANKING_DECIMALS), key
    )


def get_box_fliers(rows: DataFrame, key: str, column: str) -> DataFrame:
    """Return the outliers marked by ``with_box_quartiles``, which are plotted as single points."""
    return rows.filter(all_not_null("side")).select("delivery_id", key, column, "side")


def _sum_by_slot(amounts: DataFrame, n_slots: int) -> DataFrame:
    """Sum ``amount`` for each ``slot`` from 0 to ``n_slots - 1``, zero-filling empty slots."""
    zeros = amounts.sparkSession.range(n_slots, numPartitions=1).selectExpr(
        "id slot", "0 amount"
    )
    return (
        amounts.unionByName(zeros).groupBy("slot").agg(F.sum("amount").alias("amount"))
    )
