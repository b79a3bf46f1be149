"""Null-aware numeric helpers for rounding, clipping, aggregation and bucketing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, floor, lit, log1p, rint, signum, when


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even, as NumPy does, at a fraction of the cost of ``bround``."""
    return rint(value * 10**decimals) / 10**decimals


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip ``value`` to at least ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower_bound, float(lower_bound)).otherwise(value)


def zero_if_tiny(value: Column, tolerance: float) -> Column:
    """Treat magnitudes below ``tolerance`` as floating-point error and replace them with zero."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def fraction_true(condition: Column) -> Column:
    """Aggregate: return the fraction of rows where ``condition`` is true, ignoring nulls."""
    return avg(condition.cast("double"))


def total(column: Column | str) -> Column:
    """Aggregate: return the sum, or zero if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def log_bucket(value: Column, buckets_per_unit: int) -> Column:
    """Return the bucket index of ``value`` on a signed logarithmic scale.

    Bucketing preserves order, and any range of doubles maps to a bounded number of buckets.
    """
    return floor(signum(value) * log1p(F.abs(value)) * buckets_per_unit)
