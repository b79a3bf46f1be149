"""Skew-tolerant running aggregates over ordered groups of any size.

A window processes each group in one task, and all hired vans share a single id. Large groups are
therefore range-partitioned into blocks, with boundaries sampled from each group's sort keys.
Windows run within blocks, and a table with one row per block supplies the aggregate of all
preceding blocks. The boundaries affect only how work is distributed, never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    last,
    least,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from doorstep.functions.nulls import nulls_last
from doorstep.operators.lookup import lookup_join
from doorstep.scratch import checkpoint
from doorstep.session import get_max_task_rows

# Block size grows with the table to keep the sample and the broadcast boundaries bounded.
_MAX_BLOCKS = 131_072
_SAMPLES_PER_BLOCK = 16
# Blocks are hash-partitioned, so several small ones per task balance better than one large one.
_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class Running:
    """A running aggregate of ``value`` that can be computed per block and then merged."""

    value: Column
    in_window: Callable[[Column], Column]
    of_block: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def of(self, column: str) -> "Running":
        """Return the same aggregate applied to another column."""
        return Running(col(column), self.in_window, self.of_block, self.combine)


def running_total(value: Column) -> Running:
    """Define a running sum of ``value``."""
    return Running(value, F.sum, F.sum, lambda acc, x: coalesce(acc + x, acc, x))


def running_min(value: Column) -> Running:
    """Define a running minimum of ``value``."""
    return Running(value, F.min, F.min, least)


def running_max(value: Column) -> Running:
    """Define a running maximum of ``value``."""
    return Running(value, F.max, F.max, greatest)


def last_non_null(value: Column) -> Running:
    """Define a running aggregate that returns the most recent non-null ``value``."""
    return Running(
        value,
        lambda v: last(v, ignorenulls=True),
        lambda v: max_by(v, when(v.isNotNull(), col("_place"))),
        lambda acc, x: coalesce(x, acc),
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n_rows: int | None = None,
    **aggregates: Running,
) -> DataFrame:
    """Add each aggregate over the preceding rows of the group; the first row gets null.

    ``keys`` may be empty but must not contain nulls. ``order_by`` is ascending and must be unique
    within a group. ``rows`` is read several times, so checkpoint it if it is expensive to compute.
    It is also counted, unless ``n_rows`` gives an upper bound on its size.
    """
    blocked = _split_large_groups(
        rows, keys, order_by, rows.count() if n_rows is None else n_rows
    )
    if blocked is None:
        return _apply_window_aggregates(rows, keys, order_by, aggregates)

    block_keys = [*keys, "_block"]
    cross_block_aggs = {
        f"_{name}": agg.of(f"_{name}") for name, agg in aggregates.items()
    }
    per_block = (
        blocked.filter("_is_cut")
        .groupBy(*block_keys)
        .agg(
            *[
                agg.of_block(agg.value).alias(f"_{name}")
                for name, agg in aggregates.items()
            ]
        )
    )
    block_prefixes = _apply_window_aggregates(
        per_block, keys, ["_block"], cross_block_aggs
    )
    combined_exprs = [
        agg.combine(col(f"_{name}"), col(name)).alias(name)
        for name, agg in aggregates.items()
    ]
    within_block = _apply_window_aggregates(
        blocked.drop("_place"), block_keys, order_by, aggregates
    )
    return lookup_join(within_block, block_prefixes, block_keys).select(
        *rows.columns, *combined_exprs
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number per group. See ``with_running_aggregates`` for requirements."""
    counted = with_running_aggregates(
        rows, keys, order_by, **{name: running_total(lit(1))}
    )
    return counted.withColumn(name, coalesce(name, lit(0)) + 1)


def with_sort_position(
    report: DataFrame, sort_key: Column, tie_breaker: str
) -> DataFrame:
    """Add a 1-based ``sort_position`` in ascending ``sort_key`` order, with nulls last."""
    numbered = with_row_number(
        checkpoint(report), [], [*nulls_last(sort_key), tie_breaker], "sort_position"
    )
    return numbered.withColumn("sort_position", col("sort_position").cast("int"))


def hash_prefixed_keys(keys: Sequence[str]) -> list[Column | str]:
    """Prepend a hash to ``keys``, for windows and aggregates that sort only to group equal keys.

    Spark sorts on an eight-byte prefix and falls back to comparing whole rows on ties, which
    nearly always occur for ids such as ``VAN-000123``.
    """
    return [xxhash64(*keys), *keys] if keys else []


def _apply_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, Running],
) -> DataFrame:
    window = Window.partitionBy(*hash_prefixed_keys(keys)).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    # Repartition by the keys without the hash prefix so a later groupBy can reuse this shuffle.
    partitioned = rows.repartition(*keys) if keys else rows
    return partitioned.withColumns(
        {
            name: agg.in_window(agg.value).over(preceding_window)
            for name, agg in aggregates.items()
        }
    )


def _split_large_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n_rows: int
) -> DataFrame | None:
    """Add each row's ``_block`` within its group, or return None if every group fits in a task."""
    max_task_rows = get_max_task_rows(rows.sparkSession)
    if n_rows <= max_task_rows:
        return None

    rows_per_block = max(
        max_task_rows / _BLOCKS_PER_TASK, n_rows / _MAX_BLOCKS, _SAMPLES_PER_BLOCK
    )
    keyed = rows.withColumn("_place", struct(*order_by))
    sample = keyed.select(*keys, "_place").sample(
        _SAMPLES_PER_BLOCK / rows_per_block, seed=0
    )
    sorted_sample = sort_array(collect_list("_place"))
    boundary_array = F.filter(
        sorted_sample, lambda _, index: (index + 1) % _SAMPLES_PER_BLOCK == 0
    )
    is_large = size("_cuts") * rows_per_block >= max_task_rows
    boundaries = checkpoint(
        sample.groupBy(*keys).agg(boundary_array.alias("_cuts")).filter(is_large)
    )
    max_boundaries = boundaries.agg(F.max(size("_cuts"))).first()[0]
    if max_boundaries is None:
        return None

    if keys:
        keyed = keyed.join(broadcast(boundaries), list(keys), "left")
    else:
        keyed = keyed.withColumn("_cuts", boundaries.scalar())
    return _search_block_boundaries(keyed, max_boundaries)


def _search_block_boundaries(rows: DataFrame, max_boundaries: int) -> DataFrame:
    """Assign ``_block`` by binary search of ``_cuts``, unrolled to stay within Spark codegen."""
    rows = rows.withColumns({"_block": lit(0), "_is_cut": col("_cuts").isNotNull()})
    for power in reversed(range(max_boundaries.bit_length())):
        candidate = f"_block + {2**power}"
        next_block = expr(
            f"if(get(_cuts, {candidate} - 1) <= _place, {candidate}, _block)"
        )
        rows = rows.withColumn("_block", next_block)
    return rows.drop("_cuts")
