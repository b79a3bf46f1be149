"""Exact and approximate quantiles per group, without loading a large group into one task.

Spark's exact ``percentile`` buffers every distinct value of a group, and nearly every duration
is distinct, so it is only used for input that fits in a task. Larger input is bucketed into
histogram cells. Cumulative counts identify the few cells that contain the target ranks, and only
those are subdivided and recounted, until each rank resolves to a known value. Every pass is a
scan and a count with partial aggregation before the shuffle.

A cell is a row with its group's size ``n``, its minimum and maximum value ``_low`` and
``_high``, and the zero-based ranks ``_first`` and ``_last`` of those two within the group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile,
    when,
)

from doorstep.functions.nulls import all_not_null
from doorstep.functions.numbers import log_bucket
from doorstep.operators.lookup import lookup_join, measure_materialized
from doorstep.scratch import checkpoint
from doorstep.session import get_max_task_rows

MEDIAN = {"median": 0.5}
OUTER_QUARTILES = {"q1": 0.25, "q3": 0.75}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Cells per unit of log(1 + |value|). This affects performance, never the result. The fine grid
# resolves a measure with few decimals in one pass; the coarse one keeps continuous values compact.
FINE_GRID_SIZE = 65_536
COARSE_GRID_SIZE = 64

# A KLL sketch of this size takes about 50 kB and has a rank error below 0.2% of the group size.
SKETCH_SIZE = 2000

_SPLITS_PER_CELL = 4096


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    grid_size: int = COARSE_GRID_SIZE,
    n_rows: int | None = None,
) -> DataFrame:
    """Return one row per group with its size ``n`` and a column for each of the named ``quantiles``.

    Quantile p is interpolated linearly at the zero-based rank ``p * (n - 1)``. Rows with a null
    key or value are dropped, and values must be finite. ``df`` is scanned several times, so
    materialize it if it is expensive to compute. It is also counted, unless ``n_rows`` gives an
    upper bound on the size of every group.
    """
    values = _select_non_null_values(df, keys, value)
    if (df.count() if n_rows is None else n_rows) <= get_max_task_rows(df.sparkSession):
        percentiles = percentile("_value", list(quantiles.values()))
        return _aggregate_by_group(
            values, keys, _alias_quantiles(percentiles, quantiles)
        )

    ranks = [
        f"{round_fn}({_rank_sql(p)})"
        for p in quantiles.values()
        for round_fn in ("floor", "ceil")
    ]
    cells = _refine_cells(
        values.withColumn("_cell", log_bucket(col("_value"), grid_size)), keys, ranks
    )
    quantile_exprs = [
        expr(_interpolation_sql(p)).alias(name) for name, p in quantiles.items()
    ]
    return cells.groupBy(*keys, "n").agg(*quantile_exprs)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Approximate ``exact_quantiles`` in a single pass, using ``approx_quantile_exprs``."""
    quantile_exprs = approx_quantile_exprs(col("_value"), quantiles, sketch_size)
    return _aggregate_by_group(
        _select_non_null_values(df, keys, value), keys, quantile_exprs
    )


def approx_quantile_exprs(
    value: Column, quantiles: Mapping[str, float], sketch_size: int
) -> list[Column]:
    """Build aggregate expressions that estimate the named ``quantiles`` with a KLL sketch.

    Results may vary between runs within the error bound. ``percentile_approx`` is avoided because
    it would buffer 50,000 values per group and column in every task.
    """
    sketch = kll_sketch_agg_double(value, sketch_size)
    estimates = kll_sketch_get_quantile_double(
        sketch, lit([*map(float, quantiles.values())])
    )
    return _alias_quantiles(when(count(value) > 0, estimates), quantiles)


def exact_median(df: DataFrame, column: str, n_rows: int | None = None) -> float | None:
    """Return the exact median of a column, or None if it has no non-null values."""
    row = exact_quantiles(df, [], col(column), MEDIAN, FINE_GRID_SIZE, n_rows).first()
    return row["median"] if row else None


def _select_non_null_values(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    values = df.select(*keys, value.cast("double").alias("_value"))
    return values.filter(all_not_null(*keys, "_value"))


def _alias_quantiles(
    quantile_array: Column, quantiles: Mapping[str, float]
) -> list[Column]:
    return [quantile_array[index].alias(name) for index, name in enumerate(quantiles)]


def _aggregate_by_group(
    values: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    return values.groupBy(*keys).agg(count("*").alias("n"), *agg_exprs).filter("n > 0")


def _refine_cells(
    values: DataFrame, keys: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    """Subdivide cells until each of ``ranks`` is on a cell boundary or in a single-valued cell."""
    max_task_rows = get_max_task_rows(values.sparkSession)
    has_interior_rank = " OR ".join(
        f"{rank} > _first AND {rank} < _last" for rank in ranks
    )
    is_unresolved = expr(f"_low < _high AND ({has_interior_rank})")
    cell_size = expr("_last - _first + 1")
    # Split a cell by distinct value if it fits in a task, otherwise into equal-width buckets.
    bucket = expr(f"floor((_value - _low) / (_high - _low) * {_SPLITS_PER_CELL})")
    subcell = (
        when(cell_size <= max_task_rows, col("_value")).otherwise(bucket).alias("_part")
    )

    cell_counts = _count_by_cell(values, [*keys, "_cell"]).withColumns(
        {"n": F.sum("_count").over(Window.partitionBy(*keys)), "_first": lit(0)}
    )
    cells = _find_cells_with_ranks(ranks, cell_counts, keys, "_cell")
    while True:
        cells = checkpoint(cells)
        unresolved = measure_materialized(
            cells.filter(is_unresolved), widest=F.max(cell_size)
        )
        if not unresolved.figures.n_rows:
            return cells
        candidates = lookup_join(values, unresolved, [*keys, "_cell"], "inner")
        in_range = candidates.filter("_value BETWEEN _low AND _high")
        subcells = _count_by_cell(in_range, [*keys, "_cell", "n", "_first", subcell])
        cells = cells.filter(~is_unresolved).unionByName(
            _find_cells_with_ranks(ranks, subcells, keys, "_part")
        )
        if unresolved.figures.widest <= max_task_rows:
            return cells


def _count_by_cell(values: DataFrame, cell_keys: Sequence[Column | str]) -> DataFrame:
    agg_exprs = ("count(*) AS _count", "min(_value) AS _low", "max(_value) AS _high")
    return values.groupBy(*cell_keys).agg(*map(expr, agg_exprs))


def _find_cells_with_ranks(
    ranks: Sequence[str], cell_counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Convert cell counts to rank ranges and keep the cells that contain one of ``ranks``.

    On input, ``_first`` is the starting rank of the parent range that was split into these cells.
    """
    parent_window = Window.partitionBy(*keys, "_first").orderBy(order_col)
    return (
        cell_counts.withColumn(
            "_last", expr("_first - 1") + F.sum("_count").over(parent_window)
        )
        .withColumn("_first", expr("_last - _count + 1"))
        .filter(" OR ".join(f"{rank} BETWEEN _first AND _last" for rank in ranks))
        .select(*keys, "n", "_cell", "_low", "_high", "_first", "_last")
    )


def _rank_sql(probability: float) -> str:
    return f"({float(probability)}D * (n - 1))"


def _interpolation_sql(probability: float) -> str:
    """Build SQL for one quantile from resolved cells, using the same arithmetic as ``percentile``."""

    def value_at(rank: str) -> str:
        return f"max(if({rank} BETWEEN _first AND _last, if({rank} = _first, _low, _high), NULL))"

    rank = _rank_sql(probability)
    lower = value_at(f"floor{rank}")
    upper = value_at(f"ceil{rank}")
    interpolated = f"(ceil{rank} - {rank}) * {lower} + ({rank} - floor{rank}) * {upper}"
    return f"if({lower} = {upper}, {lower}, {interpolated})"
