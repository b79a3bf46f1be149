"""Join a computed lookup table, such as per-group statistics, back to its source rows.

Spark cannot predict the size of an aggregate, so it would shuffle the large side before finding
out. Materialising and measuring the table first avoids that shuffle when it can be broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from doorstep.functions.numbers import total
from doorstep.scratch import checkpoint
from doorstep.session import get_broadcast_threshold

# A key is hot if it has more than 1 / _MAX_HOT_KEYS of the rows, which bounds the hot key count.
_MAX_HOT_KEYS = 1000
# Per-row overhead in a hash table, excluding the field data.
_ROW_OVERHEAD_BYTES = 40


@dataclass(frozen=True)
class MeasuredTable:
    """A materialised table with its statistics: ``n_rows``, ``n_bytes`` and any extra metrics."""

    table: DataFrame
    figures: Row

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        return self.figures.n_bytes <= get_broadcast_threshold(self.table.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the table with a broadcast hint if it is small, or a sort-merge hint otherwise."""
        return self.table.hint("broadcast" if self.is_small else "merge")


def materialize_and_measure(table: DataFrame, **metrics: Column) -> MeasuredTable:
    """Checkpoint ``table``, then compute its size and the given aggregate metrics."""
    return measure_materialized(checkpoint(table), **metrics)


def measure_materialized(table: DataFrame, **metrics: Column) -> MeasuredTable:
    """Compute the size and metrics of a table that is already materialised and cheap to re-read."""
    agg_exprs = {
        "n_rows": count("*"),
        "n_bytes": total(_estimate_row_bytes(table.schema)),
    } | metrics
    return MeasuredTable(
        table, table.agg(*[c.alias(name) for name, c in agg_exprs.items()]).first()
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame | MeasuredTable,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``table``, which has at most a few rows per key, to ``df``. Null keys never match.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The table is broadcast if its
    measured size allows. Otherwise only its rows for the hot keys of ``df`` are broadcast, and
    the remaining keys use a sort-merge join, which avoids a skewed shuffle.
    """
    measured = (
        table if isinstance(table, MeasuredTable) else materialize_and_measure(table)
    )
    if measured.is_small or df.isStreaming:
        joined = df.join(measured.for_join(), list(keys), how)
    else:
        joined = _skew_join(df, measured.table, list(keys), how)
    return joined.select(*dict.fromkeys(df.columns + joined.columns))


def _skew_join(df: DataFrame, table: DataFrame, keys: list[str], how: str) -> DataFrame:
    key_hash = xxhash64(*keys)
    key_counts = df.groupBy(key_hash.alias("_hot")).count()
    hot_key_counts = key_counts.filter(col("count") > df.count() / _MAX_HOT_KEYS)
    hot_keys = broadcast(checkpoint(hot_key_counts.select("_hot")))

    def join_hot_keys(side: DataFrame, join_type: str) -> DataFrame:
        return side.join(hot_keys, key_hash == col("_hot"), join_type)

    hot_rows = join_hot_keys(df, "left_semi").join(
        broadcast(join_hot_keys(table, "left_semi")), keys, how
    )
    other_rows = join_hot_keys(df, "left_anti").join(table.hint("merge"), keys, how)
    return hot_rows.unionByName(other_rows)


def _estimate_row_bytes(schema: StructType) -> Column:
    field_sizes = (
        _estimate_value_bytes(col(field.name), field.dataType) for field in schema
    )
    return sum(field_sizes, lit(_ROW_OVERHEAD_BYTES))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    fixed_bytes = lit(8).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return fixed_bytes + zeroifnull(octet_length(value))
    if isinstance(data_type, AtomicType):
        return fixed_bytes
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            fixed_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            fixed_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return fixed_bytes + zeroifnull(array_bytes)
    raise TypeError(f"Cannot measure a column of type {data_type.simpleString()}.")
