"""Data quality metrics, as ``(metric, amount)`` rows that can be stored and compared."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from doorstep.functions.numbers import total

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_metrics(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Evaluate named aggregates in one pass, omitting ``nulls:`` metrics that are zero."""
    map_args = [arg for name, expr in metrics.items() for arg in (lit(name), expr)]
    return (
        df.agg(create_map(*map_args).alias("metrics"))
        .select(explode("metrics").alias("metric", "amount"))
        .filter(~col("metric").startswith("nulls:") | (col("amount") > 0))
    )


def null_count_exprs(columns: Sequence[str]) -> dict[str, Column]:
    """Return a null count aggregate for each column, named ``nulls:<column>``."""
    return {f"nulls:{name}": count("*") - count(name) for name in columns}


def compute_label_metrics(
    df: DataFrame, count_exprs: Mapping[str, Column], label_columns: Mapping[str, str]
) -> DataFrame:
    """Compute metric rows for ``count_exprs`` and the distinct count of each label column.

    Pre-aggregating by label keeps Spark from expanding every row once per distinct count.
    """
    per_label = df.groupBy(*label_columns.values()).agg(
        *[c.alias(name) for name, c in count_exprs.items()]
    )
    distinct_counts = {
        name: count_distinct(column) for name, column in label_columns.items()
    }
    return compute_metrics(
        per_label, {name: total(name) for name in count_exprs} | distinct_counts
    )


def count_duplicate_ids(records: DataFrame, metric_name: str) -> DataFrame:
    """Return a metric row counting records beyond the first per id, treating null ids as equal."""
    return compute_metrics(
        records.groupBy("delivery_id").count(), {metric_name: total(col("count") - 1)}
    )


def compute_quality_metrics(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows, duplicate ids, distinct zone labels and the nulls in each of ``columns``."""
    count_exprs = {"rows": count("*")} | null_count_exprs(columns)
    duplicate_count = count_duplicate_ids(records, "duplicate_ids")
    return compute_label_metrics(
        records, count_exprs, {"distinct_zone_labels": "zone_id"}
    ).unionByName(duplicate_count)


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact null count and approximate distinct count in one pass."""
    hashes = df.select(*[when(isnotnull(c), xxhash64(c)).alias(c) for c in columns])
    n_rows = count("*")

    def build_profile(name: str) -> Column:
        n_non_null = count(name)
        approx_distinct = hll_sketch_estimate(hll_sketch_agg(name, _SKETCH_BITS))
        return struct(
            lit(name), n_rows, n_rows - n_non_null, least(approx_distinct, n_non_null)
        )

    profiles = hashes.agg(array(*map(build_profile, columns)).alias("each")).select(
        inline("each")
    )
    return profiles.toDF("column_name", "n_rows", "n_nulls", "approx_distinct")
