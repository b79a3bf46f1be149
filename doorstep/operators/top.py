"""Top-N selection over a whole table or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from doorstep.functions.nulls import all_not_null
from doorstep.operators.ordered import hash_prefixed_keys, with_row_number

_GROUP_LIMIT_THRESHOLD_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALT_BUCKETS = 1024


def first_n_rows(df: DataFrame, n: int, order_col: str = "row_seq") -> DataFrame:
    """Return the ``n`` rows with the smallest values of ``order_col``, which must be unique.

    The cutoff is computed from that column alone, so other columns are read only where needed.
    """
    cutoff = (
        df.select(order_col)
        .orderBy(order_col)
        .limit(n)
        .agg(F.max(order_col))
        .first()[0]
    )
    return df.filter(col(order_col) <= cutoff).orderBy(order_col).limit(n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group, sorted by ``order_by``. Null keys form their own group.

    Spark rewrites the rank filter as a window group limit that also runs before the shuffle, so
    each task emits one row per key, however skewed the keys are.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*hash_prefixed_keys(keys)).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ascending ``order_by``, with ``sort_position``.

    Each task emits only its local top rows, which are reduced per salt bucket before the final
    ranking so that no single task receives them all. If ``n`` exceeds Spark's window group limit
    threshold, large groups are numbered in blocks instead. Rows with a null key are dropped.
    """

    def take_top_n(candidates: DataFrame, *group_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*hash_prefixed_keys(group_keys)).orderBy(*order_by)
        )
        return candidates.withColumn("sort_position", row_number).filter(
            col("sort_position") <= n
        )

    df = df.filter(all_not_null(*keys))
    if n <= int(df.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD_KEY)):
        salted = df.withColumn("_heat", spark_partition_id() % _NUM_SALT_BUCKETS)
        return take_top_n(take_top_n(salted, *keys, "_heat").drop("_heat"), *keys)
    position = col("sort_position")
    top_rows = with_row_number(df, keys, order_by, "sort_position").filter(
        position <= n
    )
    return top_rows.withColumn("sort_position", position.cast("int"))
