"""Impute missing values in delivery records, and drop records that cannot be imputed.

Callers that know an upper bound on the row count can pass it as ``n_rows`` to skip a count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from doorstep.functions.nulls import nulls_last
from doorstep.operators.ordered import last_non_null, with_running_aggregates
from doorstep.operators.quantiles import exact_median
from doorstep.schema import UNKNOWN_OUTCOME
from doorstep.scratch import stage_to_parquet
from doorstep.session import get_max_task_rows


def forward_fill(
    df: DataFrame,
    column: str,
    key: str,
    order_by: Sequence[str],
    n_rows: int | None = None,
) -> DataFrame:
    """Fill nulls in ``column`` with the last preceding non-null value for the same ``key``.

    ``order_by`` is ascending with nulls last. A row with a null key belongs to no group and gets
    null, even if it had a value. Only rows that need filling are shuffled in full; the others
    carry just their key, sort columns and value. If ``n_rows`` indicates a large table, the filled
    rows are staged to Parquet so that re-reading the result does not repeat the shuffle.
    """
    value = col(column)
    has_key = col(key).isNotNull()
    window_columns = [key, *order_by, column]
    payload_columns = [name for name in df.columns if name not in window_columns]
    projected = df.filter(has_key).select(
        *window_columns, when(value.isNull(), struct(*payload_columns)).alias("_others")
    )
    sort_exprs = [expr for name in order_by for expr in nulls_last(col(name))]
    filled = (
        with_running_aggregates(
            projected, [key], sort_exprs, n_rows, _earlier=last_non_null(value)
        )
        .filter(value.isNull())
        .select(key, *order_by, col("_earlier").alias(column), "_others.*")
    )
    if (n_rows or 0) > get_max_task_rows(df.sparkSession):
        filled = stage_to_parquet(filled)
    other_rows = df.filter(~has_key | value.isNotNull()).withColumn(
        column, when(has_key, value)
    )
    return other_rows.unionByName(filled)


def fill_outcomes(
    records: DataFrame,
    order_by: Sequence[str] = ("dispatch_time", "row_seq"),
    n_rows: int | None = None,
) -> DataFrame:
    """Forward-fill missing outcomes per van, falling back to UNKNOWN.

    The filled value comes from another delivery and may contradict ``first_attempt_success``;
    ``validation.repair_records`` derives it from the record itself instead.
    """
    filled = forward_fill(records, "delivery_outcome", "van_id", order_by, n_rows)
    return filled.fillna({"delivery_outcome": UNKNOWN_OUTCOME})


def fill_with_median(
    df: DataFrame, column: str, n_rows: int | None = None
) -> DataFrame:
    """Fill nulls with the column's exact median, which is robust to sentinels such as 999.99."""
    return df.withColumn(
        column, coalesce(column, lit(exact_median(df, column, n_rows)))
    )


def handle_missing(records: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Impute outcomes and weights, then drop records with a null ``promised_window_end``.

    Dropped records still contribute to the forward fill and the median. An imputation step is
    skipped if its column is absent.
    """
    n_rows = records.count() if n_rows is None else n_rows
    if "package_weight_kg" in records.columns:
        records = fill_with_median(records, "package_weight_kg", n_rows)
    if "delivery_outcome" in records.columns:
        records = fill_outcomes(records, n_rows=n_rows)
    return records.filter(col("promised_window_end").isNotNull())
