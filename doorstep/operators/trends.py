"""Daily means and their rolling averages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, count, when

from doorstep.functions.nulls import all_not_null

ROLLING_WINDOW_SIZE = 5


def rolling_mean(
    column: str,
    date_col: str,
    keys: Sequence[str] = (),
    span: int = ROLLING_WINDOW_SIZE,
) -> Column:
    """Return the mean of ``column`` over the last ``span`` dates present in the data.

    The result is null unless the window has ``span`` non-null values. Use it on one row per group
    and date, so that the size of each window partition is bounded by the number of dates.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(1 - span, Window.currentRow)
    )
    return when(count(column).over(window) == span, avg(column).over(window))


def compute_cost_trend(
    deliveries: DataFrame, span: int = ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Compute the daily mean transport cost and its rolling average."""
    return (
        deliveries.filter(all_not_null("delivery_date"))
        .groupBy("delivery_date")
        .agg(avg("transport_cost").alias("daily_mean"))
        .withColumn(
            "rolling_mean", rolling_mean("daily_mean", "delivery_date", span=span)
        )
    )


def compute_zone_trends(
    deliveries: DataFrame, span: int = ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Compute each zone's daily mean cost and delivery time, and their rolling averages."""
    daily = (
        deliveries.filter(all_not_null("zone_id", "delivery_date"))
        .groupBy("zone_id", "delivery_date")
        .agg(
            count("*").alias("n_deliveries"),
            avg("transport_cost").alias("daily_cost"),
            avg("delivery_time_min").alias("daily_time"),
        )
    )
    return daily.withColumns(
        {
            "rolling_cost": rolling_mean(
                "daily_cost", "delivery_date", ["zone_id"], span
            ),
            "rolling_time": rolling_mean(
                "daily_time", "delivery_date", ["zone_id"], span
            ),
        }
    )
