"""The four delivery KPIs: on-time rate, cost, delivery time and first-attempt success."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    grouping_id,
    lit,
    try_divide,
)

from doorstep.functions.nulls import all_not_null
from doorstep.functions.times import duration_min, week_start
from doorstep.operators.lookup import lookup_join
from doorstep.operators.ordered import running_total, with_running_aggregates
from doorstep.scratch import checkpoint
from doorstep.sources.tables import literal_table

# Input columns required to compute the KPIs.
KPI_INPUT_COLUMNS = (
    "dispatch_time",
    "delivered_time",
    "promised_window_end",
    "transport_cost",
    "first_attempt_success",
)


def kpi_value_exprs() -> dict[str, Column]:
    """Return the per-delivery expression that each KPI averages. Early counts as on time."""
    return {
        "on_time_rate": (col("delivered_time") <= col("promised_window_end")).cast(
            "double"
        ),
        "cost_per_delivery": col("transport_cost"),
        "avg_delivery_min": duration_min(),
        "first_attempt_rate": col("first_attempt_success").cast("double"),
    }


def compute_kpis_by(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the delivery count and KPIs per group, excluding rows with a null key."""
    means = [avg(value).alias(name) for name, value in kpi_value_exprs().items()]
    grouped = deliveries.filter(all_not_null(*keys)).groupBy(*keys)
    return grouped.agg(count("*").alias("n_deliveries"), *means)


def compute_network_kpis(deliveries: DataFrame) -> DataFrame:
    """Compute the KPIs at each ``grain``: carrier-wide, depot, zone, and depot-zone pair.

    Deliveries are aggregated once at the finest grain, then rolled up to the coarser ones.
    """
    kpi_exprs = kpi_value_exprs()
    partial_sums = deliveries.groupBy("depot_id", "zone_id").agg(
        count("*").alias("n"),
        *[F.sum(value).alias(f"sum_{name}") for name, value in kpi_exprs.items()],
        *[count(value).alias(f"n_{name}") for name, value in kpi_exprs.items()],
    )
    # Ensure the carrier-wide row exists even when there are no deliveries.
    zero_row = literal_table(deliveries.sparkSession, [(0,)], "n bigint")
    grain = lit(["depot_zone", "depot", "zone", "all"])[grouping_id().cast("int")]
    keys_not_null = expr(
        "(grouping(depot_id) = 1 OR depot_id IS NOT NULL)"
        " AND (grouping(zone_id) = 1 OR zone_id IS NOT NULL)"
    )
    means = [
        try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(name)
        for name in kpi_exprs
    ]
    return (
        partial_sums.unionByName(zero_row, allowMissingColumns=True)
        .cube("depot_id", "zone_id")
        .agg(
            grain.alias("grain"),
            keys_not_null.alias("keys_known"),
            F.sum("n").alias("n"),
            *means,
        )
        .filter("keys_known")
        .select(
            "grain", "depot_id", "zone_id", col("n").alias("n_deliveries"), *kpi_exprs
        )
    )


def compute_weekly_scorecards(deliveries: DataFrame) -> DataFrame:
    """Compute each van's weekly KPIs and its fleet rank by on-time rate; ties share a rank.

    Ranks are derived from the van count at each rate, which avoids sorting a week's entire fleet.
    """
    weekly = deliveries.withColumn("week_start", week_start(col("dispatch_time")))
    scorecards = checkpoint(compute_kpis_by(weekly, ["van_id", "week_start"]))
    rank_keys = ["week_start", "on_time_rate"]
    vans_per_rate = checkpoint(
        scorecards.filter(all_not_null(*rank_keys)).groupBy(*rank_keys).count()
    )
    rate_desc = [-col("on_time_rate")]
    vans_ahead = running_total(col("count"))
    cumulative_counts = with_running_aggregates(
        vans_per_rate, ["week_start"], rate_desc, ahead=vans_ahead
    )
    rank = (coalesce("ahead", lit(0)) + 1).cast("int")
    return lookup_join(
        scorecards,
        cumulative_counts.select(*rank_keys, rank.alias("on_time_rank")),
        rank_keys,
    )
