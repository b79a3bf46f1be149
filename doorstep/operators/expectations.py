"""Compute expected delivery values from the planning formulas and compare them with actuals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, try_divide, when

from doorstep.functions.nulls import all_not_null
from doorstep.functions.numbers import round_half_even, fraction_true, zero_if_tiny
from doorstep.functions.planning import DEFAULT_RULES, PlanningRules
from doorstep.functions.times import duration_min
from doorstep.operators.quantiles import MEDIAN, exact_quantiles
from doorstep.operators.top import top_n_per_group

EXPECTED_VALUE_COLUMNS = (
    "day_congestion",
    "expected_duration_min",
    "expected_cost",
    "failure_risk",
)

# Above this squared correlation, distance and weight are too collinear to price separately.
_MAX_COLLINEARITY = 0.999999
_MIN_PRICE = 1e-6
# Congestion factors cluster around 1, so their median uses a finer grid than durations do.
_FACTOR_GRID_SIZE = 1024


def with_expected_values(
    records: DataFrame, zones: DataFrame, rules: PlanningRules = DEFAULT_RULES
) -> DataFrame:
    """Add zone attributes and ``EXPECTED_VALUE_COLUMNS``, which are null where unknown."""
    congestion = col("congestion") * rules.weekday_factor(col("dispatch_time"))
    distance = col("distance_km")
    return records.join(zones, "zone_id", "left").withColumns(
        {
            "day_congestion": congestion,
            "expected_duration_min": rules.duration_min(distance, congestion),
            "expected_cost": rules.cost(distance, col("package_weight_kg")),
            "failure_risk": rules.failure_risk(congestion),
        }
    )


def compare_plan_to_actual(
    deliveries: DataFrame, zones: DataFrame, rules: PlanningRules = DEFAULT_RULES
) -> DataFrame:
    """Compare planned and actual duration, cost and failure rate by zone over complete records."""
    is_complete = all_not_null(
        *EXPECTED_VALUE_COLUMNS,
        "duration_min",
        "transport_cost",
        "first_attempt_success",
    )
    zone_stats = (
        with_expected_values(deliveries, zones, rules)
        .filter(is_complete)
        .groupBy("zone_id")
        .agg(
            count("*").alias("n_deliveries"),
            avg("expected_duration_min").alias("planned_min"),
            avg("duration_min").alias("actual_min"),
            avg("expected_cost").alias("planned_cost"),
            avg("transport_cost").alias("actual_cost"),
            avg("failure_risk").alias("planned_failure_rate"),
            fraction_true(~col("first_attempt_success")).alias("actual_failure_rate"),
        )
    )
    return (
        zones.select("zone_id")
        .join(zone_stats, "zone_id", "left")
        .fillna({"n_deliveries": 0})
    )


def get_top_cost_overruns(
    deliveries: DataFrame, n_per_depot: int = 20, rules: PlanningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the deliveries with the largest cost overruns against the tariff for each depot."""
    expected_cost = rules.cost(col("distance_km"), col("package_weight_kg"))
    overrun = round_half_even(col("transport_cost") - expected_cost, 3)
    overruns = deliveries.withColumns(
        {"expected_cost": expected_cost, "overrun": overrun}
    )
    order_by = [-col("overrun"), "row_seq"]
    detail_columns = (
        "row_seq",
        "delivery_id",
        "transport_cost",
        "expected_cost",
        "overrun",
    )
    top_overruns = top_n_per_group(
        overruns.filter("overrun > 0"), ["depot_id"], order_by, n_per_depot
    )
    return top_overruns.select("depot_id", "sort_position", *detail_columns)


def fit_tariffs(deliveries: DataFrame) -> DataFrame:
    """Fit each zone's base cost and prices per kilometre and kilogram by least squares.

    With two predictors the normal equations have a closed-form solution in the covariances, so
    one aggregation fits all zones. Zones with an underdetermined fit get null coefficients.
    """
    moments = {
        "n": "count(*)",
        "both_vary": "min(km) < max(km) AND min(kg) < max(kg)",
        "avg_km": "avg(km)",
        "avg_kg": "avg(kg)",
        "avg_cost": "avg(cost)",
        "km_km": "var_pop(km)",
        "kg_kg": "var_pop(kg)",
        "km_kg": "covar_pop(km, kg)",
        "km_cost": "covar_pop(km, cost)",
        "kg_cost": "covar_pop(kg, cost)",
    }
    is_solvable = (
        f"n >= 3 AND both_vary AND km_kg * km_kg <= {_MAX_COLLINEARITY} * km_km * kg_kg"
    )
    short_names = {
        "distance_km": "km",
        "package_weight_kg": "kg",
        "transport_cost": "cost",
    }
    fitted = (
        deliveries.withColumnsRenamed(short_names)
        .filter(all_not_null("zone_id", "km", "kg", "cost"))
        .groupBy("zone_id")
        .agg(*[expr(moment).alias(name) for name, moment in moments.items()])
        .withColumn(
            "det", expr(f"if({is_solvable}, km_km * kg_kg - km_kg * km_kg, NULL)")
        )
        .withColumn("cost_per_km", expr("(kg_kg * km_cost - km_kg * kg_cost) / det"))
        .withColumn("cost_per_kg", expr("(km_km * kg_cost - km_kg * km_cost) / det"))
        .withColumn(
            "base_cost", expr("avg_cost - cost_per_km * avg_km - cost_per_kg * avg_kg")
        )
    )
    price_columns = ("base_cost", "cost_per_km", "cost_per_kg")
    return fitted.select(
        "zone_id",
        "n",
        *[zero_if_tiny(col(name), _MIN_PRICE).alias(name) for name in price_columns],
    )


def estimate_congestion(
    records: DataFrame, zones: DataFrame, rules: PlanningRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each zone's congestion as the median ratio of actual to free-flow travel time."""
    distance = col("distance_km")
    free_flow_min = rules.travel_min(
        distance, rules.weekday_factor(col("dispatch_time"))
    )
    factor = when(
        (distance > 0) & (duration_min() > 0), try_divide(duration_min(), free_flow_min)
    )
    medians = exact_quantiles(records, ["zone_id"], factor, MEDIAN, _FACTOR_GRID_SIZE)
    return zones.join(medians, "zone_id", "left").select(
        "zone_id",
        col("congestion").alias("planned_congestion"),
        coalesce("n", lit(0)).alias("n"),
        col("median").alias("observed_congestion"),
    )
