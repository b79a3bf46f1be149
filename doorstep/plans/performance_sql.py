"""DuckDB SQL equivalents of the KPI and plan-versus-actual queries."""

from doorstep.plans.inputs_sql import (
    DURATION,
    KPI_AGGREGATES,
    WEEKDAY,
    cleaned,
    deduplicate_sql,
    standardize_zones_sql,
)

_WEEKDAY_FACTOR = f"(1 + 0.15 * sin({WEEKDAY}))"
_CHARGE = "(45 + 3.2 * distance_km + 1.8 * package_weight_kg)"
_TARIFF = f"CASE WHEN {_CHARGE} < 15 THEN 15 ELSE {_CHARGE} END"

DELIVERY_KPIS = f"""
    WITH cleaned AS {cleaned()}
    SELECT 'all' AS grain, NULL::VARCHAR AS depot_id, NULL::VARCHAR AS zone_id, {KPI_AGGREGATES} FROM cleaned
    UNION ALL SELECT 'depot', depot_id, NULL, {KPI_AGGREGATES}
              FROM cleaned WHERE depot_id IS NOT NULL GROUP BY depot_id
    UNION ALL SELECT 'zone', NULL, zone_id, {KPI_AGGREGATES}
              FROM cleaned WHERE zone_id IS NOT NULL GROUP BY zone_id
    UNION ALL SELECT 'depot_zone', depot_id, zone_id, {KPI_AGGREGATES}
              FROM cleaned WHERE depot_id IS NOT NULL AND zone_id IS NOT NULL
              GROUP BY depot_id, zone_id"""

VAN_WEEKLY_SCORECARD = f"""
    SELECT *, CASE WHEN on_time_rate IS NOT NULL THEN rank() OVER (
                  PARTITION BY week_start ORDER BY on_time_rate DESC NULLS LAST)::INT
              END AS on_time_rank
    FROM (SELECT van_id, date_trunc('week', dispatch_time)::DATE AS week_start, {KPI_AGGREGATES}
          FROM {deduplicate_sql("deliveries")}
          WHERE van_id IS NOT NULL AND dispatch_time IS NOT NULL GROUP BY ALL)"""


def _expected_values_sql(source: str) -> str:
    return f"""(
        SELECT *, congestion * {_WEEKDAY_FACTOR} AS day_congestion,
               distance_km / 28 * 60 * day_congestion AS travel_min,
               CASE WHEN travel_min < 4 THEN 4 ELSE travel_min END AS expected_duration_min,
               {_TARIFF} AS expected_cost, 0.06 + 0.05 * (day_congestion - 1) AS failure_risk
        FROM {source} LEFT JOIN zones USING (zone_id))"""


EXPECTED_VALUES = f"""
    SELECT row_seq, zone_id, base_distance_km, day_congestion, expected_duration_min,
           expected_cost, failure_risk
    FROM {_expected_values_sql(standardize_zones_sql("deliveries"))}"""

ZONE_PLAN_VS_ACTUAL = f"""
    SELECT zone_id, count(row_seq) AS n_deliveries,
           avg(expected_duration_min) AS planned_min, avg(duration_min) AS actual_min,
           avg(expected_cost) AS planned_cost, avg(transport_cost) AS actual_cost,
           avg(failure_risk) AS planned_failure_rate,
           avg((NOT first_attempt_success)::INT) AS actual_failure_rate
    FROM zones LEFT JOIN (
        SELECT * FROM {_expected_values_sql(cleaned())}
        WHERE NOT is_outlier AND distance_km IS NOT NULL AND package_weight_kg IS NOT NULL
          AND transport_cost IS NOT NULL AND first_attempt_success IS NOT NULL) USING (zone_id)
    GROUP BY zone_id"""

TOP_COST_OVERRUNS = f"""
    SELECT depot_id,
           row_number() OVER (PARTITION BY depot_id ORDER BY overrun DESC, row_seq)::INT
               AS sort_position,
           row_seq, delivery_id, transport_cost, expected_cost, overrun
    FROM (SELECT *, {_TARIFF} AS expected_cost, round(transport_cost - expected_cost, 3) AS overrun
          FROM {deduplicate_sql("deliveries")})
    WHERE depot_id IS NOT NULL AND overrun > 0
    QUALIFY sort_position <= 20"""

# The regression coefficients are derived from the partial correlations of cost with distance
# and with weight.
ZONE_TARIFF_FIT = """
    WITH slopes AS (
        SELECT zone_id, count(*) AS n, avg(c) AS c, avg(d) AS d, avg(w) AS w,
               CASE WHEN count(*) >= 3 AND min(d) < max(d) AND min(w) < max(w)
                         AND pow(corr(d, w), 2) <= 0.999999
                    THEN 1 - pow(corr(d, w), 2) END AS unshared,
               (regr_slope(c, d) - regr_slope(c, w) * regr_slope(w, d)) / unshared AS per_km,
               (regr_slope(c, w) - regr_slope(c, d) * regr_slope(d, w)) / unshared AS per_kg
        FROM (SELECT zone_id, transport_cost AS c, distance_km AS d, package_weight_kg AS w
              FROM analysis_deliveries)
        WHERE zone_id IS NOT NULL AND c + d + w IS NOT NULL GROUP BY zone_id)
    SELECT zone_id, n, if(abs(fixed) < 1e-6, 0, fixed) AS base_cost,
           if(abs(per_km) < 1e-6, 0, per_km) AS cost_per_km,
           if(abs(per_kg) < 1e-6, 0, per_kg) AS cost_per_kg
    FROM (SELECT *, c - per_km * d - per_kg * w AS fixed FROM slopes)"""

ZONE_CONGESTION_REFIT = f"""
    SELECT zone_id, congestion AS planned_congestion, count(factor) AS n,
           median(factor) AS observed_congestion
    FROM zones LEFT JOIN (
        SELECT zone_id, {DURATION} / (distance_km / 28 * 60 * {_WEEKDAY_FACTOR}) AS factor
        FROM {standardize_zones_sql("deliveries")} WHERE distance_km > 0 AND {DURATION} > 0) USING (zone_id)
    GROUP BY ALL"""
