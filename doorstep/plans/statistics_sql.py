"""DuckDB SQL reference queries for the statistics and chart data."""

from doorstep.plans.inputs_sql import rolling_mean_sql
from doorstep.schema import MEASURE_COLUMNS

_MEAN_DURATION = """
    round_even(avg(epoch_us(delivered_time) - epoch_us(dispatch_time)) / 6e6, 0) / 10"""

DURATION_BY_ZONE = f"""
    SELECT *, row_number() OVER (ORDER BY avg_duration_min NULLS LAST, zone_id)::INT
              AS sort_position
    FROM (SELECT zone_id, count(*) AS n_rows, {_MEAN_DURATION} AS avg_duration_min
          FROM deliveries WHERE zone_id IS NOT NULL GROUP BY zone_id)"""

DURATION_BY_HOUR = f"""
    SELECT hour(dispatch_time)::INT AS dispatch_hour, count(*) AS n_rows,
           {_MEAN_DURATION} AS avg_duration_min
    FROM deliveries WHERE dispatch_time IS NOT NULL GROUP BY dispatch_hour"""


def summary_sql(source: str) -> str:
    """Build a query that returns one row of summary statistics per measure in ``source``."""
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS variable, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
               min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3, max(v) AS max_value
        FROM (SELECT {name}::DOUBLE AS v FROM {source})""" for name in MEASURE_COLUMNS)


_SUMMARY_AGGREGATES = ", ".join(
    f"""unnest([count({m}), avg({m}), stddev_samp({m}), min({m}), quantile_cont({m}, 0.25),
                quantile_cont({m}, 0.5), quantile_cont({m}, 0.75), max({m})]::DOUBLE[]) AS {m}"""
    for m in MEASURE_COLUMNS
)

SUMMARY_STATS = f"""
    SELECT unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS statistic,
           {_SUMMARY_AGGREGATES}
    FROM analysis_deliveries"""

TIME_BY_ZONE = """
    SELECT zone_id, count(delivery_time_min) AS n_timed,
           avg(delivery_time_min) AS avg_delivery_time_min
    FROM analysis_deliveries WHERE zone_id IS NOT NULL GROUP BY zone_id"""

COST_BY_ZONE = """
    SELECT *, row_number() OVER (ORDER BY round(avg_cost, 6) DESC NULLS LAST, zone_id)::INT
              AS sort_position
    FROM (SELECT zone_id, avg(transport_cost) AS avg_cost
          FROM analysis_deliveries WHERE zone_id IS NOT NULL GROUP BY zone_id)"""

MEDIAN_COST_BY_ZONE = """
    SELECT zone_id, count(*) AS n, median(transport_cost) AS median_cost,
           row_number() OVER (ORDER BY round(median_cost, 6), zone_id)::INT AS sort_position
    FROM analysis_deliveries WHERE zone_id IS NOT NULL AND transport_cost IS NOT NULL
    GROUP BY zone_id"""

_PAIRWISE_CORRELATIONS = " UNION ALL ".join(
    f"""
    SELECT '{x}' AS var_x, '{y}' AS var_y, count(*) AS n_pairs,
           CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END AS r
    FROM analysis_deliveries WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x in MEASURE_COLUMNS
    for y in MEASURE_COLUMNS
)

CORRELATION_MATRIX = (
    f"SELECT *, round_even(r * 100, 0) / 100 AS r_label FROM ({_PAIRWISE_CORRELATIONS})"
)

ROLLING_COST_TREND = f"""
    SELECT *, {rolling_mean_sql("daily_mean", "delivery_date")} AS rolling_mean
    FROM (SELECT delivery_date, avg(transport_cost) AS daily_mean
          FROM analysis_deliveries WHERE delivery_date IS NOT NULL GROUP BY delivery_date)"""

ZONE_ROLLING_TRENDS = f"""
    SELECT *, {rolling_mean_sql("daily_cost", "delivery_date", "PARTITION BY zone_id")} AS rolling_cost,
           {rolling_mean_sql("daily_time", "delivery_date", "PARTITION BY zone_id")} AS rolling_time
    FROM (SELECT zone_id, delivery_date, count(*) AS n_deliveries,
                 avg(transport_cost) AS daily_cost, avg(delivery_time_min) AS daily_time
          FROM analysis_deliveries
          WHERE zone_id IS NOT NULL AND delivery_date IS NOT NULL GROUP BY ALL)"""

_DELIVERY_TIMES = (
    "(SELECT delivery_time_min AS v FROM analysis_deliveries WHERE v IS NOT NULL)"
)

DELIVERY_TIME_HISTOGRAM = f"""
    WITH span AS (
        SELECT min(v) - 0.5 * (min(v) = max(v))::INT AS low,
               max(v) + 0.5 * (min(v) = max(v))::INT AS high
        FROM {_DELIVERY_TIMES} HAVING count(*) > 0),
    bins AS (
        SELECT i::INT AS bin_no, low + (i - 1) * (high - low) / 30 AS lower_edge,
               low + i * (high - low) / 30 AS upper_edge
        FROM (SELECT *, unnest(range(1, 31)) AS i FROM span))
    SELECT bins.*, count(v) AS n_deliveries
    FROM bins LEFT JOIN {_DELIVERY_TIMES}
      ON v >= lower_edge - 1e-9 AND v < upper_edge + if(bin_no = 30, 1e-9, -1e-9)
    GROUP BY ALL"""

DELIVERY_TIME_DENSITY = f"""
    WITH span AS (
        SELECT count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS low,
               max(v) - min(v) AS width
        FROM {_DELIVERY_TIMES} HAVING min(v) < max(v)),
    grid AS (
        SELECT *, low + (i - 1) * width / 199 AS x
        FROM (SELECT *, unnest(range(1, 201)) AS i FROM span)),
    curve AS (
        SELECT *, (SELECT sum(exp(-pow((x - v) / h, 2) / 2)) FROM {_DELIVERY_TIMES})
                  / (n * h * sqrt(2 * pi())) AS estimate
        FROM grid)
    SELECT i::INT AS point_no, x, if(estimate < 1e-12, 0, estimate) AS density,
           density * n * width / 30 AS curve_height
    FROM curve"""

DISTANCE_TIME_POINTS = """
    SELECT zone_id, distance_km, delivery_time_min, count(*) AS n_deliveries
    FROM analysis_deliveries
    WHERE zone_id IS NOT NULL AND distance_km IS NOT NULL AND delivery_time_min IS NOT NULL
    GROUP BY ALL"""

_COSTS_WITH_QUARTILES = """(
    SELECT *, CASE WHEN transport_cost < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
                   WHEN transport_cost > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
    FROM analysis_deliveries JOIN (
        SELECT zone_id, quantile_cont(transport_cost, 0.25) AS q1,
               quantile_cont(transport_cost, 0.5) AS median,
               quantile_cont(transport_cost, 0.75) AS q3
        FROM analysis_deliveries GROUP BY zone_id) USING (zone_id)
    WHERE transport_cost IS NOT NULL)"""

COST_BOX_STATS = f"""
    SELECT zone_id, count(*) AS n, q1, median, q3,
           least(min(transport_cost) FILTER (side IS NULL), q1) AS whisker_low,
           greatest(max(transport_cost) FILTER (side IS NULL), q3) AS whisker_high,
           count(side) AS n_fliers,
           row_number() OVER (ORDER BY round(median, 6), zone_id)::INT AS sort_position
    FROM {_COSTS_WITH_QUARTILES} GROUP BY zone_id, q1, median, q3"""

COST_BOX_FLIERS = f"""
    SELECT delivery_id, zone_id, transport_cost, side FROM {_COSTS_WITH_QUARTILES} WHERE side IS NOT NULL"""
