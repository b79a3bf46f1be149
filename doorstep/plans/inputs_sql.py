"""DuckDB SQL fragments shared by multiple queries."""

from doorstep.schema import RECORD_COLUMNS

RECORD_SELECT_LIST = ", ".join(RECORD_COLUMNS)
DURATION = "((epoch_us(delivered_time) - epoch_us(dispatch_time)) / 6e7)"
HOUR_BUCKET = "(hour(dispatch_time) // 4)::INT"
WEEKDAY = "(isodow(dispatch_time) - 1)"

KPI_AGGREGATES = f"""
    count(*) AS n_deliveries,
    avg((delivered_time <= promised_window_end)::INT) AS on_time_rate,
    avg(transport_cost) AS cost_per_delivery,
    avg({DURATION}) AS avg_delivery_min,
    avg(first_attempt_success::INT) AS first_attempt_rate"""

_TRIMMED_ZONE_ID = (
    r"regexp_replace(r.zone_id, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')"
)


def standardize_zones_sql(source: str) -> str:
    """Build a subquery that standardizes zone labels and keeps the originals as ``raw_label``."""
    return f"""(
        SELECT r.* REPLACE (coalesce(a.zone_id, {_TRIMMED_ZONE_ID}) AS zone_id), r.zone_id AS raw_label
        FROM {source} r LEFT JOIN zone_aliases a ON a.alias_label = {_TRIMMED_ZONE_ID})"""


def deduplicate_sql(source: str, tiebreaker: str = "row_seq DESC") -> str:
    """Build a subquery that keeps the latest record for each delivery in ``source``."""
    return f"""(
        SELECT * FROM {source}
        QUALIFY row_number() OVER (
            PARTITION BY delivery_id ORDER BY delivered_time DESC NULLS FIRST, {tiebreaker}) = 1)"""


def with_timing_sql(source: str) -> str:
    """Build a subquery that adds ``duration_min`` and ``dispatch_hour_bucket`` to ``source``."""
    return f"(SELECT *, {DURATION} AS duration_min, {HOUR_BUCKET} AS dispatch_hour_bucket FROM {source})"


def fences_sql(source: str) -> str:
    """Build a subquery for the duration quartiles and IQR fences per zone and hour bucket.

    ``source`` must have the columns added by ``with_timing_sql``.
    """
    return f"""(
        SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM (
            SELECT zone_id, dispatch_hour_bucket, count(*) AS n,
                   quantile_cont(duration_min, 0.25) AS q1, quantile_cont(duration_min, 0.75) AS q3
            FROM {source} WHERE zone_id IS NOT NULL AND duration_min IS NOT NULL GROUP BY ALL))"""


def flag_outliers_sql(source: str, flag_col: str = "is_outlier") -> str:
    """Build a subquery that flags duration outliers in ``flag_col``.

    ``source`` must have the columns added by ``with_timing_sql``.
    """
    return f"""(
        SELECT r.*, coalesce(duration_min NOT BETWEEN lower_fence AND upper_fence, true) AS {flag_col}
        FROM {source} r LEFT JOIN {fences_sql(source)} f USING (zone_id, dispatch_hour_bucket))"""


def fill_outcome_sql(order_by: str = "dispatch_time NULLS LAST, row_seq") -> str:
    """Build an expression that forward-fills outcomes per van, defaulting to ``UNKNOWN``."""
    return f"""coalesce(
        CASE WHEN van_id IS NOT NULL THEN last_value(delivery_outcome IGNORE NULLS) OVER (
            PARTITION BY van_id ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) END,
        'UNKNOWN')"""


def handle_missing_sql(source: str) -> str:
    """Build a subquery that imputes outcomes and weights, then drops rows with no window end."""
    return f"""(
        SELECT * REPLACE (
            {fill_outcome_sql()} AS delivery_outcome,
            coalesce(package_weight_kg, median(package_weight_kg) OVER ()) AS package_weight_kg)
        FROM {source} QUALIFY promised_window_end IS NOT NULL)"""


def cleaned(source: str = "deliveries") -> str:
    """Build a subquery that applies all cleaning stages to ``source``."""
    return f"""(
        WITH survivors AS {with_timing_sql(deduplicate_sql(handle_missing_sql(source)))}
        SELECT * FROM {standardize_zones_sql(flag_outliers_sql("survivors"))})"""


def null_metrics_sql(source: str, columns: str) -> str:
    """Build a query that returns a null-count row for each of ``columns`` that has nulls."""
    return f"""
        SELECT 'nulls:' || name, amount
        FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\\0"
                       FROM (SELECT {columns} FROM {source}))
              ON COLUMNS(*) INTO NAME name VALUE amount)
        WHERE amount > 0"""


def rolling_mean_sql(column: str, order_by: str, partition_clause: str = "") -> str:
    """Build a five-row rolling mean of ``column``, null unless all five values are non-null."""
    window = f"({partition_clause} ORDER BY {order_by} ROWS 4 PRECEDING)"
    return f"CASE WHEN count({column}) OVER {window} = 5 THEN avg({column}) OVER {window} END"
