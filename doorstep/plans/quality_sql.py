"""DuckDB SQL equivalents of the raw data quality queries."""

from doorstep.plans.inputs_sql import (
    RECORD_SELECT_LIST,
    null_metrics_sql,
    standardize_zones_sql,
)
from doorstep.schema import RECORD_COLUMNS

FIRST_ROWS_PREVIEW = "SELECT * FROM deliveries ORDER BY row_seq LIMIT 5"

QUALITY_REPORT = f"""
    SELECT 'rows' AS metric, count(*) AS amount FROM deliveries
    UNION ALL SELECT 'duplicate_ids', count(*) - count(DISTINCT [delivery_id]) FROM deliveries
    UNION ALL SELECT 'distinct_zone_labels', count(DISTINCT zone_id) FROM deliveries
    UNION ALL {null_metrics_sql("deliveries", RECORD_SELECT_LIST)}"""

RECORD_VALIDATION = """
    WITH checked AS (
        SELECT row_seq, delivery_id,
               delivery_id IS NULL AS missing_id,
               delivered_time < dispatch_time AS negative_duration,
               promised_window_end < promised_window_start AS reversed_window,
               distance_km < 0.5 AS low_distance,
               package_weight_kg < 0.2 AS low_weight,
               shipment_volume < 1 AS low_volume,
               transport_cost < 15 AS low_cost,
               delivery_outcome NOT IN ('DELIVERED', 'REDELIVERY_REQUIRED') AS unknown_outcome,
               (delivery_outcome = 'DELIVERED' AND NOT first_attempt_success)
                   OR (delivery_outcome = 'REDELIVERY_REQUIRED' AND first_attempt_success)
                   AS outcome_conflict
        FROM deliveries)
    SELECT row_seq, rule_name, delivery_id
    FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (row_seq, delivery_id))
          INTO NAME rule_name VALUE is_broken)
    WHERE is_broken"""

PROMISED_WINDOW_AUDIT = """
    SELECT row_seq, promised_window_start, promised_window_end,
           dispatch_time::DATE + INTERVAL 9 HOUR AS rule_start,
           date_trunc('hour', dispatch_time) + INTERVAL 2 HOUR AS rule_end,
           CASE WHEN promised_window_start IS NULL OR promised_window_end IS NULL
                THEN 'missing' ELSE 'differs' END AS finding
    FROM deliveries
    WHERE dispatch_time IS NOT NULL
      AND (promised_window_start IS DISTINCT FROM rule_start
           OR promised_window_end IS DISTINCT FROM rule_end)"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in RECORD_COLUMNS
)

RESCAN_CONFLICTS = f"""
    SELECT delivery_id, count(*) AS n_scans, count(DISTINCT ({RECORD_SELECT_LIST})) AS n_versions,
           concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns,
           first(row_seq ORDER BY delivered_time DESC NULLS FIRST, row_seq DESC) AS kept_row_seq
    FROM deliveries WHERE delivery_id IS NOT NULL GROUP BY delivery_id HAVING count(*) > 1"""

UNMAPPED_ZONE_LABELS = f"""
    SELECT zone_id, count(*) AS n_rows, count(DISTINCT raw_label) AS n_spellings,
           count(DISTINCT van_id) AS n_vans,
           min(dispatch_time) AS first_dispatch, max(dispatch_time) AS last_dispatch
    FROM {standardize_zones_sql("deliveries")}
    WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zones)
    GROUP BY zone_id"""
