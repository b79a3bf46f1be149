"""DuckDB SQL equivalents of the cleaning queries."""

from doorstep.plans.inputs_sql import (
    RECORD_SELECT_LIST,
    cleaned,
    handle_missing_sql,
    fences_sql,
    fill_outcome_sql,
    flag_outliers_sql,
    deduplicate_sql,
    null_metrics_sql,
    standardize_zones_sql,
    with_timing_sql,
)

CLEANED_COLUMNS = (
    f"{RECORD_SELECT_LIST}, duration_min, dispatch_hour_bucket, is_outlier"
)

CLEAN_DELIVERIES = f"SELECT row_seq, {CLEANED_COLUMNS} FROM {cleaned()}"

CLEANING_AUDIT = f"""
    WITH cleaned AS {cleaned()}
    SELECT 'rows_in' AS metric, count(*) AS amount FROM deliveries
    UNION ALL SELECT 'dropped_no_window_end', count(*) - count(promised_window_end) FROM deliveries
    UNION ALL SELECT 'duplicates_removed', count(*) - count(DISTINCT [delivery_id])
              FROM deliveries WHERE promised_window_end IS NOT NULL
    UNION ALL SELECT 'rows_out', count(*) FROM cleaned
    UNION ALL SELECT 'outliers_flagged', count(*) FROM cleaned WHERE is_outlier
    UNION ALL SELECT 'labels_before', count(DISTINCT raw_label) FROM cleaned
    UNION ALL SELECT 'labels_after', count(DISTINCT zone_id) FROM cleaned
    UNION ALL {null_metrics_sql("cleaned", CLEANED_COLUMNS)}"""


def _z_score_sql(feature: str) -> str:
    return f"""
        CASE WHEN min({feature}) OVER () < max({feature}) OVER ()
             THEN ({feature} - avg({feature}) OVER ()) / stddev_pop({feature}) OVER ()
             ELSE {feature} * 0e0 END AS {feature}_z"""


ZONE_FEATURES_NORMALIZED = f"""
    SELECT *, {_z_score_sql("avg_daily_volume")}, {_z_score_sql("avg_duration")},
           {_z_score_sql("failed_attempt_rate")}
    FROM (
        SELECT zone_id, count(delivery_id) AS avg_daily_volume, avg(duration_min) AS avg_duration,
               avg((NOT first_attempt_success)::INT) AS failed_attempt_rate
        FROM {cleaned()} WHERE NOT is_outlier GROUP BY zone_id)"""

ANALYSIS_TABLE_BUILD = f"""
    SELECT delivery_id, dispatch_time::DATE AS delivery_date, zone_id, distance_km,
           round_even(duration_min * 10, 0) / 10 AS delivery_time_min,
           package_weight_kg, shipment_volume, transport_cost, first_attempt_success
    FROM {cleaned()} WHERE delivery_id IS NOT NULL"""

OUTCOME_FORWARD_FILL = f"""
    SELECT row_seq, van_id, {fill_outcome_sql()} AS delivery_outcome,
           deliveries.delivery_outcome IS NULL AS was_missing
    FROM deliveries"""

WEIGHT_MEDIAN_FILL = """
    SELECT row_seq,
           coalesce(package_weight_kg, median(package_weight_kg) OVER ()) AS package_weight_kg,
           deliveries.package_weight_kg IS NULL AS was_missing
    FROM deliveries"""

MISSING_VALUES_HANDLED = f"SELECT * FROM {handle_missing_sql('deliveries')}"

DEDUPE_LATEST = f"SELECT * FROM {deduplicate_sql('deliveries')}"

SEGMENT_FENCES = f"SELECT * FROM {fences_sql(with_timing_sql('deliveries'))}"

FLAG_DURATION_OUTLIERS = f"""
    SELECT row_seq, zone_id, duration_min, dispatch_hour_bucket, is_outlier
    FROM {flag_outliers_sql(with_timing_sql("deliveries"))}"""

OUTLIER_FLAGS_LABELS_FIRST = f"""
    WITH cleaned AS {cleaned()}
    SELECT row_seq, zone_id, duration_min, is_outlier, is_outlier_labels_first
    FROM {flag_outliers_sql("cleaned", "is_outlier_labels_first")}"""

STANDARDIZE_ZONE_LABELS = f"""
    SELECT row_seq, raw_label, zone_id, raw_label IS DISTINCT FROM zone_id AS changed
    FROM {standardize_zones_sql("deliveries")}"""

RULE_BASED_REPAIR = """
    WITH repaired AS (
        SELECT row_seq, deliveries AS raw,
               coalesce(delivery_id, printf('D%05d', row_seq)) AS id,
               coalesce(promised_window_start, dispatch_time::DATE + INTERVAL 9 HOUR) AS opens,
               coalesce(promised_window_end,
                        date_trunc('hour', dispatch_time) + INTERVAL 2 HOUR) AS closes,
               coalesce(delivery_outcome, CASE first_attempt_success
                   WHEN true THEN 'DELIVERED' WHEN false THEN 'REDELIVERY_REQUIRED' END) AS outcome
        FROM deliveries)
    SELECT row_seq, id AS delivery_id, opens AS promised_window_start,
           closes AS promised_window_end, outcome AS delivery_outcome,
           (id IS DISTINCT FROM raw.delivery_id)::INT
               + (opens IS DISTINCT FROM raw.promised_window_start)::INT
               + (closes IS DISTINCT FROM raw.promised_window_end)::INT
               + (outcome IS DISTINCT FROM raw.delivery_outcome)::INT AS n_repaired
    FROM repaired"""
