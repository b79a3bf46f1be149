"""DuckDB SQL reference queries for the merges and streams, each computed over the full input."""

from doorstep.plans.cleaning_sql import CLEANED_COLUMNS
from doorstep.plans.files_sql import PARSED_LINES
from doorstep.plans.inputs_sql import (
    KPI_AGGREGATES,
    RECORD_SELECT_LIST,
    cleaned,
    fences_sql,
    fill_outcome_sql,
    deduplicate_sql,
    rolling_mean_sql,
    standardize_zones_sql,
    with_timing_sql,
)

_DISTINCT_SCANS = "(SELECT DISTINCT * FROM delivery_scans)"

UPSERT_SCANS = f"""
    WITH everything AS (
        SELECT {RECORD_SELECT_LIST}, 'history' AS origin, row_seq AS origin_id FROM deliveries
        UNION ALL SELECT {RECORD_SELECT_LIST}, 'scan', scan_id FROM delivery_scans)
    SELECT * FROM {deduplicate_sql("everything", "origin = 'scan' DESC, origin_id DESC")}
    WHERE delivery_id IS NOT NULL"""

DAILY_KPIS_INCREMENTAL = f"""
    SELECT dispatch_time::DATE AS dispatch_date, depot_id, {KPI_AGGREGATES}
    FROM ({UPSERT_SCANS}) WHERE dispatch_time IS NOT NULL AND depot_id IS NOT NULL GROUP BY ALL"""

_ALL_RECORDS = f"""(
    SELECT row_number() OVER (ORDER BY origin, origin_id) AS row_seq, *
    FROM (SELECT {RECORD_SELECT_LIST}, 'history' AS origin, row_seq AS origin_id FROM deliveries
          UNION ALL SELECT {RECORD_SELECT_LIST}, 'scan', scan_id FROM {_DISTINCT_SCANS}))"""

CLEANING_REFRESH_JOB = f"""
    WITH before AS (
        SELECT row_seq AS old_seq, delivery_id AS old_id, delivery_outcome AS old_outcome,
               package_weight_kg AS old_weight, is_outlier AS old_flag
        FROM {cleaned()})
    SELECT {CLEANED_COLUMNS}, origin, origin_id,
           CASE WHEN old_seq IS NULL THEN 'new' WHEN origin = 'scan' THEN 'replaced'
                WHEN delivery_outcome != old_outcome OR is_outlier != old_flag
                     OR package_weight_kg IS DISTINCT FROM old_weight THEN 'revised'
                ELSE 'same' END AS change_kind
    FROM {cleaned(_ALL_RECORDS)} LEFT JOIN before ON delivery_id IS NOT DISTINCT FROM old_id"""

STREAM_CSV_INGEST = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_skipped) AS n_skipped,
           count(*) FILTER (is_accepted) AS n_accepted, count(reason) AS n_rejected,
           min(dispatch_time) FILTER (is_accepted) AS first_dispatch,
           max(dispatch_time) FILTER (is_accepted) AS last_dispatch
    FROM {PARSED_LINES} GROUP BY file_name"""

STREAM_LATEST_DELIVERIES = f"""
    WITH counted AS (
        SELECT *, count(*) OVER (PARTITION BY delivery_id) AS n_scans
        FROM {standardize_zones_sql(_DISTINCT_SCANS)} WHERE delivery_id IS NOT NULL)
    SELECT scan_id, {RECORD_SELECT_LIST}, n_scans FROM {deduplicate_sql("counted", "scan_id DESC")}"""

STREAM_ZONE_HOUR_KPIS = f"""
    SELECT zone_id, date_trunc('hour', dispatch_time) AS hour_start, {KPI_AGGREGATES}
    FROM ({STREAM_LATEST_DELIVERIES})
    WHERE zone_id IS NOT NULL AND dispatch_time IS NOT NULL GROUP BY ALL"""

STREAM_OUTCOME_FILL = f"""
    SELECT scan_id, van_id, {fill_outcome_sql("received_time, scan_id")} AS delivery_outcome,
           scans.delivery_outcome IS NULL AS was_missing
    FROM {_DISTINCT_SCANS} scans"""

STREAM_OUTLIER_ALERTS = f"""
    SELECT scan_id, delivery_id, zone_id, duration_min, lower_fence, upper_fence,
           CASE WHEN duration_min IS NULL OR lower_fence IS NULL THEN 'unjudged'
                WHEN duration_min < lower_fence THEN 'short'
                WHEN duration_min > upper_fence THEN 'long' END AS reason
    FROM {with_timing_sql(standardize_zones_sql(_DISTINCT_SCANS))}
    LEFT JOIN {fences_sql(with_timing_sql(standardize_zones_sql("deliveries")))} USING (zone_id, dispatch_hour_bucket)
    WHERE reason IS NOT NULL"""

STREAM_QUALITY_MONITOR = """
    SELECT received_time::DATE AS received_date, sum(copies)::BIGINT AS n_messages,
           count(*) AS n_scans,
           count(*) FILTER (received_time > delivered_time + INTERVAL 1 HOUR) AS n_late,
           count(*) - count(DISTINCT [delivery_id]) AS n_duplicate_ids,
           count(DISTINCT zone_id) AS n_zone_labels,
           count(*) - count(package_weight_kg) AS n_null_weight,
           count(*) - count(delivery_outcome) AS n_null_outcome,
           count(*) - count(promised_window_end) AS n_null_window_end
    FROM (SELECT *, count(*) AS copies FROM delivery_scans GROUP BY ALL)
    GROUP BY received_date"""

STREAM_ROLLING_COST = f"""
    SELECT *, {rolling_mean_sql("daily_mean", "dispatch_date")} AS rolling_mean
    FROM (SELECT dispatch_time::DATE AS dispatch_date, count(*) AS n_scans,
                 avg(transport_cost) AS daily_mean
          FROM {_DISTINCT_SCANS} WHERE dispatch_time IS NOT NULL GROUP BY dispatch_date)"""
