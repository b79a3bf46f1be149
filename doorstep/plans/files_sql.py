"""DuckDB SQL equivalents of the CSV queries and end-to-end jobs."""

from doorstep.plans.cleaning_sql import (
    ANALYSIS_TABLE_BUILD,
    CLEANED_COLUMNS,
    CLEANING_AUDIT,
)
from doorstep.plans.inputs_sql import DURATION, RECORD_SELECT_LIST, cleaned
from doorstep.plans.performance_sql import DELIVERY_KPIS
from doorstep.plans.statistics_sql import (
    CORRELATION_MATRIX,
    ROLLING_COST_TREND,
    SUMMARY_STATS,
    summary_sql,
)
from doorstep.schema import RECORD as RECORD_SCHEMA

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_TYPE_PARSE_RULES = {
    "string": ("VARCHAR", "(?s).*"),
    "timestamp_ntz": (
        "TIMESTAMP",
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?",
    ),
    "double": ("DOUBLE", r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?"),
    "long": ("BIGINT", r"[+-]?\d+"),
    "boolean": ("BOOLEAN", "(?i)true|false"),
}


def _parse_field_sql(position: int, type_name: str) -> str:
    sql_type, pattern = _TYPE_PARSE_RULES[type_name]
    raw_value = f"texts[{position}]"
    return f"CASE WHEN regexp_full_match({raw_value}, '{pattern}') THEN try_cast({raw_value} AS {sql_type}) END"


_PARSED_FIELDS = ", ".join(
    f"{_parse_field_sql(position, field.dataType.typeName())} AS {field.name}"
    for position, field in enumerate(RECORD_SCHEMA, start=1)
)
_PARSE_ERROR_CASES = " ".join(
    f"WHEN texts[{position}] IS NOT NULL AND {name} IS NULL THEN '{name}'"
    for position, name in enumerate(RECORD_SCHEMA.names, start=1)
)

PARSED_LINES = f"""(
    WITH split AS (
        SELECT *, line_text IN ('', '{",".join(RECORD_SCHEMA.names)}') AS is_skipped,
               [nullif(nullif(
                    CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ''), 'NaN')
                FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] AS texts
        FROM delivery_csv_lines),
    typed AS (SELECT *, {_PARSED_FIELDS} FROM split)
    SELECT *, CASE WHEN is_skipped THEN NULL
                   WHEN NOT regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{13}}')
                       THEN 'field_count'
                   {_PARSE_ERROR_CASES} END AS reason,
           NOT is_skipped AND reason IS NULL AS is_accepted
    FROM typed)"""

EXPORTED_RECORDS = f"""(
    SELECT row_number() OVER (ORDER BY file_name, line_id) AS row_seq, {RECORD_SELECT_LIST}
    FROM {PARSED_LINES} WHERE is_accepted)"""

CSV_INGEST = f"""
    SELECT file_name, {RECORD_SELECT_LIST}, {DURATION} AS duration_min FROM {PARSED_LINES} WHERE is_accepted"""

CSV_REJECTED_LINES = f"""
    SELECT file_name, line_text, reason FROM {PARSED_LINES} WHERE reason IS NOT NULL"""

CSV_FILE_LEDGER = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_skipped) AS n_skipped,
           count(*) FILTER (is_accepted) AS n_accepted, count(reason) AS n_rejected
    FROM {PARSED_LINES} GROUP BY file_name"""

_ROUNDTRIP_STRING_COLUMNS = ", ".join(
    f"nullif(nullif({name}, ''), 'NaN') AS {name}"
    for name in ("delivery_id", "van_id", "depot_id", "zone_id", "delivery_outcome")
)

CSV_EXPORT_ROUNDTRIP = f"SELECT * REPLACE ({_ROUNDTRIP_STRING_COLUMNS}) FROM deliveries"

CLEANING_JOB = f"SELECT {CLEANED_COLUMNS} FROM {cleaned(EXPORTED_RECORDS)}"

ANALYSIS_JOB = f"""
    WITH filled AS (
        SELECT * REPLACE (
            coalesce(package_weight_kg, median(package_weight_kg) OVER ()) AS package_weight_kg)
        FROM analysis_deliveries)
    {summary_sql("filled")}"""

MULTILINE_EXPORT_CLEANING_JOB = f"""
    WITH loaded AS ({CSV_EXPORT_ROUNDTRIP}),
    kept AS (SELECT row_seq, {CLEANED_COLUMNS}, 'kept' AS fate FROM {cleaned("loaded")})
    SELECT * FROM kept
    UNION ALL BY NAME
    SELECT *, if(promised_window_end IS NULL, 'no_window_end', 'duplicate') AS fate
    FROM loaded ANTI JOIN kept USING (row_seq)"""

EXPORTS_TO_REPORTS_JOB = f"""
    WITH deliveries AS {EXPORTED_RECORDS}, analysis_deliveries AS ({ANALYSIS_TABLE_BUILD})
    SELECT 'cleaning_audit' AS section, 'all' AS item, metric AS measure, amount::DOUBLE AS amount
    FROM ({CLEANING_AUDIT})
    UNION ALL
    SELECT 'delivery_kpis', concat_ws(':', grain, depot_id, zone_id), measure, amount
    FROM ({DELIVERY_KPIS}) UNPIVOT INCLUDE NULLS (amount FOR measure IN (
        n_deliveries, on_time_rate, cost_per_delivery, avg_delivery_min, first_attempt_rate))
    WHERE grain != 'depot_zone'
    UNION ALL
    SELECT 'summary_stats', item, statistic, amount
    FROM ({SUMMARY_STATS}) UNPIVOT INCLUDE NULLS (amount FOR item IN (
        distance_km, delivery_time_min, package_weight_kg, shipment_volume, transport_cost))
    UNION ALL SELECT 'correlation_matrix', var_x, var_y, r FROM ({CORRELATION_MATRIX})
    UNION ALL
    SELECT 'rolling_cost_trend', delivery_date::VARCHAR, measure, amount
    FROM ({ROLLING_COST_TREND}) UNPIVOT INCLUDE NULLS (
        amount FOR measure IN (daily_mean, rolling_mean))"""
