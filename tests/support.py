"""Helpers for building test data and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.schema import DELIVERIES_SCHEMA, TABLE_SCHEMAS
from doorstep.sources.layered import LayeredTable

MONDAY = datetime(2025, 3, 3, 8, 0)


def make_record(row_seq: int, minutes: float | None = 10, **overrides) -> dict:
    """Build a default delivery record with a duration of ``minutes`` and apply ``overrides``."""
    dispatch_time = overrides.get("dispatch_time", MONDAY)
    has_duration = dispatch_time is not None and minutes is not None
    return {
        "row_seq": row_seq,
        "delivery_id": f"D{row_seq}",
        "van_id": "VAN-1",
        "depot_id": "DEPOT-1",
        "zone_id": "North Zone 1",
        "dispatch_time": dispatch_time,
        "delivered_time": (
            dispatch_time + timedelta(minutes=minutes) if has_duration else None
        ),
        "promised_window_start": MONDAY.replace(hour=9),
        "promised_window_end": MONDAY.replace(hour=10),
        "distance_km": 5.0,
        "package_weight_kg": 2.0,
        "shipment_volume": 3,
        "transport_cost": 60.0,
        "first_attempt_success": True,
        "delivery_outcome": "DELIVERED",
    } | overrides


def make_scan(scan_id: int, minutes: float | None = 10, **overrides) -> dict:
    """Build a default scanner feed message and apply ``overrides``."""
    received_time = MONDAY + timedelta(minutes=30, seconds=scan_id)
    return make_record(
        scan_id,
        minutes,
        **{"scan_id": scan_id, "received_time": received_time} | overrides,
    )


def to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession,
    rows: Iterable[Mapping | tuple],
    schema: StructType | str = DELIVERIES_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(to_arrow_table(records, schema), schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every source table as Parquet. Tables that are not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a mapping from ``key_col`` to ``value_col``, asserting that keys are unique."""
    rows = collect_rows(df)
    values_by_key = {row[key_col]: row[value_col] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def run_sql(data_dir: str, query: str) -> list[dict]:
    return run_sql_to_arrow(data_dir, query).to_pylist()


def run_sql_to_arrow(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def fail_next_write(monkeypatch, table_name: str) -> None:
    """Make the next write to the named layered table fail."""
    original_write = LayeredTable.write
    pending_errors = [OSError("storage is unavailable")]

    def failing_write(table, *args):
        if table.path.endswith(table_name) and pending_errors:
            raise pending_errors.pop()
        original_write(table, *args)

    monkeypatch.setattr(LayeredTable, "write", failing_write)


def last_four_weeks_sql(source: str) -> str:
    """Return SQL selecting ``row_seq`` for the 28 days ending on the latest dispatch date."""
    return f"""
        SELECT row_seq FROM {source}
        QUALIFY dispatch_time::DATE > max(dispatch_time::DATE) OVER () - 28"""


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for found, wanted in zip(actual, expected):
        assert list(found) == list(wanted)
        assert all(
            map(_values_match, found.values(), wanted.values())
        ), f"{found} != {wanted}"


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return type(found) is type(wanted) and found == wanted
