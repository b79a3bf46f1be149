"""Explicit schemas for the carrier's tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


# One row per parcel scan. Timestamps are local wall-clock values with no time zone.
RECORD = StructType(
    _fields(
        delivery_id=StringType(),
        van_id=StringType(),
        depot_id=StringType(),
        zone_id=StringType(),
        dispatch_time=TimestampNTZType(),
        delivered_time=TimestampNTZType(),
        promised_window_start=TimestampNTZType(),
        promised_window_end=TimestampNTZType(),
        distance_km=DoubleType(),
        package_weight_kg=DoubleType(),
        shipment_volume=LongType(),
        transport_cost=DoubleType(),
        first_attempt_success=BooleanType(),
        delivery_outcome=StringType(),
    )
)
RECORD_COLUMNS = tuple(RECORD.names)
CLEANED_COLUMNS = (
    *RECORD_COLUMNS,
    "duration_min",
    "dispatch_hour_bucket",
    "is_outlier",
)

# ``row_seq`` is a record's unique position in the source files and is the final tie-breaker.
DELIVERIES_SCHEMA = StructType(_fields(row_seq=LongType()) + RECORD.fields)

# A resent message is an exact duplicate of the original row, including ``scan_id``.
SCANS_SCHEMA = StructType(
    _fields(scan_id=LongType(), received_time=TimestampNTZType()) + RECORD.fields
)

EXPORT_LINES_SCHEMA = StructType(
    _fields(line_id=LongType(), file_name=StringType(), line_text=StringType())
)

ANALYSIS_SCHEMA = StructType(
    _fields(
        delivery_id=StringType(),
        delivery_date=DateType(),
        zone_id=StringType(),
        distance_km=DoubleType(),
        delivery_time_min=DoubleType(),
        package_weight_kg=DoubleType(),
        shipment_volume=LongType(),
        transport_cost=DoubleType(),
        first_attempt_success=BooleanType(),
    )
)
MEASURE_COLUMNS = (
    "distance_km",
    "delivery_time_min",
    "package_weight_kg",
    "shipment_volume",
    "transport_cost",
)

# One row per stop on a van's route. Coordinates are metres east and north of the depot.
STOPS_SCHEMA = StructType(
    _fields(
        row_seq=LongType(),
        van_id=StringType(),
        route_date=DateType(),
        x_m=LongType(),
        y_m=LongType(),
    )
)

ZONES_SCHEMA = StructType(
    _fields(
        zone_id=StringType(), base_distance_km=DoubleType(), congestion=DoubleType()
    )
)
ZONE_ALIASES_SCHEMA = StructType(
    _fields(alias_label=StringType(), zone_id=StringType())
)

TABLE_SCHEMAS = {
    "deliveries": DELIVERIES_SCHEMA,
    "delivery_scans": SCANS_SCHEMA,
    "delivery_csv_lines": EXPORT_LINES_SCHEMA,
    "analysis_deliveries": ANALYSIS_SCHEMA,
    "zones": ZONES_SCHEMA,
    "zone_aliases": ZONE_ALIASES_SCHEMA,
}

# Values of ``delivery_outcome``. Only the cleaning step writes ``UNKNOWN_OUTCOME``.
DELIVERED = "DELIVERED"
REDELIVERY_REQUIRED = "REDELIVERY_REQUIRED"
UNKNOWN_OUTCOME = "UNKNOWN"
