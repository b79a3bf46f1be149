"""Streaming jobs that maintain the latest record per delivery and the KPIs derived from it."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from doorstep.functions.nulls import all_not_null
from doorstep.jobs.merging import ZONE_HOUR, KpiTable
from doorstep.operators.kpis import KPI_INPUT_COLUMNS
from doorstep.operators.labels import standardize_zones
from doorstep.operators.rescans import recency_key
from doorstep.schema import RECORD_COLUMNS
from doorstep.sources.current import CurrentDeliveriesTable
from doorstep.sources.layered import LayeredTable
from doorstep.streaming.resends import deduplicate_messages
from doorstep.streaming.runner import LiveTable, start_foreach_batch, store_batch


def latest_deliveries(
    scans: DataFrame, aliases: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Upsert each delivery's latest scan and scan count into ``deliveries``, standardizing zones."""
    payload_columns = [
        name for name in RECORD_COLUMNS if name not in ("delivery_id", "delivered_time")
    ]
    # The aggregation state holds only the latest scan per delivery, regardless of the scan count.
    latest_df = (
        deduplicate_messages(_clean_scans(scans, aliases))
        .groupBy("delivery_id")
        .agg(
            F.max(recency_key("scan_id", *payload_columns)).alias("winner"),
            count("*").alias("n_scans"),
        )
        .select("*", "winner.*")
        .select("scan_id", *RECORD_COLUMNS, "n_scans")
    )
    path = f"{output_dir}/deliveries"
    table = LayeredTable(scans.sparkSession, path, ["delivery_id"], latest_df.schema)
    query = start_foreach_batch(
        latest_df, partial(store_batch, table), output_dir, every, "update"
    )
    return LiveTable(query, table.read)


def zone_hour_kpis(
    scans: DataFrame, aliases: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Maintain ``kpis`` per zone and dispatch hour. A rescan replaces the delivery's earlier scan."""
    kpi_input_df = _clean_scans(scans, aliases).select(
        "delivery_id", "scan_id", "zone_id", *KPI_INPUT_COLUMNS
    )
    path = f"{output_dir}/deliveries"
    deliveries_table = CurrentDeliveriesTable(
        scans.sparkSession, path, kpi_input_df.schema, ["scan_id"]
    )
    kpi_table = KpiTable(deliveries_table, f"{output_dir}/kpis", ZONE_HOUR)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries_table.merge(batch_df, batch_id)
        kpi_table.refresh()

    return LiveTable(
        start_foreach_batch(kpi_input_df, process_batch, output_dir, every),
        kpi_table.read,
    )


def _clean_scans(scans: DataFrame, aliases: DataFrame) -> DataFrame:
    return standardize_zones(scans.filter(all_not_null("delivery_id")), aliases)
