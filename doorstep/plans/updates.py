"""Query plans for tables updated incrementally from the scanner feed, in batch or streaming mode.

Each streaming plan processes all available input and returns the resulting table.
"""

from pyspark.sql import DataFrame, SparkSession

from doorstep.jobs.merging import DeliveryStore, KpiTable, split_into_arrival_batches
from doorstep.jobs.refresh import CleanedStore
from doorstep.models.eta import EtaModel, filter_usable_records
from doorstep.plans.inputs import aliases, stage_csv_exports, raw_records
from doorstep.scratch import create_scratch_dir
from doorstep.sources.feed import stream_scans
from doorstep.sources.tables import read_table, table_path
from doorstep.streaming import deliveries, ingest, monitors, outcomes

BACKLOG_BATCHES = 2
FILES_PER_BATCH = 10_000


def upsert_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scanner feed into the historical records and return the current deliveries."""
    store = DeliveryStore(spark, create_scratch_dir(spark, "store"))
    store.merge_history(raw_records(spark, data_dir))
    for batch_df in _load_backlog_batches(spark, data_dir):
        store.merge_scans(batch_df)
    return store.current.read()


def daily_kpis_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build KPIs per date and depot from historical records, then refresh them from the feed."""
    store_dir = create_scratch_dir(spark, "store")
    store = DeliveryStore(spark, store_dir)
    kpi_table = KpiTable(store.current, f"{store_dir}/daily_kpis")
    store.merge_history(raw_records(spark, data_dir))
    kpi_table.refresh()
    store.merge_scans(read_table(spark, data_dir, "delivery_scans"))
    kpi_table.refresh()
    return kpi_table.read()


def cleaning_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the cleaned table from the feed and return it with each delivery's change type."""
    store = CleanedStore(
        spark, create_scratch_dir(spark, "cleaned"), aliases(spark, data_dir)
    )
    store.start(raw_records(spark, data_dir))
    for batch_df in _load_backlog_batches(spark, data_dir):
        store.refresh(batch_df)
    return store.read()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV export exactly once on arrival and return the per-file ingestion log."""
    exports_dir = stage_csv_exports(spark, data_dir)
    output_dir = create_scratch_dir(spark, "stream")
    return ingest.ingest_exports(
        spark, exports_dir, output_dir, max_files=FILES_PER_BATCH
    ).when_caught_up()


def stream_latest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scan for each delivery in the feed, with standardized zone labels."""
    scans_df = _read_scan_stream(spark, data_dir)
    output_dir = create_scratch_dir(spark, "stream")
    return deliveries.latest_deliveries(
        scans_df, aliases(spark, data_dir), output_dir
    ).when_caught_up()


def stream_zone_hour_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPIs per zone and dispatch hour, updating them as rescans arrive."""
    scans_df = _read_scan_stream(spark, data_dir)
    output_dir = create_scratch_dir(spark, "stream")
    return deliveries.zone_hour_kpis(
        scans_df, aliases(spark, data_dir), output_dir
    ).when_caught_up()


def stream_outcome_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing scan outcomes from the same van's most recent scan."""
    backlog_df = read_table(spark, data_dir, "delivery_scans")
    return outcomes.fill_backlog_outcomes(
        backlog_df, create_scratch_dir(spark, "stream"), BACKLOG_BATCHES
    )


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag scans whose duration is outside the historical fences for their zone and hour bucket."""
    scans_df = _read_scan_stream(spark, data_dir)
    output_dir = create_scratch_dir(spark, "stream")
    history_df = raw_records(spark, data_dir)
    return monitors.outlier_alerts(
        scans_df, history_df, aliases(spark, data_dir), output_dir
    ).when_caught_up()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data quality metrics: resends, late scans, duplicate IDs, zone labels, nulls."""
    scans_df = _read_scan_stream(spark, data_dir)
    output_dir = create_scratch_dir(spark, "stream")
    return monitors.feed_quality(scans_df, output_dir).when_caught_up()


def stream_rolling_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's daily mean cost and its five-day rolling average."""
    scans_df = _read_scan_stream(spark, data_dir)
    output_dir = create_scratch_dir(spark, "stream")
    return monitors.cost_trend(scans_df, output_dir).when_caught_up()


def stream_eta_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ETA model on historical records and track its daily feed error to detect drift."""
    scans_df = _read_scan_stream(spark, data_dir)
    output_dir = create_scratch_dir(spark, "stream")
    model = EtaModel.fit(filter_usable_records(raw_records(spark, data_dir)))
    return monitors.eta_error(scans_df, model, output_dir).when_caught_up()


def _load_backlog_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_arrival_batches(
        read_table(spark, data_dir, "delivery_scans"), BACKLOG_BATCHES
    )


def _read_scan_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_scans(spark, table_path(data_dir, "delivery_scans"), FILES_PER_BATCH)
