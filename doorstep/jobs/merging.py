"""Upsert scans into the current deliveries table and incrementally refresh its KPI tables."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, expr, lit, to_date
from pyspark.sql.types import StructType

from doorstep.functions.nulls import all_not_null
from doorstep.functions.times import hour_start
from doorstep.operators.kpis import compute_kpis_by
from doorstep.schema import RECORD, RECORD_COLUMNS
from doorstep.session import run_in_parallel
from doorstep.sources.current import UNDATED_PARTITION, CurrentDeliveriesTable
from doorstep.sources.layered import LayeredTable
from doorstep.sources.tables import empty_table

# Record origins. Ties on delivery time are resolved in favour of the origin that sorts last.
HISTORY, SCAN = "history", "scan"
ORIGIN_COLUMNS = ("origin", "origin_id")

_SCHEMA = StructType([*RECORD.fields]).add("origin", "string").add("origin_id", "long")


def with_origin(records: DataFrame, origin: str) -> DataFrame:
    """Select the delivery columns of exported records or scans and add ``ORIGIN_COLUMNS``."""
    origin_id = col("row_seq" if origin == HISTORY else "scan_id").alias("origin_id")
    return records.select(*RECORD_COLUMNS, lit(origin).alias("origin"), origin_id)


class DeliveryStore:
    """Stores the latest record per delivery in ``current``, and null-id records in ``set_aside``.

    Merges are idempotent, so a batch can be replayed and an interrupted merge can be rerun.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.current = CurrentDeliveriesTable(
            spark, f"{base_dir}/current", _SCHEMA, ORIGIN_COLUMNS
        )
        self.set_aside = LayeredTable(
            spark, f"{base_dir}/set_aside", ORIGIN_COLUMNS, _SCHEMA
        )

    def merge_history(self, records: DataFrame) -> None:
        """Merge exported records, identified by ``row_seq``."""
        self._merge(with_origin(records, HISTORY))

    def merge_scans(self, scans: DataFrame) -> None:
        """Merge a batch from the scanner feed."""
        self._merge(with_origin(scans, SCAN))

    def _merge(self, updates: DataFrame) -> None:
        has_id = all_not_null("delivery_id")
        run_in_parallel(
            updates.sparkSession,
            lambda: self.current.merge(updates.filter(has_id)),
            lambda: self.set_aside.write(updates.filter(~has_id).distinct()),
        )


@dataclass(frozen=True)
class Grain:
    """The grouping ``keys`` of a KPI table, including a ``period`` derived from dispatch time."""

    keys: list[str]
    period: str
    period_of: Callable[[Column], Column]

    def grouped(self, deliveries: DataFrame) -> DataFrame:
        """Add the ``period`` column and drop deliveries with a null grouping key."""
        period = self.period_of(col("dispatch_time"))
        return deliveries.withColumn(self.period, period).filter(
            all_not_null(*self.keys)
        )


DEPOT_DAY = Grain(["dispatch_date", "depot_id"], "dispatch_date", to_date)
ZONE_HOUR = Grain(["zone_id", "hour_start"], "hour_start", hour_start)


class KpiTable:
    """Materialised KPIs of current deliveries, versioned by the last source version processed."""

    def __init__(
        self, deliveries: CurrentDeliveriesTable, path: str, grain: Grain = DEPOT_DAY
    ):
        self._deliveries, self._grain = deliveries, grain
        schema = self._figures(empty_table(deliveries.spark, deliveries.schema)).schema
        self._stored = LayeredTable(deliveries.spark, path, grain.keys, schema)

    def read(self) -> DataFrame:
        """Return the KPIs of every non-empty group."""
        return self._stored.read().filter("n_deliveries > 0")

    def refresh(self) -> None:
        """Recompute KPIs for any date partitions that changed since the last refresh.

        Other partitions are not read. A group that has become empty gets null KPIs as a tombstone.
        """
        deliveries = self._deliveries
        keys = self._grain.keys
        stored_version = self._stored.version()
        source_version = deliveries.rows.version()
        if stored_version == source_version:
            return
        if stored_version is None:
            kpis = self._figures(deliveries.read(source_version))
        else:
            changed_dates = deliveries.rows.touched(stored_version, source_version) - {
                UNDATED_PARTITION
            }
            date_filter = (
                to_date(self._grain.period).cast("string").isin(*changed_dates)
            )
            existing_keys = self.read().filter(date_filter).select(*keys)
            kpis = self._figures(deliveries.read(source_version, changed_dates)).join(
                existing_keys, keys, "full"
            )
        self._stored.write(kpis, source_version)

    def _figures(self, deliveries: DataFrame) -> DataFrame:
        return compute_kpis_by(self._grain.grouped(deliveries), self._grain.keys)


def split_into_arrival_batches(scans: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a backlog of scans into batches that cover equal ranges of ``received_time``."""
    received_time = col("received_time")
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    microsecond = expr("INTERVAL 1 MICROSECOND")
    epoch_micros = call_function("div", received_time - epoch, microsecond)
    min_micros, max_micros = scans.agg(F.min(epoch_micros), F.max(epoch_micros)).first()
    if min_micros is None:
        return []
    boundaries = [
        epoch
        + microsecond * (min_micros + (max_micros + 1 - min_micros) * i // n_batches)
        for i in range(n_batches + 1)
    ]
    return [
        scans.filter((received_time >= start) & (received_time < end))
        for start, end in pairwise(boundaries)
    ]
