"""The latest record per delivery, partitioned by dispatch date to keep updates small."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    to_date,
)
from pyspark.sql.types import StructType

from doorstep.operators.rescans import (
    deduplicate_scans,
    recency_key,
    build_duplicate_id_filter,
)
from doorstep.operators.sieve import should_use_bloom_filter
from doorstep.sources.layered import LayeredTable

# Partition value for records with a null dispatch time.
UNDATED_PARTITION = "undated"

_KEY_COLUMNS = ("day", "delivery_id")


class CurrentDeliveriesTable:
    """Stores records of ``schema`` in ``rows``, partitioned by dispatch date and indexed by ID.

    The narrow index is sorted by ID and holds each delivery's partition and recency, so a merge
    never reads existing records. When a delivery's dispatch date changes, a tombstone is written
    to its old partition. The latest record is chosen as in ``deduplicate_scans`` with the given
    ``tie_breakers``. Merges are idempotent and order-independent, so a batch can be replayed and
    an interrupted merge can be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: StructType,
        tie_breakers: Sequence[str],
    ):
        self.spark = spark
        self.schema = schema
        self._tie_breaks = tie_breakers
        row_schema = (
            StructType([*schema.toNullable()])
            .add("day", "string")
            .add("has_left", "boolean")
        )
        index_schema = StructType(
            [
                row_schema[name]
                for name in (*_KEY_COLUMNS, "delivered_time", *tie_breakers)
            ]
        )
        self.rows = LayeredTable(
            spark, f"{table_dir}/rows", _KEY_COLUMNS, row_schema, partition="day"
        )
        self._index = LayeredTable(
            spark, f"{table_dir}/index", ["delivery_id"], index_schema
        )

    def read(
        self, version: int | None = None, days: Collection[str] | None = None
    ) -> DataFrame:
        """Return the current records, optionally limited to ``days`` given as ``YYYY-MM-DD``."""
        stored_df = self.rows.read(version, partitions=days)
        return stored_df.filter(~col("has_left")).select(*self.schema.names)

    def merge(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Upsert the latest record per ID in ``updates_df`` if it is newer than the stored one.

        Every record must have a non-null ``delivery_id``.
        """
        self._update_index()
        recency = recency_key(*self._tie_breaks)
        is_initial_load = self.rows.version() is None
        index_df = (
            self._index.read() if is_initial_load else self._index.matching(updates_df)
        )
        existing_df = index_df.select(
            "delivery_id", col("day").alias("old_day"), recency.alias("rival")
        )
        new_day = coalesce(
            to_date("dispatch_time").cast("string"), lit(UNDATED_PARTITION)
        )
        affected_days = array_distinct(array(new_day, coalesce("old_day", new_day)))
        changes_df = (
            self._latest(updates_df)
            .join(existing_df, "delivery_id", "left")
            .filter(isnull("rival") | (recency > col("rival")))
            .select(*self.schema.names, explode(affected_days).alias("day"))
            .withColumn("has_left", col("day") != new_day)
        )
        self.rows.write(changes_df, version)
        self._update_index()

    def _latest(self, updates_df: DataFrame) -> DataFrame:
        """Return the latest record per ID. Large batches shuffle only the potential duplicates."""
        if not should_use_bloom_filter(updates_df):
            return deduplicate_scans(updates_df, *self._tie_breaks)
        candidates_df, unique_df = build_duplicate_id_filter(updates_df).split(
            updates_df
        )
        return unique_df.unionByName(
            deduplicate_scans(candidates_df, *self._tie_breaks)
        )

    def _update_index(self) -> None:
        """Index the latest table version, which an interrupted merge may have left unindexed."""
        version = self.rows.version()
        if version != self._index.version():
            upserted_df = self.rows.written(version).filter(~col("has_left"))
            self._index.write(
                upserted_df.select(*self._index.schema.names).orderBy("delivery_id"),
                version,
            )
