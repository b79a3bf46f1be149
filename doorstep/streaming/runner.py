"""Helpers to start streaming queries that can stop at any point and resume from a checkpoint.

Progress is stored in ``<output_dir>/checkpoint``. ``every`` is the trigger interval, such as
``"1 minute"``; without it, the query processes all available data and then stops.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from doorstep.session import configured, is_local
from doorstep.sources.layered import LayeredTable

# Late scans are never dropped, so state never expires. Keep it on disk and checkpoint changelogs.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# The state partition count is fixed on the first run, when the cluster may not have scaled up yet.
_MIN_CLUSTER_PARTITIONS = 200

_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a function to ``read`` the table it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def when_caught_up(self) -> DataFrame:
        """Wait for a query started without a trigger interval to finish, and return its table."""
        self.query.awaitTermination()
        return self.read()


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``process_batch``, which must be idempotent."""
    with _use_state_store_defaults(df.sparkSession):
        return _start(
            df.writeStream.outputMode(mode).foreachBatch(process_batch),
            output_dir,
            every,
        )


def append_to_table(
    df: DataFrame, output_dir: str, name: str, every: str | None
) -> LiveTable:
    """Append each row of a stream exactly once to the Parquet table ``<output_dir>/<name>``."""
    spark = df.sparkSession
    path = f"{output_dir}/{name}"
    with _use_state_store_defaults(spark):
        query = _start(
            df.writeStream.format("parquet").option("path", path), output_dir, every
        )
    return LiveTable(query, lambda: spark.read.schema(df.schema).parquet(path))


def start_daily_report(
    totals_df: DataFrame,
    output_dir: str,
    name: str,
    every: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveTable:
    """Write a report of running daily totals after each batch. The first column must be the date."""
    spark = totals_df.sparkSession
    table = LayeredTable(
        spark,
        f"{output_dir}/{name}",
        totals_df.columns[:1],
        transform(totals_df).schema,
    )

    def process_batch(batch: DataFrame, number: int) -> None:
        store_batch(table, transform(batch), number)

    return LiveTable(
        start_foreach_batch(totals_df, process_batch, output_dir, every, "complete"),
        table.read,
    )


def store_batch(table: LayeredTable, batch: DataFrame, number: int) -> None:
    """Write a batch as table version ``number``, unless it was committed before a restart.

    The batch is evaluated either way, because Spark commits state only for fully consumed batches.
    """
    if table.version() == number:
        batch.write.format("noop").mode("overwrite").save()
    else:
        table.write(batch, number)


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[None]:
    """Materialize a batch and keep it cached for the duration of a ``with`` block."""
    try:
        batch.persist().count()
        yield
    finally:
        batch.unpersist()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply the state store defaults to unset session configs while a single query starts."""
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
    defaults = _STATE_STORE_DEFAULTS | {"spark.sql.shuffle.partitions": num_partitions}
    with _STREAM_START_LOCK:
        missing_conf = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        with configured(spark, missing_conf):
            yield


def _start(
    writer: DataStreamWriter, output_dir: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{output_dir}/checkpoint"
    )
