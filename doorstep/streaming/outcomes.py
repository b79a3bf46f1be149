"""Forward-fill missing outcomes in the scan stream from each van's most recent scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, struct

from doorstep.functions.nulls import all_not_null
from doorstep.jobs.merging import split_into_arrival_batches
from doorstep.operators.missing import fill_outcomes
from doorstep.operators.top import first_per_group
from doorstep.scratch import checkpoint
from doorstep.sources.feed import stream_scans
from doorstep.sources.files import InputError
from doorstep.sources.layered import LayeredTable
from doorstep.streaming.resends import deduplicate_messages
from doorstep.streaming.runner import LiveTable, start_foreach_batch

ARRIVAL_ORDER = ("received_time", "scan_id")


def filled_outcomes(
    scans: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Append each scan exactly once to ``filled``, failing if a van's scans arrive out of order.

    The latest scan per van is stored in the ``vans`` table and unioned with the next batch. Keyed
    streaming state would be skewed: hired vans share one ID, so one task would get all their scans.
    """
    spark = scans.sparkSession
    outcomes_df = deduplicate_messages(
        scans.select(*ARRIVAL_ORDER, "van_id", "delivery_outcome")
    )
    filled_table = LayeredTable(
        spark,
        f"{output_dir}/filled",
        schema=_select_output_columns(_flag_missing_outcomes(outcomes_df)).schema,
    )
    state_table = LayeredTable(
        spark, f"{output_dir}/vans", ["van_id"], outcomes_df.schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint rather than cache: Spark misses the cache when a plan uses the batch twice.
        batch_df = checkpoint(batch_df)
        state_df = state_table.read(batch_id - 1)
        _require_arrival_order(batch_df, state_df)
        combined_df = _flag_missing_outcomes(batch_df).unionByName(
            state_df, allowMissingColumns=True
        )
        filled_df = checkpoint(
            fill_outcomes(combined_df, ARRIVAL_ORDER).filter(
                all_not_null("was_missing")
            )
        )
        filled_table.write(_select_output_columns(filled_df), batch_id)
        van_scans_df = filled_df.filter(all_not_null("van_id")).drop("was_missing")
        state_table.write(
            first_per_group(van_scans_df, ["van_id"], [*map(desc, ARRIVAL_ORDER)]),
            batch_id,
        )

    return LiveTable(
        start_foreach_batch(outcomes_df, process_batch, output_dir, every),
        filled_table.read,
    )


def fill_backlog_outcomes(
    backlog: DataFrame, output_dir: str, batches: int
) -> DataFrame:
    """Replay a table of scans, whose files may be in any order, through ``filled_outcomes``.

    The table is split by ``received_time``, and batches are written to ``<output_dir>/feed`` in order.
    """
    feed_dir = f"{output_dir}/feed"
    for batch_df in split_into_arrival_batches(backlog, batches) or [backlog]:
        batch_df.select(*ARRIVAL_ORDER, "van_id", "delivery_outcome").write.parquet(
            feed_dir, "append"
        )
        live_table = filled_outcomes(
            stream_scans(backlog.sparkSession, feed_dir), output_dir
        )
        live_table.query.awaitTermination()
    return live_table.read()


def _require_arrival_order(batch_df: DataFrame, state_df: DataFrame) -> None:
    """Raise if a scan predates its van's latest stored scan, as it could affect committed rows."""
    arrival_key = struct(*ARRIVAL_ORDER)
    earliest_df = batch_df.groupBy("van_id").agg(F.min(arrival_key).alias("first"))
    late_row = (
        earliest_df.join(state_df, "van_id").filter(col("first") < arrival_key).first()
    )
    if late_row:
        raise InputError(
            f"Scan {late_row['first'].scan_id} of {late_row.van_id} was received before scan {late_row.scan_id}"
            " but came in a later batch. Work such files off as a backlog, which is put in order."
        )


def _flag_missing_outcomes(df: DataFrame) -> DataFrame:
    return df.withColumn("was_missing", isnull("delivery_outcome"))


def _select_output_columns(df: DataFrame) -> DataFrame:
    return df.select("scan_id", "van_id", "delivery_outcome", "was_missing")
