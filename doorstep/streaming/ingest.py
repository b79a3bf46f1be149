"""Streaming ingestion of CSV exports from a landing directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doorstep.session import run_in_parallel
from doorstep.sources import exports, files
from doorstep.sources.layered import LayeredTable
from doorstep.streaming.runner import LiveTable, computed_once, start_foreach_batch

_OUTPUT_TRANSFORMS = {
    "records": exports.accepted_lines,
    "quarantine": exports.rejected_lines,
    "ledger": exports.ledger_of,
}


def ingest_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    every: str | None = None,
    max_files: int | None = None,
) -> LiveTable:
    """Append each line exactly once to ``records`` or ``quarantine``, and return the file ledger.

    Every output is versioned by batch ID, so a batch replayed after a restart writes only the
    outputs it had not committed. A data file that Spark would treat as hidden fails the next batch.
    """
    parsed_df = exports.parse_lines(exports.stream_lines(spark, input_dir, max_files))
    tables = {
        name: LayeredTable(
            spark, f"{output_dir}/{name}", schema=transform(parsed_df).schema
        )
        for name, transform in _OUTPUT_TRANSFORMS.items()
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files.require_no_hidden_data(spark, input_dir)
        with computed_once(batch_df):
            writes = [
                partial(tables[name].write, transform(batch_df), batch_id)
                for name, transform in _OUTPUT_TRANSFORMS.items()
            ]
            run_in_parallel(batch_df.sparkSession, *writes)

    query = start_foreach_batch(parsed_df, process_batch, output_dir, every)
    return LiveTable(query, lambda: exports.merged_ledger(tables["ledger"].read()))
