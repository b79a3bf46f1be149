"""Tests that operations on large tables shuffle only the affected rows."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from doorstep.operators.sieve import BloomFilter
from doorstep.plans import updates, updates_sql
from doorstep.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY, configured
from doorstep.sources.csv_tables import write_csv
from doorstep.sources.headed import read_by_header
from tests.support import (
    assert_same_rows,
    frame,
    make_record,
    run_sql,
    make_scan,
    write_tables,
)

N_RECORDS = 1000


@pytest.fixture
def history_dir(spark, tmp_path):
    """Write a history that is treated as large, with a few rescans and nulls, and a small feed."""
    records = [make_record(n, minutes=10 + n % 7) for n in range(N_RECORDS)]
    records += [make_record(-n, minutes=12, delivery_id=f"D{n}") for n in range(1, 9)]
    records += [
        make_record(-n, delivery_id=None, delivery_outcome=None) for n in (10, 11)
    ]
    records += [make_record(-12, promised_window_end=None)]
    scans = [make_scan(n, minutes=13) for n in range(N_RECORDS - 8, N_RECORDS + 8)]
    with configured(
        spark, {TASK_ROWS_KEY: 100, "spark.sql.autoBroadcastJoinThreshold": "2k"}
    ):
        yield write_tables(
            tmp_path, deliveries=records, delivery_scans=scans + scans[:2]
        )


@pytest.fixture
def shuffled_records(monkeypatch) -> list[int]:
    """Capture the row count of each full-record shuffle in DataFrames written to Parquet."""
    counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        counts.extend(get_record_shuffle_counts(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return counts


def get_record_shuffle_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the row count of each shuffle that carries full records."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange" and "transport_cost#" in str(node.output()):
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return counts


@pytest.mark.parametrize(("limit", "most_passing"), [(2**20, 330), (0, 3001)])
def test_bloom_filter_split_has_no_false_negatives_or_lost_rows(
    spark, limit, most_passing
):
    keys = [None, *range(3000)]
    target_keys = [None, *range(0, 3000, 11)]
    with configured(spark, {BROADCAST_BYTES_KEY: limit}):
        bloom_filter = BloomFilter(frame(spark, zip(target_keys), "key int"))
    split_dfs = bloom_filter.split(frame(spark, zip(keys), "key long"))
    matched_keys, unmatched_keys = (
        [row.key for row in df.collect()] for df in split_dfs
    )
    assert set(target_keys) <= set(matched_keys)
    assert len(matched_keys) <= most_passing
    assert sorted(matched_keys + unmatched_keys, key=str) == sorted(keys, key=str)


def test_refresh_avoids_shuffling_unaffected_records(
    spark, history_dir, shuffled_records
):
    refreshed_df = updates.cleaning_refresh_job(spark, history_dir)
    assert (
        0
        < sum(shuffled_records + get_record_shuffle_counts(refreshed_df))
        < N_RECORDS / 2
    )
    assert_same_rows(
        refreshed_df, run_sql(history_dir, updates_sql.CLEANING_REFRESH_JOB)
    )


def test_gzip_export_round_trips_through_read_by_header(spark, tmp_path):
    # Synthetic label with an embedded blank line and header row.
    label = "\n".join(["North", "", ",".join(reversed(make_record(0)))])
    records_df = frame(spark, [make_record(1, zone_id=label), make_record(2)])
    write_csv(records_df, str(tmp_path / "export"), gzip=True)
    assert {path.suffix for path in tmp_path.glob("export/part-*")} == {".gz"}
    assert_same_rows(
        read_by_header(spark, str(tmp_path)).records.drop("file_columns"), records_df
    )


def test_upsert_shuffles_history_only_to_sort_by_date(
    spark, history_dir, shuffled_records
):
    merged_df = updates.upsert_scans(spark, history_dir)
    assert (
        0
        < sum(shuffled_records + get_record_shuffle_counts(merged_df))
        < 1.25 * N_RECORDS
    )
    assert_same_rows(merged_df, run_sql(history_dir, updates_sql.UPSERT_SCANS))
