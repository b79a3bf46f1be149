"""Streaming tests against batch results, covering incremental input, restarts and crashes."""

import os
import random
from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from doorstep.models.eta import BoostingParams, EtaModel, filter_usable_records
from doorstep.plans import updates_sql
from doorstep.plans.inputs import aliases, raw_records
from doorstep.schema import SCANS_SCHEMA
from doorstep.sources.feed import stream_scans
from doorstep.sources.files import InputError
from doorstep.sources.layered import LayeredTable
from doorstep.sources.tables import read_table
from doorstep.streaming import deliveries, ingest, monitors, outcomes
from tests.support import (
    MONDAY,
    to_arrow_table,
    collect_by_key,
    make_scan,
    read_stored_rows,
)

JOBS = {
    "latest": (
        deliveries.latest_deliveries,
        [aliases],
        updates_sql.STREAM_LATEST_DELIVERIES,
    ),
    "kpis": (deliveries.zone_hour_kpis, [aliases], updates_sql.STREAM_ZONE_HOUR_KPIS),
    "outcomes": (outcomes.filled_outcomes, [], updates_sql.STREAM_OUTCOME_FILL),
    "alerts": (
        monitors.outlier_alerts,
        [raw_records, aliases],
        updates_sql.STREAM_OUTLIER_ALERTS,
    ),
    "quality": (monitors.feed_quality, [], updates_sql.STREAM_QUALITY_MONITOR),
    "costs": (monitors.cost_trend, [], updates_sql.STREAM_ROLLING_COST),
}


@pytest.fixture
def feed(tmp_path) -> Path:
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


def _write_feed_file(feed: Path, scans: list[dict]) -> None:
    """Write a file with an mtime 30 days before the previous file's to simulate a late upload."""
    file_index = len(list(feed.iterdir()))
    pq.write_table(to_arrow_table(scans, SCANS_SCHEMA), feed / f"{file_index}.parquet")
    mtime = (MONDAY - timedelta(days=30 * file_index)).timestamp()
    os.utime(feed / f"{file_index}.parquet", (mtime, mtime))


def _make_arrival_batches(data_dir: str, in_order: bool) -> list[list[dict]]:
    """Split the feed into three batches. Resends may arrive any time after the original scan."""
    scans = read_stored_rows(data_dir, "delivery_scans")
    random.Random(4).shuffle(scans)
    if not in_order:
        return [scans[n::3] for n in range(3)]
    scans.sort(key=lambda s: (s["received_time"], s["scan_id"]))
    scan_groups = [list(group) for _, group in groupby(scans, lambda s: s["scan_id"])]
    originals = [g[0] for g in scan_groups]
    resends = [s for g in scan_groups for s in g[1:]]
    return [originals[:90], originals[90:95], originals[95:] + resends]


def _delete_last_commit(output: Path) -> None:
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commits_dir = output / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _run_with_restarts(
    start_stream, feed: Path, output: Path, batches: list[list[dict]]
):
    for batch_index, scans in enumerate(batches):
        if batch_index == 2:
            _delete_last_commit(output)
        _write_feed_file(feed, scans)
        result_df = start_stream().when_caught_up()
    return result_df


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, feed, output):
    stream = outcomes.filled_outcomes(
        stream_scans(spark, str(feed)), str(output), "100 milliseconds"
    )
    try:
        assert stream.read().isEmpty()
        for scan in (
            make_scan(1, delivery_outcome="x"),
            make_scan(2, delivery_outcome=None),
        ):
            staging_path = feed.parent / "landing.parquet"
            pq.write_table(to_arrow_table([scan], SCANS_SCHEMA), staging_path)
            staging_path.rename(feed / f"{scan['scan_id']}.parquet")
            stream.query.processAllAvailable()
        assert collect_by_key(stream.read(), "scan_id", "delivery_outcome") == {
            1: "x",
            2: "x",
        }
    finally:
        stream.query.stop()


def test_ingest_reads_mixed_directory_layout_and_raises_on_hidden_file(
    spark, feed, output
):
    (feed / "file_name=big.csv").mkdir()
    for name in ("small.csv", "file_name=big.csv/part-0", "file_name=big.csv/part-1"):
        (feed / name).write_text("one line\n")
    ledger_df = ingest.ingest_exports(spark, str(feed), str(output)).when_caught_up()
    assert collect_by_key(ledger_df, "file_name", "n_lines") == {
        "small.csv": 1,
        "big.csv": 2,
    }
    (feed / "_late.csv").write_text("one line\n")
    with pytest.raises(InputError, match="_late.csv"):
        ingest.ingest_exports(spark, str(feed), str(output))


def test_out_of_order_files_fail_in_stream_but_succeed_as_backlog(spark, feed, output):
    _write_feed_file(feed, [make_scan(1, delivery_outcome="x")])
    _write_feed_file(feed, [make_scan(2, delivery_outcome=None)])
    per_file_stream = outcomes.filled_outcomes(
        stream_scans(spark, str(feed), 1), f"{output}/live"
    )
    with pytest.raises(
        StreamingQueryException, match="Scan 1 of VAN-1 was received before scan 2"
    ):
        per_file_stream.when_caught_up()
    filled_df = outcomes.fill_backlog_outcomes(
        spark.read.parquet(str(feed)), f"{output}/backlog", batches=2
    )
    assert collect_by_key(filled_df, "scan_id", "delivery_outcome") == {1: "x", 2: "x"}
    assert LayeredTable(spark, f"{output}/backlog/filled").version() == 1


def test_resends_are_deduplicated_before_shuffle_and_stored_once_in_state(
    spark, feed, output
):
    _write_feed_file(feed, [make_scan(1)] * 5000 + [make_scan(2)])
    stream = outcomes.filled_outcomes(stream_scans(spark, str(feed)), str(output))
    assert stream.when_caught_up().count() == 2
    [state] = stream.query.recentProgress[0].stateOperators
    assert (state.numRowsUpdated, state.customMetrics["numDroppedDuplicateRows"]) == (
        2,
        0,
    )
