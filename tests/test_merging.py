"""Tests for incremental updates to stored tables."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameReader

from doorstep.jobs.merging import DeliveryStore, KpiTable
from doorstep.plans.updates_sql import (
    CLEANING_REFRESH_JOB,
    DAILY_KPIS_INCREMENTAL,
    UPSERT_SCANS,
)
from doorstep.schema import SCANS_SCHEMA
from doorstep.sources.files import MissingInputError
from doorstep.sources.layered import LayeredTable
from doorstep.sources.tables import read_table
from tests.support import (
    MONDAY,
    collect_by_key,
    fail_next_write,
    frame,
    make_record,
    make_scan,
)


def _make_key_value_df(spark, **values):
    return frame(spark, values.items(), "key string, value int")


def _list_versions(table_dir, prefix: str) -> list[int]:
    return sorted(
        int(path.name.removeprefix(f"{prefix}-"))
        for path in table_dir.glob(f"{prefix}-*")
    )


def test_upserts_keep_latest_rows_and_old_versions_stay_readable_across_snapshots(
    spark, tmp_path
):
    table = LayeredTable(spark, str(tmp_path), ["key"], max_layers=4)
    expected_states = [{}]
    for version in range(12):
        update = {f"k{version % 5}": version, "always": version}
        table.write(_make_key_value_df(spark, **update))
        expected_states.append(expected_states[-1] | update)
    assert _list_versions(tmp_path, "snapshot") == [4, 8]
    for version in (0, 3, 4, 5, 11):
        assert (
            collect_by_key(table.read(version), "key", "value")
            == expected_states[version + 1]
        )
    assert not any("layer-0000000007" in path for path in table.read().inputFiles())


def test_layer_is_visible_only_after_commit(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), ["key"])
    with pytest.raises(MissingInputError):
        table.read()
    table.write(_make_key_value_df(spark, a=1))
    # Simulate partial output from an interrupted write.
    (tmp_path / "layer-0000000001").mkdir()
    (tmp_path / "layer-0000000001" / "part-0.parquet").write_text("half a file")
    assert collect_by_key(table.read(), "key", "value") == {"a": 1}

    table.write(_make_key_value_df(spark, a=2), version=1)
    table.write(_make_key_value_df(spark, a=3), version=1)
    assert collect_by_key(table.read(), "key", "value") == {"a": 2}


def test_write_with_stale_version_is_rejected(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), ["key"])
    table.write(_make_key_value_df(spark, a=1), version=5)
    with pytest.raises(ValueError, match="is at 5"):
        table.write(_make_key_value_df(spark, a=2), version=0)


def test_refresh_writes_only_changed_groups(spark, tmp_path):
    days = [MONDAY + timedelta(days=n) for n in range(4)]
    store = DeliveryStore(spark, str(tmp_path))
    kpis = KpiTable(store.current, f"{tmp_path}/kpis")
    store.merge_history(
        frame(spark, [make_record(n, dispatch_time=days[n]) for n in range(3)])
    )
    kpis.refresh()
    redated_scan = make_scan(7, delivery_id="D2", dispatch_time=days[3])
    stale_scan = make_scan(8, minutes=5, delivery_id="D0")
    store.merge_scans(frame(spark, [redated_scan, stale_scan], SCANS_SCHEMA))
    for _ in range(2):
        kpis.refresh()

    counts = collect_by_key(kpis.read(), "dispatch_date", "n_deliveries")
    assert counts == {days[n].date(): 1 for n in (0, 1, 3)}
    assert _list_versions(tmp_path / "kpis", "layer") == [0, 1]
    layer_df = spark.read.parquet(f"{tmp_path}/kpis/layer-0000000001")
    written_counts = collect_by_key(layer_df, "dispatch_date", "n_deliveries")
    assert written_counts == {days[2].date(): None, days[3].date(): 1}


def test_correction_reads_only_affected_date_partitions(spark, tmp_path, monkeypatch):
    days = [MONDAY + timedelta(days=n) for n in range(6)]
    store = DeliveryStore(spark, str(tmp_path))
    kpis = KpiTable(store.current, f"{tmp_path}/kpis")
    store.merge_history(
        frame(spark, [make_record(n, dispatch_time=days[n]) for n in range(6)])
    )
    kpis.refresh()
    input_files = []
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths, **options):
        df = original_parquet(reader, *paths, **options)
        input_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    store.merge_scans(
        frame(
            spark, [make_scan(9, delivery_id="D1", dispatch_time=days[2])], SCANS_SCHEMA
        )
    )
    kpis.refresh()
    assert set(re.findall(r"/part=([^/]+)", " ".join(input_files))) == {
        "2025-03-04",
        "2025-03-05",
    }


def test_merge_recovers_from_failed_index_write(spark, tmp_path, monkeypatch):
    store = DeliveryStore(spark, str(tmp_path))
    store.merge_history(frame(spark, [make_record(1)]))
    scans = [
        make_scan(n, delivery_id="D1", dispatch_time=MONDAY + timedelta(days=n))
        for n in (1, 2)
    ]
    fail_next_write(monkeypatch, "index")
    with pytest.raises(OSError, match="unavailable"):
        store.merge_scans(frame(spark, scans[:1], SCANS_SCHEMA))
    store.merge_scans(frame(spark, scans[1:], SCANS_SCHEMA))
    assert collect_by_key(store.current.read(), "delivery_id", "origin_id") == {"D1": 2}


def test_snapshot_rewrites_only_changed_partitions(spark, tmp_path):
    schema = _make_key_value_df(spark).schema
    table = LayeredTable(
        spark, str(tmp_path), ["key"], schema, max_layers=2, partition="key"
    )
    for update in (
        {"a": 0, "b": 0, "c": 0},
        {"a": 1},
        {"a": 2},
        {"b": 3},
        {},
        {"d": 5},
    ):
        table.write(_make_key_value_df(spark, **update))
    compacted = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("snap*/part=*")
    )
    assert compacted == ["snapshot-0000000002/part=a", "snapshot-0000000004/part=b"]
    assert collect_by_key(table.read(), "key", "value") == {
        "a": 2,
        "b": 3,
        "c": 0,
        "d": 5,
    }
    assert collect_by_key(table.read(1, partitions=["a", "c"]), "key", "value") == {
        "a": 1,
        "c": 0,
    }


def test_log_compaction_does_not_drop_or_duplicate_rows(spark, tmp_path):
    log = LayeredTable(spark, str(tmp_path), max_layers=3)
    for version in range(8):
        log.write(_make_key_value_df(spark, same=version))
    assert sorted(collect_by_key(log.read(), "value", "key")) == list(range(8))
    assert len({path.split("/")[-2] for path in log.read().inputFiles()}) == 4
