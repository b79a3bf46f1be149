"""End-to-end tests for the batch jobs, run through the CLI."""

import csv
from pathlib import Path

import pytest

from doorstep import cli
from doorstep.models.eta import FEATURES, BoostingParams
from doorstep.plans.updates_sql import DAILY_KPIS_INCREMENTAL, STREAM_OUTLIER_ALERTS


def _read_report(report_dir: Path) -> list[dict]:
    """Read a directory of CSV files with headers, keeping all values as strings."""
    rows = []
    for path in sorted(report_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def _normalize_nulls(row: dict) -> dict:
    return {
        name: None if value in ("", "NaN") else value for name, value in row.items()
    }


def _parse_metrics(rows: list[dict]) -> dict[str, int]:
    return {row["metric"]: int(row["amount"]) for row in rows}


def _run_cli(*args) -> None:
    assert cli.main([str(arg) for arg in args]) == 0


@pytest.mark.parametrize(
    "command",
    "ingest clean report model analyze merge refresh route watch-costs".split(),
)
def test_missing_input_exits_with_clear_error(spark, tmp_path, capsys, command):
    assert cli.main([command, f"{tmp_path}/absent", f"{tmp_path}/out"]) == 1
    assert f"{tmp_path}/absent does not exist" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
