"""Tests for reading raw exports and writing CSV. All malformed lines and edge-case strings are synthetic."""

import csv
import io
import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from doorstep.schema import DELIVERIES_SCHEMA, RECORD_COLUMNS
from doorstep.sources.csv_tables import read_csv, write_csv
from doorstep.sources.files import InputError, MissingInputError
from tests.support import assert_same_rows, frame, make_record, collect_rows


def _make_csv_line(**overrides: str) -> str:
    return ",".join(
        overrides.get(name, str(make_record(1)[name])) for name in RECORD_COLUMNS
    )


def _generate_short_strings(alphabet: str) -> list[str]:
    """Return every string of one to four characters from ``alphabet``."""
    return [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(alphabet, repeat=length)
    ]


def test_special_characters_round_trip_with_spark_and_stdlib_readers(spark, tmp_path):
    texts = _generate_short_strings('a", \\#\r\n\x00\ufeff')
    records = [
        make_record(n, zone_id=text, delivery_outcome=text)
        for n, text in enumerate(texts)
    ]
    for _ in range(2):
        write_csv(frame(spark, records), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), DELIVERIES_SCHEMA), records)

    parsed_zones = {}
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            parsed_zones |= {
                int(row["row_seq"]): row["zone_id"] for row in csv.DictReader(file)
            }
    assert parsed_zones == dict(enumerate(texts))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.fixed_dictionaries(
            {
                "van_id": st.none()
                | st.text(min_size=1).filter(lambda text: text != "NaN"),
                "promised_window_end": st.none() | st.datetimes(),
                "distance_km": st.none()
                | st.floats(allow_nan=False, allow_infinity=False),
                "shipment_volume": st.none() | st.integers(-(2**63), 2**63 - 1),
            }
        ),
        min_size=30,
    )
)
def test_arbitrary_values_round_trip_exactly(spark, tmp_path_factory, row_overrides):
    records = [make_record(n, **overrides) for n, overrides in enumerate(row_overrides)]
    path = str(tmp_path_factory.mktemp("export"))
    write_csv(frame(spark, records), path)
    assert (
        collect_rows(read_csv(spark, path, DELIVERIES_SCHEMA).orderBy("row_seq"))
        == records
    )


def _write(directory, **contents: str) -> str:
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)
