"""Generators for small edge-case tables with nulls, ties, duplicates, hot keys and unusual strings.

All data, including the malformed CSV lines, is synthetic.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from doorstep.schema import ANALYSIS_SCHEMA, RECORD_COLUMNS

ZONES = [
    ("North Zone 1", 6.0, 1.0),
    ("South Zone 2", 12.0, 1.6),
    ("Idle Zone", 3.0, 0.9),
]
ALIASES = [
    ("N. Zone 1", "North Zone 1"),
    ("NZ1", "N. Zone 1"),
    ("Old Town", "Lost Zone"),
    ("Unused", "South Zone 2"),
]
ZONE_LABELS = [
    *["North Zone 1"] * 10,
    *["South Zone 2"] * 4,
    *(
        "N. Zone 1",
        "\u00a0N. Zone 1\t",
        "\u3000South Zone 2 ",
        "NZ1",
        "Old Town",
        "north zone 1",
    ),
    *(
        "",
        " ",
        "NaN",
        'Yard "B", rear',
        "O\u0308sketh",
        "\u00d6sketh",
        "\uff5e",
        "\U0001f4e6",
    ),
]
OUTCOMES = [
    *["DELIVERED"] * 5,
    *[None] * 4,
    *("REDELIVERY_REQUIRED", "delivered ", "", 'left "c\\o" porter,\r\nsee\rnote\n'),
]
# Daylight saving time starts in North America on 2025-03-09, skipping 02:00 to 03:00.
DATES = [datetime(2025, 3, day) for day in (7, 8, 9, 10, 13)] + [
    datetime(2025, 4, day) for day in (6, 7, 9, 10)
]
MALFORMED_VALUES = [
    "2025-02-30 10:00:00",
    "2025-03-01",
    "Infinity",
    "1e999",
    "2,5",
    " 1",
    "1.0",
    "yes",
]
FILE_NAMES = [
    "b.csv",
    "b.csv",
    "a b+c%20.csv",
    "_\u00e9/x=1.csv",
    "007",
    "\u0921" * 70 + ".csv",
]


def _records(rng: random.Random, size: int) -> list[dict]:
    records = [_random_record(rng, size) for _ in range(size - size // 10 - 1)]
    return [
        *records,
        *rng.choices(records, k=size // 10),
        dict.fromkeys(RECORD_COLUMNS),
    ]


def _random_record(rng: random.Random, n_ids: int) -> dict:
    day = rng.choice(DATES)
    hour = rng.choice([1, 2, 8, 8, 9, 9, 11, 23])
    dispatch_time = day + timedelta(hours=hour, minutes=rng.choice([0, 30, 59]))
    duration_min = rng.choice(
        [-5, 0, 4, 4, 12.25, 12.35, 90, 420, *[rng.uniform(4, 40)] * 10]
    )
    values = {
        "delivery_id": "D-hot" if rng.random() < 0.3 else f"D{rng.randrange(n_ids)}",
        "van_id": rng.choice(["VAN-0"] * 5 + [f"VAN-{n}" for n in range(1, 8)]),
        "depot_id": rng.choice(["DEPOT-1", "DEPOT-1", "DEPOT-2", ""]),
        "zone_id": rng.choice(ZONE_LABELS),
        "dispatch_time": dispatch_time,
        "delivered_time": dispatch_time + timedelta(minutes=duration_min),
        "promised_window_start": day + timedelta(hours=rng.choice([9, 9, 9, 14])),
        "promised_window_end": day + timedelta(hours=hour + rng.choice([2, 2, 2, 1])),
        "distance_km": rng.choice(
            [-1.25, 0.0, 2.25, 2.35, *[round(rng.uniform(0.3, 30), 2)] * 6]
        ),
        "package_weight_kg": rng.choice(
            [-40.0, 999.99, *[round(rng.uniform(0.1, 9), 2)] * 12]
        ),
        "shipment_volume": rng.randrange(-1, 9),
        "transport_cost": rng.choice(
            [-42.5, 70.0, 900.0, *[round(rng.uniform(40, 160), 2)] * 9]
        ),
        "first_attempt_success": rng.random() < 0.7,
        "delivery_outcome": rng.choice(OUTCOMES),
    }
    return {
        name: None if rng.random() < 0.06 else value for name, value in values.items()
    }


def _random_scans(rng: random.Random, size: int) -> list[dict]:
    scans = []
    for scan_id, record in zip(rng.sample(range(10_000), size), _records(rng, size)):
        sent_time = (record["delivered_time"] or DATES[0]).replace(microsecond=0)
        received_time = sent_time + timedelta(minutes=rng.choice([1, 60, 61, 3000]))
        scans.append({"scan_id": scan_id, "received_time": received_time} | record)
    return scans + rng.choices(scans, k=size // 10) + [scans[0]] * (size // 2)


def _random_csv_line(rng: random.Random, record: dict) -> str:
    fields = [rng.choice(["", "NaN"]) if v is None else str(v) for v in record.values()]
    fields = [" ".join(field.splitlines()) for field in fields]
    if rng.random() < 0.25:
        fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_VALUES)
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
    line = buffer.getvalue()
    return rng.choice(
        [line] * 20 + ["", " ", line[:70], line + ",extra", '"' + line, line + 'x"']
    )


def _make_analysis_record(rng: random.Random, index: int, record: dict) -> dict:
    dispatch_time = record["dispatch_time"]
    derived = {
        "delivery_id": f"A{index}",
        "delivery_date": dispatch_time and dispatch_time.date(),
        "delivery_time_min": rng.choice(
            [None, 4.0, 94.0, *[rng.randrange(40, 400) / 10] * 9]
        ),
    }
    if derived["delivery_date"] == DATES[1].date():
        derived["transport_cost"] = None
    elif record["zone_id"] == "South Zone 2":
        derived["transport_cost"] = 79.9
    return {name: (record | derived)[name] for name in ANALYSIS_SCHEMA.names}
