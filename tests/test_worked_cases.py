"""Query tests on small tables with hand-computed expected results."""

from datetime import timedelta

import pytest

from doorstep.plans import models, performance, quality, statistics, updates
from tests.support import MONDAY, assert_same_rows, make_record, make_scan, write_tables

NORTH_ZONE = "North Zone 1"
DATES = [MONDAY + timedelta(days=n) for n in range(40)]
DIMENSION_TABLES = {
    "zones": [
        {"zone_id": NORTH_ZONE, "base_distance_km": 5.0, "congestion": 2.0},
        {"zone_id": "Idle", "base_distance_km": 5.0, "congestion": 1.0},
    ],
    "zone_aliases": [{"alias_label": "N1", "zone_id": NORTH_ZONE}],
}


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query, expected_rows: list[tuple], **tables) -> None:
        result_df = query(spark, write_tables(tmp_path, **DIMENSION_TABLES, **tables))
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected_rows],
        )

    return assert_query_result


def monday_at(hour: int, minute: int = 0):
    return MONDAY.replace(hour=hour, minute=minute)


def test_kpis_count_early_as_on_time_and_include_null_depots_in_total(expect):
    late_record = make_record(
        2, 130, transport_cost=None, first_attempt_success=False, depot_id=None
    )
    overall_kpis = (2, 0.5, 60.0, 70.0, 0.5)
    depot_kpis = (1, 1.0, 60.0, 10.0, 1.0)
    expect(
        performance.delivery_kpis,
        [
            ("all", None, None, *overall_kpis),
            ("zone", None, NORTH_ZONE, *overall_kpis),
            ("depot", "DEPOT-1", None, *depot_kpis),
            ("depot_zone", "DEPOT-1", NORTH_ZONE, *depot_kpis),
        ],
        deliveries=[make_record(1), late_record],
    )


def test_validation_allows_boundary_values_and_nulls(expect):
    boundary_values = {
        "distance_km": 0.5,
        "package_weight_kg": 0.2,
        "transport_cost": 15.0,
    }
    records = [
        make_record(1, 0, shipment_volume=1, delivery_outcome=None, **boundary_values),
        make_record(2, -1, delivery_id=None, delivery_outcome="delivered"),
        make_record(3, distance_km=0.49, first_attempt_success=False),
    ]
    violations = [
        (2, rule, None)
        for rule in ("missing_id", "negative_duration", "unknown_outcome")
    ]
    violations += [(3, rule, "D3") for rule in ("low_distance", "outcome_conflict")]
    expect(quality.record_validation, violations, deliveries=records)


def test_standard_window_ends_two_hours_after_dispatch_hour(expect):
    records = [
        make_record(1),
        make_record(2, dispatch_time=monday_at(7, 30)),
        make_record(3, dispatch_time=monday_at(23, 59), promised_window_end=None),
        make_record(4, dispatch_time=None),
    ]
    findings = [
        (2, monday_at(9), monday_at(10), monday_at(9), monday_at(9), "differs"),
        (3, monday_at(9), None, monday_at(9), DATES[1].replace(hour=1), "missing"),
    ]
    expect(quality.promised_window_audit, findings, deliveries=records)


def test_conflicts_and_quality_report_distinguish_exact_duplicates_from_rescans(expect):
    records = [make_record(n, delivery_id="copy") for n in (1, 2)]
    records += [
        make_record(3, None, delivery_id="again"),
        make_record(4, delivery_id="again", zone_id=""),
    ]
    records += [make_record(n, delivery_id=None) for n in (5, 6)]
    conflicts = [("copy", 2, 1, "", 2), ("again", 2, 2, "zone_id,delivered_time", 3)]
    expect(quality.rescan_conflicts, conflicts, deliveries=records)
    metrics = {"rows": 6, "duplicate_ids": 3, "distinct_zone_labels": 2}
    metrics |= {"nulls:delivery_id": 2, "nulls:delivered_time": 1}
    expect(quality.quality_report, list(metrics.items()), deliveries=records)


def test_unmapped_zone_labels_group_spelling_variants(expect):
    records = [
        make_record(1, zone_id=" N1 "),
        make_record(2, zone_id="n1"),
        make_record(3, zone_id=None),
    ]
    records.append(make_record(4, zone_id="n1\t", van_id=None, dispatch_time=DATES[2]))
    expect(
        quality.unmapped_zone_labels,
        [("n1", 2, 2, 1, MONDAY, DATES[2])],
        deliveries=records,
    )


def test_planned_duration_for_14_km_on_monday_is_30_minutes_times_congestion(expect):
    records = [
        make_record(n, 30 * n, distance_km=14.0, package_weight_kg=5.0) for n in (1, 2)
    ]
    plan = [
        (NORTH_ZONE, 2, 60.0, 45.0, 98.8, 60.0, 0.11, 0.0),
        ("Idle", 0, *[None] * 6),
    ]
    expect(performance.zone_plan_vs_actual, plan, deliveries=records)
    refit = [(NORTH_ZONE, 2.0, 2, 1.5), ("Idle", 1.0, 0, None)]
    expect(
        performance.zone_congestion_refit,
        refit,
        deliveries=[*records, make_record(3, 0)],
    )


def test_cost_overruns_are_ranked_and_exclude_costs_equal_to_tariff(expect):
    records = [
        make_record(n, transport_cost=cost)
        for n, cost in enumerate([70.0, 64.6, 80.0, 70.0])
    ]
    ranking = [(1, 2, "D2", 80.0, 64.6, 15.4), (2, 0, "D0", 70.0, 64.6, 5.4)]
    ranking.append((3, 3, "D3", 70.0, 64.6, 5.4))
    expect(
        performance.top_cost_overruns,
        [("DEPOT-1", *row) for row in ranking],
        deliveries=records,
    )


def test_eta_baseline_falls_back_to_global_mean_for_unseen_zone(expect):
    trips = [("a", 0, 10), ("a", 11, 20), ("b", 11, 60), ("a", 12, 18), ("c", 39, 40)]
    records = [
        make_record(n, minutes, zone_id=zone, dispatch_time=DATES[day])
        for n, (zone, day, minutes) in enumerate(trips)
    ]
    errors = [("a", 2, 1, 15.0, 3.0), ("c", 0, 1, 30.0, 10.0)]
    expect(models.eta_zone_mean_baseline, errors, deliveries=records)


def test_mean_durations_round_half_to_even(expect):
    records = [
        make_record(1, 10),
        make_record(2, 10.5),
        make_record(3, 10.75, zone_id="a", dispatch_time=monday_at(9)),
    ]
    records.append(make_record(4, None, zone_id="A", dispatch_time=None))
    by_zone = [(NORTH_ZONE, 2, 10.2, 1), ("a", 1, 10.8, 2), ("A", 1, None, 3)]
    expect(statistics.duration_by_zone, by_zone, deliveries=records)
    expect(
        statistics.duration_by_hour, [(8, 2, 10.2), (9, 1, 10.8)], deliveries=records
    )


def test_rolling_means_span_five_dates_with_data(expect):
    days = (0, 1, 2, 3, 9, 10)
    rolling_means = [None] * 4 + [3.0, 5.0]
    analysis_rows = [
        {
            "delivery_id": str(n),
            "delivery_date": DATES[n].date(),
            "zone_id": "a",
            "transport_cost": n,
        }
        for n in days
    ]
    trend = [
        (DATES[n].date(), 1, float(n), mean)
        for n, mean in zip(days, rolling_means, strict=True)
    ]
    per_zone = [("a", *row[:3], None, row[3], None) for row in trend]
    expect(statistics.zone_rolling_trends, per_zone, analysis_deliveries=analysis_rows)
    scans = [make_scan(n, dispatch_time=DATES[n], transport_cost=n) for n in (*days, 9)]
    expect(updates.stream_rolling_cost, trend, delivery_scans=scans)


def test_streams_deduplicate_resends_and_keep_latest_scan(expect):
    rescan = make_scan(
        2, 200, delivery_id="D1", zone_id="N1", received_time=monday_at(12, 21)
    )
    scans = [
        make_scan(1),
        rescan,
        rescan,
        make_scan(3, 0, package_weight_kg=None, received_time=monday_at(9)),
    ]
    daily = [(MONDAY.date(), 4, 3, 1, 1, 2, 1, 0, 0)]
    expect(updates.stream_quality_monitor, daily, delivery_scans=scans)
    hourly = [(NORTH_ZONE, MONDAY, 2, 0.5, 60.0, 100.0, 1.0)]
    expect(updates.stream_zone_hour_kpis, hourly, delivery_scans=scans)
    history = [make_record(n, minutes) for n, minutes in enumerate([8, 10, 12])]
    alerts = [
        (2, "D1", NORTH_ZONE, 200.0, 6.0, 14.0, "long"),
        (3, "D3", NORTH_ZONE, 0.0, 6.0, 14.0, "short"),
    ]
    expect(
        updates.stream_outlier_alerts, alerts, delivery_scans=scans, deliveries=history
    )


def test_scans_can_revise_records_without_replacing_them(expect):
    def get_changes(spark, data_dir):
        refreshed_df = updates.cleaning_refresh_job(spark, data_dir)
        return refreshed_df.select("delivery_id", "package_weight_kg", "change_kind")

    history = [make_record(1), make_record(2, package_weight_kg=None), make_record(3)]
    weight_override = {"package_weight_kg": 8.0}
    scans = [
        make_scan(7, delivery_id="D3", **weight_override),
        make_scan(8, **weight_override),
    ]
    scans.append(
        make_scan(9, delivery_id="D1", promised_window_end=None, **weight_override)
    )
    expected_changes = [
        ("D1", 2.0, "same"),
        ("D2", 8.0, "revised"),
        ("D3", 8.0, "replaced"),
        ("D8", 8.0, "new"),
    ]
    expect(get_changes, expected_changes, deliveries=history, delivery_scans=scans)
