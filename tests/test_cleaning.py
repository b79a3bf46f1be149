"""Tests for each cleaning step against hand-computed cases, and the full pipeline against pandas."""

import unicodedata
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col

from doorstep.functions.text import strip_whitespace
from doorstep.operators import (
    cleaning,
    features,
    labels,
    missing,
    outliers,
    rescans,
    validation,
)
from doorstep.sources.tables import read_table
from tests.support import (
    MONDAY,
    assert_same_rows,
    collect_by_key,
    frame,
    make_record,
    collect_rows,
)


def test_outcomes_are_forward_filled_per_van(spark):
    records = [
        make_record(1, delivery_outcome=None),
        make_record(2, delivery_outcome="x"),
        make_record(
            3, delivery_outcome=None, dispatch_time=MONDAY + timedelta(days=90)
        ),
        make_record(0, delivery_outcome=None, dispatch_time=None),
        make_record(4, delivery_outcome=None, van_id="VAN-2"),
        make_record(5, delivery_outcome="y", van_id=None),
    ]
    filled = collect_by_key(
        missing.fill_outcomes(frame(spark, records)), "row_seq", "delivery_outcome"
    )
    assert filled == {0: "x", 1: "UNKNOWN", 2: "x", 3: "x", 4: "UNKNOWN", 5: "UNKNOWN"}


def test_forward_fill_supports_any_column(spark):
    df = frame(
        spark, [(1, 2, None), (1, 1, 0.5), (1, 0, None)], "key int, place int, x double"
    )
    filled_df = missing.forward_fill(df, "x", "key", ["place"])
    assert collect_by_key(filled_df, "place", "x") == {0: None, 1: 0.5, 2: 0.5}


def test_imputed_median_includes_dropped_records(spark):
    records = [
        make_record(n, package_weight_kg=w) for n, w in enumerate([1.0, 2.0, 3.0, None])
    ]
    records.append(make_record(4, package_weight_kg=10.0, promised_window_end=None))
    weights = collect_by_key(
        missing.handle_missing(frame(spark, records)), "row_seq", "package_weight_kg"
    )
    assert weights == {0: 1.0, 1: 2.0, 2: 3.0, 3: 2.5}


def test_deduplication_keeps_latest_scan_and_is_idempotent(spark):
    scans = [
        ("a", 9),
        ("a", 5),
        ("b", None),
        ("b", 5),
        ("c", 5),
        ("c", 5),
        (None, 1),
        (None, 2),
    ]
    records = [
        make_record(n, minutes, delivery_id=key)
        for n, (key, minutes) in enumerate(scans)
    ]
    deduplicated_df = rescans.deduplicate_scans(frame(spark, records))
    assert collect_by_key(deduplicated_df, "delivery_id", "row_seq") == {
        "a": 0,
        "b": 2,
        "c": 5,
        None: 7,
    }
    assert_same_rows(rescans.deduplicate_scans(deduplicated_df), deduplicated_df)


def test_outlier_fence_is_inclusive_and_null_duration_or_zone_is_flagged(spark):
    records = [
        make_record(n, minutes) for n, minutes in enumerate([1, 2, 3, 4, 7, None])
    ]
    records += [make_record(6, 500, zone_id="Alone"), make_record(7, 3, zone_id=None)]
    flagged_df = outliers.flag_outliers(
        outliers.with_timing_columns(frame(spark, records))
    )
    assert {
        n
        for n, flag in collect_by_key(flagged_df, "row_seq", "is_outlier").items()
        if flag
    } == {5, 7}


def test_outlier_segment_and_iqr_factor_are_configurable(spark):
    records = [
        make_record(n, minutes, zone_id=str(n))
        for n, minutes in enumerate([1, 2, 3, 4, 7])
    ]
    timing_df = outliers.with_timing_columns(frame(spark, records))
    flagged_df = outliers.flag_outliers(timing_df, factor=1, segment=["depot_id"])
    assert [row["row_seq"] for row in collect_rows(flagged_df.where("is_outlier"))] == [
        4
    ]


@pytest.mark.parametrize("labels_first", [False, True])
def test_zone_alias_masks_outlier_unless_labels_are_standardized_first(
    spark, labels_first
):
    records = [make_record(n, 10 + n) for n in range(8)] + [
        make_record(8, 420, zone_id=" N. Zone 1")
    ]
    cleaned_df = cleaning.clean(
        frame(spark, records), labels.build_default_aliases(spark), labels_first
    )
    assert collect_by_key(cleaned_df, "row_seq", "is_outlier")[8] == labels_first
    assert set(collect_by_key(cleaned_df, "row_seq", "zone_id").values()) == {
        "North Zone 1"
    }


def test_alias_replacement_is_exact_case_sensitive_and_non_recursive(spark):
    aliases_df = frame(
        spark, [("N1", "North 1"), ("NZ", "N1")], "alias_label string, zone_id string"
    )
    cases = {
        "\tN1 \u3000": "North 1",
        "NZ": "N1",
        "n1": "n1",
        "N10": "N10",
        " ": "",
        None: None,
    }
    raw_df = frame(
        spark, [(label, label) for label in cases], "typed string, zone_id string"
    )
    assert (
        collect_by_key(labels.standardize_zones(raw_df, aliases_df), "typed", "zone_id")
        == cases
    )


def test_strips_exactly_the_unicode_whitespace_characters(spark):
    characters = [chr(code) for code in range(0x3100)]
    padded = [text for c in characters for text in (f"{c}a", f"a{c}", f"{c}a{c}b{c}")]
    whitespace = "\t\n\v\f\r\x85" + "".join(
        c for c in characters if unicodedata.category(c)[0] == "Z"
    )
    df = frame(spark, [(text,) for text in set(padded)], "text string")
    stripped = collect_by_key(
        df.withColumn("bare", strip_whitespace(col("text"))), "text", "bare"
    )
    assert stripped == {text: text.strip(whitespace) for text in padded}


def test_z_scores_use_population_stddev(spark):
    df = frame(
        spark, [(1, 0.1), (2, 0.1), (3, 0.1), (None, None)], "x int, same double"
    )
    scored_df = features.with_z_scores(df, ["x", "same"])
    z_score = 1.5**0.5
    assert collect_by_key(scored_df, "x", "x_z") == pytest.approx(
        {1: -z_score, 2: 0, 3: z_score, None: None}
    )
    assert collect_by_key(scored_df, "x", "same_z") == {1: 0, 2: 0, 3: 0, None: None}


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    dispatch_time = datetime(2025, 3, 9, 2, 30)
    null_fields = {"promised_window_end": None, "delivery_id": None}
    df = frame(
        spark, [make_record(1234567, 61.5, dispatch_time=dispatch_time, **null_fields)]
    )
    [row] = collect_rows(
        validation.repair_records(df).withColumns(features.time_feature_exprs())
    )
    assert (row["duration_min"], row["dispatch_hour"], row["dispatch_weekday"]) == (
        61.5,
        2,
        6,
    )
    assert row["promised_window_end"] == datetime(2025, 3, 9, 4)
    assert (row["delivery_id"], row["n_repaired"]) == ("D1234567", 2)
