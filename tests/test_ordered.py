"""Tests for running aggregates, ranking and top-N against plain Python reference implementations."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count, desc, every, expr, lit, spark_partition_id

from doorstep.operators import ordered
from doorstep.operators.top import first_per_group, top_n_per_group
from doorstep.session import TASK_ROWS_KEY, configured
from tests.support import assert_same_rows, collect_by_key, frame, collect_rows

SCHEMA = "key string, place bigint, value bigint"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: one hot key with a long run of nulls, plus many small groups."""
    rng = random.Random(3)
    keys = ["hot"] * 10 + [f"k{n}" for n in range(10)]
    return [
        (
            rng.choice(keys),
            n,
            None if 100 < n < 400 or rng.random() < 0.3 else rng.randint(-9, 9),
        )
        for n in rng.sample(range(800), 800)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_cover_exactly_the_preceding_rows(
    spark, rows, keys, at_any_size
):
    def get_group_key(row):
        return row[0] if keys else ""

    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda r: (get_group_key(r), r[1])), get_group_key
    ):
        preceding = []
        for key, sort_key, value in group_rows:
            aggregates = (
                (sum(preceding), min(preceding), max(preceding), preceding[-1])
                if preceding
                else (None,) * 4
            )
            columns = ("key", "place", "value", "total", "low", "high", "last")
            expected.append(dict(zip(columns, (key, sort_key, value, *aggregates))))
            preceding += [] if value is None else [value]

    value = col("value")
    result_df = ordered.with_running_aggregates(
        frame(spark, rows, SCHEMA),
        keys,
        ["place"],
        total=ordered.running_total(value),
        low=ordered.running_min(value),
        high=ordered.running_max(value),
        last=ordered.last_non_null(value),
    )
    assert_same_rows(result_df, expected)


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(60_000).withColumn("key", lit("hot"))
    settings = {
        TASK_ROWS_KEY: 4000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, settings):
        numbered_df = ordered.with_row_number(df, ["key"], ["id"], "position")
        partition_stats = numbered_df.groupBy(spark_partition_id()).agg(
            count("*").alias("rows"), every(expr("position = id + 1")).alias("is_right")
        )
        partition_stats = collect_rows(partition_stats)
    assert all(stats["is_right"] for stats in partition_stats)
    assert max(stats["rows"] for stats in partition_stats) < 60_000 / 4


def test_ranks_put_nulls_last_and_break_ties_by_code_point(spark):
    report = [("\U0001f4e6", 1.0), ("\uff5e", 1.0), ("a", None), ("b", 0.5), ("B", 1.0)]
    ranked_df = ordered.with_sort_position(
        frame(spark, report, "name string, x double"), col("x"), "name"
    )
    assert collect_by_key(ranked_df, "sort_position", "name") == dict(
        enumerate(["b", "B", "\uff5e", "\U0001f4e6", "a"], start=1)
    )


@pytest.mark.parametrize("threshold", [1000, 10])
def test_top_n_per_group_matches_reference(spark, rows, threshold, as_if_huge):
    expected = [
        {"key": key, "place": sort_key, "value": value, "sort_position": position}
        for key, group_rows in groupby(
            sorted(rows, key=lambda r: r[:2]), lambda r: r[0]
        )
        for position, (_, sort_key, value) in enumerate(list(group_rows)[:45], start=1)
    ]
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        top_df = top_n_per_group(frame(spark, rows, SCHEMA), ["key"], ["place"], 45)
        assert_same_rows(top_df, expected)


def test_window_group_limit_is_applied_before_shuffle(spark, rows, capsys):
    first_per_group(frame(spark, rows, SCHEMA), ["key"], [desc("place")]).explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
