"""Tests for size-aware lookup joins and the shared scratch storage they rely on."""

import random

import pytest

from doorstep import scratch
from doorstep.operators.lookup import lookup_join, materialize_and_measure
from doorstep.session import BROADCAST_BYTES_KEY, configured, run_in_parallel
from tests.support import assert_same_rows, frame


@pytest.fixture(scope="module")
def sides(spark):
    rng = random.Random(2)
    keys = (
        [("hot", 1)] * 2000
        + [(None, 1)] * 300
        + [(f"k{n}", n % 2) for n in range(3000)]
    )
    fact_rows = [(*key, n) for n, key in enumerate(rng.sample(keys, len(keys)))]
    lookup_rows = [("hot", 1, "h"), (None, 1, "null")] + [
        (f"k{n}", 1, str(n)) for n in range(900)
    ]
    key_ddl = "a string, b int"
    return frame(spark, fact_rows, f"{key_ddl}, n int"), frame(
        spark, lookup_rows, f"{key_ddl}, v string"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(sides, how, at_any_size):
    fact_df, lookup_df = sides
    assert_same_rows(
        lookup_join(fact_df, lookup_df, ["a", "b"], how),
        fact_df.join(lookup_df, ["a", "b"], how),
    )


def test_lookup_table_is_fully_broadcast_only_within_threshold(spark, sides, capsys):
    fact_df, lookup_df = sides
    size_bytes = materialize_and_measure(lookup_df).figures.n_bytes
    for threshold, is_shuffled in ((size_bytes, False), (size_bytes - 1, True)):
        with configured(spark, {BROADCAST_BYTES_KEY: threshold}):
            lookup_join(fact_df, lookup_df, ["a", "b"]).explain()
        assert ("SortMergeJoin" in capsys.readouterr().out) == is_shuffled


def test_size_estimate_includes_string_bytes(spark):
    labels_df = frame(spark, [("\u00e9" * 5000,), (None,)], "label string")
    assert materialize_and_measure(labels_df).figures.n_bytes > 10_000


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    assert all(
        checkpoint_dir in path
        for path in scratch.stage_to_parquet(spark.range(3)).inputFiles()
    )
    assert scratch.create_scratch_dir(spark, "a") != scratch.create_scratch_dir(
        spark, "a"
    )


def test_run_in_parallel_propagates_exceptions(spark):
    assert run_in_parallel(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(2).count, lambda: 1 / 0)


def test_size_estimate_includes_nested_columns(spark):
    small, large = (
        materialize_and_measure(
            spark.sql(
                f"SELECT array_repeat(struct(1 AS n, binary('four') AS b), {n}) AS items"
            )
        )
        for n in (1, 1001)
    )
    assert large.figures.n_bytes - small.figures.n_bytes == 1000 * (8 + 8 + 8 + 4)
