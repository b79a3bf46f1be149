"""Tests for the CLI that runs a corpus query by name."""

import pytest

from doorstep.llm.__main__ import main


def test_save_option_writes_result_to_parquet(spark, small_dir, tmp_path):
    main(["benchmark_leaks", small_dir, "--save", f"{tmp_path}/leaks"])
    saved_df = spark.read.parquet(f"{tmp_path}/leaks")
    assert 0 < saved_df.filter("contaminated").count() < saved_df.count()


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicate_classes" in capsys.readouterr().out
