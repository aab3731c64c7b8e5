"""Tests for the command-line interface."""

import pytest

from staycast.cli import main
from staycast.jobs import discover_jobs


def test_options_are_passed_to_job(spark, awkward_dir, tmp_path):
    result_path = str(tmp_path / "result")
    split_args = ["--train-end", "2019", "--valid-end", "2021"]
    main(["split_by_period", awkward_dir, *split_args, "--result", result_path])
    validation_df = spark.read.parquet(result_path).filter("split = 'valid'")
    assert {row.yr for row in validation_df.collect()} == {2020, 2021}


def test_prints_result_when_no_output_path_is_given(spark, awkward_dir, capsys):
    main(["tune_encoding_smoothing", awkward_dir, "--candidates", "3", "4321"])
    assert "4321" in capsys.readouterr().out


def test_every_job_prints_help(capsys):
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_missing_required_option_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["score_with_saved_model", "tables"])
    assert "--model-path" in capsys.readouterr().err
