"""Tests for the CLI: help text, the job catalogue, argument validation and output."""

import re
from pathlib import Path

import pytest
from tests.building import at, day
from tillcast import cli

AS_OF_ARGS = ["--as-of", day(0)]


def run_cli(spark, *args):
    cli.run_job(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"usage: tillcast {name}" in capsys.readouterr().out
        assert name in parser.format_help()


def test_catalogue_lists_every_job():
    catalogue = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^### (\w+)$", catalogue, re.MULTILINE) == list(cli.jobs())


def test_prints_result_by_default_and_rejects_unknown_table(spark, sample, capsys):
    run_cli(
        spark, "trailing_window_summary", "--inputs", sample, "--as-of", "2020-01-01"
    )
    assert "|        0|      NULL|" in capsys.readouterr().out
    with pytest.raises(ValueError, match="no input table sale"):
        run_cli(
            spark,
            "trailing_window_summary",
            "--inputs",
            sample,
            *AS_OF_ARGS,
            "--table",
            "sale=elsewhere",
        )


def test_job_requires_as_of_argument(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["weekly_training_run", "--inputs", "anywhere"])
    assert "required: --as-of" in capsys.readouterr().err
