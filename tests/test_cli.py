"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from shipgauge import cli
from shipgauge.jobs import all_jobs
from tests.rows import commit, issue


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_options_are_parsed_by_type():
    parse_args = cli.build_parser().parse_args
    options = parse_args(
        ["commit_feed", "in", "--as-of", "2024-05-06T07:00", "--limit", "3"]
    )
    assert (options.as_of, options.limit, options.days_back) == (
        datetime(2024, 5, 6, 7),
        3,
        90,
    )
    assert (
        parse_args(["executive_summaries", "in", "--model", "tests.rows:commit"]).model
        is commit
    )
    assert parse_args(["schema_tests", "in", "--enforce"]).enforce


def test_job_accepts_thresholds_and_writes_result(spark, data, out_dir):
    data_dir = data(raw_issues=[issue(1)])
    assert (
        cli.main(
            ["validate_issues", data_dir, "--min-issues", "1", "--result", out_dir]
        )
        == 0
    )
    assert spark.read.parquet(out_dir).filter("passed").count() == 6


def test_failed_pipeline_returns_nonzero_exit_code(data, out_dir, capsys):
    data_dir = data(raw_commits=[commit("s1")] * 2)
    options = ["--out-dir", out_dir, "--start-at", "schema_tests"]
    assert cli.main(["refresh_from_raw", data_dir, *options]) == 1
    assert "skipped" in capsys.readouterr().out
