"""Tests for the daily pipeline: quality gates, retries and resuming interrupted runs."""

from pathlib import Path

import pytest

from shipgauge.plans import daily
from shipgauge.plans.daily import TASKS, daily_refresh, refresh_from_raw
from tests.comparison import assert_same_rows, run_reference_sql, normalized_rows
from tests.rows import commit, pull_request

INGEST_JOB_BY_TABLE = {
    "raw_commits": "ingest_commits",
    "raw_pull_requests": "ingest_pull_requests",
    "raw_issues": "ingest_issues",
}


def test_resumed_run_writes_each_table_exactly_once(
    spark, tiny_dir, warehouse, break_once
):
    for table in ("raw_issues", "repo_health_metrics", "run_log"):
        break_once(table, SystemExit())
        with pytest.raises(SystemExit):
            daily_refresh(spark, tiny_dir, warehouse.root, run_id="2025-04-01T06:00")
        assert not warehouse.table(table).exists()
    report = normalized_rows(
        daily_refresh(spark, tiny_dir, warehouse.root, run_id="2025-04-01T06:00")
    )

    assert [row[:3] for row in report] == [
        (n, task, "success") for n, task in enumerate(TASKS, 1)
    ]
    for table, job_name in INGEST_JOB_BY_TABLE.items():
        assert_same_rows(
            warehouse.table(table).read(), run_reference_sql(tiny_dir, job_name)
        )
    assert report[0][3] == sum(
        run_reference_sql(tiny_dir, job_name).num_rows
        for job_name in INGEST_JOB_BY_TABLE.values()
    )
    for table in (
        *INGEST_JOB_BY_TABLE,
        "developer_metrics",
        "repo_health_metrics",
        "run_log",
    ):
        assert len(list(Path(warehouse.path(table), "_published").glob("[0-9]*"))) == 1

    assert normalized_rows(daily_refresh(spark, tiny_dir, warehouse.root)) == report
    assert warehouse.table("run_log").read().count() == 6


def test_failed_quality_gate_retries_once_then_skips_downstream(
    spark, data, warehouse, monkeypatch
):
    retry_delays = []
    monkeypatch.setattr(daily, "sleep", retry_delays.append)
    data_dir = data(raw_commits=[commit("s1")] * 2, raw_pull_requests=[pull_request(1)])
    assert normalized_rows(
        refresh_from_raw(spark, data_dir, warehouse.root, retry_delay=300)
    ) == [
        (2, "build_models", "success", 1, 2),
        (3, "schema_tests", "failed", 2, 7),
        (4, "validation_run", "skipped", 0, None),
        (5, "merge_model_experiments", "skipped", 0, None),
    ]
    assert retry_delays == [300]
    assert not warehouse.table("validation_results").exists()
    assert not warehouse.table("run_log").exists()


def test_transient_error_is_retried_and_validation_failures_do_not_block(
    spark, data, break_once
):
    break_once("developer_metrics")
    assert normalized_rows(
        refresh_from_raw(spark, data(raw_pull_requests=[pull_request(1)]))
    ) == [
        (2, "build_models", "success", 2, 2),
        (3, "schema_tests", "success", 1, 8),
        (4, "validation_run", "success", 1, 18),
        (5, "merge_model_experiments", "failed", 2, 0),
    ]


def test_empty_input_fails_only_at_model_training(spark, empty_dir):
    report_df = daily_refresh(spark, empty_dir).select(
        "step_no", "status", "result_count"
    )
    assert normalized_rows(report_df) == [
        (1, "success", 0),
        (2, "success", 0),
        (3, "success", 9),
        (4, "success", 17),
        (5, "failed", 0),
    ]
