"""Test that streaming results match batch results across micro-batches, restarts and replays."""

import json
import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shipgauge.sources.files import Location
from shipgauge.sources.tables import BATCH_BYTES_SETTING
from shipgauge.streaming.commits import stream_unique_commits, stream_weekly_activity
from shipgauge.streaming.health import stream_repo_health
from shipgauge.streaming.issues import stream_overdue_issues
from shipgauge.streaming.monitor import stream_quality_monitor
from shipgauge.streaming.pages import stream_page_ingest
from shipgauge.streaming.pull_requests import (
    stream_deploy_frequency,
    stream_merge_scoring,
    stream_pull_request_state,
)
from shipgauge.streaming.runner import INTERVAL_SETTING, STATE_SETTINGS
from tests.awkward import make_edge_case_tables
from tests.comparison import assert_same_rows, run_reference_sql, normalized_rows
from tests.rows import at, commit, make_response, tracked, update


@pytest.fixture
def bumpy_run(spark, data, out_dir, settings, monkeypatch):
    """Run a job on edge-case data in two loads, with one injected failure and a restart.

    The failure occurs in the second load, right after the given table is published.
    """
    settings("spark.sql.shuffle.partitions", 2)
    tables = make_edge_case_tables(seed=2)
    static_tables = {
        name: tables.pop(name) for name in ("tracked_repos", "raw_pull_requests")
    }
    original_create = Location.create

    def run_with_restart(job, fail_after_table: str):
        def create_then_fail(location: Location, text: str = "") -> None:
            original_create(location, text)
            if f"/{fail_after_table}/_published/" in location.path:
                raise OSError("failure made up for the test")

        job(
            spark,
            data(**static_tables, **{name: rows[::2] for name, rows in tables.items()}),
            out_dir,
        )
        data_dir = data(**{name: rows[1::2] for name, rows in tables.items()})
        expected_failure = pytest.raises(StreamingQueryException, match="made up")
        with monkeypatch.context() as patch, expected_failure:
            patch.setattr(Location, "create", create_then_fail)
            job(spark, data_dir, out_dir)
        return job(spark, data_dir, out_dir), data_dir

    return run_with_restart


@pytest.mark.parametrize(
    ("job", "dies_after", "definition"),
    [
        (stream_page_ingest, "raw_issues", "stream_page_ingest"),
        (stream_weekly_activity, "weekly_activity", "repo_weekly_activity"),
        (stream_pull_request_state, "pull_request_state", "stream_pull_request_state"),
        (stream_repo_health, "live_repo_health", "stream_repo_health"),
        (stream_repo_health, "live_items", "stream_repo_health"),
        (stream_deploy_frequency, "deploy_frequency", "stream_deploy_frequency"),
        (stream_overdue_issues, "overdue_issues", "stream_overdue_issues"),
        (stream_overdue_issues, "issues_not_yet_due", "stream_overdue_issues"),
        (stream_quality_monitor, "update_quality", "stream_quality_monitor"),
    ],
)
def test_restarted_stream_matches_reference_sql(
    bumpy_run, warehouse, job, dies_after, definition
):
    result_df, data_dir = bumpy_run(job, dies_after)
    assert_same_rows(result_df, run_reference_sql(data_dir, definition))
    stored_df = warehouse.table(dies_after).read()
    if set(result_df.columns) <= set(stored_df.columns):
        assert_same_rows(stored_df.select(*result_df.columns), result_df)


def test_deduplication_emits_one_source_row_per_commit(bumpy_run):
    result_df, data_dir = bumpy_run(stream_unique_commits, "unique_commits")
    emitted = normalized_rows(result_df)
    staged = set(
        normalized_rows(
            run_reference_sql(data_dir, "stg_commits").select(result_df.columns)
        )
    )
    assert set(emitted) <= staged
    assert sorted(row[:2] for row in emitted) == sorted({row[:2] for row in staged})


def test_each_update_is_scored_once(bumpy_run):
    result_df, data_dir = bumpy_run(stream_merge_scoring, "update_scores")
    expected = {
        (row["update_id"],)
        for row in run_reference_sql(data_dir, "typed_pull_updates").to_pylist()
        if row["state"] == "open"
        and None not in (row["pr_number"], row["author_login"])
    }
    assert normalized_rows(result_df.select("update_id")) == sorted(expected)


def test_state_recovers_after_failed_batch_and_batch_size_is_limited(
    spark, data, warehouse, settings, break_once
):
    settings(BATCH_BYTES_SETTING, 1)
    break_once("unique_commits")
    with pytest.raises(StreamingQueryException):
        stream_unique_commits(spark, data(raw_commits=[commit("a")]), warehouse.root)
    data_dir = data(files=2, raw_commits=[commit("a"), commit("b")])
    emitted_df = stream_unique_commits(spark, data_dir, warehouse.root)
    assert normalized_rows(emitted_df.select("sha")) == [("a",), ("b",)]
    metadata = json.loads(
        Path(warehouse.path("checkpoints/unique_commits/metadata")).read_text()
    )
    assert warehouse.table("unique_commits").has_batch(f"stream-{metadata['id']}-2")
    assert {spark.conf.get(key, None) for key in STATE_SETTINGS} == {None}


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, data, out_dir, settings
):
    settings(INTERVAL_SETTING, "100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_unique_commits, spark, data(raw_commits=[commit("a")]), out_dir
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            data(raw_commits=[commit("a"), commit("b")])
            query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().count() == 2


def test_new_file_with_old_modification_time_is_processed(spark, data, out_dir):
    data_dir = data(raw_commits=[commit("a")])
    existing_files = set(Path(data_dir).glob("raw_commits.parquet/*"))
    stream_unique_commits(spark, data_dir, out_dir)
    data(raw_commits=[commit("b")])
    (new_file,) = set(Path(data_dir).glob("raw_commits.parquet/*")) - existing_files
    os.utime(new_file, (10**9, 10**9))
    assert stream_unique_commits(spark, data_dir, out_dir).count() == 2


def test_stream_without_checkpoint_reprocesses_all_rows(spark, data, tmp_path):
    stream_weekly_activity(spark, data(raw_commits=[commit("a")]), tmp_path / "first")
    shutil.copytree(
        tmp_path / "first/weekly_activity", tmp_path / "second/weekly_activity"
    )
    weekly_df = stream_weekly_activity(
        spark, data(raw_commits=[commit("b")]), tmp_path / "second"
    )
    assert normalized_rows(weekly_df) == [("a/x", 2024, 0, 2, 1)]


@pytest.mark.parametrize(
    "job", [stream_unique_commits, stream_page_ingest, stream_merge_scoring]
)
def test_append_to_existing_table_fails_without_original_checkpoint(
    spark, data, tmp_path, job
):
    data_dir = data(
        raw_commits=[commit("a")],
        api_pages=[make_response(1, "commits", 1, [{"sha": "a"}])],
        tracked_repos=tracked(),
        pull_updates=[update(1, 1, "2025-01-01")],
    )
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    job(spark, data_dir, first_dir)
    shutil.copytree(first_dir, second_dir, ignore=shutil.ignore_patterns("checkpoints"))
    published = set(second_dir.glob("*/_published/*"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job(spark, data_dir, second_dir)
    assert set(second_dir.glob("*/_published/*")) == published


def test_overdue_issues_table_is_readable_while_stream_runs(
    spark, data, warehouse, settings
):
    settings(INTERVAL_SETTING, "100 milliseconds")
    data_dir = data(issue_updates=[update(1, 1, "2024-01-02")])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(stream_overdue_issues, spark, data_dir, warehouse.root)
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            assert warehouse.table("overdue_issues").read().isEmpty()
            data(issue_updates=[update(2, None, "2024-01-04")])
            query.processAllAvailable()
            overdue_df = warehouse.table("overdue_issues").read()
            assert normalized_rows(overdue_df.select("issue_number", "finding")) == [
                (1, "still_open")
            ]
        finally:
            query.stop()


def test_reopened_pull_request_is_retracted_from_closed_metrics(spark, data, out_dir):
    merged = update(
        1, 1, "2025-01-01", state="closed", merged_at="2024-01-01T03:00:00Z"
    )
    health_df = stream_repo_health(spark, data(pull_updates=[merged]), out_dir)
    assert normalized_rows(health_df) == [("a/x", 0, 1, 1, 3.0, 0, 0, None)]
    health_df = stream_repo_health(
        spark, data(pull_updates=[update(2, 1, "2025-01-02")]), out_dir
    )
    assert normalized_rows(health_df) == [("a/x", 1, 0, 0, None, 0, 0, None)]


def test_inactive_issue_is_overdue_until_late_update_clears_it(spark, data, out_dir):
    def process_update(row: dict) -> list[tuple]:
        overdue_df = stream_overdue_issues(spark, data(issue_updates=[row]), out_dir)
        return normalized_rows(overdue_df.select("issue_number", "finding"))

    assert process_update(update(1, 1, "2024-01-03T00:00:00")) == []
    assert process_update(update(2, 2, "2024-01-03T00:00:01", pull_request={})) == [
        (1, "still_open")
    ]
    closed_on_time = {
        "closed_at": "2024-01-03T00:00:00Z",
        "received_at": at("2024-01-09"),
    }
    assert process_update(update(3, 1, "2024-01-03", **closed_on_time)) == []


def test_empty_source_directory_returns_empty_table(spark, tmp_path):
    (tmp_path / "pull_updates.parquet").mkdir()
    (tmp_path / "issue_updates.parquet").mkdir()
    assert stream_pull_request_state(spark, str(tmp_path)).isEmpty()
    assert stream_repo_health(spark, str(tmp_path)).isEmpty()
