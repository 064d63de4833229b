"""Tests that incremental loads match a full rebuild after replays, late data and failures."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from shipgauge.incremental.commits import append_new_commits
from shipgauge.incremental.marts import (
    add_to_developer_mart,
    update_developer_metrics,
    update_monthly_health,
)
from shipgauge.incremental.refresh import update_marts
from shipgauge.incremental.upserts import upsert_issues, upsert_pull_requests
from shipgauge.incremental.window import move_commit_window
from shipgauge.ingest.snapshot import ingest_issues, ingest_pull_requests
from shipgauge.models.build import Marts, read_marts
from shipgauge.sources.tables import read_table
from shipgauge.sources.warehouse import Warehouse
from tests.awkward import LOADS
from tests.comparison import assert_same_rows, run_reference_sql, normalized_rows
from tests.rows import (
    at,
    commit,
    issue,
    pull_request,
    make_response,
    tracked,
    update,
    write_tables,
)


def test_stale_update_does_not_overwrite_newer_row_or_restore_deleted_row(
    spark, data, out_dir
):
    late_fields = {"state": "closed", "title": "stale", "received_at": at("2025-03-01")}
    updates = [
        update(1, 1, "2025-01-20", state="closed", title="fresh"),
        update(2, 2, "2025-01-20", state="open"),
        update(3, 1, "2025-01-10", **late_fields),
        update(4, 2, "2025-01-10", **late_fields),
    ]
    data_dir = data(
        raw_issues=[issue(1), issue(1), issue(2), issue(None)], issue_updates=updates
    )
    first_run_df = upsert_issues(spark, data_dir, out_dir)
    assert normalized_rows(first_run_df.select("issue_number", "title")) == [
        (1, "fresh"),
        (None, ""),
    ]
    assert set(upsert_issues(spark, data_dir, out_dir).inputFiles()) == set(
        first_run_df.inputFiles()
    )


@pytest.mark.parametrize("table", ["raw_pull_requests", "raw_pull_requests_versions"])
def test_failed_upsert_can_be_retried(spark, awkward_dir, warehouse, break_once, table):
    warehouse.store(
        "raw_pull_requests", read_table(spark, awkward_dir, "raw_pull_requests")
    )
    break_once(table)
    with pytest.raises(OSError):
        upsert_pull_requests(spark, awkward_dir, warehouse.root)
    result_df = upsert_pull_requests(spark, awkward_dir, warehouse.root)
    assert_same_rows(result_df, run_reference_sql(awkward_dir, "upsert_pull_requests"))


def test_append_new_commits_keeps_first_occurrence_and_is_idempotent(
    spark, data, warehouse
):
    def make_record(sha: str | None, message: str) -> dict:
        return {"sha": sha, "commit": {"message": message}}

    pages = [
        make_response(1, "commits", 2, [make_record("new", "a later page")]),
        make_response(
            2,
            "commits",
            1,
            [
                make_record("old", "x"),
                make_record("new", "first"),
                make_record(None, ""),
            ],
        ),
    ]
    data_dir = data(
        raw_commits=[commit("old")] * 2, api_pages=pages, tracked_repos=tracked()
    )
    assert normalized_rows(append_new_commits(spark, data_dir, warehouse.root)) == [
        ("a/x", 2, 1, 1, 3)
    ]
    assert normalized_rows(append_new_commits(spark, data_dir, warehouse.root)) == [
        ("a/x", 3, 2, 0, 3)
    ]
    stored_df = warehouse.table("raw_commits").read().select("sha", "message")
    assert normalized_rows(stored_df) == [("new", "first"), ("old", ""), ("old", "")]


def test_incremental_developer_mart_matches_full_build_after_failure_and_replay(
    spark, awkward_dir, warehouse, break_once
):
    raw_dfs = [
        read_table(spark, awkward_dir, name)
        for name in ("raw_pull_requests", "raw_issues")
    ]

    def apply_load(load_id: str):
        load_dfs = [df.filter(col("extracted_at") == load_id) for df in raw_dfs]
        return add_to_developer_mart(warehouse, load_id, *load_dfs)

    apply_load(LOADS[0])
    break_once("developer_metrics")
    with pytest.raises(OSError):
        apply_load(LOADS[1])
    for load_id in (LOADS[1], LOADS[2], LOADS[0]):
        mart_df = apply_load(load_id)
    assert_same_rows(mart_df, run_reference_sql(awkward_dir, "developer_metrics"))


def test_issues_are_counted_after_author_has_pull_request(spark, tmp_path, out_dir):
    first_dir = write_tables(
        tmp_path / "first", raw_issues=[issue(1, resolution_hours=2.0)]
    )
    second_dir = write_tables(tmp_path / "second", raw_pull_requests=[pull_request(2)])
    assert update_developer_metrics(spark, first_dir, out_dir, load="first").isEmpty()
    mart_df = update_developer_metrics(spark, second_dir, out_dir, load="second")
    assert normalized_rows(mart_df) == [("a/x", "ann", 1, 0, None, None, 0.0, 1, 2.0)]


def test_load_rewrites_only_affected_month_partitions(
    spark, tmp_path, empty_dir, out_dir
):
    def make_closed_pr(month: str, hours: float, **fields) -> dict:
        return pull_request(
            1, closed_at=f"{month}-01T00:00:00Z", cycle_time_hours=hours, **fields
        )

    def list_partition_files(mart_df, month: str) -> list[str]:
        return [
            path
            for path in mart_df.inputFiles()
            if Path(path).parent.name.endswith(month)
        ]

    old_rows = [
        make_closed_pr("2024-01", 1.0),
        make_closed_pr("2024-02", 48.0),
        make_closed_pr("2024-02", 5.0, repo="b/y"),
    ]
    new_rows = [make_closed_pr("2024-02", 48.01), make_closed_pr("2024-13", 7.0)]
    first_dir = write_tables(tmp_path / "first", raw_pull_requests=old_rows)
    second_dir = write_tables(tmp_path / "second", raw_pull_requests=new_rows)
    assert update_monthly_health(spark, empty_dir, out_dir, load_no=0).isEmpty()
    before_df = update_monthly_health(spark, first_dir, out_dir, load_no=1)
    update_monthly_health(spark, second_dir, out_dir, load_no=2)
    after_df = update_monthly_health(spark, second_dir, out_dir, load_no=2)
    assert normalized_rows(after_df) == [
        ("2024-01", "a/x", 1, 0, 1.0, 1),
        ("2024-02", "a/x", 2, 0, 48.01, 2),
        ("2024-02", "b/y", 1, 0, 5.0, 2),
        ("unknown", "a/x", 1, 0, 7.0, 2),
    ]
    stored_df = Warehouse(spark, out_dir).table("monthly_health").read()
    assert_same_rows(stored_df.select(*after_df.columns), after_df)
    assert (
        list_partition_files(after_df, "2024-01")
        == list_partition_files(before_df, "2024-01")
        != []
    )
    assert list_partition_files(after_df, "2024-02") != list_partition_files(
        before_df, "2024-02"
    )


@pytest.mark.parametrize(
    ("upsert", "reload"),
    [(upsert_pull_requests, ingest_pull_requests), (upsert_issues, ingest_issues)],
)
def test_updates_are_reapplied_after_reload(spark, data, out_dir, upsert, reload):
    updates = [update(1, 1, "2025-05-01"), update(2, 2, "2025-05-01", state="closed")]
    records = [{"number": 1, "state": "closed"}, {"number": 3, "state": "closed"}]
    pages = [
        make_response(1, "pulls", 1, records),
        make_response(2, "issues", 1, records),
    ]
    data(api_pages=pages, tracked_repos=tracked())
    data_dir = data(pull_updates=updates, issue_updates=updates)
    for job, expected in (
        (upsert, [2]),
        (reload, [1, 3]),
        (upsert, [2, 3]),
        (upsert, [2, 3]),
    ):
        assert (
            sorted(row[1] for row in job(spark, data_dir, out_dir).collect())
            == expected
        )


def count_appended_rows(before_df, after_df) -> int:
    """Count rows in newly added data files, asserting that files were added and none removed."""
    old_files = set(before_df.inputFiles())
    new_files = set(after_df.inputFiles())
    assert old_files < new_files
    added_files = [path for path in new_files - old_files if "_superseded" not in path]
    return after_df.sparkSession.read.parquet(*added_files).count()


def test_single_update_appends_one_row_without_rewriting_files(spark, data, out_dir):
    rows = [pull_request(number) for number in range(50)]
    before_df = upsert_pull_requests(spark, data(raw_pull_requests=rows), out_dir)
    data_dir = data(
        pull_updates=[update(1, 7, "2025-01-01", state="closed", title="new")]
    )
    after_df = upsert_pull_requests(spark, data_dir, out_dir)
    assert (count_appended_rows(before_df, after_df), after_df.count()) == (1, 50)


def test_single_author_load_appends_one_mart_row(spark, tmp_path, out_dir):
    rows = [pull_request(number, author_login=f"user{number}") for number in range(50)]
    before_df, after_df = (
        update_developer_metrics(
            spark,
            write_tables(tmp_path / load_id, raw_pull_requests=batch),
            out_dir,
            load=load_id,
        )
        for load_id, batch in (("all", rows), ("one", rows[:1]))
    )
    assert (
        count_appended_rows(before_df, after_df),
        after_df.filter("total_prs = 2").count(),
    ) == (1, 1)


def test_update_marts_matches_full_build_after_failure_and_replay(
    spark, awkward_dir, empty_dir, warehouse, break_once
):
    for name in ("raw_pull_requests", "raw_issues"):
        warehouse.store(name, read_table(spark, awkward_dir, name))
    update_marts(spark, empty_dir, warehouse.root)
    break_once("repo_health_metrics")
    with pytest.raises(OSError):
        update_marts(spark, awkward_dir, warehouse.root)
    health_df = update_marts(spark, awkward_dir, warehouse.root)
    for stored_df, rebuilt_df in zip(
        Marts.load(warehouse), read_marts(spark, warehouse.root)
    ):
        assert_same_rows(stored_df, rebuilt_df)
    assert_same_rows(
        warehouse.table("raw_issues").read(),
        run_reference_sql(awkward_dir, "upsert_issues"),
    )
    replayed_df = update_marts(spark, awkward_dir, warehouse.root)
    assert set(replayed_df.inputFiles()) == set(health_df.inputFiles())


def test_repo_is_removed_from_marts_when_its_only_pull_request_reopens(
    spark, data, warehouse
):
    rows = [pull_request(1), pull_request(1, repo="b/y")]
    data_dir = data(raw_pull_requests=rows, pull_updates=[update(1, 1, "2025-01-01")])
    update_marts(spark, data_dir, warehouse.root)
    assert [
        normalized_rows(mart_df.select("repo")) for mart_df in Marts.load(warehouse)
    ] == [[("b/y",)]] * 2


def test_commit_window_advances_without_emptying_table(spark, data, out_dir):
    def advance_window(data_dir: str, **kwargs) -> list[tuple]:
        return [
            row[1:4]
            for row in normalized_rows(
                move_commit_window(spark, data_dir, out_dir, **kwargs)
            )
        ]

    later_commit = commit(
        "b", committed_at="2024-01-10T00:00:00Z", extracted_at="2024-01-17T00:00:00"
    )
    data_dir = data(
        raw_commits=[
            commit("a"),
            commit("a"),
            later_commit,
            commit("c", committed_at=None),
        ]
    )
    assert advance_window(data_dir, as_of=at("2024-01-16"), days_back=15) == [(2, 0, 2)]
    assert advance_window(data_dir, as_of=at("2024-01-17"), days_back=15) == [(1, 2, 1)]
    assert advance_window(data_dir) == [(0, 0, 1)]
    yesterday = (datetime.now(UTC) - timedelta(days=1)).isoformat()
    assert advance_window(data(raw_commits=[commit(None, committed_at=yesterday)])) == [
        (1, 1, 1)
    ]
