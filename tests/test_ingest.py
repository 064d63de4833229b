"""From responses to raw tables. Cut-off bodies here are made up for the tests."""

import json
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shipgauge.ingest.audit import page_fetch_audit
from shipgauge.ingest.feeds import commit_feed, issue_feed, pull_request_feed
from shipgauge.ingest.inference import infer_record_schema
from shipgauge.ingest.reload import reload_complete_repos
from shipgauge.ingest.scan import paged_scan
from shipgauge.ingest.snapshot import (
    ingest_commits,
    ingest_issues,
    ingest_pull_requests,
    ingest_snapshot,
)
from tests.comparison import normalized_rows
from tests.rows import at, commit, make_response, tracked, update


def test_ingest_uses_latest_successful_response_until_first_empty_page(
    spark, data, warehouse
):
    pages = [
        make_response(1, "commits", 1, [{"sha": "superseded"}]),
        make_response(2, "commits", 1, [{"sha": "first"}]),
        make_response(3, "commits", 1, [{"sha": "failed"}], http_status=502),
        make_response(4, "commits", 2, [{"sha": "before the cut-off answer"}]),
        make_response(5, "commits", 2, '[{"sha": "cut'),
        make_response(6, "commits", 4, []),
        make_response(7, "commits", 4, [{"sha": "fourth"}, {"sha": "fourth"}]),
        make_response(8, "commits", 9, "[ \n ]"),
        make_response(9, "commits", 10, [{"sha": "behind the stop"}]),
        make_response(10, "commits", 1, [{"sha": "untracked"}], repo="a/X"),
    ]
    data_dir = data(api_pages=pages, tracked_repos=tracked())
    commits_df = ingest_commits(spark, data_dir, warehouse.root)
    assert normalized_rows(commits_df.select("sha")) == [
        ("first",),
        ("fourth",),
        ("fourth",),
    ]
    quarantined_df = (
        warehouse.table("unreadable_commits").read().select("response_id", "body")
    )
    assert normalized_rows(quarantined_df) == [(5, '[{"sha": "cut')]
    assert ingest_commits(spark, data_dir, max_pages=3).count() == 1


def test_commit_without_account_keeps_author_name(spark, data):
    details = {"message": "😀" * 501, "author": {"name": "Jo ", "date": "unknown"}}
    page = make_response(
        1, "commits", 1, [{"sha": "s", "author": None, "commit": details}, {}]
    )
    assert normalized_rows(
        ingest_commits(spark, data(api_pages=[page], tracked_repos=tracked()))
    ) == [
        ("a/x", "s", None, "Jo ", "😀" * 500, "unknown", "2025-04-01T06:00:00.000000"),
        ("a/x", None, None, None, "", None, "2025-04-01T06:00:00.000000"),
    ]


def test_missing_count_defaults_to_zero_and_explicit_null_is_preserved(spark, data):
    timestamps = {
        "created_at": "2024-01-03T00:00:00Z",
        "merged_at": "2024-01-03T00:07:30Z",
    }
    page = make_response(
        1, "pulls", 1, [{"number": 1, "commits": None, "additions": 5, **timestamps}]
    )
    row = ingest_pull_requests(
        spark, data(api_pages=[page], tracked_repos=tracked())
    ).first()
    assert (row.review_comments, row.commits, row.additions) == (0, None, 5)
    assert (row.title, row.cycle_time_hours) == ("", 0.12)


def test_ingest_issues_drops_records_with_top_level_pull_request_key(spark, data):
    records = [
        {"number": 1, "pull_request": None},
        {"number": 2, "pull_request": {}},
        {"number": 3, "labels": [{"name": "b"}, {"name": None}, {"name": "a"}]},
        {
            "number": 4,
            "title": '"pull_request":',
            "user": {"pull_request": 1},
            "labels": None,
        },
    ]
    data_dir = data(
        api_pages=[make_response(1, "issues", 1, records)], tracked_repos=tracked()
    )
    issues_df = ingest_issues(spark, data_dir).select("issue_number", "labels")
    assert normalized_rows(issues_df) == [(3, "b, a"), (4, "")]


def test_snapshot_overwrites_previous_unless_feed_is_empty(spark, data, out_dir):
    old_pages = [
        make_response(1, "commits", 1, [{"sha": "a"}]),
        make_response(2, "pulls", 1, [{"number": 1}]),
    ]
    ingest_snapshot(spark, data(api_pages=old_pages, tracked_repos=tracked()), out_dir)
    new_pages = [
        make_response(3, "commits", 1, [{"sha": "b"}, {}]),
        make_response(4, "pulls", 1, []),
    ]
    assert normalized_rows(
        ingest_snapshot(spark, data(api_pages=new_pages), out_dir)
    ) == [
        ("raw_commits", "a/x", 2, 1, 1, 0),
        ("raw_pull_requests", "a/x", 1, 1, 1, 0),
    ]


def compute_expected_pages(data_dir: str, max_pages: int) -> dict:
    repos = pq.read_table(f"{data_dir}/tracked_repos.parquet")["repo"].to_pylist()
    responses = defaultdict(dict)
    for row in (
        pq.read_table(f"{data_dir}/api_pages.parquet")
        .sort_by("response_id")
        .to_pylist()
    ):
        if row["http_status"] == 200 and row["repo"] in repos:
            responses[row["repo"], row["feed"]][row["page_no"]] = row["body"]
    expected = {}
    for (repo, feed), bodies in responses.items():
        records = []
        for page_no in range(1, max_pages + 1):
            try:
                page = json.loads(bodies.get(page_no) or "")
            except ValueError:
                continue
            if page == []:
                break
            if isinstance(page, list):
                records += [
                    (page_no, record) for record in page if isinstance(record, dict)
                ]
        for position, (page_no, record) in enumerate(records, start=1):
            key = record.get("sha" if feed == "commits" else "number")
            expected[repo, feed, position] = (
                page_no,
                None if key is None else str(key),
                record,
            )
    return expected


@pytest.mark.parametrize("max_pages", [5, 2])
def test_paged_scan_matches_reference_pagination(spark, any_dir, max_pages):
    rows = paged_scan(spark, any_dir, max_pages=max_pages).collect()
    actual = {
        row[:3]: (row.page_no, row.record_key, json.loads(row.record)) for row in rows
    }
    assert len(actual) == len(rows)
    assert actual == compute_expected_pages(any_dir, max_pages)


def test_stored_table_uses_inferred_schema(spark, data, warehouse):
    body = """[{"n": 1, "N": 1.0, "big": 99999999999999999999, "mix": 1, "twice": null, "twice": 2},
        {"n": null, "N": 2, "big": 1, "mix": "1", "tags": ["a"], "user": {"login": "ann"}}]"""
    data_dir = data(api_pages=[make_response(1, "a/b", 1, body)])
    fields_df = infer_record_schema(spark, data_dir, warehouse.root)
    assert normalized_rows(fields_df.drop("feed")) == [
        ("N", "float", 2, 0, 0),
        ("big", "integer", 2, 0, 0),
        ("mix", "mixed", 2, 0, 0),
        ("n", "integer", 1, 1, 0),
        ("tags", "array", 1, 0, 1),
        ("twice", "integer", 1, 0, 1),
        ("user", "object", 1, 0, 1),
    ]
    stored_df = warehouse.table("records_a%2Fb").read().drop("twice")
    assert stored_df.columns == ["N", "big", "mix", "n_", "tags", "user"]
    assert sorted(stored_df.collect()) == [
        (1.0, Decimal(10**20 - 1), "1", 1, None, None),
        (2.0, 1, '"1"', None, ["a"], {"login": "ann"}),
    ]


def test_wide_feed_gets_typed_column_per_key(spark, data, warehouse):
    record = {
        f"key{number:03}": number if number % 2 else "text" for number in range(600)
    }
    data_dir = data(api_pages=[make_response(1, "pulls", 1, [record])])
    assert infer_record_schema(spark, data_dir, warehouse.root).count() == 600
    assert warehouse.table("records_pulls").read().first().asDict() == record


def test_numeric_type_is_inferred_from_json_literal(spark, data, warehouse):
    oversized_int = "1" * 40
    body = f'[{{"a":{oversized_int},"b":{10**19}.0,"c":1e2,"d":"12","e":-0,"f":"{{}}","":1e999}}]'
    data_dir = data(api_pages=[make_response(1, "pulls", 1, body)])
    types_df = infer_record_schema(spark, data_dir, warehouse.root).select(
        "field_name", "inferred_type"
    )
    expected = ["float", "integer", "float", "float", "string", "integer", "string"]
    assert [inferred_type for _, inferred_type in normalized_rows(types_df)] == expected
    assert warehouse.table("records_pulls").read().first().a == oversized_int


def test_json_with_trailing_content_or_string_elements_yields_no_rows(
    spark, data, warehouse
):
    # Synthetic corrupt response bodies.
    bodies = [
        '[{"sha":"a"}],"x":1',
        '[{"sha":"b"}],"complete":true} junk',
        '["{oops", "{}"]',
    ]
    pages = [
        make_response(page_no, "commits", page_no, body)
        for page_no, body in enumerate(bodies, 1)
    ]
    data_dir = data(api_pages=pages, tracked_repos=tracked())
    assert ingest_commits(spark, data_dir, warehouse.root).isEmpty()
    assert paged_scan(spark, data_dir).isEmpty()
    assert normalized_rows(
        warehouse.table("unreadable_commits").read().select("page_no")
    ) == [(1,), (2,)]
    assert page_fetch_audit(spark, data_dir).first().unreadable_pages == 2


def test_reloads_only_repos_without_missing_pages(spark, data, warehouse):
    records = [{"sha": "new"}]
    pages = [
        make_response(1, "commits", 1, records),
        make_response(2, "commits", 2, []),
        make_response(3, "commits", 9, None, http_status=500),
        make_response(4, "commits", 1, records, repo="b/y"),
        make_response(5, "commits", 2, "[", repo="b/y"),
        make_response(6, "commits", 4, records, repo="b/y"),
        make_response(7, "commits", 1, [], repo="c/z"),
    ]
    old_commits = [
        commit("old", repo=repo) for repo in ("a/x", "a/x", "b/y", "c/z", "untracked")
    ]
    data_dir = data(
        api_pages=pages,
        raw_commits=old_commits,
        tracked_repos=tracked("a/x", "b/y", "c/z"),
    )
    for rows_before in (2, 1):
        report_df = reload_complete_repos(spark, data_dir, warehouse.root)
        assert sorted(
            normalized_rows(report_df.filter("feed = 'commits'").drop("feed"))
        ) == [
            ("a/x", "replaced", 0, None, rows_before, 1),
            ("b/y", "incomplete", 2, 2, 1, 1),
            ("c/z", "empty", 0, None, 1, 1),
        ]
        stored_rows = normalized_rows(
            warehouse.table("raw_commits").read().select("repo", "sha")
        )
        assert stored_rows == [
            ("a/x", "new"),
            ("b/y", "old"),
            ("c/z", "old"),
            ("untracked", "old"),
        ]
    assert warehouse.table("feeds_to_fetch_again").read().count() == 7


def test_commit_feed_defaults_to_last_90_days(spark, data):
    commit_times = {
        str(days_ago): datetime.now(UTC) - timedelta(days=days_ago)
        for days_ago in (89, 91)
    }
    commits = [
        commit(sha, committed_at=ts.isoformat()) for sha, ts in commit_times.items()
    ]
    assert normalized_rows(
        commit_feed(spark, data(raw_commits=commits)).select("sha")
    ) == [("89",)]


def test_commit_feed_returns_latest_commits_in_lookback_window(spark, data):
    commits = [
        commit(f"s{day}", committed_at=f"2024-01-0{day}T00:00:00Z")
        for day in range(1, 6)
    ]
    data_dir = data(raw_commits=commits)
    for limit, expected_shas in ((9, ["s5", "s4", "s3"]), (2, ["s5", "s4"])):
        feed_df = commit_feed(
            spark, data_dir, as_of=at("2024-01-04"), days_back=1, limit=limit
        )
        assert [row.sha for row in feed_df.orderBy("place").collect()] == expected_shas


def test_pull_requests_count_towards_issue_feed_limit(spark, data):
    updates = [
        update(1, 1, "2025-01-01", state="closed"),
        update(2, 2, "2025-01-02", state="closed"),
        update(3, 3, "2025-01-03", state="closed", pull_request={}),
        update(4, 4, "2025-01-04", state="closed"),
        update(0, 4, "2025-01-05", state="open"),
    ]
    data_dir = data(issue_updates=updates, pull_updates=updates)
    assert normalized_rows(
        issue_feed(spark, data_dir, limit=2).select("place", "issue_number")
    ) == [(2, 2)]
    assert normalized_rows(
        pull_request_feed(spark, data_dir, state="open").select("pr_number")
    ) == [(4,)]
