"""Test jobs against hand-calculated results, covering ties, nulls and boundary values."""

from datetime import UTC, date, datetime, timedelta

import pytest

from shipgauge.jobs import all_jobs
from tests.comparison import normalized_rows
from tests.rows import at, commit, issue, pull_request, make_response, tracked, update

MERGED_FIELDS = {"merged_at": "2024-01-02T00:00:00Z"}
# 7 January 2024 was a Sunday.
SATURDAY_NIGHT = "2024-01-06T23:59:59Z"
SUNDAY = "2024-01-07T00:00:00Z"


@pytest.fixture
def run(spark):
    """Run a job and return its rows as a set, dropping the ``repo`` column if it is constant."""

    def run_job(job_name: str, data_dir: str, **job_kwargs) -> set[tuple]:
        table = all_jobs()[job_name](spark, data_dir, **job_kwargs).toArrow()
        if "repo" in table.column_names and len(table["repo"].unique()) == 1:
            table = table.drop_columns("repo")
        result = {
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in normalized_rows(table)
        }
        assert len(result) == table.num_rows
        return result

    return run_job


def make_author_fields(login: str | None) -> dict:
    return {"author_login": login}


def test_author_weekly_commits(run, data):
    timestamps = [
        SATURDAY_NIGHT,
        "2024-01-07T01:00:00+02:00",
        SUNDAY,
        "2023-12-31T00:00:00Z",
        "?",
        None,
    ]
    commits = [commit("same", committed_at=ts) for ts in timestamps]
    data_dir = data(
        raw_commits=[*commits, commit(None), commit("a", **make_author_fields(None))]
    )
    assert run("author_weekly_commits", data_dir) == {
        ("ann", 2024, 0, 2),
        ("ann", 2024, 1, 1),
        ("ann", 2023, 53, 1),
        ("ann", None, None, 2),
    }


def test_class_distribution(run, data):
    zero_counts = {"review_comments": 0, "commits": 0, "additions": 0}
    rows = [pull_request(1, deletions=size, **zero_counts) for size in (0, 1, None)]
    rows += [
        pull_request(2, merged_at="?"),
        pull_request(None),
        pull_request(3, **make_author_fields(None)),
    ]
    assert run("class_distribution", data(raw_pull_requests=rows)) == {
        (0, 3, 0.75, 1, 1),
        (1, 1, 0.25, 1, 0),
    }


def test_commit_concentration(run, data):
    authors = {
        "a": "bob",
        "b": "bob",
        "c": "Zoe",
        "d": "Zoe",
        "e": "ci[bot]",
        "f": None,
    }
    commits = [commit(sha, **make_author_fields(authors[sha])) for sha in "aaabcdef"]
    assert run("commit_concentration", data(raw_commits=commits)) == {
        (2, 4, "Zoe", 0.5, 2)
    }


def test_compact_pull_requests(run, data):
    rows = [
        pull_request(1, title="z", extracted_at="2023"),
        pull_request(None),
        pull_request(2),
    ]
    rows += [pull_request(1, title="b", commits=count) for count in (None, -1, -1)]
    compacted = run("compact_pull_requests", data(raw_pull_requests=rows))
    assert {(row[0], row[1], row[9], row[-1]) for row in compacted} == {
        (1, "b", -1, 4),
        (2, "", None, 1),
    }


def test_contributor_retention(run, data):
    contributions = [
        ("ann", "2023-12-31T23:59:59Z"),
        ("bob", "2024-01-01T00:30:00+01:00"),
        ("ann", "2024-02-01T00:00:00Z"),
        ("ann", "2024-02-29T00:00:00Z"),
        ("cy", "2024-01-01T00:00:00Z"),
        ("dee", None),
        (None, SUNDAY),
    ]
    commits = [
        commit("s", committed_at=ts, **make_author_fields(login))
        for login, ts in contributions
    ]
    assert run("contributor_retention", data(raw_commits=commits)) == {
        (date(2023, 12, 1), 0, 2, 2, 1),
        (date(2023, 12, 1), 2, 2, 1, 0.5),
        (date(2024, 1, 1), 0, 1, 1, 1),
    }


def test_cycle_time_by_size(run, data):
    def make_sized_pr(additions: int | None, **fields) -> dict:
        return pull_request(1, additions=additions, deletions=0, **fields)

    rows = [make_sized_pr(10, cycle_time_hours=hours) for hours in (-2.0, 4.0, 4.0)]
    rows += [
        make_sized_pr(99, cycle_time_hours=14.0, review_comments=3, **MERGED_FIELDS)
    ]
    rows += [
        make_sized_pr(9),
        make_sized_pr(100),
        make_sized_pr(1000),
        make_sized_pr(0),
        make_sized_pr(None),
    ]
    assert run("cycle_time_by_size", data(raw_pull_requests=rows)) == {
        ("s", 4, 0.25, 3, 4, 11),
        *((bucket, 1, 0, None, None, None) for bucket in ("xs", "m", "l")),
        ("unknown", 2, 0, None, None, None),
    }


def test_issue_resolution_by_label(run, data):
    rows = [
        issue(1, labels="bug, bug, ", resolution_hours=48.0),
        issue(2, labels="bug", resolution_hours=48.01),
        issue(3, labels="bug, Bug"),
        issue(4),
        issue(None, labels="bug"),
    ]
    assert run("issue_resolution_by_label", data(raw_issues=rows)) == {
        ("bug", 3, 48.01, 1),
        ("Bug", 1, None, 0),
    }


def test_landed_without_merge(run, data):
    messages = ["a (#1)", "b (#2)\nmore", "b (#2)", "c (#3) ", "c\n(#3)", "d (#04)"]
    commits = [commit("s", message=message) for message in messages]
    commits += [commit(None, message="(#5)"), commit("s", message="(#5)", repo="b/y")]
    rows = [pull_request(1, **MERGED_FIELDS), *map(pull_request, [1, 2, 3, 4, 5, None])]
    data_dir = data(raw_commits=commits, raw_pull_requests=rows)
    assert run("landed_without_merge", data_dir) == {(5, 1, 1, 0.2, 0.4)}


def test_load_freshness(run, data):
    timestamps = [
        "1970-01-01T00:00:00Z",
        "2036-01-01T00:00:00Z",
        "2024-01-01T00:00:00Z",
        None,
    ]
    issues = [
        issue(1, closed_at="2024-01-14T00:00:00Z"),
        issue(
            1,
            closed_at="2024-01-14T00:00:00Z",
            extracted_at="2024-03-01T00:00:00.000000",
        ),
        issue(2, closed_at="2024-01-13T23:30:00Z"),
        issue(3),
        issue(None, closed_at=SUNDAY),
    ]
    commits = [commit(str(ts), committed_at=ts) for ts in timestamps]
    assert run("load_freshness", data(raw_commits=commits, raw_issues=issues)) == {
        ("raw_commits", 4, datetime(2024, 1, 16), 2, None, 360),
        ("raw_issues", 3, datetime(2024, 3, 1), 0, 1, 48.5),
    }


def test_open_issues_by_label(run, data):
    def make_label_fields(*names: str | None) -> dict:
        return {"labels": [{"name": name} for name in names]}

    updates = [
        update(1, 1, "2024-01-02", **make_label_fields("a, b", "a, b")),
        update(
            2,
            2,
            "2024-01-02",
            created_at="2023-12-31T23:59:59Z",
            **make_label_fields("a, b", None),
        ),
        update(3, 3, "2024-01-02", created_at="?", **make_label_fields(None)),
        update(4, 4, "2024-01-02"),
        update(5, 4, "2024-01-02", state="closed"),
        update(6, 5, "2024-01-03", pull_request={}),
    ]
    assert run("open_issues_by_label", data(issue_updates=updates)) == {
        ("a, b", 2, datetime(2023, 12, 31, 23, 59, 59), 1),
        (None, 1, None, 0),
    }


def test_owner_health_rollup(run, data):
    rows = [pull_request(1, cycle_time_hours=1.0, **MERGED_FIELDS)] * 3
    rows += [
        pull_request(1, repo="a/y/z", cycle_time_hours=1.02),
        pull_request(2, **make_author_fields(None)),
    ]
    issues = [issue(1, repo="solo", resolution_hours=-3.0), issue(None)]
    assert run(
        "owner_health_rollup", data(raw_pull_requests=rows, raw_issues=issues)
    ) == {
        ("owner", "a", 2, 1, 5, 3, 0, 1.01, None),
        ("owner", "solo", 1, 0, 0, 0, 1, None, -3),
        ("all", "", 3, 1, 5, 3, 1, 1.01, -3),
    }


def test_page_fetch_audit(run, data):
    attempts = [
        (1, 200, []),
        (1, 200, [{}, 7]),
        (1, 403, None),
        (2, None, None),
        (2, 502, [{}]),
        (3, 200, None),
        (4, 200, " [ ] "),
        (5, 200, [{}]),
    ]
    pages = [
        make_response(index, "pulls", page_no, body, http_status=status)
        for index, (page_no, status, body) in enumerate(attempts)
    ]
    assert run("page_fetch_audit", data(api_pages=pages)) == {
        ("pulls", 8, 1, 2, 1, 1, 4, 2, 1)
    }


def test_person_metrics(run, data):
    commits = [
        commit("s", author_name="Ann", **make_author_fields(login))
        for login in ("ann", "work", None)
    ]
    rows = [pull_request(1, cycle_time_hours=1.0, **MERGED_FIELDS)] * 3
    rows += [
        pull_request(2, cycle_time_hours=5.0, **make_author_fields("work")),
        pull_request(3, **make_author_fields("Ann")),
    ]
    issues = [
        issue(1, resolution_hours=2.0, **make_author_fields("work")),
        issue(2, **make_author_fields(None)),
    ]
    data_dir = data(raw_commits=commits, raw_pull_requests=rows, raw_issues=issues)
    assert run("person_metrics", data_dir) == {
        ("ann", 2, 4, 3, 2, None, 0.75, 1, 2, 3),
        ("Ann", 1, 1, 0, None, None, 0, 0, 0, 0),
    }


def test_pull_request_state_history(run, data):
    updates = [
        update(1, 1, "2024-01-01"),
        update(2, 1, "2024-01-02", state="closed"),
        update(3, 1, "2024-01-02"),
        update(5, 1, "2024-01-04", merged_at="?"),
        update(4, 1, "2024-01-03", state=None),
        update(6, 1, "2024-01-05", updated_at=None),
    ]
    jan_1, jan_3, jan_4 = (datetime(2024, 1, day) for day in (1, 3, 4))
    assert run("pull_request_state_history", data(pull_updates=updates * 2)) == {
        (1, 1, "open", jan_1, jan_3, False),
        (1, 2, "unknown", jan_3, jan_4, False),
        (1, 3, "merged", jan_4, None, True),
    }


def test_referential_integrity(run, data):
    issues = [
        issue(1),
        issue(2, **make_author_fields(None)),
        issue(3, **make_author_fields("bob")),
    ]
    data_dir = data(
        tracked_repos=tracked("a/x", "b/quiet", "c/issues"),
        raw_commits=[commit("s", repo="A/x"), commit(None, repo="b/quiet")],
        raw_pull_requests=[
            pull_request(1),
            pull_request(1),
            pull_request(2, **make_author_fields(None)),
        ],
        raw_issues=[*issues, issue(1, repo="c/issues")],
    )
    assert run("referential_integrity", data_dir) == {
        ("a/x", 0, 3, 3, 2, "ok"),
        ("A/x", 1, 0, 0, 0, "untracked"),
        ("b/quiet", 0, 0, 0, 0, "no_data"),
        ("c/issues", 0, 0, 1, 1, "not_in_marts"),
    }


def test_repeated_shas(run, data):
    repos_by_sha = {
        "twice": "aa",
        "forked": "aB",
        "both": "abb",
        "once": "a",
        "ONCE": "a",
        None: "aa",
    }
    commits = [
        commit(sha, repo=repo) for sha, repos in repos_by_sha.items() for repo in repos
    ]
    assert run("repeated_shas", data(raw_commits=commits)) == {
        ("twice", 2, 1, "a", "reloaded"),
        ("forked", 2, 2, "B", "shared"),
        ("both", 3, 2, "a", "both"),
    }


def test_repo_outliers(run, data):
    # The median is 10 and the median absolute deviation is 1, so the bounds are 10 +/- 4.4478.
    hours = dict(zip("abcdefgh", [5.55, 9.0, 10.0, 10.0, 11.0, 14.44, 14.45, None]))
    rows = [
        pull_request(1, repo=repo, cycle_time_hours=hours[repo]) for repo in hours
    ] * 10
    result = run(
        "repo_outliers",
        data(raw_pull_requests=rows + [pull_request(1, **MERGED_FIELDS)] * 9),
    )
    expected_labels = dict(zip("abcdefg", ["low", *["normal"] * 5, "high"]))
    assert result == {
        *(
            ("cycle_time", repo, hours[repo], 10, 1, label)
            for repo, label in expected_labels.items()
        ),
        *(("merge_rate", repo, 0, 0, 0, "normal") for repo in hours),
    }


def test_repo_quality_report(run, data):
    data_dir = data(
        raw_commits=[
            *map(commit, ["a", "b", "c", "d", None]),
            commit("e", **make_author_fields(None)),
        ],
        raw_pull_requests=[
            pull_request(1, cycle_time_hours=-0.01),
            pull_request(1, created_at=""),
        ],
        raw_issues=[issue(None, resolution_hours=-1.0)],
    )
    assert run("repo_quality_report", data_dir) == {
        ("raw_commits", 1, 5, 0, 0, 0, 0.8, True),
        ("raw_pull_requests", 0, 2, 1, 1, 1, 1, False),
        ("raw_issues", 1, 0, 0, 0, 0, None, False),
    }


def test_repo_report(run, data):
    rows = [
        pull_request(1, repo=repo, cycle_time_hours=2.0, **MERGED_FIELDS)
        for repo in "ccba"
    ]
    data_dir = data(
        raw_pull_requests=[*rows, pull_request(1, repo="A")],
        raw_issues=[
            issue(1, repo="b", resolution_hours=7.0),
            issue(1, repo="issues only"),
        ],
    )
    assert run("repo_report", data_dir) == {
        (1, "c", 2, 2, 2, 0, 0.17, 0),
        (2, "a", 1, 1, 2, 0, 0.08, 0),
        (3, "b", 1, 1, 2, 7, 0.08, 1),
        (4, "A", 1, 0, None, 0, 0, 0),
    }


def test_rolling_deploy_frequency(run, data):
    merges = [
        (1, SATURDAY_NIGHT),
        (1, SUNDAY),
        (2, SUNDAY),
        (3, "2024-03-24T00:00:00Z"),
        (4, "?"),
    ]
    rows = [pull_request(pr_number, merged_at=ts) for pr_number, ts in merges]
    weekly_metrics = [(1, 1, 0.08), (1, 2, 0.17), *[(0, 2, 0.17)] * 10, (1, 2, 0.17)]
    assert run("rolling_deploy_frequency", data(raw_pull_requests=rows)) == {
        (date(2023, 12, 31) + timedelta(weeks=offset), *metrics)
        for offset, metrics in enumerate(weekly_metrics)
    }


def test_snapshot_diff(run, data):
    zero_counts = {"review_comments": 0, "commits": 0, "additions": 0, "deletions": 0}
    old_rows = [
        pull_request(pr_number, **zero_counts) for pr_number in (1, 1, 2, 3, None)
    ]
    new_records = [
        {"number": 1, "title": "renamed"},
        {"number": 2, "commits": None},
        {"number": 4},
        {},
    ]
    page = make_response(
        1, "pulls", 1, [{"state": "closed", **record} for record in new_records]
    )
    data_dir = data(
        raw_pull_requests=old_rows, api_pages=[page], tracked_repos=tracked()
    )
    assert run("snapshot_diff", data_dir) == {
        (1, 2, 1, "same"),
        (2, 1, 1, "changed"),
        (3, 1, 0, "dropped"),
        (4, 0, 1, "added"),
    }


def test_time_to_close_curves(run, data):
    close_times = [
        "01-01T23:59:59",
        "01-02T00:00:00",
        "01-02T12:00:00",
        "12-01T00:00:00",
    ]
    rows = [
        pull_request(pr_number, closed_at=f"2024-{ts}")
        for pr_number, ts in enumerate(close_times)
    ]
    rows += [
        pull_request(5, closed_at="2023-01-01T00:00:00"),
        pull_request(6, created_at=None),
    ]
    updates = [
        update(1, 0, "2024-01-03"),
        update(2, 7, "2024-01-09", created_at=SUNDAY),
    ]
    data_dir = data(raw_pull_requests=rows, pull_updates=updates)
    assert run("time_to_close_curves", data_dir, as_of=at("2024-01-07T12:00")) == {
        ("pull_request", 0, 5, 1, 0.8),
        ("pull_request", 1, 3, 2, 0.266667),
    }


def test_top_contributors(run, data):
    merge_counts = {"bob": 5, "ann": 5, "zoe": 6, "few": 4, None: 9}
    rows = [
        pull_request(1, **make_author_fields(login), **MERGED_FIELDS)
        for login in merge_counts
        for _ in range(merge_counts[login])
    ]
    rows += [pull_request(1, **make_author_fields("cy"))] * 9
    assert run("top_contributors", data(raw_pull_requests=rows), limit=3) == {
        (1, "zoe", 6, 6, None, 1, None),
        (2, "ann", 5, 5, None, 1, None),
        (3, "bob", 5, 5, None, 1, None),
    }


def test_unreviewed_merges(run, data):
    def make_merged_pr(
        comments: int | None, commits: int, hours: float, **fields
    ) -> dict:
        metrics = {
            "review_comments": comments,
            "commits": commits,
            "cycle_time_hours": hours,
        }
        return pull_request(1, **metrics, **MERGED_FIELDS, **fields)

    rows = [
        make_merged_pr(0, 1, 1.0),
        make_merged_pr(0, 1, 1.01),
        make_merged_pr(1, 1, 8.0),
        pull_request(2),
    ]
    rows += [
        make_merged_pr(0, 0, 5.0),
        make_merged_pr(None, 1, 5.0, **make_author_fields(None)),
        make_merged_pr(0, 2, 3.0, **make_author_fields("x[bot]")),
    ]
    assert run("unreviewed_merges", data(raw_pull_requests=rows)) == {
        ("human", 4, 3, 2, 0.666667, 1.01, 8),
        ("bot", 1, 1, 1, 1, 3, None),
        ("unknown", 1, 0, 0, None, None, None),
    }


def test_weekly_merges_to_main(run, data):
    merges = [
        (1, SUNDAY, "dev"),
        (1, SUNDAY, "main"),
        (2, "2024-01-07T23:00:00Z", "main"),
        (3, "2024-01-08T00:00:00Z", None),
        (4, SATURDAY_NIGHT, "Main"),
        (5, "?", "main"),
    ]
    updates = [
        update(update_id, pr_number, "2024-02-01", merged_at=ts, base_ref=branch)
        for update_id, (pr_number, ts, branch) in enumerate(merges)
    ]
    assert run(
        "weekly_merges_to_main", data(pull_updates=updates, tracked_repos=tracked())
    ) == {
        (date(2023, 12, 31), 0, 1, 0),
        (date(2024, 1, 7), 2, 1, 1),
    }


def test_weekly_open_backlog(run, data):
    rows = [
        pull_request(1, closed_at=ts) for ts in (SATURDAY_NIGHT, "2024-01-14T00:00:00Z")
    ]
    issues = [issue(1, created_at=SUNDAY), issue(2, created_at=None)]
    data_dir = data(raw_pull_requests=rows, raw_issues=issues)
    assert run("weekly_open_backlog", data_dir, as_of=at("2024-01-14")) == {
        (date(2024, 1, 7), 1, 1, 6),
        (date(2024, 1, 14), 0, 1, 7),
    }
    last_sunday, *_ = max(run("weekly_open_backlog", data_dir))
    assert 0 <= (datetime.now(UTC).date() - last_sunday).days <= 7
