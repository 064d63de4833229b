"""Test staging models and marts against hand-calculated results."""

import pytest

from shipgauge.metrics.commits import repo_weekly_activity
from shipgauge.models.build import build_models
from shipgauge.models.marts import developer_metrics, repo_health_metrics
from tests.comparison import normalized_rows
from tests.rows import commit, issue, pull_request


@pytest.fixture
def edge_dir(data) -> str:
    def make_merged_pr(number, merged_at, hours, **fields):
        return pull_request(
            number, merged_at=merged_at, cycle_time_hours=hours, **fields
        )

    return data(
        raw_pull_requests=[
            make_merged_pr(1, "2024-01-02T00:59:59Z", 25.0, review_comments=2),
            make_merged_pr(2, "2024-01-02T01:00:00Z", 25.0),
            pull_request(3, review_comments=1),
            make_merged_pr(4, "2024-01-01T00:07:30Z", 0.12, author_login=None),
            make_merged_pr(
                5, "2024-01-01T00:00:54Z", 0.01, author_login="bob", review_comments=0
            ),
            pull_request(None, author_login="bob"),
            pull_request(1, repo="b/y", review_comments=4),
        ],
        raw_issues=[
            issue(10, resolution_hours=48.0),
            issue(11, resolution_hours=48.01),
            issue(12, author_login="cy"),
            issue(1, repo="c/z", resolution_hours=1.0),
        ],
        raw_commits=[
            commit("s1", committed_at="2023-12-30T23:59:59Z"),
            commit("s2", committed_at="2023-12-31T00:00:00Z"),
            commit("s3", committed_at="2024-01-01T00:00:00Z"),
            commit("s4", committed_at="2024-01-06T23:59:59Z", author_login=None),
            commit("s5", committed_at="2024-01-07T00:00:00Z", author_login=None),
            commit(None, committed_at="2024-01-07T00:00:00Z"),
            commit("s1", committed_at="unknown"),
        ],
    )


def test_repo_health(spark, edge_dir):
    assert normalized_rows(repo_health_metrics(spark, edge_dir)) == [
        ("a/x", 5, 4, 12.53, 3, 3, 48.01, 1, 4, 0.33),
        ("b/y", 1, 0, None, 0, 0, 0.0, 0, 0, 0.0),
    ]


def test_developer_metrics(spark, edge_dir):
    assert normalized_rows(developer_metrics(spark, edge_dir)) == [
        ("a/x", "ann", 3, 2, 25.0, 1.5, 2 / 3, 2, 48.01),
        ("a/x", "bob", 1, 1, 0.01, 0.0, 1.0, 0, 0.0),
        ("b/y", "ann", 1, 0, None, 4.0, 0.0, 0, 0.0),
    ]


def test_weekly_activity_splits_week_at_year_boundary(spark, edge_dir):
    assert normalized_rows(repo_weekly_activity(spark, edge_dir).drop("repo")) == [
        (2023, 52, 1, 1),
        (2023, 53, 1, 1),
        (2024, 0, 2, 1),
        (2024, 1, 1, 0),
        (None, None, 1, 1),
    ]


def test_build_registers_views_and_overwrites_marts_even_with_empty_input(
    spark, edge_dir, empty_dir, warehouse
):
    build_models(spark, edge_dir, warehouse.root)
    assert (
        spark.sql("SELECT count_if(is_merged) FROM stg_pull_requests").first()[0] == 4
    )
    assert warehouse.table("developer_metrics").read().count() == 3
    build_models(spark, empty_dir, warehouse.root)
    assert warehouse.table("developer_metrics").read().isEmpty()
