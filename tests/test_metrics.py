"""Tests for metrics that reference SQL does not fully specify: influence scores and estimates."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from shipgauge.metrics import sketches
from shipgauge.metrics.networks import (
    author_identities,
    contributor_influence,
    repo_families,
)
from tests.brute_force import page_rank_scores
from tests.comparison import run_reference_sql, normalized_rows, run_sql
from tests.rows import commit


def test_identities_link_across_repos_but_not_through_common_names(spark, data):
    authors = [
        ("a/x", "zed", "Jo Lee"),
        ("a/x", "mid", " jo lee"),
        ("b/y", "mid", "JL"),
        ("b/y", "abe", "jl"),
        ("a/x", None, "JO LEE"),
        ("b/y", None, "Jo Lee"),
        *[("a/x", login, "root") for login in ("p", "q", "r", None)],
    ]
    columns = ("repo", "author_login", "author_name")
    data_dir = data(
        raw_commits=[commit("s", **dict(zip(columns, row))) for row in authors]
    )
    resolved_logins = {
        row[:3]: row.person_login
        for row in author_identities(spark, data_dir).collect()
    }
    assert [resolved_logins[key] for key in authors] == ["abe"] * 5 + [
        None,
        "p",
        "q",
        "r",
        None,
    ]


def test_repo_families_groups_forks_transitively(spark, data):
    shas_by_repo = {"c/root": "123", "a/fork": "344", "b/fork": "45", "d/alone": "6"}
    rows = [
        commit(sha, repo=repo) for repo, shas in shas_by_repo.items() for sha in shas
    ]
    assert normalized_rows(repo_families(spark, data(raw_commits=rows))) == [
        ("a/fork", "a/fork", 3, 2, 0, 5),
        ("b/fork", "a/fork", 3, 2, 1, 5),
        ("c/root", "a/fork", 3, 3, 2, 5),
        ("d/alone", "d/alone", 1, 1, 1, 1),
    ]


def test_contributor_influence_matches_reference_page_rank(spark, any_dir):
    merges = {
        (("author", row["author_login"]), ("repo", row["repo"]), row["pr_number"])
        for row in run_reference_sql(any_dir, "merge_features").to_pylist()
        if row["is_merged"] and not row["author_login"].endswith("[bot]")
    }
    rows = contributor_influence(spark, any_dir).collect()
    expected = page_rank_scores(Counter(merge[:2] for merge in merges), 20)
    assert {row[:2]: row.score for row in rows} == pytest.approx(expected, rel=1e-10)
    assert {row[:2]: row.strength for row in rows} == Counter(
        node for merge in merges for node in merge[:2]
    )


def get_commits_with_dates(data_dir: str) -> list[tuple]:
    commits = run_reference_sql(data_dir, "stg_commits").select(
        ["repo", "author_login", "commit_date"]
    )
    return normalized_rows(commits.drop_null())


def test_monthly_contributor_counts_are_exact_at_low_cardinality(spark, any_dir):
    logins_by_group = {}
    for repo, login, day in get_commits_with_dates(any_dir):
        for scope in (("repo", repo), ("owner", repo.split("/")[0]), ("all", "")):
            logins_by_group.setdefault((*scope, day.replace(day=1)), []).append(login)
    expected = sorted(
        (*key, len(logins), len(set(logins))) for key, logins in logins_by_group.items()
    )
    assert (
        normalized_rows(sketches.approx_active_contributors(spark, any_dir)) == expected
    )


def test_rolling_contributor_counts_are_exact_at_low_cardinality(spark, any_dir):
    commits = get_commits_with_dates(any_dir)

    def count_contributors(end_date, window_days: int) -> int:
        return len(
            {
                login
                for _, login, day in commits
                if 0 <= (end_date - day).days < window_days
            }
        )

    daily_counts = Counter(day for *_, day in commits)
    expected = sorted(
        (day, n, count_contributors(day, 7), count_contributors(day, 90))
        for day, n in daily_counts.items()
    )
    assert (
        normalized_rows(sketches.approx_rolling_contributors(spark, any_dir))
        == expected
    )


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(
    spark, as_on_a_cluster
):
    commits_df = spark.range(0, 400_000, 1, 4).selectExpr(
        "concat('o/r', id % 2) AS repo",
        "string(id) AS author_login",
        "DATE'2024-01-05' AS commit_date",
    )

    def estimate_counts(df) -> dict:
        estimates_df = sketches.estimate_contributors_by_scope(
            sketches.build_monthly_sketches(df)
        )
        return dict(estimates_df.select("scope_name", "contributors").collect())

    expected = {"o/r0": 200_000, "o/r1": 200_000, "o": 400_000, "": 400_000}
    assert estimate_counts(commits_df) == pytest.approx(expected, rel=0.03)
    assert estimate_counts(
        commits_df.union(commits_df).repartition(7)
    ) == estimate_counts(commits_df)
    assert (
        sketches.build_monthly_sketches(commits_df)
        .agg(F.max(length("sketch")))
        .first()[0]
        < 140_000
    )


def test_duration_percentiles_are_within_rank_error_tolerance(spark, any_dir):
    groups = run_sql(
        any_dir,
        """
        SELECT metric, if(grouping(repo) = 0, 'repo', 'all'), coalesce(repo, ''), list(hours)
        FROM (SELECT 'cycle_time' AS metric, repo, pr_number AS number, cycle_time_hours AS hours
              FROM raw_pull_requests
              UNION ALL
              SELECT 'resolution_time', repo, issue_number, resolution_hours FROM raw_issues)
        WHERE number IS NOT NULL AND isfinite(hours)
        GROUP BY metric, ROLLUP (repo)
        """,
    )
    durations = {row[:3]: np.array(row[3]) for row in normalized_rows(groups)}
    rows = sketches.approx_duration_percentiles(spark, any_dir).collect()
    assert {row[:3]: row.value_count for row in rows} == {
        key: len(v) for key, v in durations.items()
    }
    for row in rows:
        hours = durations[row[:3]]
        for column, quantile in sketches.PERCENTILES.items():
            assert row[column] in hours
            assert (hours < row[column]).mean() <= quantile + 0.005
            assert (hours <= row[column]).mean() >= quantile - 0.005


def test_heavy_committers_match_exact_counts(spark, any_dir):
    counts = Counter(
        run_reference_sql(any_dir, "stg_commits")["author_login"]
        .drop_null()
        .to_pylist()
    )
    total = counts.total()
    expected = sorted(
        (login, n, total) for login, n in counts.items() if n >= 0.0045 * total
    )
    assert normalized_rows(sketches.approx_heavy_committers(spark, any_dir)) == expected


def test_finds_heavy_committers_when_logins_exceed_sketch_capacity(
    spark, as_on_a_cluster
):
    login_expr = """CASE WHEN id % 1000 < 300 THEN 'huge' WHEN id % 1000 < 305 THEN 'just in'
               WHEN id % 10000 BETWEEN 400 AND 438 THEN 'just out' ELSE string(id) END"""
    commits_df = spark.range(0, 1_000_000, 1, 8).select(
        expr(login_expr).alias("author_login")
    )
    actual = dict(
        sketches.find_heavy_committers(commits_df, 0.005)
        .drop("total_commits")
        .collect()
    )
    assert actual == pytest.approx({"huge": 300_000, "just in": 5000}, abs=1000)
