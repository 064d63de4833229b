"""Repository and contributor rankings. Ties are broken by key, so results are deterministic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, concat, desc, format_string, lit, rint

from shipgauge.functions.text import format_fixed_point, repo_short_name
from shipgauge.models.build import read_marts
from shipgauge.models.marts import (
    author_statistics,
    merge_counts,
    merge_rate,
    weekly_deploys,
)
from shipgauge.models.staging import read_pull_requests
from shipgauge.operators.ranking import rank_all, global_top_n, top_per_group

# Minimum PR count for an active contributor, and default sizes of the contributor rankings.
MIN_PRS = 5
LEADERBOARD_SIZE = 20
TOP_CONTRIBUTORS = 10

# Repository and contributor metrics shown in reports.
REPO_METRICS = [
    "total_prs",
    "merged_prs",
    "avg_pr_cycle_time_hours",
    "avg_resolution_hours",
    "avg_weekly_deploys",
    "total_issues",
]
CONTRIBUTOR_METRICS = [
    "total_prs",
    "merged_prs",
    "avg_cycle_time_hours",
    "merge_rate",
    "avg_review_comments",
]


def rank_repos_by_deploys(repos: DataFrame) -> DataFrame:
    """Rank repositories by descending weekly deploys, adding the rank as ``place``."""
    return rank_all(repos, [desc("avg_weekly_deploys"), "repo"])


def scorecards(repos: DataFrame) -> DataFrame:
    """Rank repositories by deploy frequency and add merge rates and scorecard labels."""
    deploys_label = concat(
        format_fixed_point("avg_weekly_deploys", 1), lit(" deploys/wk")
    )
    metrics = repos.select("repo", "total_prs", "merged_prs", "avg_weekly_deploys")
    return rank_repos_by_deploys(metrics).select(
        "repo",
        "place",
        repo_short_name("repo").alias("short_name"),
        "total_prs",
        "merged_prs",
        merge_rate(),
        "avg_weekly_deploys",
        deploys_label.alias("deploys_label"),
        format_string("%d PRs merged", "merged_prs").alias("merged_label"),
    )


def get_top_contributors(
    developers: DataFrame, limit: int, min_prs: int = MIN_PRS
) -> DataFrame:
    """Return the top active contributors by merge rate; a login can appear once per repository."""
    top_df = global_top_n(
        developers.filter(col("total_prs") >= min_prs), _contributor_sort_order(), limit
    )
    return top_df.select("place", "author_login", "repo", *CONTRIBUTOR_METRICS)


def get_top_contributors_by_repo(
    developers: DataFrame, limit: int = TOP_CONTRIBUTORS, min_prs: int = MIN_PRS
) -> DataFrame:
    """Return the top active contributors by merge rate within each repository."""
    active_df = developers.filter(col("total_prs") >= min_prs)
    top_df = top_per_group(active_df, ["repo"], _contributor_sort_order(), limit)
    return top_df.select("repo", "place", "author_login", *CONTRIBUTOR_METRICS)


def leaderboard(
    developers: DataFrame, limit: int = LEADERBOARD_SIZE, min_prs: int = MIN_PRS
) -> DataFrame:
    """Format ``get_top_contributors`` output for display.

    The merge percentage and cycle time are rounded to one decimal; ``merge_rate`` is kept as is.
    """
    return get_top_contributors(developers, limit, min_prs).select(
        "place",
        col("author_login").alias("contributor"),
        "repo",
        "total_prs",
        _round_to_one_decimal(col("merge_rate") * 100).alias("merge_rate_pct"),
        _round_to_one_decimal(col("avg_cycle_time_hours")).alias(
            "avg_cycle_time_hours"
        ),
        "merge_rate",
    )


def repo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's main health metrics, ranked by deploy frequency."""
    repos = read_marts(spark, data_dir).repo_health_metrics.select(
        "repo", *REPO_METRICS
    )
    return rank_repos_by_deploys(repos).select("place", *repos.columns)


def top_contributors(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = TOP_CONTRIBUTORS,
    min_prs: int = MIN_PRS
) -> DataFrame:
    """List the active contributors with the highest merge rates, with all their metrics."""
    return get_top_contributors(
        author_statistics(read_pull_requests(spark, data_dir)), limit, min_prs
    )


def repo_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all repositories by deploy frequency, with merge rates and scorecard labels."""
    repos = read_pull_requests(spark, data_dir).groupBy("repo").agg(*merge_counts())
    return scorecards(repos.select("*", weekly_deploys()))


def contributor_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = LEADERBOARD_SIZE,
    min_prs: int = MIN_PRS
) -> DataFrame:
    """List the active contributors with the highest merge rates, formatted for a dashboard."""
    developers = author_statistics(read_pull_requests(spark, data_dir))
    return leaderboard(developers, limit, min_prs).drop("merge_rate")


def top_contributors_per_repo(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = TOP_CONTRIBUTORS,
    min_prs: int = MIN_PRS
) -> DataFrame:
    """List each repository's active contributors with the highest merge rates."""
    developers = author_statistics(read_pull_requests(spark, data_dir))
    return get_top_contributors_by_repo(developers, limit, min_prs)


def _contributor_sort_order() -> list[Column]:
    return [desc("merge_rate"), desc("total_prs"), asc("repo"), asc("author_login")]


def _round_to_one_decimal(value: Column) -> Column:
    return rint(value * 10) / 10
