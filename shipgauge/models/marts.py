"""The developer mart and the repository health mart.

Both are driven by pull requests: an author or repository with only issues or commits has no row.
Pull requests and issues are aggregated before the join, so each side has one row per join key and
highly active authors or repositories cannot skew it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from shipgauge.functions.numbers import (
    finite,
    mean_from_partials,
    partial_mean_aggregates,
    rounded_mean,
    rounded_ratio,
)
from shipgauge.functions.times import MICROS_PER_HOUR, elapsed_micros
from shipgauge.models.staging import read_issues, read_pull_requests
from shipgauge.sources.warehouse import Warehouse

AUTHOR_KEY = ["repo", "author_login"]

# Service-level targets in hours, and the number of weeks used to compute deploy frequency.
MERGE_TARGET_HOURS = 24
RESOLUTION_TARGET_HOURS = 48
DEPLOY_WEEKS = 12


def merge_counts() -> list[Column]:
    """Return the ``total_prs`` and ``merged_prs`` aggregates for staged pull requests."""
    return [count("*").alias("total_prs"), count_if("is_merged").alias("merged_prs")]


def merge_rate() -> Column:
    """Return the unrounded ratio of ``merged_prs`` to ``total_prs``."""
    return try_divide("merged_prs", "total_prs").alias("merge_rate")


def weekly_deploys(
    merges_column: str = "merged_prs", weeks: int = DEPLOY_WEEKS
) -> Column:
    """Return average merges per week, assuming the data spans ``weeks`` weeks."""
    return rounded_ratio(merges_column, lit(weeks)).alias("avg_weekly_deploys")


def resolved_on_time() -> Column:
    """Return whether a staged issue met the resolution target; null if its duration is unknown."""
    return finite("resolution_hours") <= RESOLUTION_TARGET_HOURS


def resolution_statistics() -> list[Column]:
    """Return aggregates for staged issues: total count, mean resolution time and on-time count."""
    return [
        count("*").alias("total_issues"),
        rounded_mean("resolution_hours").alias("avg_resolution_hours"),
        count_if(resolved_on_time()).alias("issues_resolved_within_48h"),
    ]


def author_pull_request_totals(pull_requests: DataFrame) -> DataFrame:
    """Compute counts and sums per repository and non-null author, additive across loads."""
    authored_prs = pull_requests.filter(col("author_login").isNotNull())
    return authored_prs.groupBy(*AUTHOR_KEY).agg(
        *merge_counts(),
        *partial_mean_aggregates("cycle_time_hours"),
        *partial_mean_aggregates("review_comments"),
    )


def author_issue_totals(issues: DataFrame) -> DataFrame:
    """Compute the equivalent of ``author_pull_request_totals`` for issues."""
    authored_issues = issues.filter(col("author_login").isNotNull())
    return authored_issues.groupBy(*AUTHOR_KEY).agg(
        count("*").alias("total_issues_opened"),
        *partial_mean_aggregates("resolution_hours"),
    )


def author_statistics(pull_requests: DataFrame) -> DataFrame:
    """Build the developer mart without issue columns, for jobs that do not need to read issues."""
    return author_pull_request_totals(pull_requests).select(
        *AUTHOR_KEY, *_author_columns()
    )


def developer_figures() -> list[Column]:
    """Return the developer mart's metric columns over joined pull request and issue totals."""
    return [
        *_author_columns(),
        coalesce("total_issues_opened", lit(0)).alias("total_issues_opened"),
        coalesce(mean_from_partials("resolution_hours"), lit(0)).alias(
            "avg_issue_resolution_hours"
        ),
    ]


def build_developer_mart_from_totals(totals: DataFrame) -> DataFrame:
    """Build the developer mart from per-author totals."""
    return totals.filter("total_prs > 0").select(*AUTHOR_KEY, *developer_figures())


def build_developer_mart(pull_requests: DataFrame, issues: DataFrame) -> DataFrame:
    """Build one row per repository and pull request author. Issue metrics default to 0."""
    totals = author_pull_request_totals(pull_requests)
    return build_developer_mart_from_totals(
        totals.join(author_issue_totals(issues), AUTHOR_KEY, "left")
    )


def build_repo_health_mart(
    pull_requests: DataFrame, issues: DataFrame, weeks: int = DEPLOY_WEEKS
) -> DataFrame:
    """Build one row per repository with pull requests, counting those with a null author too.

    Merge time is truncated to whole hours, so a merge that took 24:59:59 meets the target. Every
    merge counts as a deploy, regardless of branch or date; see ``shipgauge.metrics.deploys`` for
    stricter metrics.
    """
    merged_on_time = (
        elapsed_micros("created_at", "merged_at")
        < (MERGE_TARGET_HOURS + 1) * MICROS_PER_HOUR
    )
    pr_stats = pull_requests.groupBy("repo").agg(
        *merge_counts(),
        rounded_mean("cycle_time_hours").alias("avg_pr_cycle_time_hours"),
        count_if(merged_on_time).alias("prs_merged_within_24h"),
    )
    issue_stats = issues.groupBy("repo").agg(*resolution_statistics())
    return (
        pr_stats.join(issue_stats, "repo", "left")
        .fillna(0, issue_stats.columns[1:])
        .withColumn("total_merges_to_main", col("merged_prs"))
        .select("*", weekly_deploys(weeks=weeks))
    )


def developer_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the developer mart: pull request and issue metrics per repository and author."""
    mart = build_developer_mart(
        read_pull_requests(spark, data_dir), read_issues(spark, data_dir)
    )
    return Warehouse(spark, out_dir).store("developer_metrics", mart)


def repo_health_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    weeks: int = DEPLOY_WEEKS
) -> DataFrame:
    """Write the repository health mart: merge speed, issue resolution and deploy frequency."""
    pull_requests = read_pull_requests(spark, data_dir)
    issues = read_issues(spark, data_dir)
    mart = build_repo_health_mart(pull_requests, issues, weeks)
    return Warehouse(spark, out_dir).store("repo_health_metrics", mart)


def _author_columns() -> list[Column]:
    return [
        col("total_prs"),
        col("merged_prs"),
        mean_from_partials("cycle_time_hours").alias("avg_cycle_time_hours"),
        mean_from_partials("review_comments").alias("avg_review_comments"),
        merge_rate(),
    ]
