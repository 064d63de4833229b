"""Audits that trace a failed table-level check to the commits or repositories that caused it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from shipgauge.functions.numbers import sum_or_zero
from shipgauge.functions.times import parse_time
from shipgauge.models.activity import activity_by_author
from shipgauge.models.staging import StagedTables, read_commits, read_staged
from shipgauge.operators.totals import union_by_name
from shipgauge.quality.checks import is_negative
from shipgauge.quality.validation import DEFAULT_THRESHOLDS, Thresholds
from shipgauge.sources.schemas import RAW_KEYS
from shipgauge.sources.tables import select_item_keys, read_table


def find_duplicate_shas(commits: DataFrame) -> DataFrame:
    """Find duplicate SHAs in staged commits and classify their cause.

    The cause is 'reloaded' (within one repository), 'shared' (across forks) or 'both'.
    """
    sha_counts = (
        commits.groupBy("sha", "repo")
        .count()
        .groupBy("sha")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("repos"),
            F.min("repo").alias("first_repo"),
        )
    )
    cause = (
        when(col("repos") == 1, "reloaded")
        .when(col("repos") == col("row_count"), "shared")
        .otherwise("both")
    )
    return sha_counts.filter("row_count > 1").withColumn("cause", cause)


def quality_by_repo(
    raw_commits: DataFrame,
    raw_pull_requests: DataFrame,
    raw_issues: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the main checks per raw table and repository; null-key rows count only as dropped."""
    flagged_df = union_by_name(
        _flag_quality_issues(
            "raw_commits",
            raw_commits,
            "committed_at",
            lit(False),
            thresholds.commit_author_share,
        ),
        _flag_quality_issues(
            "raw_pull_requests",
            raw_pull_requests,
            "created_at",
            is_negative("cycle_time_hours"),
            thresholds.pull_request_author_share,
        ),
        _flag_quality_issues(
            "raw_issues", raw_issues, "created_at", is_negative("resolution_hours"), 0
        ),
    )
    has_key = isnotnull("item_key")
    staged_rows = count("item_key")
    report = flagged_df.groupBy("table_name", "repo", "least_share").agg(
        count_if(~has_key).alias("dropped_rows"),
        staged_rows.alias("staged_rows"),
        (staged_rows - count_distinct("item_key")).alias("surplus_rows"),
        count_if(has_key & col("no_time")).alias("missing_times"),
        count_if(has_key & col("negative")).alias("negative_hours"),
        try_divide(count_if(has_key & col("has_author")), staged_rows).alias(
            "author_share"
        ),
    )
    no_violations = greatest("surplus_rows", "missing_times", "negative_hours") == 0
    meets_author_share = coalesce(col("author_share") >= col("least_share"), lit(False))
    return report.withColumn("passed", no_violations & meets_author_share).drop(
        "least_share"
    )


def reconcile_repos(staged: StagedTables, tracked: DataFrame) -> DataFrame:
    """Reconcile tracked repositories against staged activity.

    Returns activity counts, the number of issues not covered by any mart, and a finding for each
    tracked or active repository.
    """
    total_cols = ["total_commits", "total_prs", "total_issues"]
    in_developer_mart = isnotnull("author_login") & (col("total_prs") > 0)
    uncovered_issues = when(~in_developer_mart, col("total_issues"))
    active_repos = (
        activity_by_author(staged)
        .groupBy("repo")
        .agg(
            *[F.sum(name).alias(name) for name in total_cols],
            sum_or_zero(uncovered_issues).alias("uncovered_issues"),
        )
    )
    finding = (
        when(isnull("is_tracked"), "untracked")
        .when(greatest(*total_cols) == 0, "no_data")
        .when(col("total_prs") == 0, "not_in_marts")
        .otherwise("ok")
    )
    repos = active_repos.join(
        tracked.select("repo", lit(True).alias("is_tracked")), "repo", "full"
    )
    return repos.fillna(0).select(*active_repos.columns, finding.alias("finding"))


def repeated_shas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the commit SHAs that fail the uniqueness test, distinguishing reloads from forks."""
    return find_duplicate_shas(read_commits(spark, data_dir))


def repo_quality_report(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report data quality per repository to show which ones cause table-level checks to fail."""
    return quality_by_repo(
        *(read_table(spark, data_dir, name) for name in RAW_KEYS), thresholds
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find untracked repositories, tracked ones with no data, and activity missing from marts."""
    tracked = read_table(spark, data_dir, "tracked_repos")
    return reconcile_repos(read_staged(spark, data_dir), tracked)


def _flag_quality_issues(
    table_name: str,
    raw: DataFrame,
    time_col: str,
    has_negative: Column,
    min_author_share: float,
) -> DataFrame:
    return select_item_keys(
        table_name,
        raw,
        parse_time(time_col).isNull().alias("no_time"),
        has_negative.alias("negative"),
        isnotnull("author_login").alias("has_author"),
        lit(min_author_share).alias("least_share"),
    )
