"""The 22 validation checks on the staged tables. Failures are reported but never block a run."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, explode, lit

from shipgauge.models.staging import (
    StagedTables,
    read_commits,
    read_issues,
    read_pull_requests,
    read_staged,
)
from shipgauge.operators.totals import sum_by_keys, union_by_name
from shipgauge.quality import checks
from shipgauge.sources.tables import read_table
from shipgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Accepted states in the raw tables; only closed issues are fetched.
PULL_REQUEST_STATES = ("open", "closed")
ISSUE_STATES = ("closed",)


@dataclass(frozen=True)
class Thresholds:
    """Row count and author completeness thresholds; defaults are sized for five repositories."""

    min_commits: int = 2000
    min_pull_requests: int = 2000
    max_pull_requests: int | None = 3000
    min_issues: int = 500
    commit_author_share: float = 0.8
    pull_request_author_share: float = 0.9


DEFAULT_THRESHOLDS = Thresholds()


def check_commits(
    commits: DataFrame, tracked: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run the seven checks on staged commits and return the results."""
    suite = [
        checks.not_null("sha"),
        checks.unique_and_not_null("sha"),
        checks.not_null("repo"),
        checks.not_null("committed_at"),
        checks.referential_integrity(commits, "repo", tracked),
        checks.min_completeness("author_login", thresholds.commit_author_share),
        checks.row_count(thresholds.min_commits),
    ]
    return checks.evaluate_checks(commits, suite)


def check_pull_requests(
    pull_requests: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run the nine checks on staged pull requests and return the results."""
    suite = [
        checks.not_null("pr_number"),
        checks.not_null("repo"),
        checks.accepted_values("state", PULL_REQUEST_STATES),
        checks.not_negative("cycle_time_hours"),
        checks.not_negative("review_comments"),
        checks.not_negative("commits"),
        checks.row_count(thresholds.min_pull_requests, thresholds.max_pull_requests),
        checks.min_completeness("author_login", thresholds.pull_request_author_share),
        checks.not_null_where("merged_at", "is_merged"),
    ]
    return checks.evaluate_checks(pull_requests, suite)


def check_issues(
    issues: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run the six checks on staged issues and return the results."""
    suite = [
        checks.not_null("issue_number"),
        checks.not_null("repo"),
        checks.not_negative("resolution_hours"),
        checks.not_negative("comments"),
        checks.row_count(thresholds.min_issues),
        checks.accepted_values("state", ISSUE_STATES),
    ]
    return checks.evaluate_checks(issues, suite)


def run_validation(
    staged: StagedTables,
    tracked: DataFrame,
    warehouse: Warehouse,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run all suites, log the results and write them to ``validation_results``."""
    suite_results = StagedTables(
        check_commits(staged.stg_commits, tracked, thresholds),
        check_pull_requests(staged.stg_pull_requests, thresholds),
        check_issues(staged.stg_issues, thresholds),
    )
    labeled_results = (
        df.select(lit(name).alias("suite"), "*")
        for name, df in suite_results._asdict().items()
    )
    results = warehouse.store("validation_results", union_by_name(*labeled_results))
    for row in sorted(results.collect()):
        level, status = (
            (logging.INFO, "PASS") if row.passed else (logging.WARNING, "FAIL")
        )
        log.log(
            level,
            "%s %s: %s (observed %s)",
            status,
            row.suite,
            row.check_name,
            row.observed,
        )
    return results


def summarize_validation(results: DataFrame) -> DataFrame:
    """Count rows checked and passed and failed checks per suite, and add a 'total' row."""
    summary = results.groupBy("suite").agg(
        F.max("rows_checked").alias("rows_checked"),
        count("*").alias("checks"),
        count_if(results["passed"]).alias("passed"),
        count_if(~results["passed"]).alias("failed"),
    )
    with_total = summary.withColumn("suite", explode(array("suite", lit("total"))))
    return sum_by_keys(with_total, ["suite"])


def validate_commits(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Validate staged commits: unique SHAs, timestamps, tracked repos, authors and row count."""
    tracked = read_table(spark, data_dir, "tracked_repos")
    return check_commits(read_commits(spark, data_dir), tracked, thresholds).drop(
        "rows_checked"
    )


def validate_pull_requests(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Validate staged pull requests: states, value ranges, merge times, authors and row count."""
    return check_pull_requests(read_pull_requests(spark, data_dir), thresholds).drop(
        "rows_checked"
    )


def validate_issues(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Validate staged issues: states, value ranges and row count."""
    return check_issues(read_issues(spark, data_dir), thresholds).drop("rows_checked")


def validation_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run all 22 validation checks, write the results and return a summary per suite."""
    staged = read_staged(spark, data_dir)
    tracked = read_table(spark, data_dir, "tracked_repos")
    return summarize_validation(
        run_validation(staged, tracked, Warehouse(spark, out_dir), thresholds)
    )
