"""Staging layer: drop raw rows with a null key and parse timestamps.

Staging does not deduplicate rows or fix invalid values; the data quality checks detect those.
Malformed timestamps become null.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, year

from shipgauge.functions.times import parse_time, utc_date, week_of_year
from shipgauge.sources.schemas import PULL_REQUEST_COUNTS
from shipgauge.sources.tables import read_table


class StagedTables(NamedTuple):
    """The three staged tables, with fields named after their views."""

    stg_commits: DataFrame
    stg_pull_requests: DataFrame
    stg_issues: DataFrame


def stage_commits(raw_df: DataFrame) -> DataFrame:
    """Stage commits with a non-null SHA, adding the UTC date, Sunday-based week and year."""
    return (
        raw_df.filter(col("sha").isNotNull())
        .select(
            "sha",
            "repo",
            "author_login",
            "author_name",
            "message",
            *_parse_timestamps("committed_at"),
        )
        .withColumn("commit_date", utc_date("committed_at"))
        .withColumns(
            {
                "commit_week": week_of_year("commit_date"),
                "commit_year": year("commit_date").cast("long"),
            }
        )
    )


def stage_pull_requests(raw_df: DataFrame) -> DataFrame:
    """Stage pull requests with a non-null number.

    Any non-null raw ``merged_at`` sets ``is_merged``, even if it cannot be parsed.
    """
    return raw_df.filter(col("pr_number").isNotNull()).select(
        "pr_number",
        "repo",
        "title",
        "state",
        "author_login",
        *_parse_timestamps("created_at", "merged_at", "closed_at"),
        "cycle_time_hours",
        *PULL_REQUEST_COUNTS,
        raw_df["merged_at"].isNotNull().alias("is_merged"),
    )


def stage_issues(raw_df: DataFrame) -> DataFrame:
    """Stage issues with a non-null number, regardless of state."""
    return raw_df.filter(col("issue_number").isNotNull()).select(
        "issue_number",
        "repo",
        "title",
        "state",
        "author_login",
        "labels",
        *_parse_timestamps("created_at", "closed_at"),
        "resolution_hours",
        "comments",
    )


def read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the commits in ``data_dir``."""
    return stage_commits(read_table(spark, data_dir, "raw_commits"))


def read_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the pull requests in ``data_dir``."""
    return stage_pull_requests(read_table(spark, data_dir, "raw_pull_requests"))


def read_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the issues in ``data_dir``."""
    return stage_issues(read_table(spark, data_dir, "raw_issues"))


def read_staged(spark: SparkSession, data_dir: str) -> StagedTables:
    """Read and stage all three raw tables in ``data_dir``."""
    readers = read_commits, read_pull_requests, read_issues
    return StagedTables(*(read(spark, data_dir) for read in readers))


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a temporary view and return that view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def stg_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw commits and register them as the view ``stg_commits``."""
    return publish_view("stg_commits", read_commits(spark, data_dir))


def stg_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw pull requests and register them as the view ``stg_pull_requests``."""
    return publish_view("stg_pull_requests", read_pull_requests(spark, data_dir))


def stg_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw issues and register them as the view ``stg_issues``."""
    return publish_view("stg_issues", read_issues(spark, data_dir))


def _parse_timestamps(*columns: str) -> list[Column]:
    return [parse_time(name).alias(name) for name in columns]
