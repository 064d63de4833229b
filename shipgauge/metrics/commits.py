"""Commit frequency, contributor retention and commit concentration (bus factor)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    floor,
    greatest,
    least,
    lit,
    max_by,
    months_between,
    trunc,
)

from shipgauge.functions.text import is_bot
from shipgauge.models.marts import AUTHOR_KEY
from shipgauge.models.staging import read_commits

# A week spanning a year boundary forms two groups; commits with a null timestamp form their own.
WEEK_KEY = ["commit_year", "commit_week"]


def commits_per_author_week(commits: DataFrame) -> DataFrame:
    """Count commit rows per repository, non-null author and week."""
    attributed_commits = commits.filter(col("author_login").isNotNull())
    return attributed_commits.groupBy(*AUTHOR_KEY, *WEEK_KEY).agg(
        count("*").alias("weekly_commits")
    )


def commits_per_repo_week(commits: DataFrame) -> DataFrame:
    """Count commit rows and distinct non-null authors per repository and week."""
    return commits.groupBy("repo", *WEEK_KEY).agg(
        count("*").alias("weekly_commit_count"),
        count_distinct("author_login").alias("active_contributors"),
    )


def retention_by_cohort(commits: DataFrame) -> DataFrame:
    """Compute monthly contributor retention per repository and cohort (month of first commit)."""
    active_months = (
        commits.filter(col("author_login").isNotNull())
        .select(*AUTHOR_KEY, trunc("commit_date", "month").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(*AUTHOR_KEY))
        )
        .filter(col("month").isNotNull())
    )
    months_since = (
        months_between("month", "cohort_month").cast("long").alias("months_since")
    )
    active_counts = active_months.groupBy("repo", "cohort_month", months_since).count()
    cohort_size = F.max("count").over(Window.partitionBy("repo", "cohort_month"))
    return active_counts.withColumn("cohort_size", cohort_size).select(
        "repo",
        "cohort_month",
        "months_since",
        "cohort_size",
        col("count").alias("active_contributors"),
        (col("count") / col("cohort_size")).alias("retention"),
    )


def concentration_by_repo(commits: DataFrame) -> DataFrame:
    """Compute each repository's top committer and bus factor, excluding bots.

    The bus factor is the minimum number of authors who account for a majority of the commits.
    Authors are grouped by commit count. A repository with ``n`` commits has at most ``sqrt(2 n)``
    distinct counts, so the running-sum window stays small regardless of the number of authors.
    """
    histogram = (
        commits.filter(~is_bot("author_login"))
        .groupBy(*AUTHOR_KEY)
        .agg(count_distinct("sha").alias("each"))
        .groupBy("repo", "each")
        .agg(count("*").alias("people"), F.min("author_login").alias("first_login"))
    )
    commit_count = col("each")
    author_count = col("people")
    repo_window = Window.partitionBy("repo")
    total_commits = F.sum(commit_count * author_count)
    preceding_commits = (
        total_commits.over(repo_window.orderBy(commit_count.desc()))
        - commit_count * author_count
    )
    commits_needed = floor(total_commits.over(repo_window) / 2) + 1 - preceding_commits
    authors_needed = least(
        author_count, greatest(ceil(commits_needed / commit_count), lit(0))
    )
    return (
        histogram.withColumn("needed", authors_needed)
        .groupBy("repo")
        .agg(
            F.sum(author_count).alias("authors"),
            total_commits.alias("total_commits"),
            max_by("first_login", commit_count).alias("top_author"),
            (F.max(commit_count) / total_commits).alias("top_share"),
            F.sum("needed").alias("bus_factor"),
        )
    )


def author_weekly_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits per repository, contributor and Sunday-based week."""
    return commits_per_author_week(read_commits(spark, data_dir))


def repo_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits and active contributors per repository and Sunday-based week."""
    return commits_per_repo_week(read_commits(spark, data_dir))


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new committers."""
    return retention_by_cohort(read_commits(spark, data_dir))


def commit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's top committer and bus factor, excluding bots."""
    return concentration_by_repo(read_commits(spark, data_dir))
