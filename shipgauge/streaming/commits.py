"""Streaming jobs over raw commits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shipgauge.metrics.commits import WEEK_KEY
from shipgauge.models.staging import stage_commits
from shipgauge.operators.totals import sum_by_keys, union_by_name
from shipgauge.sources.schemas import COMMIT_KEY
from shipgauge.sources.tables import read_stream
from shipgauge.sources.warehouse import Warehouse
from shipgauge.streaming.runner import deduplicate_stream, upsert_stream, run_stream

REPO_WEEK_KEY = ["repo", *WEEK_KEY]


def unique_commits(commits: DataFrame) -> DataFrame:
    """Deduplicate staged commits within each repository, keeping the first to arrive."""
    df = commits.select(*COMMIT_KEY, "author_login", "message", "committed_at")
    return deduplicate_stream(df, COMMIT_KEY)


def running_weekly_activity(commits: DataFrame) -> DataFrame:
    """Count commits and distinct contributors per repository and week.

    Streaming does not support exact distinct counts, so authors are deduplicated per repository
    and week before being counted.
    """
    df = commits.select(*REPO_WEEK_KEY, "author_login")
    distinct_authors = deduplicate_stream(df.dropna(subset="author_login"), df.columns)
    increments = union_by_name(
        df.withColumn("weekly_commit_count", lit(1)),
        distinct_authors.withColumn("active_contributors", lit(1)),
    )
    return sum_by_keys(increments.drop("author_login"), REPO_WEEK_KEY)


def stream_unique_commits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming commits across loads and append them to ``unique_commits``."""
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table("unique_commits")
    commits = unique_commits(stage_commits(read_stream(spark, data_dir, "raw_commits")))
    run_stream(commits, warehouse, "unique_commits", table.append, appends_to=[table])
    return table.read_or_empty(commits.schema)


def stream_weekly_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each repository's weekly commit and contributor counts as commits arrive."""
    activity = running_weekly_activity(
        stage_commits(read_stream(spark, data_dir, "raw_commits"))
    )
    return upsert_stream(
        activity, Warehouse(spark, out_dir), "weekly_activity", REPO_WEEK_KEY
    )
