"""Maintain a rolling window of recent commits that advances with each run."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, to_json, when, xxhash64

from shipgauge.functions.times import timestamp_literal, parse_time
from shipgauge.ingest.feeds import DAYS_BACK
from shipgauge.ingest.snapshot import replace_raw_table
from shipgauge.operators.totals import sum_by_keys, union_by_name
from shipgauge.sources.tables import read_table
from shipgauge.sources.warehouse import Warehouse


def window_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Summarize the added, expired and current raw commit rows per repository."""
    row_hash = xxhash64(to_json(struct(*new_df.columns))).alias("digest")
    tagged_dfs = (
        df.select("repo", "committed_at", row_hash, lit(1).alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    )
    old_count = col("old")
    new_count = col("new")
    zero = lit(0)
    return (
        sum_by_keys(union_by_name(*tagged_dfs), ["repo", "committed_at", "digest"])
        .groupBy("repo")
        .agg(
            F.sum(greatest(new_count - old_count, zero)).alias("rows_added"),
            F.sum(greatest(old_count - new_count, zero)).alias("rows_expired"),
            F.sum(new_count).alias("row_count"),
            F.min(when(new_count > 0, parse_time("committed_at"))).alias(
                "oldest_committed_at"
            ),
        )
    )


def move_commit_window(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Store a rolling window of commits as ``recent_commits`` and report what changed.

    The window contains rows loaded by ``as_of`` (default: now) and committed at most ``days_back``
    days before it. If no rows match, the table is left unchanged.
    """
    as_of = as_of or datetime.now(UTC)
    commits = read_table(spark, data_dir, "raw_commits")
    is_loaded = parse_time("extracted_at") <= timestamp_literal(as_of)
    is_recent = parse_time("committed_at") >= timestamp_literal(
        as_of - timedelta(days=days_back)
    )
    table = Warehouse(spark, out_dir).table("recent_commits")
    old_df = table.read_or_empty(commits.schema)
    replace_raw_table(table, commits.filter(is_loaded & is_recent))
    return window_changes(old_df, table.read())
