"""Streaming jobs over pull request updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, window
from pyspark.sql.types import StructType

from shipgauge.functions.times import parse_time
from shipgauge.ml.scoring import is_scorable, load_or_train_scorer
from shipgauge.models.versions import get_latest_versions
from shipgauge.runtime import temporary_table
from shipgauge.sources.schemas import PULL_REQUEST_COUNTS, PULL_REQUEST_KEY
from shipgauge.sources.tables import read_stream
from shipgauge.sources.warehouse import Warehouse
from shipgauge.streaming.runner import deduplicate_stream, upsert_stream, run_stream

_STATE_FIELDS = ("state", "author_login", "is_merged", "review_comments")
_SCORES_SCHEMA = """
    update_id bigint, repo string, pr_number bigint, author_total_prs bigint,
    merge_probability double"""


def running_state(updates: DataFrame) -> DataFrame:
    """Return each pull request's latest version and its earliest ``received_at``."""
    latest_versions = get_latest_versions(
        updates.withColumn("is_merged", isnotnull("merged_at")),
        "pr_number",
        *_STATE_FIELDS,
        "received_at",
        first_received_at=F.min("received_at"),
    )
    return latest_versions.select(
        *PULL_REQUEST_KEY,
        "update_id",
        *_STATE_FIELDS,
        "updated_at",
        "first_received_at",
    )


def sliding_window_merge_counts(updates: DataFrame) -> DataFrame:
    """Count merges per repository in seven-day sliding windows starting at each UTC midnight."""
    merges = updates.select(
        *PULL_REQUEST_KEY, parse_time("merged_at").alias("merged_at")
    ).dropna()
    return (
        deduplicate_stream(merges, merges.columns)
        .groupBy("repo", window("merged_at", "7 days", "1 day"))
        .agg(count("*").alias("merges"), F.max("merged_at").alias("last_merged_at"))
        .select(
            "repo",
            col("window.start").alias("period_start"),
            col("window.end").alias("period_end"),
            "merges",
            "last_merged_at",
        )
    )


def scorable_updates(updates: DataFrame) -> DataFrame:
    """Return deduplicated updates for open pull requests with a non-null number and author."""
    df = updates.withColumn("author_login", col("author.login"))
    df = df.filter(is_scorable() & isnotnull("pr_number")).select(
        "update_id", *PULL_REQUEST_KEY, "author_login", *PULL_REQUEST_COUNTS
    )
    return deduplicate_stream(df, ["update_id"])


def stream_pull_request_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each pull request's latest state, handling late and duplicate updates."""
    state = running_state(read_stream(spark, data_dir, "pull_updates"))
    return upsert_stream(
        state, Warehouse(spark, out_dir), "pull_request_state", PULL_REQUEST_KEY
    )


def stream_deploy_frequency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each repository's merge counts over seven-day sliding windows."""
    merge_counts = sliding_window_merge_counts(
        read_stream(spark, data_dir, "pull_updates")
    )
    warehouse = Warehouse(spark, out_dir)
    return upsert_stream(
        merge_counts, warehouse, "deploy_frequency", ["repo", "period_start"]
    )


def stream_merge_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score incoming open pull request updates with the saved classifier and append the results."""
    warehouse = Warehouse(spark, out_dir)
    scorer = load_or_train_scorer(data_dir, warehouse)
    table = warehouse.table("update_scores")
    schema = StructType.fromDDL(_SCORES_SCHEMA)

    def score_batch(batch_df: DataFrame, batch: str) -> bool:
        with temporary_table(batch_df) as new_updates:
            table.append(scorer.score(new_updates).select(*schema.names), batch)
        return True

    updates = scorable_updates(read_stream(spark, data_dir, "pull_updates"))
    run_stream(updates, warehouse, "update_scores", score_batch, appends_to=[table])
    return table.read_or_empty(schema)
