"""Deduplicate pull requests to their latest row, or build their status history (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from shipgauge.operators.blocks import OrderedBlocks
from shipgauge.operators.latest import get_latest_rows
from shipgauge.runtime import checkpoint
from shipgauge.sources.schemas import PULL_REQUEST_KEY
from shipgauge.sources.tables import read_table
from shipgauge.sources.warehouse import Warehouse


def get_latest_pull_requests(raw_pull_requests: DataFrame) -> DataFrame:
    """Return the latest loaded row and a ``loaded_rows`` count per PR, skipping null PR numbers."""
    valid_prs = raw_pull_requests.dropna(subset="pr_number")
    return get_latest_rows(
        valid_prs, PULL_REQUEST_KEY, ["extracted_at"], loaded_rows=count("*")
    )


def status_periods(pull_updates: DataFrame) -> DataFrame:
    """Return one row per contiguous status period ('merged', else the state, else 'unknown')."""
    status = coalesce(when(isnotnull("merged_at"), "merged"), "state", lit("unknown"))
    valid_from = col("updated_at").alias("valid_from")
    status_updates = pull_updates.dropna(subset=["pr_number", "updated_at"]).select(
        *PULL_REQUEST_KEY, valid_from, "update_id", status.alias("status")
    )
    versions = get_latest_rows(
        status_updates, [*PULL_REQUEST_KEY, "valid_from"], ["update_id"]
    )

    blocks = OrderedBlocks.of(
        versions.drop("update_id"), PULL_REQUEST_KEY, ["valid_from"]
    )
    status_changed = ~col("status").eqNullSafe(col("previous"))
    transitions = checkpoint(
        blocks.lag("status", "previous").filter(status_changed).drop("previous")
    )
    intervals = blocks.with_rows(transitions).lead("valid_from", "valid_to")
    periods = blocks.with_rows(intervals).row_number("period_no")
    return periods.select(
        *PULL_REQUEST_KEY,
        "period_no",
        "status",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def compact_pull_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the raw pull requests and store the most recently loaded row of each."""
    compacted = get_latest_pull_requests(
        read_table(spark, data_dir, "raw_pull_requests")
    )
    return Warehouse(spark, out_dir).store("compacted_pull_requests", compacted)


def pull_request_state_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the periods in which each pull request was open, closed or merged."""
    periods = status_periods(read_table(spark, data_dir, "pull_updates"))
    return Warehouse(spark, out_dir).store("pull_request_state_history", periods)
