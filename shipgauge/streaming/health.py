"""Incrementally maintain repository health metrics from the pull request and issue streams.

The streaming state holds each item's latest version. For every item changed in a batch, the stored
version's contribution is retracted from the mart and the new version's is added. This removes
reopened items from the closed counts without recomputing a repository's totals.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, try_divide, when

from shipgauge.functions.times import MICROS_PER_HOUR, elapsed_micros, parse_time
from shipgauge.models.versions import VERSION_ORDER, exclude_pull_requests
from shipgauge.operators.latest import get_latest_rows
from shipgauge.operators.totals import sum_by_keys, union_by_name
from shipgauge.runtime import temporary_table
from shipgauge.sources.stored import StoredTable
from shipgauge.sources.tables import read_stream
from shipgauge.sources.warehouse import Warehouse
from shipgauge.streaming.runner import run_stream

ITEM_KEY = ["repo", "is_pr", "number"]


def current_items(pull_updates: DataFrame, issue_updates: DataFrame) -> DataFrame:
    """Return each item's latest state, with its time to merge or close in ``micros``."""

    def normalize(
        updates: DataFrame, is_pr: bool, number_col: str, end_col: str
    ) -> DataFrame:
        return updates.dropna(subset=number_col).select(
            "repo",
            lit(is_pr).alias("is_pr"),
            col(number_col).alias("number"),
            *VERSION_ORDER,
            "state",
            isnotnull(end_col).alias("has_ended"),
            elapsed_micros(parse_time("created_at"), parse_time(end_col)).alias(
                "micros"
            ),
        )

    versions = union_by_name(
        normalize(pull_updates, True, "pr_number", "merged_at"),
        normalize(
            exclude_pull_requests(issue_updates), False, "issue_number", "closed_at"
        ),
    )
    return get_latest_rows(versions, ITEM_KEY, VERSION_ORDER).drop(*VERSION_ORDER)


def compute_health_deltas(items: DataFrame, sign: int = 1) -> DataFrame:
    """Return each item's deltas to its repository's totals. Use ``sign=-1`` for retractions."""
    is_pr = col("is_pr")
    is_open = col("state") == "open"
    closed = col("state") == "closed"
    has_duration = closed & isnotnull("micros")
    micros = (col("micros") * sign).cast("decimal(38)")
    deltas = {
        "open_prs": when(is_pr & is_open, sign),
        "closed_prs": when(is_pr & closed, sign),
        "merged_prs": when(is_pr & closed & col("has_ended"), sign),
        "timed_prs": when(is_pr & has_duration, sign),
        "pr_micros": when(is_pr & has_duration, micros),
        "open_issues": when(~is_pr & is_open, sign),
        "closed_issues": when(~is_pr & closed, sign),
        "timed_issues": when(~is_pr & has_duration, sign),
        "issue_micros": when(~is_pr & has_duration, micros),
    }
    return items.withColumns(deltas).select("repo", *deltas)


def aggregate_health_totals(deltas: DataFrame) -> DataFrame:
    """Sum ``compute_health_deltas`` output by repository and add mean merge and resolution hours."""

    def mean_hours(micros_col: str, count_col: str) -> Column:
        return try_divide(col(micros_col).cast("double") / MICROS_PER_HOUR, count_col)

    return sum_by_keys(deltas, ["repo"]).withColumns(
        {
            "avg_pr_cycle_time_hours": mean_hours("pr_micros", "timed_prs"),
            "avg_resolution_hours": mean_hours("issue_micros", "timed_issues"),
        }
    )


def apply_items(
    rows: DataFrame, batch: str, items: StoredTable, mart: StoredTable
) -> bool:
    """Apply a batch of item changes to the mart, then to the items table.

    This order makes replays safe: either the mart is already updated or the old items are intact.
    """
    with temporary_table(rows) as changed:
        deltas = compute_health_deltas(changed)
        if items.exists():
            retractions = compute_health_deltas(
                items.read_matching(changed.select(*ITEM_KEY)), sign=-1
            )
            current_totals = mart.read_matching(changed.select("repo")).select(
                *deltas.columns
            )
            deltas = union_by_name(current_totals, retractions, deltas)
        mart.upsert(aggregate_health_totals(deltas), ["repo"], batch)
        items.upsert(changed, ITEM_KEY, batch)
    return True


def stream_repo_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each repository's open and closed counts and mean durations as items change."""
    warehouse = Warehouse(spark, out_dir)
    items = warehouse.table("live_items")
    mart = warehouse.table("live_repo_health")
    changes = current_items(
        read_stream(spark, data_dir, "pull_updates"),
        read_stream(spark, data_dir, "issue_updates"),
    )
    run_stream(
        changes,
        warehouse,
        "live_repo_health",
        partial(apply_items, items=items, mart=mart),
    )
    return mart.read_or_empty(
        aggregate_health_totals(compute_health_deltas(changes)).schema
    ).select(
        "repo",
        "open_prs",
        "closed_prs",
        "merged_prs",
        "avg_pr_cycle_time_hours",
        "open_issues",
        "closed_issues",
        "avg_resolution_hours",
    )
