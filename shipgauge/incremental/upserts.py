"""Upsert changes into the raw tables of closed pull requests and issues."""

from contextlib import ExitStack
from datetime import datetime, time
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from shipgauge.functions.text import truncate_text, join_labels
from shipgauge.functions.times import (
    elapsed_hours,
    timestamp_literal,
    utc_month,
    format_utc_timestamp,
)
from shipgauge.ingest.records import TITLE_WIDTH
from shipgauge.models.versions import (
    VERSION_ORDER,
    get_latest_versions,
    exclude_pull_requests,
)
from shipgauge.runtime import temporary_table
from shipgauge.sources.schemas import PULL_REQUEST_COUNTS, RAW_KEYS
from shipgauge.sources.tables import read_table, get_or_seed_table
from shipgauge.sources.warehouse import Warehouse

_SHARED_FIELDS = (
    "title",
    "state",
    "author_login",
    "created_at",
    "closed_at",
    "received_at",
)


def pull_request_changes(updates: DataFrame) -> DataFrame:
    """Return each updated pull request's latest version as a raw row, with ``VERSION_ORDER``."""
    fields = *_SHARED_FIELDS, "merged_at", *PULL_REQUEST_COUNTS
    latest = get_latest_versions(updates, "pr_number", *fields)
    return _to_raw_rows(latest).withColumn(
        "cycle_time_hours", elapsed_hours("created_at", "merged_at")
    )


def issue_changes(updates: DataFrame) -> DataFrame:
    """Return each updated issue's latest version as a raw row, with ``VERSION_ORDER``."""
    fields = *_SHARED_FIELDS, "labels", "comments"
    latest = get_latest_versions(
        exclude_pull_requests(updates), "issue_number", *fields
    )
    return _to_raw_rows(latest).withColumns(
        {
            "labels": join_labels("labels"),
            "resolution_hours": elapsed_hours("created_at", "closed_at"),
        }
    )


def apply_changes(warehouse: Warehouse, table_name: str, changes: DataFrame) -> int:
    """Apply a batch of changes to a stored raw table and return the number of new changes.

    Each change deletes the rows for its key and inserts one if the item is closed; unaffected files
    are not rewritten. ``<table_name>_versions`` tracks the versions applied since the last full
    reload, including deletes, so a stale update cannot overwrite a newer one and a replay is a
    no-op. That table is written last: after a failure between the two writes, a retry reapplies
    the batch and produces the same rows.
    """
    keys = ["repo", RAW_KEYS[table_name]]
    table = warehouse.table(table_name)
    versions_table = warehouse.table(f"{table_name}_versions")
    snapshot_id = f"snapshot-{table.manifest().snapshot}"
    has_versions = versions_table.has_batch(snapshot_id)
    with ExitStack() as stack:
        pending = stack.enter_context(temporary_table(changes))
        if has_versions:
            new_changes = _newer(
                pending, versions_table.read_matching(pending.select(*keys)), keys
            )
            pending = stack.enter_context(temporary_table(new_changes))
        if change_count := pending.count():
            closed_rows = pending.filter(col("state") == "closed").select(
                *table.read().columns
            )
            table.replace_keys(pending.select(*keys), closed_rows)
            versions = pending.select(*keys, *VERSION_ORDER)
            if has_versions:
                versions_table.upsert(versions, keys)
            else:
                versions_table.replace(versions, snapshot_id)
    return change_count


def monthly_batches(updates: DataFrame) -> list[DataFrame]:
    """Split updates by UTC month received, oldest first, using filters that can be pushed down."""
    months = updates.select(utc_month("received_at")).distinct().collect()
    starts = [
        timestamp_literal(datetime.combine(month, time()))
        for (month,) in sorted(months)
    ]
    lower_bounds = [col("received_at") >= start for start in starts] + [lit(False)]
    return [
        updates.filter(bound & ~next_bound)
        for bound, next_bound in pairwise(lower_bounds)
    ]


def upsert_pull_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert changes into the stored ``raw_pull_requests`` without a full reload."""
    warehouse = Warehouse(spark, out_dir)
    table = get_or_seed_table(warehouse, data_dir, "raw_pull_requests")
    changes = pull_request_changes(read_table(spark, data_dir, "pull_updates"))
    apply_changes(warehouse, "raw_pull_requests", changes)
    return table.read()


def upsert_issues(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert changes into the stored ``raw_issues``, batched by the month they were received."""
    warehouse = Warehouse(spark, out_dir)
    table = get_or_seed_table(warehouse, data_dir, "raw_issues")
    for batch in monthly_batches(read_table(spark, data_dir, "issue_updates")):
        apply_changes(warehouse, "raw_issues", issue_changes(batch))
    return table.read()


def _newer(
    changes: DataFrame, applied_versions: DataFrame, keys: list[str]
) -> DataFrame:
    version = struct(*VERSION_ORDER)
    joined = changes.join(
        applied_versions.select(*keys, version.alias("_applied")), keys, "left"
    )
    return joined.filter(isnull("_applied") | (version > col("_applied"))).drop(
        "_applied"
    )


def _to_raw_rows(latest_versions: DataFrame) -> DataFrame:
    return latest_versions.withColumns(
        {
            "title": truncate_text("title", TITLE_WIDTH),
            "extracted_at": format_utc_timestamp("received_at"),
        }
    )
