"""Detect missed resolution deadlines in the issue update stream."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    timestamp_micros,
    unix_micros,
    when,
)

from shipgauge.functions.times import MICROS_PER_HOUR, parse_time
from shipgauge.models.marts import RESOLUTION_TARGET_HOURS
from shipgauge.operators.totals import union_by_name
from shipgauge.runtime import temporary_table
from shipgauge.sources.schemas import ISSUE_KEY
from shipgauge.sources.stored import StoredTable
from shipgauge.sources.tables import read_stream
from shipgauge.sources.warehouse import Warehouse
from shipgauge.streaming.runner import run_stream


def running_deadlines(updates: DataFrame) -> DataFrame:
    """Compute each issue's ``due_at``, ``first_closed_at`` and ``last_received_at``.

    Pull requests and rows without an issue number still advance the as-of time, so they are
    grouped under a null ``issue_number``.
    """
    issue_number = when(isnull("pull_request"), col("issue_number")).alias(
        "issue_number"
    )
    created = unix_micros(F.min(parse_time("created_at")))
    return updates.groupBy("repo", issue_number).agg(
        timestamp_micros(created + RESOLUTION_TARGET_HOURS * MICROS_PER_HOUR).alias(
            "due_at"
        ),
        F.min(parse_time("closed_at")).alias("first_closed_at"),
        F.max("received_at").alias("last_received_at"),
    )


def overdue(deadlines: DataFrame, as_of: Column) -> DataFrame:
    """Return the issues that missed their deadline as of the given time."""
    is_overdue = coalesce("first_closed_at", as_of) > col("due_at")
    finding = when(isnull("first_closed_at"), "still_open").otherwise("closed_late")
    return deadlines.filter(isnotnull("issue_number") & is_overdue).select(
        *ISSUE_KEY, "due_at", "first_closed_at", finding.alias("finding")
    )


def update_list(
    rows: DataFrame, batch: str, listed: StoredTable, waiting: StoredTable
) -> bool:
    """Re-evaluate issues changed in this batch and those that can become overdue without an update.

    The latter are the few issues that are open and not yet due. They are stored in ``waiting``,
    along with a row holding the as-of time. That table is written last, so on replay either
    ``listed`` is already updated or its inputs are intact.
    """
    with temporary_table(rows) as changed:
        unchanged = waiting.read_or_empty(changed.schema).join(
            changed, ISSUE_KEY, "left_anti"
        )
        candidates = changed.unionByName(unchanged)
        max_received = candidates.agg(
            F.max("last_received_at").alias("last_received_at")
        )
        as_of = max_received.scalar()
        listed.replace_keys(
            changed.select(*ISSUE_KEY), overdue(candidates, as_of), batch
        )
        is_open = isnotnull("issue_number") & isnull("first_closed_at")
        waiting.replace(
            union_by_name(
                candidates.filter(is_open & (col("due_at") >= as_of)), max_received
            ),
            batch,
        )
    return True


def stream_overdue_issues(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track issues that miss the 48-hour target in ``overdue_issues``, including inactive ones."""
    warehouse = Warehouse(spark, out_dir)
    overdue_table = warehouse.table("overdue_issues")
    pending_table = warehouse.table("issues_not_yet_due")
    deadlines = running_deadlines(read_stream(spark, data_dir, "issue_updates"))
    batch_writer = partial(update_list, listed=overdue_table, waiting=pending_table)
    run_stream(deadlines, warehouse, "overdue_issues", batch_writer)
    return overdue_table.read_or_empty(
        overdue(deadlines, col("last_received_at")).schema
    )
