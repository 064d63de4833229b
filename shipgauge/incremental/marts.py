"""Incrementally update marts from each load's new rows, without rereading earlier loads.

Means are stored as exact sums and counts, so the result exactly matches a full rebuild. Updates are
idempotent: each load has a name or number, and reapplying it is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index

from shipgauge.functions.numbers import mean_from_partials, partial_mean_aggregates
from shipgauge.functions.times import utc_date
from shipgauge.models.marts import (
    AUTHOR_KEY,
    author_issue_totals,
    author_pull_request_totals,
    build_developer_mart_from_totals,
    merge_counts,
)
from shipgauge.models.staging import stage_issues, stage_pull_requests
from shipgauge.operators.totals import sum_by_keys, union_by_name
from shipgauge.runtime import checkpoint, temporary_table
from shipgauge.sources.tables import read_table
from shipgauge.sources.warehouse import Warehouse

MONTH_KEY = ["closed_month", "repo"]


def add_to_developer_mart(
    warehouse: Warehouse, load: str, raw_pull_requests: DataFrame, raw_issues: DataFrame
) -> DataFrame:
    """Merge one load's raw rows into the stored ``developer_metrics`` and return the mart.

    Only rows for authors in the load are rewritten. ``developer_totals`` also tracks authors who
    have only issues so far, so their totals are available once they appear in the mart.
    """
    totals = warehouse.table("developer_totals")
    mart = warehouse.table("developer_metrics")
    if mart.has_batch(load):
        return mart.read()
    load_totals = union_by_name(
        author_pull_request_totals(stage_pull_requests(raw_pull_requests)),
        author_issue_totals(stage_issues(raw_issues)),
    )
    with temporary_table(load_totals) as new_totals:
        authors = new_totals.select(*AUTHOR_KEY)
        partials = (
            [new_totals, totals.read_matching(authors)]
            if totals.exists()
            else [new_totals]
        )
        totals.upsert(
            sum_by_keys(union_by_name(*partials), AUTHOR_KEY), AUTHOR_KEY, load
        )
        mart.upsert(
            build_developer_mart_from_totals(totals.read_matching(authors)),
            AUTHOR_KEY,
            load,
        )
    return mart.read()


def add_to_monthly_health(
    warehouse: Warehouse, load_no: int, raw_pull_requests: DataFrame
) -> DataFrame:
    """Merge one load into ``monthly_health``, partitioned by ``closed_month``, and return the mart.

    Only affected partitions are read and rewritten, with ``written_by_load`` set to ``load_no``.
    Rows with a missing or unparseable ``closed_at`` go to the 'unknown' partition.
    """
    mart = warehouse.table("monthly_health")
    batch_id = f"load-{load_no}"
    if not mart.has_batch(batch_id):
        month = substring_index(utc_date("closed_at").cast("string"), "-", 2)
        totals = (
            stage_pull_requests(raw_pull_requests)
            .withColumn("closed_month", coalesce(month, lit("unknown")))
            .groupBy(*MONTH_KEY)
            .agg(*merge_counts(), *partial_mean_aggregates("cycle_time_hours"))
        )
        if mart.exists():
            totals = checkpoint(totals)
            affected_months = [
                month for (month,) in totals.select("closed_month").distinct().collect()
            ]
            existing = mart.read().filter(col("closed_month").isin(affected_months))
            totals = sum_by_keys(
                union_by_name(totals, existing.select(*totals.columns)), MONTH_KEY
            )
        derived_columns = {
            "avg_pr_cycle_time_hours": mean_from_partials("cycle_time_hours"),
            "written_by_load": lit(load_no).cast("long"),
        }
        mart.replace_partitions(
            totals.withColumns(derived_columns), "closed_month", batch_id
        )
    return mart.read().select(
        *MONTH_KEY,
        "total_prs",
        "merged_prs",
        "avg_pr_cycle_time_hours",
        "written_by_load",
    )


def update_developer_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, load: str
) -> DataFrame:
    """Merge the raw rows in ``data_dir`` into the stored developer mart as a named load."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("raw_pull_requests", "raw_issues")
    )
    return add_to_developer_mart(Warehouse(spark, out_dir), load, *tables)


def update_monthly_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, load_no: int
) -> DataFrame:
    """Merge the raw pull requests in ``data_dir`` into the monthly mart as a numbered load."""
    raw_pull_requests = read_table(spark, data_dir, "raw_pull_requests")
    return add_to_monthly_health(Warehouse(spark, out_dir), load_no, raw_pull_requests)
