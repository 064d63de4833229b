"""Propagate updates through the stored raw tables to both marts."""

from pyspark.sql import DataFrame, SparkSession

from shipgauge.incremental.upserts import (
    apply_changes,
    issue_changes,
    pull_request_changes,
)
from shipgauge.models.build import Marts, read_marts
from shipgauge.models.staging import stage_issues, stage_pull_requests
from shipgauge.operators.totals import union_by_name
from shipgauge.runtime import map_concurrently, temporary_table
from shipgauge.sources.tables import read_table, get_or_seed_table
from shipgauge.sources.warehouse import Warehouse

RAW_TABLES = ("raw_pull_requests", "raw_issues")


def seed_models(warehouse: Warehouse, data_dir: str) -> None:
    """Seed any missing raw tables from ``data_dir`` and build the marts if they do not exist."""
    spark = warehouse.spark
    map_concurrently(
        spark, lambda name: get_or_seed_table(warehouse, data_dir, name), RAW_TABLES
    )
    if Marts.load(warehouse) is None:
        read_marts(spark, warehouse.root).stored(warehouse)


def apply_updates(
    warehouse: Warehouse, pull_updates: DataFrame, issue_updates: DataFrame
) -> Marts:
    """Apply a batch to the raw tables, rebuild affected repos' mart rows and return both marts.

    The marts record the raw table versions they were built from, so replaying a batch is a no-op.
    To recover from an interrupted batch, reapply it before applying the next one.
    """
    spark = warehouse.spark
    changes = pull_request_changes(pull_updates), issue_changes(issue_updates)
    map_concurrently(
        spark, lambda pair: apply_changes(warehouse, *pair), zip(RAW_TABLES, changes)
    )

    raw_tables = [warehouse.table(name) for name in RAW_TABLES]
    batch_id = "-".join(
        ["raw", *(str(table.manifest().number) for table in raw_tables)]
    )
    repos = union_by_name(
        pull_updates.select("repo"), issue_updates.select("repo")
    ).distinct()
    with temporary_table(repos) as affected_repos:
        pull_requests, issues = (
            table.read_matching(affected_repos) for table in raw_tables
        )
        rebuilt = Marts.of(stage_pull_requests(pull_requests), stage_issues(issues))

        def write_mart(name: str) -> None:
            warehouse.table(name).replace_keys(
                affected_repos, getattr(rebuilt, name), batch_id
            )

        map_concurrently(spark, write_mart, Marts._fields)
    return Marts.load(warehouse)


def update_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the updates in ``data_dir`` to the stored raw tables and marts; return repo health."""
    warehouse = Warehouse(spark, out_dir)
    seed_models(warehouse, data_dir)
    updates = (
        read_table(spark, data_dir, name) for name in ("pull_updates", "issue_updates")
    )
    return apply_updates(warehouse, *updates).repo_health_metrics
