"""Datasets for the five dashboard panels, each ranked by ``place``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, lit

from shipgauge.models.build import Marts, read_marts
from shipgauge.operators.ranking import rank_all
from shipgauge.operators.totals import union_by_name
from shipgauge.reports.rankings import leaderboard, scorecards
from shipgauge.runtime import map_concurrently
from shipgauge.sources.warehouse import Warehouse

# Primary metric for each panel.
PANEL_METRICS = {
    "scorecards": "avg_weekly_deploys",
    "cycle_time": "avg_pr_cycle_time_hours",
    "resolution_time": "avg_resolution_hours",
    "merge_rate": "merge_rate",
    "contributors": "merge_rate",
}


def cycle_time_chart(repos: DataFrame) -> DataFrame:
    """Rank repositories by ascending PR cycle time; those with no merged PRs rank last."""
    metric = "avg_pr_cycle_time_hours"
    return rank_all(repos.select("repo", metric), [asc_nulls_last(metric), "repo"])


def resolution_time_chart(repos: DataFrame) -> DataFrame:
    """Rank repositories by descending issue resolution time."""
    metric = "avg_resolution_hours"
    return rank_all(repos.select("repo", metric), [desc(metric), "repo"])


def merge_rate_chart(scorecards_df: DataFrame) -> DataFrame:
    """Select merge rate, deploy frequency and PR volume, keeping the scorecard ranking."""
    return scorecards_df.select(
        "repo", "avg_weekly_deploys", "merge_rate", "total_prs", "place"
    )


def store_panels(marts: Marts, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Store each panel as ``dashboard_<panel>`` and return the stored datasets keyed by panel."""
    builders = {
        "scorecards": partial(scorecards, marts.repo_health_metrics),
        "cycle_time": partial(cycle_time_chart, marts.repo_health_metrics),
        "resolution_time": partial(resolution_time_chart, marts.repo_health_metrics),
        "contributors": partial(leaderboard, marts.developer_metrics),
    }

    def store_panel(panel: str) -> tuple[str, DataFrame]:
        return panel, warehouse.store(f"dashboard_{panel}", builders[panel]())

    panels = dict(map_concurrently(warehouse.spark, store_panel, builders))
    merge_rate_df = merge_rate_chart(panels["scorecards"])
    return {
        **panels,
        "merge_rate": warehouse.store("dashboard_merge_rate", merge_rate_df),
    }


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store both marts and the five dashboard datasets, and return each panel's ranked entries."""
    warehouse = Warehouse(spark, out_dir)
    panels = store_panels(read_marts(spark, data_dir).stored(warehouse), warehouse)
    entries = union_by_name(
        *(
            panels[panel].withColumns(
                {"panel": lit(panel), "metric_value": col(metric)}
            )
            for panel, metric in PANEL_METRICS.items()
        )
    )
    author_login = col("contributor").alias("author_login")
    return entries.select("panel", "place", "repo", author_login, "metric_value")
