"""Deploy frequency by calendar week and target branch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from shipgauge.functions.numbers import sum_or_zero
from shipgauge.functions.times import epoch_day, epoch_week, parse_time, week_start
from shipgauge.models.marts import DEPLOY_WEEKS, weekly_deploys
from shipgauge.models.staging import read_pull_requests
from shipgauge.models.versions import get_latest_versions
from shipgauge.operators.joins import broadcast_or_salted_join
from shipgauge.sources.tables import read_table


def merges_by_branch(pull_updates: DataFrame, tracked: DataFrame) -> DataFrame:
    """Count default-branch merges, other merges and deploy days per tracked repository and week."""
    latest_prs = get_latest_versions(pull_updates, "pr_number", "base_ref", "merged_at")
    merges = latest_prs.withColumn("merged_at", parse_time("merged_at")).dropna(
        subset="merged_at"
    )
    week = epoch_week("merged_at").alias("week")
    day = epoch_day("merged_at").alias("day")
    daily_counts = merges.groupBy("repo", "base_ref", week, day).count()
    tracked_counts = broadcast_or_salted_join(daily_counts, tracked, ["repo"], "inner")
    is_default_branch = coalesce(col("base_ref") == col("default_branch"), lit(False))
    return tracked_counts.groupBy("repo", week_start("week").alias("week_start")).agg(
        sum_or_zero(when(is_default_branch, col("count"))).alias("merges_to_main"),
        sum_or_zero(when(~is_default_branch, col("count"))).alias("other_merges"),
        count_distinct(when(is_default_branch, col("day"))).alias("deploy_days"),
    )


def rolling_merge_counts(pull_requests: DataFrame) -> DataFrame:
    """Compute rolling 12-week merge counts for each week from a repository's first to last merge.

    Merges are pre-aggregated by week, so each window partition holds one row per calendar week.
    """
    week_window = Window.partitionBy("repo").orderBy("week")
    active_weeks = (
        pull_requests.filter("is_merged")
        .groupBy("repo", "pr_number")
        .agg(F.min("merged_at").alias("merged_at"))
        .dropna()
        .groupBy("repo", epoch_week("merged_at").alias("week"))
        .count()
        .withColumn("until", coalesce(lead("week").over(week_window) - 1, "week"))
    )
    gap_filled_weeks = active_weeks.select(
        "repo",
        "count",
        posexplode(sequence("week", "until")).alias("quiet_for", "week"),
    ).withColumn("merges", when(col("quiet_for") == 0, col("count")).otherwise(0))
    rolling_sum = F.sum("merges").over(week_window.rowsBetween(1 - DEPLOY_WEEKS, 0))
    return gap_filled_weeks.select(
        "repo",
        week_start("week").alias("week_start"),
        "merges",
        rolling_sum.alias("merges_12w"),
    ).select("*", weekly_deploys("merges_12w"))


def weekly_merges_to_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deploys (merges into the default branch) per repository and calendar week."""
    tracked = read_table(spark, data_dir, "tracked_repos")
    return merges_by_branch(read_table(spark, data_dir, "pull_updates"), tracked)


def rolling_deploy_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deploy frequency over a rolling 12-week window, including weeks without merges."""
    return rolling_merge_counts(read_pull_requests(spark, data_dir))
