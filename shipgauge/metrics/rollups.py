"""Cross-repository activity rollups: per contributor, per owner and overall."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct

from shipgauge.functions.numbers import (
    mean_from_partials,
    partial_mean_aggregates,
    sum_or_zero,
)
from shipgauge.functions.text import repo_owner
from shipgauge.models.activity import ACTIVITY_COUNTS, activity_by_author
from shipgauge.models.marts import AUTHOR_KEY, merge_counts
from shipgauge.models.staging import (
    StagedTables,
    read_issues,
    read_pull_requests,
    read_staged,
)
from shipgauge.operators.totals import union_by_name


def contributors(staged: StagedTables) -> DataFrame:
    """Return each login's commit, pull request and issue totals and its most active repository."""
    activity_count = col("total_commits") + col("total_prs") + col("total_issues")
    return (
        activity_by_author(staged)
        .filter(col("author_login").isNotNull())
        .withColumn("standing", struct(-activity_count, "repo"))
        .groupBy("author_login")
        .agg(
            count("*").alias("repos"),
            *[F.sum(name).alias(name) for name in ACTIVITY_COUNTS],
            F.min("first_active_at").alias("first_active_at"),
            F.max("last_active_at").alias("last_active_at"),
            F.min("standing")["repo"].alias("main_repo"),
        )
    )


def health_by_owner(pull_requests: DataFrame, issues: DataFrame) -> DataFrame:
    """Aggregate health metrics at ``scope`` 'owner' and 'all'.

    Means are computed over individual rows, not over per-repository means.
    """
    partials = union_by_name(
        pull_requests.groupBy(*AUTHOR_KEY).agg(
            *merge_counts(), *partial_mean_aggregates("cycle_time_hours")
        ),
        issues.groupBy("repo").agg(
            count("*").alias("total_issues"),
            *partial_mean_aggregates("resolution_hours"),
        ),
    )
    agg_exprs = [
        count_distinct("repo").alias("repos"),
        count_distinct("author_login").alias("pr_authors"),
        *[
            sum_or_zero(name).alias(name)
            for name in partials.columns
            if name not in AUTHOR_KEY
        ],
    ]
    by_owner = partials.groupBy(repo_owner("repo").alias("owner"))
    owner_totals = by_owner.agg(lit("owner").alias("scope"), *agg_exprs)
    grand_totals = partials.agg(
        lit("").alias("owner"), lit("all").alias("scope"), *agg_exprs
    )
    return owner_totals.unionByName(grand_totals).select(
        "scope",
        "owner",
        "repos",
        "pr_authors",
        "total_prs",
        "merged_prs",
        "total_issues",
        mean_from_partials("cycle_time_hours").alias("avg_pr_cycle_time_hours"),
        mean_from_partials("resolution_hours").alias("avg_resolution_hours"),
    )


def contributor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every contributor, including those with only commits or issues, whom the marts omit."""
    return contributors(read_staged(spark, data_dir))


def owner_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up repository health metrics per owner and overall."""
    return health_by_owner(
        read_pull_requests(spark, data_dir), read_issues(spark, data_dir)
    )
