"""Approximate metrics from bounded-size sketches, for when exact results need too large a shuffle.

Distinct counts use theta sketches: unlike HyperLogLog's, their estimate depends only on the set of
logins, not on row order or partitioning. With 2**14 entries they are exact up to 16,384 logins and
have a standard error of 0.8% beyond that.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    date_add,
    explode,
    inline,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from shipgauge.functions.numbers import finite
from shipgauge.functions.text import repo_owner
from shipgauge.models.staging import read_commits, read_issues, read_pull_requests
from shipgauge.operators.percentiles import approx_percentiles
from shipgauge.operators.totals import group_by_salted_keys, union_by_name
from shipgauge.runtime import checkpoint_to_parquet
from shipgauge.sources.warehouse import Warehouse

THETA_LG_NOM_ENTRIES = 14
WEEK_DAYS = 7
QUARTER_DAYS = 90
PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
# At this sketch size, a percentile's normalized rank error rarely exceeds 0.15%.
PERCENTILE_SKETCH_SIZE = 2048
# Logins tracked by the frequent-items sketch; count error is at most 0.03% of all commits.
MAX_TRACKED_LOGINS = 10_000


def build_monthly_sketches(commits: DataFrame) -> DataFrame:
    """Return the commit row count and a committer ``sketch`` per repository and month."""
    monthly = commits.withColumn("month_start", trunc("commit_date", "month"))
    return _build_sketches(monthly, "repo", "month_start")


def estimate_contributors_by_scope(sketches: DataFrame) -> DataFrame:
    """Merge ``build_monthly_sketches`` output into estimates per repository, owner and overall."""

    def roll_up(df: DataFrame, scope: str, scope_name: Column) -> DataFrame:
        return df.groupBy(scope_name.alias("scope_name"), "month_start").agg(
            lit(scope).alias("scope"),
            F.sum("commit_rows").alias("commit_rows"),
            _sketch_union_agg(),
        )

    repos = sketches.withColumn("scope", lit("repo")).withColumnRenamed(
        "repo", "scope_name"
    )
    owners = roll_up(sketches, "owner", repo_owner("repo"))
    return union_by_name(repos, owners, roll_up(owners, "all", lit(""))).select(
        "scope",
        "scope_name",
        "month_start",
        "commit_rows",
        theta_sketch_estimate("sketch").alias("contributors"),
    )


def estimate_rolling_contributors(commits: DataFrame) -> DataFrame:
    """Estimate distinct committers over the trailing week and quarter for each date with commits.

    Commits are read once into daily sketches. Seven daily sketches form a trailing week and
    thirteen weekly sketches form a quarter. The two oldest weeks overlap by a day, which is safe
    because a sketch union does not double-count.
    """
    daily = checkpoint_to_parquet(_build_sketches(commits, "commit_date"))
    weekly = checkpoint_to_parquet(_union_trailing_sketches(daily, range(WEEK_DAYS)))
    max_offset = QUARTER_DAYS - WEEK_DAYS
    quarterly = _union_trailing_sketches(
        weekly, [*range(0, max_offset, WEEK_DAYS), max_offset]
    )
    result = daily.select("commit_date", "commit_rows")
    for window_days, sketches in ((WEEK_DAYS, weekly), (QUARTER_DAYS, quarterly)):
        estimate = theta_sketch_estimate("sketch").alias(f"contributors_{window_days}d")
        result = result.join(sketches.select("commit_date", estimate), "commit_date")
    return result


def estimate_duration_percentiles(
    pull_requests: DataFrame, issues: DataFrame
) -> DataFrame:
    """Estimate ``PERCENTILES`` of cycle and resolution times, per repository and overall."""

    def select_durations(df: DataFrame, metric: str, hours_column: str) -> DataFrame:
        return df.select(
            lit(metric).alias("metric"), "repo", finite(hours_column).alias("hours")
        )

    durations = union_by_name(
        select_durations(pull_requests, "cycle_time", "cycle_time_hours"),
        select_durations(issues, "resolution_time", "resolution_hours"),
    ).dropna(subset="hours")
    scopes = create_map(lit("repo"), "repo", lit("all"), lit(""))
    scoped = durations.select("metric", explode(scopes).alias("scope", "repo"), "hours")
    keys = ["metric", "scope", "repo"]
    estimates = approx_percentiles(
        scoped, keys, "hours", PERCENTILES, PERCENTILE_SKETCH_SIZE
    )
    return estimates.select(*keys, "value_count", *PERCENTILES)


def find_heavy_committers(commits: DataFrame, share: float) -> DataFrame:
    """Return every login with at least ``share`` of commit rows, and possibly some just below it.

    Uses a single pass with a frequent-items sketch; rows are never shuffled by login.
    """
    min_share = 0.9 * share
    k = math.ceil(1 / min_share)
    capacity = lit(max(MAX_TRACKED_LOGINS, 40 * k))
    partial_sketches = group_by_salted_keys(
        commits.filter(col("author_login").isNotNull())
    ).agg(
        call_function("approx_top_k_accumulate", col("author_login"), capacity).alias(
            "sketch"
        ),
        count("*").alias("commit_rows"),
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), capacity)
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(k))
    # Group by a constant because an ungrouped sketch merge fails on an empty partition.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(top_k.alias("leaders"), F.sum("commit_rows").alias("total_commits"))
        .select(
            inline("leaders").alias("author_login", "estimated_commits"),
            "total_commits",
        )
        .filter(col("estimated_commits") >= min_share * col("total_commits"))
    )


def approx_active_contributors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate monthly committers per repository, owner and overall, from stored sketches."""
    sketches = build_monthly_sketches(read_commits(spark, data_dir))
    return estimate_contributors_by_scope(
        Warehouse(spark, out_dir).store("committer_sketches", sketches)
    )


def approx_rolling_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct committers over the trailing 7 and 90 days for each date with commits."""
    return estimate_rolling_contributors(read_commits(spark, data_dir))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail cycle and resolution times, per repository and overall."""
    return estimate_duration_percentiles(
        read_pull_requests(spark, data_dir), read_issues(spark, data_dir)
    )


def approx_heavy_committers(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find the accounts, usually bots, that make a large share of all commits."""
    return find_heavy_committers(read_commits(spark, data_dir), share)


def _build_sketches(commits: DataFrame, *keys: str) -> DataFrame:
    """Aggregate a row count and a sketch of non-null logins per combination of non-null keys."""
    # Hash the logins first because the sketch ignores empty strings.
    sketch = theta_sketch_agg(xxhash64("author_login"), THETA_LG_NOM_ENTRIES)
    return (
        group_by_salted_keys(commits.filter(col("author_login").isNotNull()), *keys)
        .agg(count("commit_date").alias("commit_rows"), sketch.alias("sketch"))
        .groupBy(*keys)
        .agg(F.sum("commit_rows").alias("commit_rows"), _sketch_union_agg())
        .filter("commit_rows > 0")
    )


def _union_trailing_sketches(
    sketches: DataFrame, days_back: Iterable[int]
) -> DataFrame:
    """For each date, union the sketches at each of the ``days_back`` offsets before it."""
    return (
        sketches.select("*", explode(lit(list(days_back))).alias("age"))
        .groupBy(date_add("commit_date", "age").alias("commit_date"))
        .agg(_sketch_union_agg())
    )


def _sketch_union_agg() -> Column:
    return theta_union_agg("sketch", THETA_LG_NOM_ENTRIES).alias("sketch")
