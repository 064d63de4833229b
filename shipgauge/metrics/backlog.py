"""Counts of open pull requests and issues at the start of each week."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from shipgauge.functions.times import (
    MICROS_PER_DAY,
    epoch_week,
    timestamp_literal,
    week_start,
)
from shipgauge.models.staging import read_issues, read_pull_requests
from shipgauge.operators.totals import union_by_name


def count_open_items_per_week(
    pull_requests: DataFrame, issues: DataFrame, as_of: datetime
) -> DataFrame:
    """Return open item counts and the oldest item's age per repository and Sunday at 00:00 UTC.

    To avoid exploding items into one row per open week, each emits +1 on its first open Sunday and
    -1 on the Sunday after its last. A running sum of these deltas per repository gives the backlog.
    """
    intervals = union_by_name(
        _open_spans(pull_requests, "pr_number", as_of).withColumn("is_pr", lit(1)),
        _open_spans(issues, "issue_number", as_of).withColumn("is_pr", lit(0)),
    )
    events = array(
        struct(col("first_week").alias("week"), lit(1).alias("change")),
        struct(col("end_week").alias("week"), lit(-1).alias("change")),
    )
    delta, is_pr = col("change"), col("is_pr")
    weekly_deltas = (
        intervals.select("repo", "is_pr", "opened_at", inline(events))
        .groupBy("repo", "week")
        .agg(
            F.sum(delta * is_pr).alias("prs"),
            F.sum(delta * (1 - is_pr)).alias("issues"),
            F.min(when(delta < 0, col("opened_at"))).alias("oldest_leaving"),
        )
    )

    week_window = Window.partitionBy("repo").orderBy("week")
    later_weeks_window = week_window.orderBy(desc("week")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    backlog_intervals = weekly_deltas.select(
        "repo",
        "week",
        (lead("week").over(week_window) - 1).alias("until"),
        F.sum("prs").over(week_window).alias("open_prs"),
        F.sum("issues").over(week_window).alias("open_issues"),
        # If the backlog is non-empty, the oldest item whose interval ends later is already open.
        F.min("oldest_leaving").over(later_weeks_window).alias("oldest"),
    ).filter("open_prs + open_issues > 0")

    weekly_backlog = backlog_intervals.withColumn(
        "week", explode(sequence("week", "until"))
    )
    week_start_date = week_start("week")
    age_micros = unix_date(week_start_date) * MICROS_PER_DAY - unix_micros("oldest")
    return weekly_backlog.select(
        "repo",
        week_start_date.alias("week_start"),
        "open_prs",
        "open_issues",
        call_function("div", age_micros, lit(MICROS_PER_DAY)).alias("oldest_open_days"),
    )


def weekly_open_backlog(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Reconstruct each repository's backlog for every Sunday up to ``as_of`` (default: now)."""
    as_of = as_of or datetime.now(UTC)
    return count_open_items_per_week(
        read_pull_requests(spark, data_dir), read_issues(spark, data_dir), as_of
    )


def _open_spans(items: DataFrame, number_col: str, as_of: datetime) -> DataFrame:
    """Return the half-open interval ``[first_week, end_week)`` of each item open on any Sunday."""
    lifecycles = items.groupBy("repo", number_col).agg(
        F.min("created_at").alias("opened_at"), F.max("closed_at").alias("closed_at")
    )
    return lifecycles.select(
        "repo",
        "opened_at",
        _first_week_on_or_after("opened_at").alias("first_week"),
        least(
            _first_week_on_or_after("closed_at"),
            epoch_week(timestamp_literal(as_of)) + 1,
        ).alias("end_week"),
    ).filter("first_week < end_week")


def _first_week_on_or_after(timestamp_col: str) -> Column:
    """Return the first epoch week that starts at or after the timestamp."""
    return epoch_week(timestamp_micros(unix_micros(timestamp_col) - 1)) + 1
