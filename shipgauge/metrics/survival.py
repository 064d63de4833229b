"""Survival analysis of time to close for pull requests and issues.

Mean time to close covers only closed items, so it is biased low for repositories that leave hard
items open. Kaplan-Meier curves instead treat open items as right-censored observations.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    lit,
    product,
    when,
)

from shipgauge.functions.times import (
    MICROS_PER_DAY,
    elapsed_micros,
    timestamp_literal,
    parse_time,
)
from shipgauge.models.versions import exclude_pull_requests
from shipgauge.operators.totals import union_by_name
from shipgauge.sources.tables import read_table

CURVE_KEY = ["kind", "repo"]


def compute_survival_curves(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate the share of items still open after each age at which an item closed.

    ``observations`` may have multiple rows per ``kind``, ``repo`` and ``number``, with string
    timestamps. The window functions run over one row per day of age, regardless of how many items
    a repository has.
    """

    def min_timestamp_as_of(column: str) -> Column:
        earliest = F.min(parse_time(column))
        return when(earliest <= timestamp_literal(as_of), earliest).alias(column)

    by_item = observations.dropna(subset="number").groupBy(*CURVE_KEY, "number")
    items = by_item.agg(
        min_timestamp_as_of("created_at"), min_timestamp_as_of("closed_at")
    )
    open_micros = elapsed_micros(
        "created_at", coalesce("closed_at", timestamp_literal(as_of))
    )
    age_days = call_function("div", open_micros, lit(MICROS_PER_DAY)).alias("age_days")
    by_age = items.filter(open_micros >= 0).groupBy(*CURVE_KEY, age_days)
    counts = by_age.agg(
        count("*").alias("items"), count("closed_at").alias("closed_items")
    )

    window = Window.partitionBy(*CURVE_KEY)
    at_risk = F.sum("items").over(window.orderBy(desc("age_days"))).alias("at_risk")
    steps = counts.select(*CURVE_KEY, "age_days", at_risk, "closed_items").filter(
        "closed_items > 0"
    )
    survival = 1 - col("closed_items") / col("at_risk")
    return steps.withColumn(
        "open_share", product(survival).over(window.orderBy("age_days"))
    )


def time_to_close_curves(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Estimate how long each repository's pull requests and issues stay open, up to ``as_of``."""

    def read_observations(table_name: str, kind: str, number_column: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        df = exclude_pull_requests(df) if table_name == "issue_updates" else df
        normalized = df.withColumns({"kind": lit(kind), "number": col(number_column)})
        return normalized.select(*CURVE_KEY, "number", "created_at", "closed_at")

    observations = union_by_name(
        read_observations("raw_pull_requests", "pull_request", "pr_number"),
        read_observations("pull_updates", "pull_request", "pr_number"),
        read_observations("raw_issues", "issue", "issue_number"),
        read_observations("issue_updates", "issue", "issue_number"),
    )
    return compute_survival_curves(observations, as_of or datetime.now(UTC))
