"""Issue resolution statistics and open issue counts by label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    explode_outer,
)

from shipgauge.functions.text import split_labels
from shipgauge.functions.times import MICROS_PER_HOUR, elapsed_micros, parse_time
from shipgauge.models.marts import RESOLUTION_TARGET_HOURS, resolution_statistics
from shipgauge.models.staging import read_issues
from shipgauge.models.versions import get_latest_versions, exclude_pull_requests
from shipgauge.sources.tables import read_table


def resolution_stats_by_label(issues: DataFrame) -> DataFrame:
    """Compute resolution statistics per repository and label, counting an issue once per label.

    Labels are staged as one delimited string, so a label containing the delimiter is split in two.
    """
    exploded_issues = issues.withColumn("label", explode(split_labels("labels")))
    return exploded_issues.groupBy("repo", "label").agg(*resolution_statistics())


def count_open_issues_by_label(issue_updates: DataFrame) -> DataFrame:
    """Count open issues per repository and label as of the latest ``received_at``.

    Unlabelled issues are grouped under a null label.
    """
    latest_issues = get_latest_versions(
        issue_updates, "issue_number", "state", "labels", "created_at", "pull_request"
    )
    as_of = issue_updates.agg(F.max("received_at")).scalar()
    label = explode_outer(array_distinct(array_compact("labels.name")))
    is_overdue = (
        elapsed_micros("created_at", as_of) > RESOLUTION_TARGET_HOURS * MICROS_PER_HOUR
    )
    return (
        exclude_pull_requests(latest_issues)
        .filter(col("state") == "open")
        .withColumn("created_at", parse_time("created_at"))
        .select("repo", label.alias("label"), "created_at", is_overdue.alias("overdue"))
        .groupBy("repo", "label")
        .agg(
            count("*").alias("open_issues"),
            F.min("created_at").alias("oldest_created_at"),
            count_if("overdue").alias("older_than_48h"),
        )
    )


def issue_resolution_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute issue resolution times per repository and label."""
    return resolution_stats_by_label(read_issues(spark, data_dir))


def open_issues_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and earliest creation time of open issues per repository and label."""
    return count_open_issues_by_label(read_table(spark, data_dir, "issue_updates"))
