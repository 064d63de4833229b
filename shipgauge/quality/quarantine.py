"""Split the raw tables into clean and quarantined rows, recording the quarantine reasons."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, isnotnull, isnull, when

from shipgauge.functions.times import parse_time
from shipgauge.operators.joins import broadcast_or_salted_join
from shipgauge.operators.totals import union_by_name
from shipgauge.quality.checks import is_negative, is_not_one_of
from shipgauge.quality.validation import ISSUE_STATES, PULL_REQUEST_STATES
from shipgauge.runtime import map_concurrently, checkpoint_to_parquet
from shipgauge.sources.tables import select_item_keys, read_table
from shipgauge.sources.warehouse import Warehouse


def screen_commits(raw: DataFrame, tracked: DataFrame) -> DataFrame:
    """Add quarantine ``reasons`` to raw commits. Every row of a duplicated SHA is flagged."""
    duplicate_shas = (
        raw.groupBy("sha").agg(count("*").alias("_copies")).filter("_copies > 1")
    )
    repo_counts = raw.groupBy("repo").agg(count("*").alias("_untracked_rows"))
    untracked = repo_counts.join(tracked, "repo", "left_anti")
    flagged_df = broadcast_or_salted_join(
        raw, checkpoint_to_parquet(untracked), ["repo"], size_column="_untracked_rows"
    )
    flagged_df = broadcast_or_salted_join(
        flagged_df,
        checkpoint_to_parquet(duplicate_shas),
        ["sha"],
        size_column="_copies",
    )
    violations = {
        "no_key": isnull("sha"),
        "repeated_sha": isnotnull("_copies"),
        "unknown_repo": isnotnull("_untracked_rows"),
        "bad_time": parse_time("committed_at").isNull(),
    }
    return flagged_df.select(*raw.columns, _quarantine_reasons(violations))


def screen_pull_requests(raw: DataFrame) -> DataFrame:
    """Add quarantine ``reasons`` to raw pull requests."""
    violations = {
        "no_key": isnull("pr_number"),
        "bad_time": _is_malformed_timestamp("created_at")
        | _is_malformed_timestamp("merged_at")
        | _is_malformed_timestamp("closed_at"),
        "bad_state": is_not_one_of("state", PULL_REQUEST_STATES),
        "negative_value": is_negative("cycle_time_hours", "review_comments", "commits"),
    }
    return raw.select("*", _quarantine_reasons(violations))


def screen_issues(raw: DataFrame) -> DataFrame:
    """Add quarantine ``reasons`` to raw issues."""
    violations = {
        "no_key": isnull("issue_number"),
        "bad_time": _is_malformed_timestamp("created_at")
        | _is_malformed_timestamp("closed_at"),
        "bad_state": is_not_one_of("state", ISSUE_STATES),
        "negative_value": is_negative("resolution_hours", "comments"),
    }
    return raw.select("*", _quarantine_reasons(violations))


def read_clean_rows(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read the rows that passed the latest quarantine run, with the raw table's columns."""
    screened_df = warehouse.table(f"screened_{table_name}").read()
    return screened_df.filter(col("verdict") == "clean").drop("verdict", "reasons")


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine raw rows that violate a row-level rule, and return their keys and reasons.

    Each table is written in full, in a single write, to the 'clean' and 'quarantined' partitions of
    ``screened_<table>``.
    """
    warehouse = Warehouse(spark, out_dir)
    tracked = read_table(spark, data_dir, "tracked_repos")
    validators = {
        "raw_commits": partial(screen_commits, tracked=tracked),
        "raw_pull_requests": screen_pull_requests,
        "raw_issues": screen_issues,
    }
    status = when(col("reasons") == "", "clean").otherwise("quarantined")

    def quarantine_table_rows(table_name: str) -> DataFrame:
        screened_df = validators[table_name](read_table(spark, data_dir, table_name))
        table = warehouse.table(f"screened_{table_name}")
        table.replace(
            screened_df.withColumn("verdict", status), partition_by=["verdict"]
        )
        quarantined_df = table.read().filter(col("verdict") == "quarantined")
        return select_item_keys(table_name, quarantined_df, "extracted_at", "reasons")

    return union_by_name(*map_concurrently(spark, quarantine_table_rows, validators))


def _is_malformed_timestamp(column: str) -> Column:
    return isnotnull(column) & parse_time(column).isNull()


def _quarantine_reasons(violations: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of a row's violations, or an empty string if it has none."""
    reasons = [when(condition, reason) for reason, condition in violations.items()]
    return concat_ws(",", *reasons).alias("reasons")
