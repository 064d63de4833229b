"""Audit API fetches and preview the changes that loading them would make."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    least,
    lit,
    max_by,
    when,
)

from shipgauge.functions.json import parse_array
from shipgauge.functions.numbers import sum_or_zero
from shipgauge.ingest.fetch import read_fetch
from shipgauge.ingest.pages import (
    FEED_KEY,
    HTTP_RATE_LIMITED,
    PAGE_KEY,
    is_before_first_empty_page,
    is_ok,
    with_first_empty_page,
)
from shipgauge.ingest.records import PULLS
from shipgauge.operators.totals import sum_by_keys, union_by_name
from shipgauge.runtime import checkpoint
from shipgauge.sources.schemas import PULL_REQUEST_COUNTS, PULL_REQUEST_KEY
from shipgauge.sources.tables import read_table

COMPARED_COLUMNS = ("state", "merged_at", "closed_at", *PULL_REQUEST_COUNTS)


def audit_responses(responses: DataFrame) -> DataFrame:
    """Count failed attempts, unusable pages and lost records per repository and feed."""
    is_rate_limited = col("http_status").eqNullSafe(HTTP_RATE_LIMITED)
    attempts = responses.select(
        *PAGE_KEY,
        "http_status",
        when(is_ok(), col("response_id")).alias("answer_id"),
        when(is_ok(), array_size(parse_array("body"))).alias("records"),
    )
    pages = attempts.groupBy(*PAGE_KEY).agg(
        count("*").alias("responses"),
        count_if(is_rate_limited).alias("rate_limited"),
        count_if(~is_rate_limited & ~is_ok()).alias("failed"),
        bool_or(is_ok()).alias("answered"),
        max_by("records", "answer_id").alias("records"),
    )
    record_count = col("records")
    has_ok_response = col("answered")
    page_stats = with_first_empty_page(
        checkpoint(pages.withColumn("is_empty", record_count == 0))
    )
    return page_stats.groupBy(*FEED_KEY).agg(
        *[F.sum(name).alias(name) for name in ("responses", "rate_limited", "failed")],
        count_if(~has_ok_response).alias("unanswered_pages"),
        count_if(has_ok_response & record_count.isNull()).alias("unreadable_pages"),
        F.min("first_empty_page").alias("first_empty_page"),
        sum_or_zero(when(is_before_first_empty_page(), record_count)).alias(
            "records_read"
        ),
        sum_or_zero(when(~is_before_first_empty_page(), record_count)).alias(
            "records_after_stop"
        ),
    )


def compare_pull_requests(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two raw tables, returning each pull request's row counts and ``change_type``.

    A pull request is 'same' when both tables hold the same set of ``COMPARED_COLUMNS`` values for
    it. The tables are unioned and aggregated instead of joined, so duplicate rows do not fan out.
    """
    keys = PULL_REQUEST_KEY
    unioned = union_by_name(
        old_df.withColumn("old_rows", lit(1)), new_df.withColumn("new_rows", lit(1))
    )
    value_counts = sum_by_keys(
        unioned.dropna(subset="pr_number").select(
            *keys, *COMPARED_COLUMNS, "old_rows", "new_rows"
        ),
        [*keys, *COMPARED_COLUMNS],
    )
    old_count = F.sum("old_rows")
    new_count = F.sum("new_rows")
    change_type = (
        when(old_count == 0, "added")
        .when(new_count == 0, "dropped")
        .when(bool_and(least("old_rows", "new_rows") > 0), "same")
        .otherwise("changed")
    )
    return value_counts.groupBy(*keys).agg(
        old_count.alias("old_rows"),
        new_count.alias("new_rows"),
        change_type.alias("change_type"),
    )


def page_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rate limits, failures, unparseable pages and records after the first empty page."""
    return audit_responses(read_table(spark, data_dir, "api_pages"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which pull requests loading the landed pages would add, drop or change."""
    fetched = read_fetch(spark, data_dir, PULLS).rows()
    return compare_pull_requests(
        read_table(spark, data_dir, "raw_pull_requests"), fetched
    )
