"""Flatten the JSON records of the commit, pull request and issue feeds into raw rows.

Timestamps are kept as the original API strings so that malformed values can still be inspected.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, posexplode_outer, struct, when
from pyspark.sql.types import StructType

from shipgauge.functions.json import count_or_zero, is_empty_array, parse_objects
from shipgauge.functions.text import truncate_text, join_labels
from shipgauge.functions.times import elapsed_hours, format_utc_timestamp
from shipgauge.ingest.pages import PAGE_KEY, is_ok
from shipgauge.sources.schemas import PULL_REQUEST_COUNTS, TABLE_SCHEMAS

# Maximum lengths of the raw tables' text columns, in code points.
MESSAGE_WIDTH = 500
TITLE_WIDTH = 300

COMMIT_RECORD = """
    sha string, author struct<login: string>,
    commit struct<message: string, author: struct<name: string, date: string>>"""
PULL_REQUEST_RECORD = """
    number bigint, title string, state string, user struct<login: string>,
    created_at string, merged_at string, closed_at string,
    review_comments variant, commits variant, additions variant, deletions variant"""
ISSUE_RECORD = """
    number bigint, title string, state string, user struct<login: string>,
    labels array<struct<name: string>>, created_at string, closed_at string,
    comments variant, pull_request variant"""


def commit_columns() -> dict[str, Column]:
    """Map ``record`` to raw commit columns, using the author date as ``committed_at``."""
    return {
        "sha": col("record.sha"),
        "author_login": col("record.author.login"),
        "author_name": col("record.commit.author.name"),
        "message": truncate_text("record.commit.message", MESSAGE_WIDTH),
        "committed_at": col("record.commit.author.date"),
    }


def pull_request_columns() -> dict[str, Column]:
    """Map ``record`` to raw pull request columns, including the hours from creation to merge."""
    return {
        "pr_number": col("record.number"),
        **_item_columns(),
        "merged_at": col("record.merged_at"),
        "cycle_time_hours": elapsed_hours("record.created_at", "record.merged_at"),
        **{name: count_or_zero(f"record.{name}") for name in PULL_REQUEST_COUNTS},
    }


def issue_columns() -> dict[str, Column]:
    """Map ``record`` to raw issue columns.

    A record with a ``pull_request`` key is not treated as an issue, even if the value is null.
    """
    return {
        "is_row": isnotnull("position") & isnull("record.pull_request"),
        "issue_number": col("record.number"),
        **_item_columns(),
        "labels": join_labels("record.labels"),
        "resolution_hours": elapsed_hours("record.created_at", "record.closed_at"),
        "comments": count_or_zero("record.comments"),
    }


class Feed(NamedTuple):
    """An API feed with its record schema, target raw table and column mapping."""

    name: str
    schema: str
    table: str
    columns: Callable[[], dict[str, Column]]

    def flattened(self, responses: DataFrame) -> DataFrame:
        """Flatten this feed's responses to one row per record, or one row if a response has none.

        A response that failed, or whose body is not a JSON array, is preserved in ``rejected``.
        """
        records = when(is_ok(), parse_objects("body", f"struct<{self.schema}>"))
        pages = responses.filter(col("feed") == self.name).withColumn(
            "records", records
        )
        pages = pages.select(
            *PAGE_KEY,
            "response_id",
            "records",
            format_utc_timestamp("fetched_at").alias("extracted_at"),
            is_empty_array("body").alias("is_empty"),
            when(isnull("records"), struct(*responses.columns)).alias("rejected"),
        )
        exploded = pages.select(
            "*", posexplode_outer("records").alias("position", "record")
        )
        columns = {"is_row": isnotnull("position"), **self.columns()}
        return exploded.withColumns(columns).drop("records", "record")

    def rows(self, flat: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the raw table rows from the output of ``flattened``, with any ``extra_cols``."""
        table_cols = StructType.fromDDL(TABLE_SCHEMAS[self.table]).names
        return flat.filter("is_row").select(*table_cols, *extra_cols)

    @staticmethod
    def rejected(flat: DataFrame) -> DataFrame:
        """Return the responses that ``flattened`` rejected, for manual inspection."""
        return flat.filter(isnotnull("rejected")).select("rejected.*")


COMMITS = Feed("commits", COMMIT_RECORD, "raw_commits", commit_columns)
PULLS = Feed("pulls", PULL_REQUEST_RECORD, "raw_pull_requests", pull_request_columns)
ISSUES = Feed("issues", ISSUE_RECORD, "raw_issues", issue_columns)
FEEDS = (COMMITS, PULLS, ISSUES)


def _item_columns() -> dict[str, Column]:
    return {
        "title": truncate_text("record.title", TITLE_WIDTH),
        "author_login": col("record.user.login"),
        **{
            name: col(f"record.{name}") for name in ("state", "created_at", "closed_at")
        },
    }
