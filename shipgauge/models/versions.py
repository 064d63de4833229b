"""Deduplicate the update tables to the latest version of each item.

Each update is a full snapshot of an item after a change. Updates can arrive late, duplicated or out
of order, so the latest is the one with the greatest ``updated_at`` (nulls lowest), with ties broken
by ``update_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shipgauge.operators.latest import get_latest_rows

VERSION_ORDER = ["updated_at", "update_id"]


def get_latest_versions(
    updates: DataFrame, id_column: str, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return the latest update per repository and non-null ``id_column``, in batch or streaming.

    Only the keys, version columns and ``columns`` are shuffled; ``columns`` may include
    ``author_login``.
    """
    keys = ["repo", id_column]
    versions = (
        updates.filter(col(id_column).isNotNull())
        .withColumn("author_login", col("author.login"))
        .select(*keys, *VERSION_ORDER, *columns)
    )
    return get_latest_rows(versions, keys, VERSION_ORDER, **aggregates)


def exclude_pull_requests(issue_updates: DataFrame) -> DataFrame:
    """Filter out pull requests, which also appear in the issue feed."""
    return issue_updates.filter(col("pull_request").isNull())
