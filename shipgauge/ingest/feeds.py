"""Select each repository's latest items from stored history, as an API fetch would return them."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, desc

from shipgauge.functions.text import join_labels
from shipgauge.functions.times import timestamp_literal, parse_time
from shipgauge.ingest.pages import MAX_PAGES, PAGE_SIZE
from shipgauge.models.versions import get_latest_versions, exclude_pull_requests
from shipgauge.operators.ranking import top_per_group
from shipgauge.sources.tables import read_table

FEED_LIMIT = MAX_PAGES * PAGE_SIZE
DAYS_BACK = 90


def get_latest_commits(
    raw_commits: DataFrame, since: datetime, limit: int
) -> DataFrame:
    """Return each repository's latest ``limit`` commits at or after ``since``.

    Duplicates count toward the limit.
    """
    commits = raw_commits.select(
        "repo", "sha", "author_login", parse_time("committed_at").alias("committed_at")
    )
    recent = commits.filter(col("committed_at") >= timestamp_literal(since))
    order_by = [desc("committed_at"), desc("sha"), desc("author_login")]
    latest = top_per_group(recent, ["repo"], order_by, limit)
    return latest.select("repo", "place", "sha", "author_login", "committed_at")


def get_recently_updated(
    items: DataFrame, number_col: str, state: str, limit: int
) -> DataFrame:
    """Return each repository's ``limit`` most recently updated items in ``state``.

    ``items`` must contain only the latest version of each item.
    """
    order_by = [desc("updated_at"), desc(number_col)]
    return top_per_group(items.filter(col("state") == state), ["repo"], order_by, limit)


def commit_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    days_back: int = DAYS_BACK,
    limit: int = FEED_LIMIT,
) -> DataFrame:
    """Select each repository's latest commits since ``days_back`` days before ``as_of`` or now."""
    since = (as_of or datetime.now(UTC)) - timedelta(days=days_back)
    return get_latest_commits(read_table(spark, data_dir, "raw_commits"), since, limit)


def pull_request_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = "closed",
    limit: int = FEED_LIMIT,
) -> DataFrame:
    """Select each repository's most recently updated pull requests currently in ``state``."""
    updates = read_table(spark, data_dir, "pull_updates")
    latest = get_latest_versions(
        updates, "pr_number", "state", "author_login", "merged_at"
    )
    page_no = ceil(col("place") / PAGE_SIZE).alias("page_no")
    return get_recently_updated(latest, "pr_number", state, limit).select(
        "repo", "place", page_no, "pr_number", "author_login", "merged_at", "updated_at"
    )


def issue_feed(
    spark: SparkSession, data_dir: str, *, limit: int = FEED_LIMIT
) -> DataFrame:
    """Select each repository's most recently updated closed issues, excluding pull requests.

    Pull requests count toward the limit before they are dropped, as in the API's issue feed.
    """
    updates = read_table(spark, data_dir, "issue_updates")
    latest = get_latest_versions(
        updates, "issue_number", "state", "author_login", "labels", "pull_request"
    )
    labels = join_labels("labels").alias("labels")
    return exclude_pull_requests(
        get_recently_updated(latest, "issue_number", "closed", limit)
    ).select("repo", "place", "issue_number", "author_login", labels, "updated_at")
