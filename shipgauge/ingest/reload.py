"""Reload only the repositories whose fetch has no missing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from shipgauge.ingest.fetch import Fetch, read_fetch_briefly
from shipgauge.ingest.pages import select_response_per_page, with_first_empty_page
from shipgauge.ingest.records import FEEDS, Feed
from shipgauge.operators.joins import broadcast_or_salted_join
from shipgauge.operators.totals import union_by_name
from shipgauge.runtime import map_concurrently, checkpoint_to_parquet
from shipgauge.sources.tables import read_table, get_or_seed_table
from shipgauge.sources.warehouse import Warehouse


def find_missing_pages(fetch: Fetch, attempts: DataFrame) -> DataFrame:
    """Return ``missing_pages`` and ``first_missing_page`` for each tracked repository.

    A feed is expected to have a readable response for every page through its first empty page. If
    no page is empty, the range ends at the highest page in ``attempts``, defaulting to page 1.
    """
    readable = with_first_empty_page(
        select_response_per_page(fetch.responses()).filter("is_readable")
    )
    max_attempted = attempts.groupBy("repo").agg(F.max("page_no").alias("highest"))
    page_no = col("page_no")
    first_empty = col("first_empty_page")
    is_expected = (page_no >= 1) & coalesce(page_no <= first_empty, lit(True))
    pages = checkpoint_to_parquet(
        readable.select("repo", "page_no", first_empty, is_expected.alias("needed"))
    )
    page_stats = pages.groupBy("repo").agg(
        F.min(first_empty).alias("stop"), count_if("needed").alias("n")
    )

    # The first gap is either page 1 or directly follows a page that is present, so there is no
    # need to enumerate the missing page numbers.
    present_pages = pages.filter("needed").select("repo", "page_no")
    candidates = union_by_name(
        fetch.tracked.select("repo", lit(1).alias("page_no")),
        present_pages.withColumn("page_no", page_no + 1),
    )
    gaps = candidates.join(present_pages, ["repo", "page_no"], "left_anti")
    first_gaps = gaps.groupBy("repo").agg(F.min("page_no").alias("first_gap"))

    repos = fetch.tracked.select("repo")
    for stats in (page_stats, max_attempted, first_gaps):
        repos = repos.join(stats, "repo", "left")
    expected_count = greatest(coalesce("stop", "highest", lit(1)), lit(0))
    missing_count = expected_count - coalesce("n", lit(0))
    first_missing = when(missing_count > 0, col("first_gap"))
    return repos.select(
        "repo",
        missing_count.alias("missing_pages"),
        first_missing.alias("first_missing_page"),
    )


def reload_feed(fetch: Fetch, attempts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the stored rows of repositories with a complete, non-empty fetch.

    Return a report with the outcome for every tracked repository.
    """
    table = warehouse.table(fetch.feed.table)
    fetched = fetch.rows()
    outcome = (
        when(col("missing_pages") > 0, "incomplete")
        .when(isnull("count"), "empty")
        .otherwise("replaced")
    )
    gaps = find_missing_pages(fetch, attempts).join(
        fetched.groupBy("repo").count(), "repo", "left"
    )
    feed = lit(fetch.feed.name).alias("feed")
    report = checkpoint_to_parquet(
        gaps.select(
            "repo",
            feed,
            outcome.alias("outcome"),
            "missing_pages",
            "first_missing_page",
        )
    )

    existing = table.read()
    repos_to_replace = report.filter("outcome = 'replaced'").select("repo")
    if repo_count := repos_to_replace.count():
        unchanged = broadcast_or_salted_join(
            existing, repos_to_replace, ["repo"], "left_anti", repo_count
        )
        table.replace(
            unchanged.unionByName(
                broadcast_or_salted_join(
                    fetched, repos_to_replace, ["repo"], "left_semi", repo_count
                )
            )
        )
    for count_col, df in {"rows_before": existing, "rows_after": table.read()}.items():
        counts = df.groupBy("repo").agg(count("*").alias(count_col))
        report = report.join(counts, "repo", "left").fillna(0, count_col)
    return report


def reload_complete_repos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload repositories whose fetch is complete, and keep the existing rows of the others.

    An unconditional reload would silently lose the items on failed pages. Feeds with missing pages
    are written to ``feeds_to_fetch_again``.
    """
    warehouse = Warehouse(spark, out_dir)

    def reload(feed: Feed) -> DataFrame:
        get_or_seed_table(warehouse, data_dir, feed.table)
        attempts = read_table(spark, data_dir, "api_pages").filter(
            col("feed") == feed.name
        )
        with read_fetch_briefly(spark, data_dir, feed) as fetch:
            return reload_feed(fetch, attempts, warehouse)

    report = union_by_name(*map_concurrently(spark, reload, FEEDS))
    incomplete = report.filter("outcome = 'incomplete'").drop(
        "outcome", "rows_before", "rows_after"
    )
    warehouse.store("feeds_to_fetch_again", incomplete)
    return report
