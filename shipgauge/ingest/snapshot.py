"""Load a fetch into the raw tables, replacing the previous snapshot."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from shipgauge.ingest.fetch import read_fetch_briefly
from shipgauge.ingest.records import COMMITS, FEEDS, ISSUES, PULLS, Feed
from shipgauge.operators.totals import union_by_name
from shipgauge.runtime import map_concurrently, run_concurrently
from shipgauge.sources.stored import StoredTable
from shipgauge.sources.tables import select_item_keys
from shipgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def replace_raw_table(
    table: StoredTable, df: DataFrame, batch: str | None = None
) -> bool:
    """Overwrite a raw table with ``df`` and return whether it was replaced.

    An empty load is more likely to mean a failed fetch than no activity, so existing rows are
    kept. If the table does not exist, it is created empty so that downstream jobs can run.
    """
    replaced = table.replace(df, batch, unless_empty=True)
    if not table.exists():
        table.replace(df.limit(0), batch)
    log.info("%s %s", "replaced" if replaced else "kept", table.location.path)
    return replaced


def load_feeds(
    data_dir: str,
    warehouse: Warehouse,
    feeds: Sequence[Feed] = FEEDS,
    max_pages: int | None = None,
    batch: str | None = None,
) -> dict[str, DataFrame]:
    """Replace each feed's raw table and ``unreadable_<feed>``; return the raw tables by name."""

    def load_feed(feed: Feed) -> tuple[str, DataFrame]:
        table = warehouse.table(feed.table)
        quarantine = warehouse.table(f"unreadable_{feed.name}")
        if not (table.has_batch(batch) and quarantine.has_batch(batch)):
            with read_fetch_briefly(
                warehouse.spark, data_dir, feed, max_pages
            ) as fetch:
                run_concurrently(
                    warehouse.spark,
                    lambda: replace_raw_table(table, fetch.rows(), batch),
                    lambda: quarantine.replace(fetch.unreadable(), batch),
                )
        return feed.table, table.read()

    return dict(map_concurrently(warehouse.spark, load_feed, feeds))


def ingest_commits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_pages: int | None = None,
) -> DataFrame:
    """Flatten the landed commit pages into ``raw_commits``."""
    return load_feeds(data_dir, Warehouse(spark, out_dir), [COMMITS], max_pages)[
        COMMITS.table
    ]


def ingest_pull_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_pages: int | None = None,
) -> DataFrame:
    """Flatten the landed pull request pages into ``raw_pull_requests``, with cycle times."""
    return load_feeds(data_dir, Warehouse(spark, out_dir), [PULLS], max_pages)[
        PULLS.table
    ]


def ingest_issues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_pages: int | None = None,
) -> DataFrame:
    """Flatten the landed issue pages into ``raw_issues``, excluding pull requests."""
    return load_feeds(data_dir, Warehouse(spark, out_dir), [ISSUES], max_pages)[
        ISSUES.table
    ]


def ingest_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_pages: int | None = None,
) -> DataFrame:
    """Load all three raw tables and return row, key and author counts per table and repository."""
    tables = load_feeds(data_dir, Warehouse(spark, out_dir), FEEDS, max_pages)
    items = union_by_name(
        *(select_item_keys(name, df, "author_login") for name, df in tables.items())
    )
    return items.groupBy("table_name", "repo").agg(
        count("*").alias("row_count"),
        count("item_key").alias("rows_with_key"),
        count_distinct("item_key").alias("distinct_keys"),
        count("author_login").alias("rows_with_author"),
    )
