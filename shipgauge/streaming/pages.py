"""Streaming ingestion of API responses."""

from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from shipgauge.ingest.pages import FEED_KEY
from shipgauge.ingest.records import FEEDS, Feed
from shipgauge.operators.joins import broadcast_or_salted_join
from shipgauge.operators.totals import sum_by_keys, union_by_name
from shipgauge.runtime import map_concurrently, temporary_table
from shipgauge.sources.schemas import RAW_KEYS, TABLE_SCHEMAS
from shipgauge.sources.stored import StoredTable
from shipgauge.sources.tables import read_stream, read_table
from shipgauge.sources.warehouse import Warehouse
from shipgauge.streaming.runner import run_stream

TABLES = (*(feed.table for feed in FEEDS), "rejected_responses", "response_counts")

_COUNTS_SCHEMA = "repo string, feed string, responses bigint, rejected_responses bigint"


def append_responses(
    responses: DataFrame,
    batch: str,
    tracked: DataFrame,
    tables: Mapping[str, StoredTable],
) -> bool:
    """Append one batch of responses to the raw tables, or to ``rejected_responses``.

    A stream cannot know whether a page will be refetched, so each valid response is ingested
    independently.
    """
    spark = tracked.sparkSession
    repos = tracked.select("repo")
    with ExitStack() as stack:
        flattened_dfs = map_concurrently(
            spark,
            stack.enter_context,
            (temporary_table(f.flattened(responses)) for f in FEEDS),
        )
        unknown_feed_df = responses.filter(
            ~col("feed").isin([feed.name for feed in FEEDS])
        )
        rejected = union_by_name(unknown_feed_df, *map(Feed.rejected, flattened_dfs))
        increments = union_by_name(
            responses.select(*FEED_KEY, lit(1).alias("responses")),
            rejected.select(*FEED_KEY, lit(1).alias("rejected_responses")),
        )
        outputs = [
            *map(Feed.rows, FEEDS, flattened_dfs),
            rejected,
            sum_by_keys(increments, FEED_KEY),
        ]
        repo_count = repos.count()

        def append(name: str, df: DataFrame) -> None:
            filtered_df = broadcast_or_salted_join(
                df, repos, ["repo"], "left_semi", repo_count
            )
            tables[name].append(filtered_df.select(*df.columns), batch)

        map_concurrently(
            spark, lambda pair: append(*pair), zip(TABLES, outputs, strict=True)
        )
    return True


def stream_page_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten incoming responses into the raw tables and return counts per repository and feed."""
    warehouse = Warehouse(spark, out_dir)
    tables = {name: warehouse.table(name) for name in TABLES}
    tracked = read_table(spark, data_dir, "tracked_repos")
    batch_writer = partial(append_responses, tracked=tracked, tables=tables)
    pages = read_stream(spark, data_dir, "api_pages")
    run_stream(
        pages, warehouse, "page_ingest", batch_writer, appends_to=tables.values()
    )

    row_counts = (
        warehouse.table(feed.table)
        .read_or_empty(TABLE_SCHEMAS[feed.table])
        .groupBy("repo", lit(feed.name).alias("feed"))
        .agg(
            count("*").alias("rows_written"),
            count_distinct(RAW_KEYS[feed.table]).alias("distinct_keys"),
        )
        for feed in FEEDS
    )
    response_counts = warehouse.table("response_counts").read_or_empty(_COUNTS_SCHEMA)
    return sum_by_keys(union_by_name(response_counts, *row_counts), FEED_KEY)
