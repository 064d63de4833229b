"""Scan landed page files and number their records in API pagination order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    posexplode_outer,
    when,
)

from shipgauge.functions.json import is_empty_array, split_json_objects, parse_json
from shipgauge.ingest.pages import (
    FEED_KEY,
    MAX_PAGES,
    PAGE_KEY,
    select_response_per_page,
    filter_fetched_pages,
    filter_successful_responses,
)
from shipgauge.ingest.records import COMMITS
from shipgauge.operators.joins import broadcast_or_salted_join
from shipgauge.runtime import checkpoint_to_parquet
from shipgauge.sources.landing import land_responses, read_landed
from shipgauge.sources.tables import read_table
from shipgauge.sources.warehouse import Warehouse


def ordered_records(
    responses: DataFrame, tracked: DataFrame, max_pages: int
) -> DataFrame:
    """Return each feed's JSON records up to ``max_pages``, with their key and position (``place``).

    Response bodies are parsed once. Positions come from a running total of page sizes, over at
    most ``max_pages`` rows per feed, so the records themselves are never sorted.
    """
    pages = filter_successful_responses(responses, max_pages).withColumn(
        "is_empty", is_empty_array("body")
    )
    page_cols = [*PAGE_KEY, "response_id", "is_empty"]
    elements = posexplode_outer(split_json_objects("body")).alias("position", "record")
    records = checkpoint_to_parquet(pages.select(*page_cols, elements))

    page_sizes = records.groupBy(*page_cols).agg(count("position").alias("size"))
    running_total = F.sum("size").over(Window.partitionBy(*FEED_KEY).orderBy("page_no"))
    start_position = (running_total - col("size") + 1).alias("first_place")
    response_count = records.filter(coalesce("position", lit(0)) == 0).count()
    page_offsets = filter_fetched_pages(
        select_response_per_page(page_sizes), tracked, response_count
    ).select("response_id", start_position)
    with_offsets = broadcast_or_salted_join(
        records, page_offsets, ["response_id"], "inner", response_count
    )

    record_key = when(
        col("feed") == COMMITS.name, parse_json("record", "sha string")["sha"]
    ).otherwise(parse_json("record", "number string")["number"])
    return with_offsets.filter(isnotnull("position")).select(
        *FEED_KEY,
        (col("first_place") + col("position")).alias("place"),
        "page_no",
        record_key.alias("record_key"),
        "record",
    )


def paged_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_pages: int = MAX_PAGES
) -> DataFrame:
    """Land responses as JSON files and read their records up to ``max_pages`` or an empty page."""
    landing_dir = Warehouse(spark, out_dir).new_folder("landing")
    land_responses(read_table(spark, data_dir, "api_pages"), landing_dir)
    tracked = read_table(spark, data_dir, "tracked_repos")
    return ordered_records(read_landed(spark, landing_dir), tracked, max_pages)
