"""Select which landed API responses to load.

A page may be requested several times, in which case the latest HTTP 200 response is used. A feed
ends before its first empty page. Partial, missing and unreadable pages do not end a feed.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    posexplode_outer,
    when,
)

from shipgauge.functions.columns import ColumnOrName
from shipgauge.operators.joins import broadcast_or_salted_join

FEED_KEY = ["repo", "feed"]
PAGE_KEY = ["repo", "feed", "page_no"]

# API status codes, page size, and the maximum number of pages requested per fetch.
HTTP_OK = 200
HTTP_RATE_LIMITED = 403
PAGE_SIZE = 100
MAX_PAGES = 5


def is_ok() -> Column:
    """Return a null-safe check that a response has HTTP status 200."""
    return col("http_status").eqNullSafe(HTTP_OK)


def with_first_empty_page(
    pages: DataFrame, repos: DataFrame | None = None, page_count: float = math.inf
) -> DataFrame:
    """Add each feed's ``first_empty_page``, given one row per page with an ``is_empty`` flag.

    If ``repos`` is given, only their feeds are kept. Passing an upper bound as ``page_count`` may
    avoid a shuffle.
    """
    first_empty = F.min(when(col("is_empty"), col("page_no"))).alias("first_empty_page")
    feeds = pages.groupBy(*FEED_KEY).agg(first_empty)
    if repos is not None:
        feeds = feeds.join(repos, "repo", "left_semi")
    return broadcast_or_salted_join(pages, feeds, FEED_KEY, "inner", page_count)


def is_before_first_empty_page() -> Column:
    """Return whether a page precedes its feed's first empty page, or true if there is none."""
    return coalesce(col("page_no") < col("first_empty_page"), lit(True))


def filter_successful_responses(
    responses: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Return the HTTP 200 responses, optionally limited to pages 1 through ``max_pages``."""
    successful = responses.filter(is_ok())
    return (
        successful
        if max_pages is None
        else successful.filter(col("page_no").between(1, max_pages))
    )


def select_response_per_page(responses: DataFrame) -> DataFrame:
    """Return the latest response per page, given narrow metadata rows for successful responses."""
    value_cols = [name for name in responses.columns if name not in PAGE_KEY]
    return responses.groupBy(*PAGE_KEY).agg(
        *[max_by(c, "response_id").alias(c) for c in value_cols]
    )


def filter_fetched_pages(
    pages: DataFrame, tracked: DataFrame, page_count: int
) -> DataFrame:
    """Keep the tracked repositories' pages that precede their feed's first empty page.

    ``pages`` is the output of ``select_response_per_page``. Unreadable pages are included.
    """
    return with_first_empty_page(pages, tracked, page_count).filter(
        is_before_first_empty_page()
    )


def explode_page_records(
    pages: DataFrame, records: ColumnOrName, *extra_cols: ColumnOrName
) -> DataFrame:
    """Explode each page's ``records`` into rows of ``extra_cols``, ``position`` and ``record``."""
    # Unlike posexplode, posexplode_outer does not cause the optimizer to parse each body again.
    elements = posexplode_outer(records).alias("position", "record")
    return pages.select(*extra_cols, elements).filter(isnotnull("position"))
