"""Parse one feed of a fetch in a single pass.

The responses to load can only be selected once all have been seen, so every successful response is
flattened and written first, and the selection runs on those narrow rows. The JSON bodies are read
once and are never shuffled or cached.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, lit

from shipgauge.ingest.pages import (
    PAGE_KEY,
    select_response_per_page,
    filter_fetched_pages,
    filter_successful_responses,
)
from shipgauge.ingest.records import Feed
from shipgauge.operators.joins import can_broadcast, broadcast_or_salted_join
from shipgauge.runtime import checkpoint_to_parquet, temporary_table
from shipgauge.sources.tables import read_table


class Fetch:
    """A feed's materialized ``Feed.flattened`` output, together with the tracked repositories."""

    def __init__(self, feed: Feed, flat: DataFrame, tracked: DataFrame):
        self.feed = feed
        self.flat = flat
        self.tracked = tracked
        responses = self.responses()
        response_count = responses.count()
        selected_ids = filter_fetched_pages(
            select_response_per_page(responses), tracked, response_count
        ).select("response_id")
        # Store the dropped IDs, which are the smaller set: few responses are superseded, untracked
        # or past the end of their feed.
        dropped = broadcast_or_salted_join(
            responses, selected_ids, ["response_id"], "left_anti", response_count
        )
        self._dropped = checkpoint_to_parquet(dropped.select("response_id"))
        self._dropped_bound = (
            response_count if can_broadcast(response_count) else self._dropped.count()
        )

    def responses(self) -> DataFrame:
        """Return one row per successful response, with ``is_empty`` and ``is_readable`` flags."""
        first_rows = self.flat.filter(coalesce("position", lit(0)) == 0)
        is_readable = isnull("rejected.response_id").alias("is_readable")
        return first_rows.select(*PAGE_KEY, "response_id", "is_empty", is_readable)

    def rows(self, *extra_cols: str) -> DataFrame:
        """Return the raw rows of the selected responses, with any ``extra_cols``."""
        return self._counted(
            self.feed.rows(self.flat, "response_id", *extra_cols)
        ).drop("response_id")

    def unreadable(self) -> DataFrame:
        """Return the selected responses whose body is not a JSON array."""
        return self._counted(self.feed.rejected(self.flat))

    def _counted(self, df: DataFrame) -> DataFrame:
        return broadcast_or_salted_join(
            df, self._dropped, ["response_id"], "left_anti", self._dropped_bound
        )


def read_fetch(spark: SparkSession, data_dir: str, feed: Feed) -> Fetch:
    """Read one feed of the fetch in ``data_dir`` and checkpoint it to scratch storage."""
    flat = checkpoint_to_parquet(_read_flattened_feed(spark, data_dir, feed))
    return Fetch(feed, flat, read_table(spark, data_dir, "tracked_repos"))


@contextmanager
def read_fetch_briefly(
    spark: SparkSession, data_dir: str, feed: Feed, max_pages: int | None = None
) -> Iterator[Fetch]:
    """Like ``read_fetch``, but scoped to a ``with`` block and with an optional page limit."""
    with temporary_table(
        _read_flattened_feed(spark, data_dir, feed, max_pages)
    ) as flat:
        yield Fetch(feed, flat, read_table(spark, data_dir, "tracked_repos"))


def _read_flattened_feed(
    spark: SparkSession, data_dir: str, feed: Feed, max_pages: int | None = None
) -> DataFrame:
    return feed.flattened(
        filter_successful_responses(read_table(spark, data_dir, "api_pages"), max_pages)
    )
