"""Incrementally append to the stored commit history from overlapping fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from shipgauge.ingest.fetch import Fetch, read_fetch
from shipgauge.ingest.records import COMMITS
from shipgauge.operators.joins import can_broadcast
from shipgauge.operators.latest import get_earliest_rows
from shipgauge.operators.totals import sum_by_keys, union_by_name
from shipgauge.runtime import checkpoint_to_parquet
from shipgauge.sources.schemas import COMMIT_KEY
from shipgauge.sources.stored import StoredTable
from shipgauge.sources.tables import get_or_seed_table
from shipgauge.sources.warehouse import Warehouse

_PAGE_ORDER = ["page_no", "position"]


def append_commits(table: StoredTable, fetch: Fetch) -> DataFrame:
    """Append fetched commits that are not yet in the table and return row counts per repository.

    Existing rows are never rewritten and only their keys are read. For a small fetch, those keys
    are filtered with a broadcast semi join to avoid shuffling the history.
    """
    fetched = fetch.rows(*_PAGE_ORDER).dropna(subset="sha")
    deduped = checkpoint_to_parquet(get_earliest_rows(fetched, COMMIT_KEY, _PAGE_ORDER))
    existing = table.read()
    existing_keys = existing.select(*COMMIT_KEY)
    if can_broadcast(deduped.count()):
        existing_keys = existing_keys.join(
            broadcast(deduped.select(*COMMIT_KEY)), COMMIT_KEY, "left_semi"
        )
    table.append(
        deduped.join(existing_keys.distinct(), COMMIT_KEY, "left_anti").select(
            *existing.columns
        )
    )

    dfs_by_metric = {
        "rows_before": existing,
        "fetched": deduped,
        "rows_after": table.read(),
    }
    indicators = (
        df.select("repo", lit(1).alias(name)) for name, df in dfs_by_metric.items()
    )
    rows_added = col("rows_after") - col("rows_before")
    return sum_by_keys(union_by_name(*indicators), ["repo"]).select(
        "repo",
        "rows_before",
        (col("fetched") - rows_added).alias("already_stored"),
        rows_added.alias("rows_added"),
        "rows_after",
    )


def append_new_commits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append newly fetched commits to the stored ``raw_commits``, skipping duplicates."""
    table = get_or_seed_table(Warehouse(spark, out_dir), data_dir, COMMITS.table)
    return append_commits(table, read_fetch(spark, data_dir, COMMITS))
