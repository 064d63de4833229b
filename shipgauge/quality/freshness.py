"""Freshness and ingestion lag metrics for the raw tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    when,
)

from shipgauge.functions.times import (
    MICROS_PER_HOUR,
    elapsed_micros,
    timestamp_literal,
    parse_time,
)
from shipgauge.operators.totals import union_by_name
from shipgauge.sources.tables import select_item_keys, read_table

# The event time column of each raw table.
EVENT_TIME_COLUMNS = {
    "raw_commits": "committed_at",
    "raw_pull_requests": "closed_at",
    "raw_issues": "closed_at",
}
# Earlier timestamps come from system clocks that were never set.
MIN_VALID_TIMESTAMP = datetime(2000, 1, 1, tzinfo=UTC)


def compute_load_delays(
    table_name: str, raw: DataFrame, late_after_hours: int
) -> DataFrame:
    """Compute a raw table's latest load time and ingestion lag per repository.

    Lag is measured at each item's first load. Event times before ``MIN_VALID_TIMESTAMP`` or after
    their load time are counted separately and excluded from the lag. An item can be fetched as soon
    as it is closed, so high lag indicates a missed load. Commit timestamps are set by the author,
    possibly long before the push, so ``late_items`` is null for commits.
    """
    event_time = col("dated_at")
    loaded_at = col("loaded_at")
    is_valid = event_time.between(timestamp_literal(MIN_VALID_TIMESTAMP), loaded_at)
    valid_load_order = when(is_valid, array(loaded_at, event_time))
    lag = min_by(elapsed_micros(event_time, loaded_at), valid_load_order)
    source_cols = {
        "dated_at": EVENT_TIME_COLUMNS[table_name],
        "loaded_at": "extracted_at",
    }
    timestamps = (
        parse_time(source_col).alias(alias) for alias, source_col in source_cols.items()
    )
    items = (
        select_item_keys(table_name, raw, *timestamps)
        .filter(isnotnull("item_key"))
        .groupBy("table_name", "repo", "item_key")
        .agg(
            F.max(loaded_at).alias("last"),
            bool_and(~is_valid).alias("odd"),
            lag.alias("age"),
        )
    )
    late_count = count_if(col("age") > late_after_hours * MICROS_PER_HOUR)
    return items.groupBy("table_name", "repo").agg(
        count("*").alias("items"),
        F.max("last").alias("last_loaded_at"),
        count_if("odd").alias("implausible_dates"),
        when(lit(EVENT_TIME_COLUMNS[table_name] == "closed_at"), late_count).alias(
            "late_items"
        ),
        (F.max("age") / MICROS_PER_HOUR).alias("max_age_at_load_hours"),
    )


def load_freshness(
    spark: SparkSession, data_dir: str, *, late_after_hours: int = 48
) -> DataFrame:
    """Report each repository's latest load time and number of late-arriving closed items."""
    tables = {name: read_table(spark, data_dir, name) for name in EVENT_TIME_COLUMNS}
    return union_by_name(
        *(
            compute_load_delays(name, raw, late_after_hours)
            for name, raw in tables.items()
        )
    )
