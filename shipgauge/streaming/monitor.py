"""Data quality checks on the pull request update stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    try_divide,
)

from shipgauge.functions.times import (
    MICROS_PER_HOUR,
    elapsed_micros,
    parse_time,
    utc_date,
)
from shipgauge.operators.totals import union_by_name
from shipgauge.quality.checks import is_negative, is_not_one_of
from shipgauge.quality.validation import (
    DEFAULT_THRESHOLDS,
    PULL_REQUEST_STATES,
    Thresholds,
)
from shipgauge.sources.tables import read_stream
from shipgauge.sources.warehouse import Warehouse
from shipgauge.streaming.runner import deduplicate_stream, upsert_stream

LATE_AFTER_HOURS = 1


def daily_quality(
    updates: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count data quality violations per UTC arrival date.

    Duplicates, invalid timestamps and late rows are reported but do not affect ``passed``.
    """
    delay_micros = elapsed_micros("updated_at", "received_at")
    checks = {
        "null_keys": isnull("pr_number"),
        "bad_states": is_not_one_of("state", PULL_REQUEST_STATES),
        "negative_counts": is_negative("review_comments", "commits"),
        "bad_times": parse_time("created_at").isNull(),
        "late_rows": delay_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR,
    }
    with_date = updates.withColumn("received_date", utc_date("received_at"))
    flagged = with_date.withColumns({**checks, "has_author": isnotnull("author.login")})
    deduplicated = deduplicate_stream(
        with_date.select("received_date", "update_id"), ["update_id"]
    )
    row_count = count("has_author")
    daily_metrics = (
        union_by_name(
            flagged.select("received_date", *checks, "has_author"), deduplicated
        )
        .groupBy("received_date")
        .agg(
            row_count.alias("row_count"),
            (row_count - count("update_id")).alias("repeated_rows"),
            *[count_if(name).alias(name) for name in checks],
            try_divide(count_if("has_author"), row_count).alias("author_share"),
        )
    )
    has_no_violations = greatest("null_keys", "bad_states", "negative_counts") == 0
    meets_author_threshold = col("author_share") >= thresholds.pull_request_author_share
    return daily_metrics.withColumn(
        "passed", has_no_violations & meets_author_threshold
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Maintain a daily report of violations, duplicates and late rows in pull request updates."""
    report = daily_quality(read_stream(spark, data_dir, "pull_updates"), thresholds)
    return upsert_stream(
        report, Warehouse(spark, out_dir), "update_quality", ["received_date"]
    )
