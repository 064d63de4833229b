"""Pull request metrics: review bottlenecks, acceptance rates and repository outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    substring_index,
    try_divide,
    when,
)

from shipgauge.functions.columns import lookup_by_key
from shipgauge.functions.numbers import exact_mean, finite, rounded_mean
from shipgauge.functions.text import is_bot
from shipgauge.models.marts import merge_counts, merge_rate
from shipgauge.models.staging import read_commits, read_pull_requests
from shipgauge.operators.percentiles import exact_medians, exact_percentiles
from shipgauge.operators.totals import union_by_name
from shipgauge.runtime import checkpoint

# Inclusive upper bound on changed lines for each size band; larger pull requests are 'l'.
SIZE_BANDS = {"xs": 9, "s": 99, "m": 999}
# Scales a median absolute deviation to a standard deviation, for normally distributed values.
MAD_SCALE_FACTOR = 1.4826


def size_band() -> Column:
    """Return the size band by lines changed, or 'unknown' if the total is null or not positive."""
    lines_changed = col("additions").cast("decimal(20)") + col("deletions")
    band = when(lines_changed.isNull() | (lines_changed <= 0), "unknown")
    for name, max_lines in SIZE_BANDS.items():
        band = band.when(lines_changed <= max_lines, name)
    return band.otherwise("l")


def review_load_by_size(pull_requests: DataFrame) -> DataFrame:
    """Compute merge rate, mean review comments and exact cycle-time percentiles.

    Returns one row per repository and size band.
    """
    keys = ["repo", "size_band"]
    banded = pull_requests.withColumns(
        {"size_band": size_band(), "hours": finite("cycle_time_hours")}
    )
    review_stats = banded.groupBy(*keys).agg(
        *merge_counts(), exact_mean("review_comments").alias("avg_review_comments")
    )
    percentiles = exact_percentiles(
        banded, keys, "hours", {"p50_hours": 0.5, "p90_hours": 0.9}
    )
    return review_stats.join(percentiles, keys, "left").select(
        *keys,
        "total_prs",
        merge_rate(),
        "avg_review_comments",
        "p50_hours",
        "p90_hours"
    )


def acceptance_by_repo(pull_requests: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute merge and acceptance rates per repository.

    An unmerged pull request counts as landed if a commit subject ends with its ``(#N)``.
    """
    subject = substring_index("message", "\n", 1)
    referenced_number = regexp_extract(subject, r"\(#(-?\d+)\)\z", 1)
    commit_refs = commits.filter(subject.endswith(")")).select(
        "repo", referenced_number.alias("number"), lit(True).alias("is_named")
    )
    pr_statuses = pull_requests.select(
        "repo", col("pr_number").cast("string").alias("number"), "is_merged"
    )
    pr_flags = (
        union_by_name(pr_statuses, commit_refs)
        .groupBy("repo", "number")
        .agg(bool_or("is_merged").alias("merged"), bool_or("is_named").alias("named"))
        .filter(col("merged").isNotNull())
    )
    total_count = count("*")
    merged_count = count_if("merged")
    landed_count = count_if(col("named") & ~col("merged"))
    return pr_flags.groupBy("repo").agg(
        total_count.alias("pull_requests"),
        merged_count.alias("merged_prs"),
        landed_count.alias("landed_prs"),
        (merged_count / total_count).alias("merge_rate"),
        ((merged_count + landed_count) / total_count).alias("accepted_rate"),
    )


def review_coverage(pull_requests: DataFrame) -> DataFrame:
    """Summarize merged pull requests without review comments, per repository and author kind.

    Every pull request has at least one commit. A row with none means the source omitted its
    counts, so its zero comment count is unreliable and it is excluded from ``measured_prs``.
    """
    bot = is_bot("author_login")
    author_kind = (
        when(bot, "bot").when(~bot, "human").otherwise("unknown").alias("author_kind")
    )
    is_measured = (col("commits") > 0) & (col("review_comments") >= 0)
    is_unreviewed = is_measured & (col("review_comments") == 0)
    hours = col("cycle_time_hours")
    grouped_merges = pull_requests.filter("is_merged").groupBy("repo", author_kind)
    return grouped_merges.agg(
        count("*").alias("merged_prs"),
        count_if(is_measured).alias("measured_prs"),
        count_if(is_unreviewed).alias("unreviewed_prs"),
        try_divide(count_if(is_unreviewed), count_if(is_measured)).alias(
            "unreviewed_share"
        ),
        rounded_mean(when(is_unreviewed, hours)).alias("avg_unreviewed_hours"),
        rounded_mean(when(is_measured & ~is_unreviewed, hours)).alias(
            "avg_reviewed_hours"
        ),
    )


def find_outliers(
    pull_requests: DataFrame, min_prs: int, deviations: float
) -> DataFrame:
    """Classify each repository's merge rate and cycle time against the cross-repository median.

    Spread is measured by the median absolute deviation (MAD), which is robust to outliers.
    """
    metrics = checkpoint(
        pull_requests.groupBy("repo")
        .agg(*merge_counts(), exact_mean("cycle_time_hours").alias("cycle_time"))
        .filter(col("total_prs") >= min_prs)
        .select("repo", merge_rate(), "cycle_time")
        .unpivot("repo", ["merge_rate", "cycle_time"], "metric", "metric_value")
        .dropna()
    )
    median = lookup_by_key("metric", exact_medians(metrics, "metric", "metric_value"))
    distance = col("metric_value") - median
    abs_deviations = metrics.withColumn("distance", F.abs(distance))
    mad = lookup_by_key("metric", exact_medians(abs_deviations, "metric", "distance"))
    threshold = deviations * MAD_SCALE_FACTOR * mad
    verdict = when(distance > threshold, "high").when(distance < -threshold, "low")
    return metrics.select(
        "metric",
        "repo",
        "metric_value",
        median.alias("median_value"),
        mad.alias("median_deviation"),
        verdict.otherwise("normal").alias("verdict"),
    )


def cycle_time_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review metrics by repository and pull request size to find bottlenecks."""
    return review_load_by_size(read_pull_requests(spark, data_dir))


def landed_without_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the merge rate for pull requests that were landed by commit and closed unmerged."""
    return acceptance_by_repo(
        read_pull_requests(spark, data_dir), read_commits(spark, data_dir)
    )


def unreviewed_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count human- and bot-authored pull requests merged without a review comment."""
    return review_coverage(read_pull_requests(spark, data_dir))


def repo_outliers(
    spark: SparkSession, data_dir: str, *, min_prs: int = 10, deviations: float = 3.0
) -> DataFrame:
    """Flag repositories whose merge rate or cycle time is an outlier."""
    return find_outliers(read_pull_requests(spark, data_dir), min_prs, deviations)
