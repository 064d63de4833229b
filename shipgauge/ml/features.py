"""The merge classifier's training table and its eight features.

Author features aggregate all of an author's pull requests in a repository, including the one being
predicted, so they leak the label and inflate evaluation metrics. They are suitable for scoring
open pull requests. For a leakage-free evaluation, see ``shipgauge.ml.backtest``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least

from shipgauge.ml.preprocessing import (
    Scaling,
    compute_feature_medians,
    unpivot_features,
    fill_missing,
)
from shipgauge.models.marts import AUTHOR_KEY, author_statistics
from shipgauge.models.staging import read_pull_requests
from shipgauge.operators.joins import salted_join
from shipgauge.operators.percentiles import approx_percentiles
from shipgauge.operators.sampling import stratified_holdout
from shipgauge.runtime import checkpoint, checkpoint_to_parquet, create_small_df
from shipgauge.sources.schemas import PULL_REQUEST_COUNTS
from shipgauge.sources.warehouse import Warehouse

# Maps each author feature to its source column in the developer mart.
AUTHOR_FEATURES = {
    "author_avg_cycle_time": "avg_cycle_time_hours",
    "author_merge_rate": "merge_rate",
    "author_avg_review_comments": "avg_review_comments",
    "author_total_prs": "total_prs",
}
FEATURES = (*PULL_REQUEST_COUNTS, *AUTHOR_FEATURES)
EXAMPLE_COLUMNS = ("repo", "pr_number", "label")

# Holdout fraction and seed for the train/test split.
TEST_FRACTION = 0.2
SEED = 42
# At this sketch size, a median's normalized rank error rarely exceeds 0.02%.
MEDIAN_SKETCH_SIZE = 16_384


def examples(pull_requests: DataFrame) -> DataFrame:
    """Filter staged pull requests to non-null authors and add ``label``: 1 if merged, else 0."""
    authored = pull_requests.filter(col("author_login").isNotNull())
    return authored.withColumn("label", col("is_merged").cast("long"))


def materialize_examples(pull_requests: DataFrame) -> DataFrame:
    """Checkpoint the columns needed for training so staged pull requests are read only once."""
    columns = (
        *AUTHOR_KEY,
        "pr_number",
        "is_merged",
        "cycle_time_hours",
        *PULL_REQUEST_COUNTS,
    )
    return checkpoint_to_parquet(examples(pull_requests).select(*columns))


def count_examples_by_label(pull_requests: DataFrame) -> dict[int, int]:
    """Count the examples with label 0 and with label 1."""
    return {
        0: 0,
        1: 0,
        **dict(examples(pull_requests).groupBy("label").count().collect()),
    }


def build_author_features(author_stats: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the author features from the developer mart, filling null means with 0."""
    feature_columns = [
        col(source).alias(name) for name, source in AUTHOR_FEATURES.items()
    ]
    return author_stats.select(*AUTHOR_KEY, *feature_columns, *extra_columns).fillna(0)


def with_author_features(df: DataFrame, authors: DataFrame) -> DataFrame:
    """Join ``build_author_features`` output to the examples it was computed from."""
    joined = salted_join(df, authors, AUTHOR_KEY, size_column="author_total_prs")
    return joined.select(*df.columns, *AUTHOR_FEATURES)


def build_training_table(pull_requests: DataFrame) -> DataFrame:
    """Return each example's pull request metrics, without imputation, and its author features."""
    df = examples(pull_requests).select(
        "repo",
        "pr_number",
        "author_login",
        "cycle_time_hours",
        *PULL_REQUEST_COUNTS,
        "is_merged",
    )
    return with_author_features(
        df, build_author_features(author_statistics(pull_requests))
    )


def compute_count_medians(pull_requests: DataFrame) -> dict[str, float]:
    """Compute the exact median of each count column over all examples, for imputing nulls."""
    return compute_feature_medians(examples(pull_requests), PULL_REQUEST_COUNTS)


def build_model_inputs(
    pull_requests: DataFrame, medians: Mapping[str, float]
) -> DataFrame:
    """Return the examples with all ``FEATURES`` cast to double and nulls imputed."""
    authors = build_author_features(author_statistics(pull_requests))
    df = with_author_features(examples(pull_requests), authors)
    return fill_missing(df, FEATURES, medians).select(*EXAMPLE_COLUMNS, *FEATURES)


def split_examples(
    pull_requests: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign each example to a train or test ``subset``.

    Sampling ignores the author features, so adding pull requests reassigns few existing examples.
    """
    df = examples(pull_requests).select(
        *EXAMPLE_COLUMNS, "author_login", *PULL_REQUEST_COUNTS
    )
    return stratified_holdout(df, test_fraction, seed)


def class_balance(df: DataFrame) -> DataFrame:
    """Return each label's example count and share, and how many have null or all-zero counts."""
    counts = [col(name) for name in PULL_REQUEST_COUNTS]
    class_size = F.count("*")
    return df.groupBy("label").agg(
        class_size.alias("examples"),
        (class_size / F.sum(class_size).over(Window.partitionBy())).alias("share"),
        count_if(greatest(*[count.isNull() for count in counts])).alias(
            "with_null_count"
        ),
        count_if(least(*[count.eqNullSafe(0) for count in counts])).alias(
            "with_zero_counts"
        ),
    )


def feature_names_df(spark: SparkSession) -> DataFrame:
    """Return one row per ``feature``, so reports can list every feature even on empty input."""
    return create_small_df(spark, zip(FEATURES), "feature string")


def profile_features(df: DataFrame) -> DataFrame:
    """Compute each feature's exact counts and range, and its approximate median.

    Runs in a single pass with bounded memory.
    """
    values = unpivot_features(df, FEATURES)
    percentiles = {"median_value": 0.5}
    profile = approx_percentiles(
        values, ["feature"], "value", percentiles, MEDIAN_SKETCH_SIZE
    )
    full_profile = feature_names_df(df.sparkSession).join(profile, "feature", "left")
    return full_profile.fillna(0, ["value_count", "null_count"])


def merge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: pull requests joined to per-repository author features."""
    return build_training_table(read_pull_requests(spark, data_dir))


def imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the label and the eight features, imputing missing counts with exact medians."""
    pull_requests = read_pull_requests(spark, data_dir)
    return build_model_inputs(pull_requests, compute_count_medians(pull_requests))


def scaled_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize the eight features, storing the statistics as ``feature_scaling`` for reuse."""
    inputs = checkpoint(imputed_features(spark, data_dir))
    scaling = Scaling.fit(inputs, FEATURES)
    Warehouse(spark, out_dir).table("feature_scaling").replace(scaling.to_frame(spark))
    return scaling.apply(inputs)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the merged/unmerged class balance and how often each class has missing counts."""
    return class_balance(examples(read_pull_requests(spark, data_dir)))


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign every example to 'train' or 'test', with exact sizes and equal class balance."""
    split = split_examples(read_pull_requests(spark, data_dir), test_fraction, seed)
    return split.select(*EXAMPLE_COLUMNS, "subset")


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's median in a single pass, and report its range and null count."""
    return profile_features(build_training_table(read_pull_requests(spark, data_dir)))
