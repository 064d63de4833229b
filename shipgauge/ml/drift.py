"""Feature drift between open pull requests and the saved classifier's training data."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, try_divide

from shipgauge.functions.columns import lookup_by_key
from shipgauge.ml.features import FEATURES, examples
from shipgauge.ml.preprocessing import Scaling, unpivot_features
from shipgauge.ml.scoring import read_open_pull_requests, load_or_train_scorer
from shipgauge.models.staging import read_pull_requests
from shipgauge.operators.blocks import OrderedBlocks
from shipgauge.operators.totals import sum_by_keys, union_by_name
from shipgauge.sources.warehouse import Warehouse

DRIFT_THRESHOLD = 0.2


def compute_feature_drift(
    train_df: DataFrame, open_df: DataFrame, scaling: Scaling, threshold: float
) -> DataFrame:
    """Compute per-feature means, standardized mean shift and Kolmogorov-Smirnov (KS) statistic."""
    samples = (
        unpivot_features(df, FEATURES).withColumn(side, lit(1))
        for side, df in (("train", train_df), ("open", open_df))
    )
    histogram = sum_by_keys(union_by_name(*samples), ["feature", "value"])
    cumulative_counts = OrderedBlocks.of(histogram, ["feature"], ["value"]).sums(
        "train", "open"
    )

    def scaled_cdf(side: str, other: str) -> Column:
        return (col(f"{side}_before") + col(side)).cast("decimal(19)") * col(
            f"{other}_total"
        )

    def weighted_mean(side: str) -> Column:
        return try_divide(F.sum(col("value") * col(side)), F.sum(side)).alias(
            f"{side}_mean"
        )

    # Scale the KS statistic by the product of the sample sizes for an exact integer comparison.
    feature_stats = cumulative_counts.groupBy("feature").agg(
        F.sum("train").alias("train_rows"),
        F.sum("open").alias("open_rows"),
        weighted_mean("train"),
        weighted_mean("open"),
        F.max(F.abs(scaled_cdf("train", "open") - scaled_cdf("open", "train"))).alias(
            "gap"
        ),
    )
    ks_numerator = col("gap")
    cutoff = Fraction(str(threshold))
    ks_denominator = col("train_rows").cast("decimal(19)") * col("open_rows")
    shift = (col("open_mean") - col("train_mean")) / lookup_by_key(
        "feature", scaling.scales
    )
    report = feature_stats.withColumns(
        {
            "mean_shift": shift,
            "max_gap": try_divide(
                ks_numerator.cast("double"), ks_denominator.cast("double")
            ),
            "drifted": ks_numerator * cutoff.denominator
            > ks_denominator * cutoff.numerator,
        }
    )
    return report.withColumn(
        "retrain", bool_or("drifted").over(Window.partitionBy())
    ).drop("gap")


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compare open pull requests with the classifier's training data and flag whether to retrain.

    Training data is read from ``data_dir`` and used to fit the classifier if none is saved.
    The report is empty if the classifier was not trained on both classes.
    """
    scorer = load_or_train_scorer(data_dir, Warehouse(spark, out_dir))
    train_df = scorer.features(examples(read_pull_requests(spark, data_dir)))
    open_df = scorer.features(read_open_pull_requests(spark, data_dir))
    report = compute_feature_drift(train_df, open_df, scorer.model.scaling, threshold)
    return report if scorer.model.saw_both_classes else report.limit(0)
