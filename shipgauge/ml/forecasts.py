"""Forecasts of pull request cycle time and on-time issue resolution.

Both have two stages. An MLlib linear model is fitted on item-level features. Per-repository and
then per-author offsets are fitted to the residuals, with shrinkage towards 0 for small groups.
Offsets are stored as tables, so they scale to any number of groups. Rows extracted before
``train_before`` are used for training; later rows are only scored.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    exp,
    expm1,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    upper,
    when,
)

from shipgauge.functions.numbers import finite
from shipgauge.functions.text import split_labels
from shipgauge.models.marts import resolved_on_time
from shipgauge.operators.joins import broadcast_or_salted_join
from shipgauge.runtime import checkpoint_to_parquet
from shipgauge.sources.schemas import PULL_REQUEST_COUNTS
from shipgauge.sources.tables import read_table

TRAIN_BEFORE = "2025-01-01"
RIDGE_PENALTY = 2.0
# The logistic fit converges when the relative change in loss is below this; otherwise it raises.
TOLERANCE = 1e-4
MAX_ITERATIONS = 1000
HASH_BUCKETS = 2**14
# Term frequency of an issue label relative to a title word, so labels are regularized less.
LABEL_WEIGHT = 5
# Strength of the prior that shrinks each group's offset towards 0.
CYCLE_TIME_SHRINKAGE = {"repo": 4.0, "author_login": 16.0}
RESOLUTION_SHRINKAGE = {"repo": 2.0, "author_login": 8.0}
# Keeps forecasts finite for extreme inputs and single-class training data.
MAX_MARGIN = 20.0


def forecast_cycle_times(raw_pull_requests: DataFrame, train_before: str) -> DataFrame:
    """Fit least squares on ``ln(1 + hours)`` and return ``predicted_hours`` for held-out rows."""
    counts = [
        greatest(col(name).cast("double"), lit(0.0)) for name in PULL_REQUEST_COUNTS
    ]
    null_flags = [isnull(name).cast("double") for name in PULL_REQUEST_COUNTS]
    all_zero = (greatest(*counts) == 0).cast("double")
    is_valid = isnotnull("pr_number") & (finite("cycle_time_hours") >= 0)
    df = raw_pull_requests.filter(is_valid).select(
        "repo",
        "pr_number",
        "author_login",
        "cycle_time_hours",
        (col("extracted_at") < train_before).alias("trains"),
        log1p("cycle_time_hours").alias("label"),
        array_to_vector(array(*map(log1p, counts), *null_flags, all_zero)).alias(
            "features"
        ),
    )
    train_df = df.filter("trains")
    size, min_label, max_label = train_df.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        df = df.withColumn("margin", lit(min_label or 0.0))
    else:
        regression = LinearRegression(
            regParam=RIDGE_PENALTY / size, predictionCol="margin"
        )
        df = regression.fit(train_df).transform(df)

    scored = _with_group_offsets(df, CYCLE_TIME_SHRINKAGE, col("margin"), lit(1.0))
    hours = expm1(greatest(_clip_margin(col("margin")), lit(0.0)))
    return scored.select(
        "repo", "pr_number", "cycle_time_hours", hours.alias("predicted_hours")
    )


def forecast_resolutions(raw_issues: DataFrame, train_before: str) -> DataFrame:
    """Predict the ``probability`` of meeting the resolution target from labels and title words."""
    title_tokens = regexp_extract_all(lower("title"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    # Uppercase the labels to distinguish them from identical title tokens.
    labels = split_labels(upper("labels"))
    is_valid = isnotnull("issue_number") & resolved_on_time().isNotNull()
    issues = raw_issues.filter(is_valid).select(
        "repo",
        "issue_number",
        "author_login",
        (col("extracted_at") < train_before).alias("trains"),
        resolved_on_time().cast("double").alias("label"),
        concat(title_tokens, flatten(array_repeat(labels, LABEL_WEIGHT))).alias(
            "terms"
        ),
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASH_BUCKETS
    )
    df = hashing_tf.transform(issues).drop("terms")
    train_df = df.filter("trains")
    if size := train_df.count():
        penalty = RIDGE_PENALTY * LABEL_WEIGHT**2 / size
        model = LogisticRegression(
            regParam=penalty,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        ).fit(train_df)
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ArithmeticError(
                f"the fit did not converge in {MAX_ITERATIONS} iterations"
            )
        margin = _clip_margin(vector_to_array("rawPrediction")[1]).alias("margin")
        df = model.transform(df).select(*df.columns, margin)
    else:
        df = df.withColumn("margin", lit(0.0))

    prob = 1 / (1 + exp(-col("margin")))
    return _with_group_offsets(
        df, RESOLUTION_SHRINKAGE, prob, prob * (1 - prob)
    ).select(
        "repo",
        "issue_number",
        (col("label") == 1).alias("resolved_within_48h"),
        prob.alias("probability"),
    )


def cycle_time_forecast(
    spark: SparkSession, data_dir: str, *, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Predict the hours to merge from a pull request's size, repository and author."""
    return forecast_cycle_times(
        read_table(spark, data_dir, "raw_pull_requests"), train_before
    )


def issue_resolution_forecast(
    spark: SparkSession, data_dir: str, *, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Predict from labels, title, repository and author whether an issue closes within 48 hours."""
    return forecast_resolutions(read_table(spark, data_dir, "raw_issues"), train_before)


def _with_group_offsets(
    rows: DataFrame, shrinkage: Mapping[str, float], prediction: Column, hessian: Column
) -> DataFrame:
    """Return the held-out rows with their group offsets added to ``margin``.

    An offset is one regularized Newton step on the group's training rows.
    """
    rows = checkpoint_to_parquet(rows.drop("features"))
    is_train = col("trains")
    for key, prior_strength in shrinkage.items():
        residual_sum = F.sum(when(is_train, col("label") - prediction))
        offset = residual_sum / (F.sum(when(is_train, hessian)) + prior_strength)
        offsets = rows.groupBy(key).agg(
            offset.alias("offset"), count("*").alias("size")
        )
        rows = (
            broadcast_or_salted_join(
                rows, checkpoint_to_parquet(offsets), [key], size_column="size"
            )
            .withColumn("margin", col("margin") + coalesce("offset", lit(0.0)))
            .drop("offset", "size")
        )
    return rows.filter(~is_train)


def _clip_margin(margin: Column) -> Column:
    return least(greatest(margin, lit(-MAX_MARGIN)), lit(MAX_MARGIN))
