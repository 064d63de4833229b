"""Segment contributors with k-means on log-transformed activity counts."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, broadcast, col, lit, log1p, row_number

from shipgauge.metrics.rollups import contributors
from shipgauge.ml.features import SEED
from shipgauge.models.activity import ACTIVITY_COUNTS
from shipgauge.models.staging import read_staged
from shipgauge.runtime import map_concurrently, checkpoint_to_parquet

SEGMENTS = 4
RESTARTS = 3


def segment(activity_df: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Cluster on ``ACTIVITY_COUNTS`` and add ``segment``, numbered from least to most active.

    Many contributors have identical counts, so k-means runs on the distinct points, weighted by
    frequency. The best model from several random restarts is used.
    """
    log_counts = [log1p(name) for name in ACTIVITY_COUNTS]
    feature_vector = array_to_vector(array(*log_counts))
    distinct_points = checkpoint_to_parquet(
        activity_df.groupBy(*ACTIVITY_COUNTS).count().orderBy(*ACTIVITY_COUNTS)
    )
    if distinct_points.count() <= segments:
        rank = row_number().over(Window.orderBy(sum(log_counts), *ACTIVITY_COUNTS))
        segment_lookup = distinct_points.select(
            *ACTIVITY_COUNTS, (rank - 1).cast("long").alias("segment")
        )
        return activity_df.join(broadcast(segment_lookup), ACTIVITY_COUNTS).select(
            *activity_df.columns, "segment"
        )

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=segments, weightCol="count", seed=seed, initSteps=5, maxIter=100
        )
        return kmeans.fit(distinct_points.withColumn("features", feature_vector))

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        return np.count_nonzero(model.summary.clusterSizes), -model.summary.trainingCost

    best_model = max(
        map_concurrently(
            activity_df.sparkSession, fit_kmeans, range(SEED, SEED + RESTARTS)
        ),
        key=evaluate_model,
    )
    cluster_activity = [centroid.sum() for centroid in best_model.clusterCenters()]
    segment_id = lit(np.argsort(np.argsort(cluster_activity)).tolist())[
        col("prediction")
    ]
    predictions = best_model.transform(
        activity_df.withColumn("features", feature_vector)
    )
    return predictions.select(
        *activity_df.columns, segment_id.cast("long").alias("segment")
    )


def contributor_segments(
    spark: SparkSession, data_dir: str, *, segments: int = SEGMENTS
) -> DataFrame:
    """Cluster contributors by their commit, pull request, merge and issue counts."""
    activity_df = contributors(read_staged(spark, data_dir)).select(
        "author_login", *ACTIVITY_COUNTS
    )
    return segment(checkpoint_to_parquet(activity_df), segments)
