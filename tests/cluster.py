"""Exercise large-scale code paths and simulate cluster failures with small test data."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from shipgauge.operators import joins, totals
from shipgauge.runtime import default_settings

_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force uncoalesced partitions, shuffle joins, key salting and multi-stage aggregation."""
    with default_settings(spark, _SETTINGS), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        patch.setattr(joins, "ROWS_PER_SALT", 5)
        patch.setattr(totals, "PARTITIONS_PER_LANE", 2)
        yield


def collect_with_shuffle_loss(df: DataFrame) -> list[Row]:
    """Collect half the partitions, drop all shuffle and cached data, then collect the rest."""
    sc, rdd = df.sparkSession.sparkContext, df.rdd
    partitions = range(rdd.getNumPartitions())
    rows_before_loss = sc.runJob(rdd, list, list(partitions[1::2]))

    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in sc._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)

    return rows_before_loss + sc.runJob(rdd, list, list(partitions[::2]))
