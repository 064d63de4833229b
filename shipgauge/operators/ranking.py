"""Ranking operators that add consecutive, 1-based row numbers in a ``place`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from shipgauge.functions.columns import ColumnOrName
from shipgauge.operators.blocks import BLOCK_COLUMN, OrderedBlocks

NUM_SALT_BUCKETS = 256


def rank_all(
    df: DataFrame, order_by: Sequence[ColumnOrName], keys: Sequence[str] = ()
) -> DataFrame:
    """Assign row numbers, globally or per key, without sorting an entire group in one task."""
    return OrderedBlocks.of(df, keys, order_by).row_number("place").drop(BLOCK_COLUMN)


def global_top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows overall; each task emits only its local top ``limit``."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(limit).withColumn("place", row_number)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows for each key.

    Each group is first ranked within salt buckets, so its final ranking processes at most
    ``NUM_SALT_BUCKETS * limit`` rows.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("place", row_number).filter(col("place") <= limit)

    top_per_bucket = take_top_n(
        df.withColumn("_lane", spark_partition_id() % NUM_SALT_BUCKETS), *keys, "_lane"
    )
    return take_top_n(top_per_bucket.drop("_lane"), *keys).withColumn(
        "place", col("place").cast("long")
    )
