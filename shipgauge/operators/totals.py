"""Helpers for unions, grouped sums and two-stage salted aggregation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import floor, spark_partition_id

from shipgauge.functions.columns import ColumnOrName
from shipgauge.functions.numbers import sum_or_zero

PARTITIONS_PER_LANE = 500


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def sum_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by the keys and sum all other columns."""
    value_cols = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *[sum_or_zero(name).alias(name) for name in value_cols]
    )


def group_by_salted_keys(rows: DataFrame, *keys: ColumnOrName) -> GroupedData:
    """Group by the keys and a salt per range of input partitions, to build partial sketches.

    The caller merges these in a second aggregation. Without salting, one task would receive a hot
    key's sketch from every input partition.
    """
    salt = floor(spark_partition_id() / PARTITIONS_PER_LANE)
    return rows.withColumn("_lane", salt).groupBy(*keys, "_lane")
