"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

ROWS_PER_SALT = 200_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 500_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    size_column: str | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` with few rows per key (inner, left, semi or anti).

    Adaptive query execution cannot split a hot key when the lookup is aggregated on the same key,
    so hot keys are salted manually: their rows are distributed across salt values and their lookup
    rows are replicated for each. Only the list of hot keys is broadcast, capped at ``MAX_HOT_KEYS``
    entries. Keys beyond the cap, each under ``1 / MAX_HOT_KEYS`` of the rows, are joined unsalted.

    ``size_column`` names a lookup column with each key's row count, to avoid counting ``rows``.
    """
    if size_column:
        key_counts = lookup.select(*keys, col(size_column).alias("count"))
    else:
        key_counts = rows.groupBy(*keys).count()
    hot_keys = (
        key_counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .dropDuplicates(list(keys))
        .select(
            struct(*keys).alias("_hot_key"),
            ceil(col("count") / ROWS_PER_SALT).cast("int").alias("_salts"),
        )
    )
    salt_count = coalesce("_salts", lit(1))
    # Salt by partition ID: a retried task reads the same partition, so it assigns the same salt.
    row_salt = spark_partition_id() % salt_count
    lookup_salts = explode(sequence(lit(0), salt_count - 1))
    left, right = (
        df.join(broadcast(hot_keys), struct(*keys) == col("_hot_key"), "left")
        .withColumn("_salt", salt)
        .drop("_hot_key", "_salts")
        for df, salt in ((rows, row_salt), (lookup, lookup_salts))
    )
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def can_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    lookup_row_count: int | None = None,
    *,
    size_column: str | None = None,
) -> DataFrame:
    """Broadcast a narrow ``lookup`` if it is small enough; otherwise use ``salted_join``.

    The lookup should be materialized because it is counted, unless ``lookup_row_count`` provides
    an upper bound on its size.
    """
    if can_broadcast(lookup.count() if lookup_row_count is None else lookup_row_count):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, size_column=size_column)
