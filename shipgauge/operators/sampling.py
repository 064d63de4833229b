"""Seeded, stratified train/test split with an exact holdout size."""

import math
from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from shipgauge.functions.columns import lookup_by_key
from shipgauge.runtime import checkpoint_to_parquet

MAX_SORTED_ROWS = 1_000_000
COPIES_PER_RUN = 10_000


def allocate_holdout_quotas(
    class_sizes: Mapping[int, int], fraction: float
) -> dict[int, int]:
    """Allocate ``ceil(fraction * n)`` rows across classes using the largest remainder method.

    Ties are broken in favor of the higher label.
    """
    total = sum(class_sizes.values())
    holdout_size = math.ceil(Fraction(str(fraction)) * total)
    shares = {
        label: divmod(holdout_size * size, total) for label, size in class_sizes.items()
    }
    unallocated = holdout_size - sum(base_quota for base_quota, _ in shares.values())
    rounded_up = sorted(
        shares, key=lambda label: (shares[label][1], label), reverse=True
    )[:unallocated]
    return {
        label: base_quota + (label in rounded_up)
        for label, (base_quota, _) in shares.items()
    }


def stratified_holdout(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Add a ``subset`` column ('train' or 'test'), stratified by the 0/1 ``label`` column.

    Each row gets a seeded hash of its content, so the split does not depend on row order or file
    layout. The rows with the lowest hashes in each class are held out. Hash histograms locate the
    cutoff bucket where each class reaches its quota, and only the rows in that bucket are sorted.
    """
    columns = rows.columns
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(lit(seed), "_copy", *columns, *map(isnull, columns))
    hashed_df = checkpoint_to_parquet(
        _number_duplicates(rows).select(*columns, row_hash.alias("_draw"))
    )

    bucket, cutoff, remaining_quota = _find_cutoff_buckets(hashed_df, fraction)
    row_number = F.row_number().over(
        Window.partitionBy("label", bucket).orderBy("_draw", *columns)
    )
    non_boundary_df = hashed_df.filter(bucket != cutoff).withColumn(
        "_held", bucket < cutoff
    )
    boundary_df = hashed_df.filter(bucket == cutoff).withColumn(
        "_held", row_number <= remaining_quota
    )
    subset = when(col("_held"), "test").otherwise("train")
    return non_boundary_df.unionByName(boundary_df).select(
        *columns, subset.alias("subset")
    )


class _Cut(NamedTuple):
    """A class's cutoff bucket, its row count, and the remaining quota (``room``) taken from it."""

    bucket: int
    size: int
    room: int

    @classmethod
    def find(cls, bucket_sizes: Mapping[int, int], quota: int) -> "_Cut":
        for bucket in sorted(bucket_sizes):
            if quota <= bucket_sizes[bucket]:
                break
            quota -= bucket_sizes[bucket]
        return cls(bucket, bucket_sizes[bucket], quota)


def _find_cutoff_buckets(
    hashed_df: DataFrame, fraction: float
) -> tuple[Column, Column, Column]:
    """Return columns for a row's bucket, its class's cutoff bucket, and the remaining quota.

    Each pass splits the cutoff buckets into 256 sub-buckets by the next byte of the hash, stopping
    once no cutoff bucket exceeds ``MAX_SORTED_ROWS``.
    """
    candidates, quotas = hashed_df, None
    for shift in range(56, -1, -8):
        bucket, sizes = shiftright("_draw", shift), defaultdict(dict)
        for label, bucket_id, size in (
            candidates.groupBy("label", bucket).count().collect()
        ):
            sizes[label][bucket_id] = size
        if quotas is None:
            quotas = allocate_holdout_quotas(
                {label: sum(sizes[label].values()) for label in sizes}, fraction
            )
        cutoffs = {
            label: _Cut.find(sizes[label], quota) for label, quota in quotas.items()
        }
        quotas = {label: cutoff.room for label, cutoff in cutoffs.items()}
        cutoff_bucket = lookup_by_key(
            "label", {label: cutoff.bucket for label, cutoff in cutoffs.items()}
        )
        if all(cutoff.size <= MAX_SORTED_ROWS for cutoff in cutoffs.values()):
            break
        candidates = hashed_df.filter(bucket == cutoff_bucket)
    return bucket, cutoff_bucket, lookup_by_key("label", quotas)


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Index duplicate rows in ``_copy``, repartitioning heavily duplicated rows to avoid skew."""
    counts_df = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    copy_count = col("_copies")
    start_index = col("_first")
    zero = lit(0).cast("long")
    unskewed_df = counts_df.filter(copy_count <= COPIES_PER_RUN).withColumn(
        "_first", zero
    )
    skewed_df = (
        counts_df.filter(copy_count > COPIES_PER_RUN)
        .withColumn(
            "_first", explode(sequence(zero, copy_count - 1, lit(COPIES_PER_RUN)))
        )
        .repartition(*rows.columns, "_first")
    )
    indices = sequence(start_index, least(start_index + COPIES_PER_RUN, copy_count) - 1)
    return unskewed_df.unionByName(skewed_df).select(
        *rows.columns, explode(indices).alias("_copy")
    )
