"""Percentiles that, unlike Spark's built-ins, avoid aggregating an entire group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    floor,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
)

from shipgauge.operators.blocks import OrderedBlocks
from shipgauge.operators.totals import group_by_salted_keys


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute exact percentiles per key, with one column per named fraction.

    The ``n`` non-null values are sorted and interpolated linearly at ``fraction * (n - 1)``.
    Keys with only null values are omitted.
    """
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, col(value_col).cast("double").alias("_value"))
        .count()
    )
    cumulative_counts = OrderedBlocks.of(histogram, keys, ["_value"]).sums("count")
    return cumulative_counts.groupBy(*keys).agg(
        *[
            _interpolate_percentile(fraction).alias(name)
            for name, fraction in fractions.items()
        ]
    )


def exact_medians(df: DataFrame, name_col: str, value_col: str) -> dict[str, float]:
    """Collect the exact median of each named series, omitting series with only null values.

    Intended for a small number of series, such as features or metrics.
    """
    return dict(exact_percentiles(df, [name_col], value_col, {"median": 0.5}).collect())


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    size: int,
) -> DataFrame:
    """Compute approximate percentiles and exact counts, min and max of a double column per key.

    Uses KLL sketches in a single pass, so each percentile is one of the input values. Results are
    exact up to ``size`` values; beyond that, the normalized rank error rarely exceeds ``3 / size``
    and estimates vary between runs.
    """
    partial_aggs = group_by_salted_keys(df, *keys).agg(
        F.count(value_col).alias("value_count"),
        count_if(isnull(value_col)).alias("null_count"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
        kll_sketch_agg_double(value_col, size).alias("sketch"),
    )
    sketch = kll_merge_agg_double("sketch", size)
    count = F.sum("value_count")
    return partial_aggs.groupBy(*keys).agg(
        count.alias("value_count"),
        F.sum("null_count").alias("null_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        *[
            when(
                count > 0, kll_sketch_get_quantile_double(sketch, lit(fraction))
            ).alias(name)
            for name, fraction in fractions.items()
        ],
    )


def _interpolate_percentile(fraction: float) -> Column:
    position = (col("count_total") - 1) * fraction
    lower, upper = (
        F.max(when(col("count_before") <= index, col("_value")))
        for index in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position - floor(position))
