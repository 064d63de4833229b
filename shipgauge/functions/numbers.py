"""Deterministic means and ratios that do not depend on summation order.

Means of two-decimal hours often fall exactly on a rounding tie, where floating-point error would
decide the last digit. Sums therefore use decimals, which also avoids drift in incremental updates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, try_divide, when

from shipgauge.functions.columns import ColumnOrName, as_column


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value.cast("double")) < float("inf"), value)


def to_exact_decimal(value: ColumnOrName) -> Column:
    """Cast to a decimal wide enough for any count; NaN and infinite values become null.

    A finite value of 1e20 or more raises an error because it cannot be averaged exactly.
    """
    message = concat(
        lit("too large for an exact mean: "), as_column(value).cast("string")
    )
    overflow_error = when(finite(value).isNotNull(), raise_error(message))
    return coalesce(as_column(value).try_cast("decimal(28, 8)"), overflow_error)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a double, or 0 if the denominator is 0 or either input is null."""
    return coalesce(
        try_divide(as_column(numerator).cast("double"), denominator), lit(0.0)
    )


def rounded_ratio(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Round ``total / count`` to two decimals, ties away from zero; return null if count is 0."""
    total, count = as_column(total), as_column(count)
    # Subtracting the remainder truncates exactly; plain decimal division would round twice.
    dividend = total * 200 + when(total < 0, -count).otherwise(count)
    divisor = count * 2
    return when(
        count > 0, ((dividend - dividend % divisor) / divisor).cast("double") / 100
    )


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate the finite, non-null values into an unrounded mean."""
    return try_divide(
        F.sum(to_exact_decimal(value)).cast("double"), F.count(to_exact_decimal(value))
    )


def rounded_mean(value: ColumnOrName) -> Column:
    """Aggregate the finite, non-null values into a mean rounded to two decimals."""
    return rounded_ratio(
        F.sum(to_exact_decimal(value)), F.count(to_exact_decimal(value))
    )


def partial_mean_aggregates(name: str) -> list[Column]:
    """Return the mergeable partial aggregates of a mean: ``<name>_sum`` and ``<name>_count``."""
    return [
        F.sum(to_exact_decimal(name)).alias(f"{name}_sum"),
        F.count(to_exact_decimal(name)).alias(f"{name}_count"),
    ]


def mean_from_partials(name: str) -> Column:
    """Compute the two-decimal mean from the output of ``partial_mean_aggregates``."""
    return rounded_ratio(f"{name}_sum", f"{name}_count")


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))
