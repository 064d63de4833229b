"""Data quality check definitions and their evaluation in a single pass over a table.

Checks count violations instead of testing whether all rows comply, so nulls and empty tables have
a defined result and each failure reports its extent.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    least,
    lit,
    struct,
    try_divide,
)

from shipgauge.functions.numbers import finite, sum_or_zero


def _is_zero(observed: Column) -> Column:
    return observed == 0


@dataclass(frozen=True)
class Check:
    """A named aggregate over a table and the predicate its value must satisfy."""

    name: str
    observed: Column
    passes: Callable[[Column], Column] = _is_zero


def is_negative(*columns: str) -> Column:
    """Return whether any of the columns is negative, ignoring null and non-finite values."""
    return least(lit(0), *map(finite, columns)) < 0


def is_not_one_of(column: str, values: Collection[str]) -> Column:
    """Return whether the column is null or not in ``values``."""
    return ~coalesce(col(column).isin(*values), lit(False))


def not_null(column: str) -> Check:
    """Check that the column has no nulls."""
    return Check(f"{column} is present", count_if(isnull(column)))


def not_null_where(column: str, flag: str) -> Check:
    """Check that the column is non-null wherever the boolean column ``flag`` is true."""
    return Check(
        f"{column} is present where {flag}", count_if(col(flag) & isnull(column))
    )


def unique_and_not_null(column: str) -> Check:
    """Check that the column is unique and non-null, counting extra duplicate rows and nulls."""
    return Check(f"{column} identifies each row", count("*") - count_distinct(column))


def no_duplicates(df: DataFrame, column: str) -> Check:
    """Check that non-null values are unique, counting the distinct values that are duplicated."""
    counts = df.filter(col(column).isNotNull()).groupBy(column).count()
    duplicate_count = counts.filter("count > 1").agg(count("*"))
    return Check(f"{column} is never repeated", duplicate_count.scalar())


def accepted_values(column: str, values: Collection[str]) -> Check:
    """Check that the column contains only accepted values; nulls count as violations."""
    return Check(
        f"{column} is {' or '.join(values)}", count_if(is_not_one_of(column, values))
    )


def referential_integrity(df: DataFrame, column: str, reference_df: DataFrame) -> Check:
    """Check that every value exists in the same column of a reference table of any size."""
    unmatched_df = df.groupBy(column).count().join(reference_df, column, "left_anti")
    return Check(f"{column} is listed", unmatched_df.agg(sum_or_zero("count")).scalar())


def not_negative(column: str) -> Check:
    """Check that the column has no negative values, ignoring null and non-finite values."""
    return Check(f"{column} is not negative", count_if(is_negative(column)))


def min_completeness(column: str, min_share: float) -> Check:
    """Check that the column's non-null fraction is at least ``min_share``; an empty table fails."""
    return Check(
        f"{column} is present in {min_share:.0%} of rows",
        try_divide(count(column), count("*")),
        lambda observed: observed >= min_share,
    )


def row_count(min_rows: int, max_rows: int | None = None) -> Check:
    """Check that the row count is within inclusive bounds."""
    if max_rows is None:
        return Check(
            f"has {min_rows} rows or more", count("*"), lambda n: n >= min_rows
        )
    return Check(
        f"has {min_rows} to {max_rows} rows",
        count("*"),
        lambda n: n.between(min_rows, max_rows),
    )


def evaluate_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate the checks and return one row per check.

    Output columns: ``check_no``, ``check_name``, ``observed``, ``passed`` and ``rows_checked``.
    """
    numbered_checks = dict(enumerate(checks, start=1))
    metrics_df = df.agg(
        count("*").alias("rows_checked"),
        *[
            check.observed.cast("double").alias(f"_{number}")
            for number, check in numbered_checks.items()
        ],
    )
    result_structs = [
        struct(
            lit(number).cast("long").alias("check_no"),
            lit(check.name).alias("check_name"),
            col(f"_{number}").alias("observed"),
            coalesce(check.passes(col(f"_{number}")), lit(False)).alias("passed"),
        )
        for number, check in numbered_checks.items()
    ]
    return metrics_df.select(inline(array(*result_structs)), "rows_checked")
