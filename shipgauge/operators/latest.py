"""Deduplicate to one row per key using an aggregation instead of a window.

Partial aggregation keeps only one row per key in each task before the shuffle, so hot keys do not
cause skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls lowest), breaking ties on other columns.

    Named ``aggregates`` are computed over all rows for the key and added as columns. Also supports
    streaming DataFrames.
    """
    return _select_row_per_key(rows, keys, order_by, F.max, aggregates)


def get_earliest_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, breaking ties on other columns."""
    return _select_row_per_key(rows, keys, order_by, F.min, {})


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    other_columns = [
        name for name in rows.columns if name not in keys and name not in order_by
    ]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_columns)).alias("_row"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return deduplicated.select(*keys, "_row.*", *aggregates).select(
        *rows.columns, *aggregates
    )
