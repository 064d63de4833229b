"""Window functions over groups that may be too large for one task.

A standard window sorts each group in a single task. Here the rows are range-partitioned into
ordered blocks of similar size, so a large group spans several. Each function runs as a standard
window within a block, then is corrected using aggregates from the group's other blocks. Only a
block's first and last groups can cross a boundary, so there are at most two corrections per block,
which makes them safe to broadcast.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from shipgauge.functions.columns import ColumnOrName
from shipgauge.runtime import checkpoint

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class OrderedBlocks:
    """Range-partitioned rows for emulating ``Window.partitionBy(*keys).orderBy(*order)``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    may_cross: Column

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> "OrderedBlocks":
        """Range-partition ``df`` into blocks, checkpointing to keep block boundaries stable."""
        # Break ties by source partition ID so that even identical rows can be split across blocks.
        tagged = df.withColumn(BLOCK_COLUMN, spark_partition_id())
        partitioned = tagged.repartitionByRange(*keys, *order_by, BLOCK_COLUMN)
        blocks = checkpoint(partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()))
        return cls(blocks, keys, order_by, _spans_multiple_blocks(blocks, keys))

    def with_rows(self, df: DataFrame) -> "OrderedBlocks":
        """Return a copy backed by ``df``, which may only add columns or filter out rows."""
        return replace(self, rows=df)

    def sums(self, *columns: str) -> DataFrame:
        """Add ``<name>_before`` (sum of preceding rows) and ``<name>_total`` (group sum)."""
        zero = lit(0)
        preceding_blocks = self._across().rowsBetween(Window.unboundedPreceding, -1)
        preceding_rows = self._within().rowsBetween(Window.unboundedPreceding, -1)
        group_window = Window.partitionBy(*self.keys)
        block_window = Window.partitionBy(BLOCK_COLUMN, *self.keys)
        corrections, results = {}, {}
        for name in columns:
            sum_expr = F.sum(name)
            offset_column = f"_{name}_offset"
            total_column = f"_{name}_overall"
            corrections[offset_column] = sum_expr.over(preceding_blocks)
            corrections[total_column] = sum_expr.over(group_window)
            block_prefix_sum = coalesce(sum_expr.over(preceding_rows), zero)
            results[f"{name}_before"] = coalesce(offset_column, zero) + block_prefix_sum
            results[f"{name}_total"] = coalesce(
                total_column, sum_expr.over(block_window), zero
            )
        block_aggregates = [F.sum(name).alias(name) for name in columns]
        return (
            self._carry(block_aggregates, corrections)
            .withColumns(results)
            .drop(*corrections)
        )

    def row_number(self, alias: str) -> DataFrame:
        """Add the 1-based row number within each group."""
        preceding_blocks = self._across().rowsBetween(Window.unboundedPreceding, -1)
        offset = {alias: F.sum("_rows").over(preceding_blocks)}
        row_num = coalesce(alias, lit(0)) + F.row_number().over(self._within())
        return self._carry([F.count("*").alias("_rows")], offset).withColumn(
            alias, row_num
        )

    def lag(self, column: str, alias: str) -> DataFrame:
        """Add the previous row's value of a non-null column; the order must be ascending."""
        return self._shift(column, alias, 1, max_by(column, struct(*self.order)))

    def lead(self, column: str, alias: str) -> DataFrame:
        """Add the next row's value of a non-null column; the order must be ascending."""
        return self._shift(column, alias, -1, min_by(column, struct(*self.order)))

    def _shift(
        self, column: str, alias: str, offset: int, boundary_value: Column
    ) -> DataFrame:
        shifted = F.lag(column, offset)
        joined = self._carry(
            [boundary_value.alias(column)], {alias: shifted.over(self._across())}
        )
        return joined.withColumn(alias, coalesce(shifted.over(self._within()), alias))

    def _carry(
        self, block_aggregates: Sequence[Column], corrections: Mapping[str, Column]
    ) -> DataFrame:
        """Add the ``corrections`` columns, computed from each group's per-block aggregates."""
        join_key = struct(BLOCK_COLUMN, *self.keys)
        corrections_df = (
            self.rows.filter(self.may_cross)
            .groupBy(BLOCK_COLUMN, *self.keys)
            .agg(*block_aggregates)
            .select(
                join_key.alias("_piece"),
                *[expr.alias(name) for name, expr in corrections.items()],
            )
        )
        joined = self.rows.join(
            broadcast(corrections_df), join_key == col("_piece"), "left"
        )
        return joined.drop("_piece")

    def _within(self) -> WindowSpec:
        return Window.partitionBy(BLOCK_COLUMN, *self.keys).orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)


def _spans_multiple_blocks(blocks: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for groups that span blocks, based on each block's min and max keys."""
    if blocks.rdd.getNumPartitions() <= 1:
        return lit(False)
    if not keys:
        return lit(True)
    group_key = struct(*keys)
    boundaries = (
        blocks.groupBy(BLOCK_COLUMN)
        .agg(xxhash64(F.min(group_key)), xxhash64(F.max(group_key)))
        .collect()
    )
    block_counts = Counter(
        key_hash for _, first, last in boundaries for key_hash in {first, last}
    )
    return xxhash64(group_key).isin(
        [key_hash for key_hash, count in block_counts.items() if count > 1]
    )
