"""Helpers for running Python on Arrow batches inside Spark tasks, with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

Built = TypeVar("Built")
Item = TypeVar("Item")

BLOCK_BYTES = 2 * 1024**2
OUTPUT_ROWS = 10_000


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that calls ``factory`` once per Python worker.

    The arguments must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def split_into_blocks(texts: pa.Array) -> Iterator[slice]:
    """Split a batch of texts into consecutive slices of about ``BLOCK_BYTES`` each."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = (np.flatnonzero(np.diff(end_offsets // BLOCK_BYTES)) + 1).tolist()
    return map(slice, [0, *split_points], [*split_points, len(texts)])


def apply_block_udf(
    func: Callable[..., Iterable[tuple]], schema_ddl: str, *extra_columns: Column
) -> Column:
    """Apply ``func`` to blocks of ``text`` values in an Arrow UDF and return a struct column.

    ``func`` receives a list of texts as UTF-8 bytes, followed by a list for each of the
    ``extra_columns``, and returns one tuple per text.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            func(*(column[block].to_pylist() for column in columns))
            for block in split_into_blocks(columns[0])
        )
        return pa.concat_arrays([pa.array(list(chunk), arrow_type) for chunk in chunks])

    return arrow_udf(apply, schema)(col("text").cast("binary"), *extra_columns)


def apply_text_udf(
    func: Callable[..., tuple], schema_ddl: str, *extra_columns: Column
) -> Column:
    """Like ``apply_block_udf``, but call ``func`` once per text."""
    return apply_block_udf(
        lambda *columns: map(func, *columns), schema_ddl, *extra_columns
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through a generator of tuples. Rows must not contain nulls."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in iter_batch_rows(batch))
        while chunk := list(islice(results, OUTPUT_ROWS)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def map_columns(
    df: DataFrame, func: Callable[..., Iterator], schema_ddl: str
) -> DataFrame:
    """Flat-map each row with ``func``, which yields tuples of scalars and equal-length arrays."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def build_record_batch(chunks: list[tuple]) -> pa.RecordBatch:
        sizes = [len(chunk[-1]) for chunk in chunks]
        columns = [
            np.concatenate(values) if np.ndim(values[0]) else np.repeat(values, sizes)
            for values in zip(*chunks)
        ]
        return pa.record_batch(columns, schema=arrow_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for row in iter_batch_rows(batch)
            for chunk in func(*row)
        )
        return map(
            build_record_batch,
            batch_by_size(chunks, lambda chunk: len(chunk[-1]), OUTPUT_ROWS),
        )

    return df.mapInArrow(apply, schema)


def batch_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int], min_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, flushing once their total size reaches ``min_size`` or input ends."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= min_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def evict_newest_half(cache: dict) -> None:
    """Evict the newest half of a word cache, since frequent words tend to be inserted first."""
    for _ in range(len(cache) // 2):
        cache.popitem()


def iter_batch_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a null-free batch. Array values are returned as NumPy arrays."""
    return zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns)
    )
