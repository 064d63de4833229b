"""Utilities for scratch storage, checkpointing and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shipgauge.sources.files import Location

Item = TypeVar("Item")
Result = TypeVar("Result")

# Name of this process's scratch directory.
_PROCESS_SCRATCH_DIR = f"shipgauge-{uuid.uuid4().hex}"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shipgauge-"))
    return configured_dir or sc.getCheckpointDir()


def new_run_id() -> str:
    """Generate a unique run ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this process's scratch directory on shared storage."""
    return f"{_scratch_root(spark)}/{new_run_id()}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch data, invalidating any DataFrames that still depend on it."""
    Location(spark, _scratch_root(spark)).remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint as Parquet, giving downstream plans accurate size statistics and column pruning.

    Use this in loops: ``checkpoint`` inherits its plan's size estimate, which each join multiplies.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a Parquet checkpoint that is deleted on exit, for work that runs on every batch."""
    scratch_dir = Location(rows.sparkSession, new_scratch_path(rows.sparkSession))
    try:
        yield _write_and_reload(rows, scratch_dir.path)
    finally:
        scratch_dir.remove()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently, so one's stragglers do not block the others."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run several zero-argument actions using ``map_concurrently``."""
    return map_concurrently(spark, lambda action: action(), actions)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model weights, without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def _scratch_root(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark).rstrip('/')}/{_PROCESS_SCRATCH_DIR}"


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
