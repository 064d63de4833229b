"""Batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shipgauge.functions.columns import ColumnOrName
from shipgauge.sources.files import Location
from shipgauge.sources.schemas import RAW_KEYS, TABLE_SCHEMAS
from shipgauge.sources.stored import StoredTable
from shipgauge.sources.warehouse import Warehouse

# Session config key and default value for the maximum input size of a micro-batch.
BATCH_BYTES_SETTING = "spark.shipgauge.stream.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 64 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with the table's declared schema.

    A warehouse table in ``data_dir`` takes precedence, so one job's output can feed the next.
    """
    stored_table = Warehouse(spark, data_dir).table(name)
    if stored_table.exists():
        return stored_table.read()
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a file stream with size-limited micro-batches."""
    source = Location(spark, f"{data_dir}/{name}.parquet")
    # The file source requires a directory or a glob, so pass a single file as a glob.
    path = f"{data_dir}/{{{name}.parquet}}" if source.is_file() else source.path
    max_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        # By default, Spark skips files more than a week older than the newest file.
        .option("maxFileAge", "36500d")
        .parquet(path)
    )


def get_or_seed_table(warehouse: Warehouse, data_dir: str, name: str) -> StoredTable:
    """Return the warehouse copy of an input table, seeding it from ``data_dir`` on first use."""
    table = warehouse.table(name)
    if not table.exists():
        table.replace(read_table(warehouse.spark, data_dir, name))
    return table


def select_item_keys(name: str, df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Project a raw table to ``table_name``, ``repo``, ``item_key`` and any extra ``columns``."""
    item_key = col(RAW_KEYS[name]).cast("string").alias("item_key")
    return df.select(lit(name).alias("table_name"), "repo", item_key, *columns)
