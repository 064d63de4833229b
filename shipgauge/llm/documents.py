"""Assign keys to documents and attach results while preserving their other columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

from shipgauge.operators.joins import broadcast_or_salted_join
from shipgauge.runtime import default_settings, checkpoint_to_parquet

# Document join and sort key: the ID, plus a 64-bit hash to distinguish texts that share an ID.
KEY = ["doc", "variant"]
MISSING_ID = 2**63 - 1

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(rows: DataFrame) -> DataFrame:
    """Checkpoint an intermediate result to shared storage and clean up its shuffle files."""
    with default_settings(rows.sparkSession, _STEP_SETTINGS):
        return checkpoint_to_parquet(rows)


def wrap_rows(rows: DataFrame, column: str = "text") -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions and add a non-null ``text``."""
    return rows.select(struct("*").alias("row"), _string_or_empty(column).alias("text"))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Apply ``wrap_rows`` to the documents and add the ``KEY`` columns."""
    doc_id = coalesce(col("row.doc_id").cast("long"), lit(MISSING_ID))
    return wrap_rows(docs).withColumns({"doc": doc_id, "variant": xxhash64("text")})


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join ``findings``, with at most one row per ``KEY``, to ``with_document_key(docs)``.

    A shuffle hash join avoids sorting the document texts.
    """
    joined = (
        with_document_key(docs)
        .drop("text")
        .join(findings.hint("shuffle_hash"), KEY, "left")
    )
    return joined.withColumn("text", _string_or_empty("row.text"))


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``with_document_key(docs)`` by a ``left_semi`` or ``left_anti`` join to ``keys``."""
    return broadcast_or_salted_join(
        with_document_key(docs), keys.select(*KEY), KEY, how
    )


def unwrap_rows(rows: DataFrame, result: Column) -> DataFrame:
    """Restore the columns nested by ``wrap_rows`` and append the ``result`` struct's fields."""
    # The explode stops the optimizer from inlining an expensive result into downstream expressions.
    with_result = rows.select("row", explode(array(result)).alias("result"))
    columns = {
        name.lower(): col(struct_col)[name].alias(name)
        for struct_col in with_result.columns
        for name in with_result.schema[struct_col].dataType.names
    }
    return with_result.select(*columns.values())


def _string_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))
