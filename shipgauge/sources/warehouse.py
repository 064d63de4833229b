"""The warehouse directory where a job stores its tables."""

from pyspark.sql import DataFrame, SparkSession

from shipgauge.runtime import new_run_id, new_scratch_path
from shipgauge.sources.stored import StoredTable


class Warehouse:
    """Named tables under a root path, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of the named table or directory."""
        return f"{self.root}/{name}"

    def new_folder(self, name: str) -> str:
        """Return a unique path under the named directory. Paths sort in creation order."""
        return self.path(f"{name}/{new_run_id()}")

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, regardless of write mode. It need not exist yet."""
        return StoredTable(self.spark, self.path(name))

    def store(self, name: str, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Overwrite a table and return its contents, read back from storage."""
        table = self.table(name)
        table.replace(df, batch)
        return table.read()
