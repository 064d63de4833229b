"""Build the model layer: three staging views and two materialized marts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shipgauge.models.marts import build_developer_mart, build_repo_health_mart
from shipgauge.models.staging import (
    StagedTables,
    publish_view,
    read_issues,
    read_pull_requests,
    read_staged,
)
from shipgauge.operators.totals import union_by_name
from shipgauge.runtime import map_concurrently
from shipgauge.sources.warehouse import Warehouse


class Marts(NamedTuple):
    """The two marts, with fields named after their tables."""

    developer_metrics: DataFrame
    repo_health_metrics: DataFrame

    @classmethod
    def of(cls, pull_requests: DataFrame, issues: DataFrame) -> "Marts":
        """Build both marts from staged pull requests and issues."""
        return cls(
            build_developer_mart(pull_requests, issues),
            build_repo_health_mart(pull_requests, issues),
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> "Marts | None":
        """Load both marts from the warehouse, or return None if either is missing."""
        tables = [warehouse.table(name) for name in cls._fields]
        if not all(table.exists() for table in tables):
            return None
        return cls(*(table.read() for table in tables))

    def stored(self, warehouse: Warehouse, batch: str | None = None) -> "Marts":
        """Overwrite both tables, even if the marts are empty, and read them back."""

        def write_mart(name: str) -> DataFrame:
            return warehouse.store(name, getattr(self, name), batch)

        return Marts(*map_concurrently(warehouse.spark, write_mart, self._fields))


def read_marts(spark: SparkSession, data_dir: str) -> Marts:
    """Build both marts from the current raw tables in ``data_dir``."""
    return Marts.of(read_pull_requests(spark, data_dir), read_issues(spark, data_dir))


def publish_models(
    staged: StagedTables, warehouse: Warehouse, batch: str | None = None
) -> tuple[StagedTables, Marts]:
    """Register the staging views, then build the marts from them and write the marts."""
    views = StagedTables(
        *(publish_view(name, df) for name, df in staged._asdict().items())
    )
    return views, Marts.of(views.stg_pull_requests, views.stg_issues).stored(
        warehouse, batch
    )


def build_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the staging views, write both marts, and count each model's rows per repository."""
    views, marts = publish_models(
        read_staged(spark, data_dir), Warehouse(spark, out_dir)
    )
    combined_df = union_by_name(
        *(
            model.select(
                lit(name).alias("model_name"),
                "repo",
                lit(materialization).alias("stored_as"),
                *metrics
            )
            for models, materialization, metrics in (
                (views, "view", []),
                (marts, "table", ["total_prs"]),
            )
            for name, model in models._asdict().items()
        )
    )
    return combined_df.groupBy("model_name", "repo", "stored_as").agg(
        count("*").alias("row_count"), F.sum("total_prs").alias("total_prs")
    )
