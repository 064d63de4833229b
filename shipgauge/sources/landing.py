"""Landing zone for API responses, stored as JSON Lines and partitioned by feed."""

from pyspark.sql import DataFrame, SparkSession

from shipgauge.sources.schemas import TABLE_SCHEMAS

_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}


def land_responses(responses: DataFrame, path: str) -> None:
    """Write responses as JSON Lines to ``<path>/feed=<feed>/``; ``path`` must not exist yet."""
    responses.write.options(**_OPTIONS).partitionBy("feed").json(path)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read responses from a landing zone using the ``api_pages`` schema."""
    return spark.read.schema(TABLE_SCHEMAS["api_pages"]).options(**_OPTIONS).json(path)
