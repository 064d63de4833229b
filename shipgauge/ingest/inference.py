"""Infer each feed's schema from its landed records to detect API schema drift."""

from collections.abc import Iterable, Sequence
from itertools import islice
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    is_variant_null,
    lit,
    map_entries,
    map_keys,
    posexplode_outer,
    size,
    substr,
    to_json,
    when,
)

from shipgauge.functions.json import STRING_MARKER, parse_objects, with_marked_strings
from shipgauge.functions.numbers import sum_or_zero
from shipgauge.ingest.pages import is_ok, explode_page_records
from shipgauge.runtime import checkpoint, map_concurrently
from shipgauge.sources.tables import read_table
from shipgauge.sources.warehouse import Warehouse

# Spark column type for each inferred type. Other values are stored as JSON text.
COLUMN_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "float": "double",
    "object": "map<string, string>",
    "array": "array<string>",
}
# Integer column types, narrowest first. Integers over 38 digits are stored as strings.
INTEGER_TYPES = ("bigint", "decimal(38)", "string")
MAX_CONCURRENT_FEEDS = 8


def describe_fields(pages: DataFrame) -> DataFrame:
    """Return the inferred type and the non-null, null and missing counts per feed and field.

    Types are inferred from the JSON literal, so 1.0 is a float regardless of its number of digits.
    """
    marked_records = parse_objects(with_marked_strings("body"), "map<string, string>")
    records = explode_page_records(pages, marked_records, "feed")
    entries = records.select(
        "feed", posexplode_outer(_deduplicate_map_entries("record"))
    )
    value, kind = col("col.value"), col("kind")
    field_name = substr("col.key", lit(len(STRING_MARKER) + 1)).alias("field_name")
    integer_width = coalesce(
        *(
            when(value.try_cast(dtype).isNotNull(), i)
            for i, dtype in enumerate(INTEGER_TYPES)
        )
    )
    counts = checkpoint(
        entries.withColumn("kind", _json_kind(value))
        .groupBy("feed", field_name, "kind")
        .agg(
            count("*").alias("count"),
            count_if(coalesce("pos", lit(0)) == 0).alias("records"),
            F.max(when(kind == "integer", integer_width)).alias("integer_width"),
        )
    )

    inferred_type = (
        when(count(kind) == 0, "null")
        .when(F.min(kind) == F.max(kind), F.min(kind))
        .when(bool_and(kind.isin("integer", "float")), "float")
        .otherwise("mixed")
    )
    fields = (
        counts.dropna(subset="field_name")
        .groupBy("feed", "field_name")
        .agg(
            inferred_type.alias("inferred_type"),
            F.max("integer_width").alias("integer_width"),
            sum_or_zero(when(kind.isNotNull(), col("count"))).alias("with_value"),
            sum_or_zero(when(kind.isNull(), col("count"))).alias("with_null"),
        )
    )
    missing_count = col("records") - col("with_value") - col("with_null")
    with_totals = fields.join(
        counts.groupBy("feed").agg(F.sum("records").alias("records")), "feed"
    )
    return with_totals.select(*fields.columns, missing_count.alias("without_key"))


def typed_records(pages: DataFrame, fields: Sequence[Row]) -> DataFrame:
    """Parse the pages' records into one typed column per field in ``fields``."""
    types = dict(sorted((field.field_name, _column_type(field)) for field in fields))
    schema = ", ".join(
        f"`{key.replace('`', '``')}`: {dtype}" for key, dtype in types.items()
    )
    names = _disambiguate_column_names(types)
    records = explode_page_records(pages, parse_objects("body", f"struct<{schema}>"))
    records = records.select("record.*").toDF(*names)
    variant_cols = [
        name for name, dtype in zip(names, types.values()) if dtype == "variant"
    ]
    return records.withColumns(
        {name: _json_text(records[names.index(name)]) for name in variant_cols}
    )


def infer_record_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile each feed's fields and write its records to the typed table ``records_<feed>``."""
    warehouse = Warehouse(spark, out_dir)
    pages = read_table(spark, data_dir, "api_pages").filter(is_ok())
    field_stats = warehouse.store("record_fields", describe_fields(pages))

    def write_feed_records(feed: str) -> None:
        feed_filter = col("feed") == feed
        records = typed_records(
            pages.filter(feed_filter), field_stats.filter(feed_filter).collect()
        )
        warehouse.table(f"records_{quote(feed, safe='')}").replace(records)

    feeds = (
        feed for (feed,) in field_stats.select("feed").distinct().toLocalIterator()
    )
    while feed_batch := list(islice(feeds, MAX_CONCURRENT_FEEDS)):
        map_concurrently(spark, write_feed_records, feed_batch)
    return field_stats.drop("integer_width")


def _deduplicate_map_entries(map_col: str) -> Column:
    """Return a map's entries, keeping only the last occurrence of each duplicate JSON key."""
    keys = map_keys(map_col)
    entries = map_entries(map_col)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicate_keys = size(array_distinct(keys)) < size(keys)
    return when(has_duplicate_keys, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def _json_kind(marked_value: Column) -> Column:
    return (
        when(marked_value.startswith(STRING_MARKER), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .when(marked_value.rlike(r"\A-?\d+\z"), "integer")
        .when(marked_value.isNotNull(), "float")
    )


def _column_type(field: Row) -> str:
    if field.inferred_type == "integer":
        return INTEGER_TYPES[field.integer_width]
    return COLUMN_TYPES.get(field.inferred_type, "variant")


def _json_text(value: Column) -> Column:
    return when(~is_variant_null(value), to_json(value))


def _disambiguate_column_names(keys: Iterable[str]) -> list[str]:
    """Append underscores to keys that are empty or would collide as case-insensitive columns."""
    names: dict[str, str] = {}
    for name in keys:
        while not name or name.lower() in names:
            name += "_"
        names[name.lower()] = name
    return list(names.values())
