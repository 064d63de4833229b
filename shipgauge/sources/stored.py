"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing its replacement. To avoid exposing partial
writes, each write goes to a new ``table_version=N`` directory and becomes visible only when the
next manifest is committed to ``_published``. The latest manifest holds everything a reader needs:
the schema, the active versions, and which older rows each version supersedes. Files are never
deleted, and a table supports only one writer at a time.
"""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from shipgauge.operators.joins import can_broadcast, broadcast_or_salted_join
from shipgauge.sources.files import Location

_VERSION_COLUMN = "table_version"
_SUPERSEDED = "_superseded"


class TableVersion(NamedTuple):
    """Metadata for an active version directory.

    A version supersedes older rows whose ``keys`` match its own rows, or match a separate key list
    if ``has_list`` is set. If ``partitions`` is set, only those partitions are active. ``tier`` is
    the compaction level: how many times its rows have been compacted with other appends.
    """

    number: int
    keys: Sequence[str] = ()
    has_list: bool = False
    partitions: Sequence[str] | None = None
    tier: int | None = None


class Manifest(NamedTuple):
    """A committed table state, with the last batch ID and the last full overwrite's version."""

    number: int = 0
    versions: Sequence[TableVersion] = ()
    schema: dict | None = None
    batch: str | None = None
    snapshot: int = 0


class StoredTable:
    """A table whose writes are atomic, and idempotent per batch ID.

    Write methods return whether they committed. Once ``compact_after`` incremental versions
    accumulate, they are compacted into one. Older data is rewritten only when the newer changes are
    at least as large.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 32):
        self.spark = spark
        self.location = Location(spark, path)
        self.compact_after = compact_after
        self._known = Manifest()

    def manifest(self) -> Manifest:
        """Return the latest manifest. Numbers are contiguous, so no directory listing is needed."""
        number, step = self._known.number, 1
        while step:
            if self._manifest_file(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > self._known.number:
            self._known = self._load(number)
        return self._known

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.manifest().number > 0

    def has_batch(self, batch: str | None) -> bool:
        """Return whether the given batch has already been committed."""
        attempts = map(int, self._attempts(batch).names()) if batch else ()
        latest = self.manifest().number
        return any(
            self._load(number).batch == batch for number in attempts if number <= latest
        )

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not affect the returned DataFrame."""
        return self._merged(*self._live())

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return self.read() if self.exists() else self.spark.createDataFrame([], schema)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match a key in ``keys_df``, which should be a materialized table."""
        return self._merged(*self._live(), keys_df)

    def replace(
        self,
        rows: DataFrame,
        batch: str | None = None,
        *,
        partition_by: Sequence[str] = (),
        unless_empty: bool = False,
    ) -> bool:
        """Overwrite the table. With ``unless_empty``, skip the commit if ``rows`` is empty."""
        if self.has_batch(batch):
            return False
        number = self._write(rows, partition_by)
        if unless_empty and self._merged([TableVersion(number)], rows.schema).isEmpty():
            return False
        self._publish([TableVersion(number)], rows, batch=batch, snapshot=number)
        return True

    def append(self, rows: DataFrame, batch: str | None = None) -> bool:
        """Append the rows to the table."""
        if self.has_batch(batch):
            return False
        return self._add(TableVersion(self._write(rows), tier=0), rows, batch)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch: str | None = None
    ) -> bool:
        """Upsert by ``keys``, replacing all matching rows. Only the incoming rows are written."""
        if self.has_batch(batch):
            return False
        return self._add(TableVersion(self._write(rows), list(keys)), rows, batch)

    def replace_keys(
        self, keys_df: DataFrame, rows: DataFrame, batch: str | None = None
    ) -> bool:
        """Replace the rows for every key in ``keys_df``; keys with no incoming row are deleted."""
        if self.has_batch(batch):
            return False
        number = self._write(rows)
        keys_df.write.parquet(self._folder(number, _SUPERSEDED).path)
        return self._add(
            TableVersion(number, keys_df.columns, has_list=True), rows, batch
        )

    def replace_partitions(
        self, rows: DataFrame, column: str, batch: str | None = None
    ) -> bool:
        """Overwrite the partitions present in ``rows``. The table must only be written this way."""
        if self.has_batch(batch):
            return False
        number = self._write(rows.hint("rebalance", column), [column])
        names = self._folder(number).names()
        new_partitions = {name for name in names if name.startswith(f"{column}=")}
        versions = [
            version._replace(partitions=sorted(remaining))
            for version in self._known.versions
            if (remaining := set(version.partitions) - new_partitions)
        ]
        self._publish(
            [*versions, TableVersion(number, partitions=sorted(new_partitions))],
            rows,
            batch=batch,
        )
        return True

    def obsolete_folders(self) -> list[str]:
        """List inactive version directories that a retention job may delete."""
        active = {version.number for version in self.manifest().versions}
        entries = (name.partition("=") for name in self.location.names())
        numbers = {
            int(number) for prefix, _, number in entries if prefix == _VERSION_COLUMN
        }
        return [
            self._folder(n).path
            for n in sorted(numbers - active)
            if n < max(active, default=0)
        ]

    def _add(self, version: TableVersion, rows: DataFrame, batch: str | None) -> bool:
        self._publish(
            [*self._known.versions, version], rows, batch=batch or self._known.batch
        )
        while to_compact := self._due_for_folding():
            compacted = self._fold(to_compact, rows.schema)
            self._publish([*self._known.versions[: -len(to_compact)], compacted], rows)
        return True

    def _due_for_folding(self) -> Sequence[TableVersion]:
        """Select the versions to compact: by size for upserts, and by tier for appends."""
        versions = self._known.versions
        if sum(bool(version.keys) for version in versions) >= self.compact_after:
            candidates = self._outweighed(versions)
            same_keys = (
                len({tuple(version.keys) for version in candidates if version.keys})
                == 1
            )
            return candidates if same_keys else versions
        tier = versions[-1].tier
        tier_versions = [
            version
            for version in versions[-self.compact_after :]
            if version.tier == tier
        ]
        return (
            tier_versions
            if tier is not None and len(tier_versions) == self.compact_after
            else ()
        )

    def _outweighed(self, versions: Sequence[TableVersion]) -> Sequence[TableVersion]:
        """Select the trailing versions for size-based compaction.

        Starts at the first version that is no larger than all later ones combined, falling back to
        the last two versions.
        """
        sizes = [
            sum(
                self._folder(version.number, subdir).size()
                for subdir in ("", _SUPERSEDED)
            )
            for version in versions
        ]
        start_indices = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        return versions[next(start_indices, -2) :]

    def _fold(
        self, versions: Sequence[TableVersion], schema: StructType
    ) -> TableVersion:
        """Compact the trailing versions into one that supersedes the same older rows."""
        number = self._write(self._merged(versions, schema))
        if len(versions) < len(self._known.versions) and (
            key_dfs := self._updated_keys(versions, schema)
        ):
            keys_df = reduce(DataFrame.union, key_dfs).drop(_VERSION_COLUMN).distinct()
            keys_df.write.parquet(self._folder(number, _SUPERSEDED).path)
            return TableVersion(number, keys_df.columns, has_list=True)
        tiers = {version.tier for version in versions}
        return TableVersion(number, tier=None if None in tiers else max(tiers) + 1)

    def _updated_keys(
        self, versions: Sequence[TableVersion], schema: StructType
    ) -> list[DataFrame]:
        """Return the keys that the given versions supersede, with their version numbers.

        Versions with the same ``has_list`` and ``keys`` share a single scan.
        """
        groups: dict[tuple, list[TableVersion]] = {}
        for version in versions:
            if version.keys:
                groups.setdefault((version.has_list, *version.keys), []).append(version)
        return [
            self._scan(group, schema, _SUPERSEDED if has_list else "").select(
                *keys, _VERSION_COLUMN
            )
            for (has_list, *keys), group in groups.items()
        ]

    def _live(self) -> tuple[Sequence[TableVersion], StructType]:
        manifest = self.manifest()
        if not manifest.versions:
            raise FileNotFoundError(f"no table has been stored at {self.location.path}")
        return manifest.versions, StructType.fromJson(manifest.schema)

    def _merged(
        self,
        versions: Sequence[TableVersion],
        schema: StructType,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Merge versions on read, dropping superseded rows and filtering by ``keys_df`` if set."""
        df = self._scan(versions, schema)
        if keys_df is not None:
            matched_df = broadcast_or_salted_join(
                df, keys_df.distinct(), keys_df.columns, "left_semi", keys_df.count()
            )
            df = matched_df.select(*df.columns)
        for updates_df in self._updated_keys(versions[1:], schema):
            # Keys compress well, so Spark's file-size estimate would broadcast millions of rows.
            if not can_broadcast(updates_df.count()):
                updates_df = updates_df.hint("merge")
            # A struct join key is null-safe. Neither side is an aggregate, so AQE can split skewed
            # partitions.
            join_key = struct(*updates_df.columns[:-1])
            updates_df = updates_df.select(
                join_key.alias("_key"), col(_VERSION_COLUMN).alias("_newer")
            )
            is_superseded = (join_key == col("_key")) & (
                col(_VERSION_COLUMN) < col("_newer")
            )
            df = df.join(updates_df, is_superseded, "left_anti")
        return df.drop(_VERSION_COLUMN)

    def _scan(
        self, versions: Sequence[TableVersion], schema: StructType, subdir: str = ""
    ) -> DataFrame:
        paths = [
            (self._folder(version.number, subdir) / partition).path
            for version in versions
            for partition in version.partitions or [""]
        ]
        reader = self.spark.read.schema(schema).option(
            "basePath", (self.location / subdir).path
        )
        return reader.parquet(*paths)

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Write to the next unused version directory, skipping any left by aborted writes."""
        latest = max((version.number for version in self._known.versions), default=0)
        number = next(n for n in count(latest + 1) if not self._folder(n).exists())
        rows.write.partitionBy(*partition_by).parquet(self._folder(number).path)
        return number

    def _publish(
        self, versions: Sequence[TableVersion], rows: DataFrame, **overrides
    ) -> None:
        number = self._known.number + 1
        schema = rows.schema.jsonValue()
        manifest = self._known._replace(
            number=number, versions=versions, schema=schema, **overrides
        )
        if manifest.batch not in (None, self._known.batch):
            attempt_marker = self._attempts(manifest.batch) / str(number)
            if not attempt_marker.exists():
                attempt_marker.create()
        self._manifest_file(number).create(json.dumps(manifest._asdict()))
        self._known = manifest

    def _load(self, number: int) -> Manifest:
        manifest = Manifest(**json.loads(self._manifest_file(number).read()))
        return manifest._replace(
            versions=[TableVersion(*fields) for fields in manifest.versions]
        )

    def _manifest_file(self, number: int) -> Location:
        return self.location / f"_published/{number}.json"

    def _attempts(self, batch: str) -> Location:
        """Return the directory of the batch's commit attempt markers, named by manifest number."""
        return self.location / f"_batches/batch={quote(batch, safe='')}"

    def _folder(self, number: int, subdir: str = "") -> Location:
        return self.location / subdir / f"{_VERSION_COLUMN}={number}"
