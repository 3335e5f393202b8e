"""Versioned Parquet tables with atomic commits.

Each version is a new, numbered subdirectory that becomes visible once its commit marker is written. Readers
ignore uncommitted directories left by failed jobs, and a rerun can look up its label to skip committed work.
Storage is append-only, so write cost is proportional to the change and concurrent readers are unaffected.
Each directory supports only one writer at a time.
"""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.cluster import files
from reelwise.cluster.joins import lookup_join, split_by_keys

Transform = Callable[[DataFrame], DataFrame]

ROWS_PART = "rows"
QUARANTINE_PART = "quarantine"
COMPACT_AFTER_VERSIONS = 64

_COMMIT_MARKER = "_COMMITTED"
_SNAPSHOT = "whole"
_LABEL_PATTERN = re.compile(r"[\w.-]+")


def read_parquet(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read the ``paths`` that exist, returning an empty DataFrame if none do."""
    return spark.read.schema(schema).parquet(
        *[path for path in paths if files.exists(spark, path)]
    )


@dataclass(frozen=True)
class Version:
    """A version directory containing named Parquet parts and small JSON metadata files."""

    spark: SparkSession
    path: str
    number: int
    label: str

    def part_path(self, part: str) -> str:
        """Return the partition directory for ``part``."""
        return f"{self.path}/part={part}"

    def write(self, part: str, df: DataFrame) -> DataFrame:
        """Write one part and return a DataFrame that reads it back."""
        df.write.parquet(self.part_path(part))
        return self.spark.read.schema(df.schema).parquet(self.part_path(part))

    def write_parts(self, df: DataFrame) -> None:
        """Write several parts in one pass, partitioned by the ``part`` column."""
        df.write.mode("append").partitionBy("part").parquet(self.path)

    def read(self, part: str, schema: str) -> DataFrame:
        """Read one part."""
        return read_parquet(self.spark, schema, [self.part_path(part)])

    def write_note(self, name: str, value: object) -> None:
        """Write a small metadata value to ``<name>.json``."""
        files.write_text(
            self.spark, f"{self.path}/{name}.json", json.dumps(value, indent=1)
        )

    def read_note(self, name: str):
        """Read a metadata value written by :meth:`write_note`."""
        return json.loads(files.read_text(self.spark, f"{self.path}/{name}.json"))


class VersionedFolder:
    """A directory of versions named ``v<number>-<label>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = files.glob_paths(
            self.spark, f"{self.path}/v[0-9]*-*/{_COMMIT_MARKER}"
        )
        return sorted(
            (self._version(marker.split("/")[-2]) for marker in markers),
            key=lambda v: v.number,
        )

    def latest(self) -> Version:
        """Return the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no complete version in {self.path}")
        return versions[-1]

    def find(self, label: str) -> Version | None:
        """Return the latest committed version with this label, if any."""
        return next(
            (
                version
                for version in reversed(self.versions())
                if version.label == label
            ),
            None,
        )

    def read_latest(self, part: str, schema: str) -> DataFrame:
        """Read one part of the latest version, returning an empty DataFrame if nothing is committed yet."""
        return read_parquet(
            self.spark,
            schema,
            [version.part_path(part) for version in self.versions()[-1:]],
        )

    def read_all(self, part: str, schema: str) -> DataFrame:
        """Read one part across all committed versions."""
        return read_parquet(
            self.spark, schema, [version.part_path(part) for version in self.versions()]
        )

    @contextmanager
    def new_version(self, label: str) -> Iterator[Version]:
        """Yield a new version to write to, and commit it atomically if the block exits without an error."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        version_paths = files.glob_paths(self.spark, f"{self.path}/v[0-9]*-*")
        next_number = 1 + max(
            (self._version(path.split("/")[-1]).number for path in version_paths),
            default=0,
        )
        version = self._version(f"v{next_number:06d}-{label}")
        yield version
        files.write_text(self.spark, f"{version.path}/{_COMMIT_MARKER}", "")

    def _version(self, name: str) -> Version:
        number, label = name[1:].split("-", 1)
        return Version(self.spark, f"{self.path}/{name}", int(number), label)


class ChangeTable(VersionedFolder, ABC):
    """A merge-on-read table whose versions store incremental changes.

    The table is compacted into a snapshot after ``compact_after`` versions, which bounds the read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        compact_after: int = COMPACT_AFTER_VERSIONS,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._compact_after = compact_after

    def read(self, key_filter: Transform = lambda df: df) -> DataFrame:
        """Read the current rows. ``key_filter`` selects rows by key before merging, to avoid shuffling the rest."""
        return self._combine(self._live_versions(), key_filter).select(*self.columns)

    @contextmanager
    def new_version(self, label: str) -> Iterator[Version]:
        if label == _SNAPSHOT:
            raise ValueError(f"the label {label!r} is reserved")
        if len(self._live_versions()) >= self._compact_after:
            self.compact()
        with super().new_version(label) as version:
            yield version

    def replace(self, df: DataFrame) -> None:
        """Write a full snapshot that supersedes the rows of all earlier versions."""
        with super().new_version(_SNAPSHOT) as version:
            version.write(ROWS_PART, df.select(*self.columns))

    def compact(self) -> None:
        """Write the current rows as a single snapshot version."""
        self.replace(self.read())

    def changes(self) -> list[Version]:
        """Return the committed versions excluding snapshots, oldest first."""
        return [version for version in self.versions() if version.label != _SNAPSHOT]

    def find(self, label: str) -> Version | None:
        return None if label == _SNAPSHOT else super().find(label)

    def _live_versions(self) -> list[Version]:
        versions = self.versions()
        start_index = max(
            (i for i, version in enumerate(versions) if version.label == _SNAPSHOT),
            default=0,
        )
        return versions[start_index:]

    def _scan(self, versions: Sequence[Version], schema: str) -> DataFrame:
        return read_parquet(
            self.spark, schema, [version.part_path(ROWS_PART) for version in versions]
        )

    @abstractmethod
    def _combine(self, versions: Sequence[Version], key_filter: Transform) -> DataFrame:
        """Merge the changes in ``versions`` and return the resulting rows."""


class MergeTable(ChangeTable):
    """A table whose changes are merged by an aggregation, such as a sum or a maximum per ``key``.

    ``merge`` must preserve the schema and be able to re-aggregate its own output, so version order does not matter.
    Rows within each version are expected to be pre-aggregated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        merge: Transform,
        **options,
    ):
        super().__init__(spark, path, schema, **options)
        self.key, self.merge = key, merge

    def add_once(self, label: str, changes: DataFrame) -> DataFrame:
        """Write ``changes`` unless a version with this label is already committed, and read back that version."""
        if version := self.find(label):
            return version.read(ROWS_PART, self.schema)
        with self.new_version(label) as version:
            return version.write(ROWS_PART, changes)

    def merged_with(
        self, changes: DataFrame, key_filter: Transform = lambda df: df
    ) -> DataFrame:
        """Return the current rows selected by ``key_filter`` merged with ``changes``, without writing a version."""
        return self.merge(
            key_filter(self._scan(self._live_versions(), self.schema)).unionByName(
                changes
            )
        )

    def _combine(self, versions: Sequence[Version], key_filter: Transform) -> DataFrame:
        base_df, changes = (
            key_filter(self._scan(subset, self.schema))
            for subset in (versions[:1], versions[1:])
        )
        if len(versions) < 2:
            return base_df
        matched_df, unmatched_df = split_by_keys(base_df, changes, self.key)
        return unmatched_df.unionByName(self.merge(matched_df.unionByName(changes)))


class KeyedTable(ChangeTable):
    """An upsert table in which each non-null key resolves to its row or rows in the latest version containing it."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str], **options
    ):
        super().__init__(spark, path, schema, **options)
        self.key = list(key)

    def upsert(
        self, label: str, df: DataFrame, cleared: DataFrame | None = None
    ) -> DataFrame:
        """Replace the rows for the keys in ``df``, and delete the existing rows for the keys in ``cleared``.

        Returns a DataFrame that reads back the new rows.
        """
        changes = df.select(*self.columns)
        if cleared is not None:
            changes = changes.unionByName(
                cleared.selectExpr(*self.key, "true AS _cleared"),
                allowMissingColumns=True,
            )
        with self.new_version(label) as version:
            version.write(
                ROWS_PART, changes.withColumn("_version", F.lit(version.number))
            )
        return self.rows_of(version)

    def rows_of(self, version: Version) -> DataFrame:
        """Return the rows written in ``version``, excluding tombstones."""
        return self._combine([version], lambda df: df).select(*self.columns)

    def _combine(self, versions: Sequence[Version], key_filter: Transform) -> DataFrame:
        storage_schema = f"{self.schema}, _version int, _cleared boolean"
        df = key_filter(self._scan(versions, storage_schema)).filter("_cleared IS NULL")
        if len(versions) < 2:
            return df
        # The first version supersedes nothing, so exclude the large base version from this aggregation.
        latest_versions = (
            key_filter(self._scan(versions[1:], storage_schema))
            .groupBy(*self.key)
            .agg(F.max("_version").alias("_newest"))
        )
        joined_df = lookup_join(df, latest_versions, self.key, "left", hot_keys=False)
        return joined_df.filter("_newest IS NULL OR _newest = _version")
