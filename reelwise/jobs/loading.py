"""Load comma-separated files into typed tables and quarantine malformed lines.

Each table is a :class:`VersionedFolder`. A version's typed rows and quarantine are written in a single pass over the
input, so every line ends up in exactly one of the two.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.cluster.joins import Lookup, shuffle_join
from reelwise.cluster.scratch import materialize
from reelwise.sources import text
from reelwise.sources.versioned import (
    QUARANTINE_PART,
    ROWS_PART,
    Version,
    VersionedFolder,
)

RATINGS_SCHEMA = (
    "file_name string, user_id bigint, movie_id bigint, rating double, ts bigint"
)
CATALOG_SCHEMA = "line_no bigint, movie_id bigint, title string, genres string"
PROFILES_SCHEMA = "file_name string, pos int, movie_id bigint, rating double"
# Quarantined ratings have no line_no, because numbering the lines of ratings files would require a second scan.
QUARANTINE_SCHEMA = "file_name string, line_no bigint, raw_line string, reason string"

_MANIFEST = "files"
_MANIFEST_SCHEMA = "uri string, size bigint, modified timestamp, load int"
_LATEST_LOAD_EXPR = "max(load) OVER (PARTITION BY uri)"

log = logging.getLogger(__name__)


class BadLineError(ValueError):
    """Raised when a strict load encounters a malformed line or a skipped file. The table is left unchanged."""


class Loaded(NamedTuple):
    """The typed rows, the quarantined lines, and the paths of files skipped because of their names."""

    rows: DataFrame
    quarantine: DataFrame
    skipped: Sequence[str] = ()


def load_ratings(
    spark: SparkSession, source: str, table: str, strict: bool = False
) -> Loaded:
    """Incrementally load the ratings files under ``source`` into ``table``.

    Files are tracked by path, size and modification time. A modified file is reloaded and supersedes its previously
    loaded lines. Rows from deleted or emptied files are retained.
    """
    folder = VersionedFolder(spark, table)
    skipped = _check_skipped_files(spark, source, strict)
    loaded_files = (
        folder.read_all(_MANIFEST, _MANIFEST_SCHEMA)
        .withColumn("newest", F.expr(_LATEST_LOAD_EXPR))
        .filter("load = newest")
    )
    pending_files = materialize(
        shuffle_join(
            text.list_files(spark, source),
            loaded_files,
            ["uri", "size", "modified"],
            "left_anti",
        )
    )
    # Collect this load's file paths; Spark needs them on the driver for the scan anyway.
    paths = [path for (path,) in pending_files.select("path").collect()]
    if paths:
        with folder.new_version("load") as version:
            lines = text.read_lines(spark, source, paths)
            _write_parsed_rows(
                version,
                text.parse_ratings(lines).withColumn("load", F.lit(version.number)),
                strict,
            )
            version.write(
                _MANIFEST, pending_files.withColumn("load", F.lit(version.number))
            )
    log.info("loaded %d new or changed ratings files into %s", len(paths), table)

    manifest = folder.read_all(_MANIFEST, _MANIFEST_SCHEMA).withColumn(
        "newest", F.expr(_LATEST_LOAD_EXPR)
    )
    superseded = Lookup.stored(manifest.filter("load < newest").select("uri", "load"))

    def read_current_rows(part: str, schema: str) -> DataFrame:
        df = folder.read_all(part, f"{schema}, uri string, load int")
        return (
            superseded.join(df, ["uri", "load"], "left_anti")
            if superseded.n_rows
            else df
        ).drop("uri", "load")

    return Loaded(
        read_current_rows(ROWS_PART, RATINGS_SCHEMA),
        read_current_rows(QUARANTINE_PART, QUARANTINE_SCHEMA),
        skipped,
    )


def load_ratings_once(
    spark: SparkSession, source: str, table: str, strict: bool = False
) -> Loaded:
    """Load all ratings files under ``source`` as a new version of ``table``. Intended for one-off jobs."""
    skipped = _check_skipped_files(spark, source, strict)
    with VersionedFolder(spark, table).new_version("load") as version:
        _write_parsed_rows(
            version,
            text.parse_ratings(text.read_lines(spark, source).drop("uri")),
            strict,
        )
    return Loaded(
        version.read(ROWS_PART, RATINGS_SCHEMA),
        version.read(QUARANTINE_PART, QUARANTINE_SCHEMA),
        skipped,
    )


def _check_skipped_files(spark: SparkSession, source: str, strict: bool) -> list[str]:
    skipped = text.list_hidden_files(spark, source)
    for path in skipped:
        message = f"{path} is not read, because its name starts with '_' or '.'"
        if strict:
            raise BadLineError(message)
        log.warning(message)
    return skipped


def load_catalog(
    spark: SparkSession, source: str, table: str, strict: bool = False
) -> Loaded:
    """Load the catalog file ``source`` as a new version of ``table``."""
    with VersionedFolder(spark, table).new_version("load") as version:
        _write_parsed_rows(
            version, text.parse_catalog(text.read_numbered_lines(spark, source)), strict
        )
    return Loaded(
        version.read(ROWS_PART, CATALOG_SCHEMA),
        version.read(QUARANTINE_PART, QUARANTINE_SCHEMA),
    )


def load_profiles(spark: SparkSession, source: str, table: str) -> Loaded:
    """Load the profile files under ``source`` as a new version of ``table``.

    Each file is truncated at its first malformed line. That line and all subsequent lines are quarantined, and the
    version's ``cut_short`` part lists each truncated file with its first malformed line.
    """
    with VersionedFolder(spark, table).new_version("load") as version:
        _write_parsed_rows(
            version,
            text.parse_profiles(text.read_numbered_lines(spark, source)),
            strict=False,
        )
        quarantine = version.read(QUARANTINE_PART, QUARANTINE_SCHEMA)
        version.write(
            "cut_short", quarantine.filter(F.col("reason") != text.AFTER_BAD_LINE)
        )
    return Loaded(version.read(ROWS_PART, PROFILES_SCHEMA), quarantine)


def _write_parsed_rows(version: Version, parsed_df: DataFrame, strict: bool) -> None:
    routing_columns = {
        "part": F.expr(f"IF(reason IS NULL, '{ROWS_PART}', '{QUARANTINE_PART}')"),
        "raw_line": F.expr("IF(reason IS NULL, NULL, raw_line)"),
    }
    version.write_parts(parsed_df.withColumns(routing_columns))
    if strict and (bad_row := version.read(QUARANTINE_PART, QUARANTINE_SCHEMA).first()):
        raise BadLineError(
            f"{bad_row.file_name}: {bad_row.reason}: {bad_row.raw_line!r}; see {version.part_path(QUARANTINE_PART)}"
        )
