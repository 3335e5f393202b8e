"""Read, parse and write comma-separated ratings, catalog and profile files.

Files are read as lines and parsed with column expressions rather than the CSV reader, so every invalid line
keeps its raw text and gets a rejection reason, and an unmatched quote never affects another line. The
``parse_`` functions add typed columns and ``reason``, which is null for a valid line.

A path may be a file, a glob or a directory of files. A directory may also use Spark's partitioned layout,
``file_name=<name>/part-*``, in which case the part files are read in name order.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reelwise.cluster import files
from reelwise.cluster.joins import Lookup
from reelwise.cluster.scratch import materialize
from reelwise.cluster.settings import writer_count
from reelwise.functions.parsing import parse_decimal, parse_integer
from reelwise.sources.tables import FILES_PER_BATCH

# Matches a catalog line: an id, an unquoted or quoted title, and optional genres.
CATALOG_LINE_PATTERN = r'\A([^,]*+),(?:([^,"]*+)|"((?:[^"]++|"")*+)")(?:,([^,"]*+))?\z'

# Rejection reasons.
TOO_FEW_FIELDS = "short"
BAD_ID = "bad_id"
BAD_RATING = "bad_rating"
BAD_LAYOUT = "bad_layout"
AFTER_BAD_LINE = "after_bad_line"

# Spark reports file names percent-encoded.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
# Lines end with LF or CRLF. By default, Spark would also split on a bare CR.
_RAW_LINE_EXPR = (
    "IF(endswith(line, '\\r'), left(line, length(line) - 1), line) AS raw_line"
)


def _scan(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    file_paths: Sequence[str] | None = None,
) -> DataFrame:
    source = (
        path
        if file_paths is None
        else [re.sub(r"[][{}*?\\]", r"\\\g<0>", file_path) for file_path in file_paths]
    )
    reader = reader.option("lineSep", "\n")
    if files.has_match(spark, f"{path}/file_name=*"):
        lines = (
            reader.schema("line string, file_name string")
            .option("basePath", path)
            .text(source)
        )
        return lines.selectExpr(_RAW_LINE_EXPR, "file_name")
    return (
        reader.schema("line string")
        .text(source)
        .selectExpr(_RAW_LINE_EXPR, _FILE_NAME_EXPR)
    )


def read_lines(
    spark: SparkSession, path: str, file_paths: Sequence[str] | None = None
) -> DataFrame:
    """Read the lines under ``path`` as ``(uri, file_name, raw_line)``, optionally limited to ``file_paths``."""
    return _scan(spark, spark.read, path, file_paths).selectExpr(
        "_metadata.file_path AS uri", "file_name", "raw_line"
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(uri, path, size, modified)`` for the files that :func:`read_lines` reads, without opening them."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.selectExpr(
        "_metadata.file_path AS uri",
        "path",
        "length AS size",
        "modificationTime AS modified",
    )


def list_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """List the entries Spark skips due to a ``_`` or ``.`` prefix, excluding its own markers and checksums."""
    hidden_paths = files.glob_paths(spark, f"{path}/[_.]*")
    return [
        file_path
        for file_path in hidden_paths
        if not file_path.endswith(("/_SUCCESS", ".crc"))
    ]


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ``(file_name, raw_line)`` rows from files as they arrive in a directory."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _scan(spark, reader, path).select("file_name", "raw_line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines under ``path`` as ``(file_name, line_no, raw_line)``, with 1-based line numbers.

    Large files are read in splits. Each task numbers its own lines, and the numbers are then offset by the
    line count of the preceding splits.
    """
    split_key = ["_path", "_start"]
    raw_lines = _scan(spark, spark.read, path).selectExpr(
        "file_name",
        "raw_line",
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _start",
        "monotonically_increasing_id() AS _row",
    )
    lines = materialize(raw_lines)
    splits = lines.groupBy("file_name", *split_key).agg(
        F.max("_row").alias("last_row"), F.count("*").alias("n_lines")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy(*split_key)
    )
    offsets = splits.select(
        *split_key, (last_line_no - F.col("last_row")).alias("_shift")
    )
    lines_with_offsets = Lookup.stored(offsets).join(lines, split_key)
    return lines_with_offsets.selectExpr(
        "file_name", "_row + _shift AS line_no", "raw_line"
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so that Spark does not duplicate their expressions in downstream filters."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Type lines of the form ``user,movie,rating[,ts]``. Further fields and an unreadable ``ts`` are ignored."""
    parsed_df = _with_columns_evaluated_once(
        lines.withColumn("_fields", F.split("raw_line", ",", 5)),
        user_id=parse_integer(F.get("_fields", 0)),
        movie_id=parse_integer(F.get("_fields", 1)),
        rating=parse_decimal(F.get("_fields", 2)),
        ts=parse_integer(F.get("_fields", 3)),
    )
    reason = f"""CASE WHEN size(_fields) < 3 THEN '{TOO_FEW_FIELDS}'
                      WHEN user_id IS NULL OR movie_id IS NULL THEN '{BAD_ID}'
                      WHEN rating IS NULL THEN '{BAD_RATING}' END"""
    return parsed_df.withColumn("reason", F.expr(reason)).drop("_fields")


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Parse ``movie,title[,genres]`` lines. An empty title or genres field becomes null."""
    raw_id, unquoted_title, quoted_title, genres = (
        F.regexp_extract("raw_line", CATALOG_LINE_PATTERN, n) for n in (1, 2, 3, 4)
    )
    title = F.concat(unquoted_title, F.replace(quoted_title, F.lit('""'), F.lit('"')))
    parsed_df = _with_columns_evaluated_once(
        lines,
        movie_id=parse_integer(raw_id),
        title=F.nullif(title, F.lit("")),
        genres=F.nullif(genres, F.lit("")),
    )
    reason = F.when(~F.col("raw_line").rlike(CATALOG_LINE_PATTERN), BAD_LAYOUT).when(
        F.isnull("movie_id"), BAD_ID
    )
    return parsed_df.withColumn("reason", reason)


def parse_profiles(numbered_lines: DataFrame) -> DataFrame:
    """Parse profile lines and add a 0-based ``pos``. Lines after a file's first invalid line are also rejected."""
    parsed_df = parse_ratings(numbered_lines)
    first_invalid = (
        parsed_df.filter("reason IS NOT NULL")
        .groupBy("file_name")
        .agg(F.min("line_no").alias("_end"))
    )
    joined_df = Lookup.stored(first_invalid).join(parsed_df, "file_name", "left")
    return joined_df.withColumns(
        {
            "pos": F.expr("int(line_no - 1)"),
            "reason": F.expr(f"IF(line_no > _end, '{AFTER_BAD_LINE}', reason)"),
        }
    ).drop("_end", "user_id", "ts")


def read_ratings(
    spark: SparkSession, path: str, header: bool = False, strict: bool = True
) -> DataFrame:
    """Read ratings files as ``(user_id, movie_id, rating, ts)``.

    Invalid lines fail the job if ``strict`` and are skipped otherwise.
    """
    valid_df = _filter_valid_lines(
        parse_ratings(_read_data_lines(spark, path, header)), strict
    )
    return valid_df.select("user_id", "movie_id", "rating", "ts")


def read_catalog(
    spark: SparkSession, path: str, header: bool = False, strict: bool = True
) -> DataFrame:
    """Read a catalog file as ``(movie_id, title, genres)``.

    Invalid lines fail the job if ``strict`` and are skipped otherwise.
    """
    return _filter_valid_lines(
        parse_catalog(_read_data_lines(spark, path, header)), strict
    ).select("movie_id", "title", "genres")


def _read_data_lines(spark: SparkSession, path: str, header: bool) -> DataFrame:
    return (
        read_numbered_lines(spark, path).filter("line_no > 1")
        if header
        else read_lines(spark, path)
    )


def _filter_valid_lines(parsed_df: DataFrame, strict: bool) -> DataFrame:
    if not strict:
        return parsed_df.filter("reason IS NULL")
    # Guard every column; otherwise a pushed-down filter could drop an invalid line before it is checked.
    error = F.raise_error(F.concat_ws(": ", "file_name", "reason", "raw_line"))
    guarded_cols = [
        F.when(F.isnull("reason"), F.col(name)).otherwise(error).alias(name)
        for name in parsed_df.columns
    ]
    return parsed_df.select(*guarded_cols).filter("movie_id IS NOT NULL")


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read profile files as ``(profile_id, pos, movie_id, rating)``, using the file name as the profile id.

    Each file is read up to its first invalid line.
    """
    valid_df = parse_profiles(read_numbered_lines(spark, path)).filter("reason IS NULL")
    return valid_df.selectExpr("file_name AS profile_id", "pos", "movie_id", "rating")


def write_lines(numbered_lines: DataFrame, path: str) -> None:
    """Write ``(file_name, line_no, raw_line)`` rows as text files, splitting large ones into several part files."""
    sort_cols = ["file_name", "line_no"]
    n_partitions = writer_count(numbered_lines.sparkSession)
    sorted_lines = numbered_lines.repartitionByRange(
        n_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    sorted_lines.select("file_name", "raw_line").write.partitionBy("file_name").text(
        path
    )
