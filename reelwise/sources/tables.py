"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": "movie_id bigint, title string, genres string",
    "profile_ratings": "profile_id bigint, pos int, movie_id bigint, rating double, ts bigint",
    "rating_updates": f"{RATINGS_SCHEMA}, batch_no int",
    "movie_updates": "revision_id bigint, movie_id bigint, title string, genres string, batch_no int",
    "rating_lines": "file_name string, line_no bigint, raw_line string",
    "movie_lines": "line_no bigint, raw_line string",
    "profile_lines": "file_name string, line_no bigint, raw_line string",
}

FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, oldest file first, including files that arrive later."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source accepts a single file only when the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
