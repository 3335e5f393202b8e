"""Plans that run the text-input jobs on files rebuilt from a data directory's line tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.cluster.ranking import with_row_number
from reelwise.cluster.scratch import scratch_path
from reelwise.cluster.threads import run_in_parallel
from reelwise.jobs import loading, reports
from reelwise.sources.tables import read_table
from reelwise.sources.text import stream_lines, write_lines
from reelwise.streaming.ingest import ingest_ratings

_PROFILES = "profiles"
_LINE_TABLES = {
    reports.RATINGS_FILE: "rating_lines",
    reports.CATALOG_FILE: "movie_lines",
    _PROFILES: "profile_lines",
}


def _restore_files(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Rebuild ``ratings.csv``, ``movies.csv`` or ``profiles`` from their line tables and return the new directory."""
    text_dir = scratch_path(spark, "text")

    def restore_file(name: str) -> None:
        lines = read_table(spark, data_dir, _LINE_TABLES[name])
        lines_with_file_name = (
            lines
            if "file_name" in lines.columns
            else lines.withColumn("file_name", F.lit(name))
        )
        write_lines(lines_with_file_name, f"{text_dir}/{name}")

    run_in_parallel(spark, *(partial(restore_file, name) for name in names))
    return text_dir


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings files and return the parsed rows."""
    text_dir = _restore_files(spark, data_dir, reports.RATINGS_FILE)
    return loading.load_ratings(
        spark, f"{text_dir}/{reports.RATINGS_FILE}", scratch_path(spark, "ratings")
    ).rows


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed catalog rows with the line table's original line numbers, which may have gaps."""
    text_dir = _restore_files(spark, data_dir, reports.CATALOG_FILE)
    loaded, line_numbers = run_in_parallel(
        spark,
        partial(
            loading.load_catalog,
            spark,
            f"{text_dir}/{reports.CATALOG_FILE}",
            scratch_path(spark, "catalog"),
        ),
        partial(
            with_row_number,
            read_table(spark, data_dir, "movie_lines").select("line_no"),
            ["line_no"],
            "place",
        ),
    )
    return (
        loaded.rows.withColumnRenamed("line_no", "place")
        .join(line_numbers, "place")
        .select(*loaded.rows.columns)
    )


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the profile files and return the parsed rows with their positions."""
    text_dir = _restore_files(spark, data_dir, _PROFILES)
    return loading.load_profiles(
        spark, f"{text_dir}/{_PROFILES}", scratch_path(spark, "profiles")
    ).rows


def genre_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the genre report and return its lines."""
    text_dir = _restore_files(
        spark, data_dir, reports.RATINGS_FILE, reports.CATALOG_FILE
    )
    return reports.genre_report(spark, text_dir, scratch_path(spark, "report"))


def recommendation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recommendation lists and return their rows and formatted lines."""
    text_dir = _restore_files(spark, data_dir, *_LINE_TABLES)
    return reports.write_recommendation_report(
        spark, text_dir, f"{text_dir}/{_PROFILES}", scratch_path(spark, "report")
    )


def recommendation_console_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's console output: matrix dimensions, the profile, a spot check and its recommendations."""
    text_dir = _restore_files(spark, data_dir, *_LINE_TABLES)
    return reports.build_console_report(spark, text_dir, f"{text_dir}/{_PROFILES}")


def stream_rating_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ratings files as a stream and return the deduplicated ratings."""
    text_dir = _restore_files(spark, data_dir, reports.RATINGS_FILE)
    lines = stream_lines(spark, f"{text_dir}/{reports.RATINGS_FILE}")
    return ingest_ratings(lines, scratch_path(spark, "stream")).result()
