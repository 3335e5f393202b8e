"""End-to-end jobs that read text files and produce text reports.

The input directory contains ``ratings.csv`` (a file or a directory of files) and ``movies.csv``.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.cluster import files
from reelwise.cluster.ranking import rank_per_group
from reelwise.cluster.scratch import materialize, scratch_path
from reelwise.cluster.threads import run_in_parallel
from reelwise.functions import formatting
from reelwise.functions.formatting import format_array, format_decimals
from reelwise.jobs.loading import Loaded, load_catalog, load_profiles, load_ratings_once
from reelwise.operators.catalog import attach_titles, get_first_titles
from reelwise.operators.genres import (
    LEADERBOARD_SIZE,
    format_genre_report_lines,
    genre_top_users,
)
from reelwise.operators.profiles import profile_arrays, similarity_matrix_shape
from reelwise.operators.recommendations import SPOT_CHECK_MOVIE_ID, similarity_lookup
from reelwise.operators.scoring import LIST_LENGTH, NEIGHBORS, Scorer
from reelwise.operators.similarity import CenteredMatrix
from reelwise.sources.reports import write_genre_report, write_recommendation_lists
from reelwise.sources.versioned import (
    QUARANTINE_PART,
    ROWS_PART,
    Version,
    VersionedFolder,
)

RATINGS_FILE = "ratings.csv"
CATALOG_FILE = "movies.csv"
GENRE_REPORT = "genre_report"
LISTS = "lists"

log = logging.getLogger(__name__)


def genre_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    strict: bool = False,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Write each genre's ``k`` most active raters to ``<output_dir>/genre_report`` and return ``(genre, line)``.

    An existing report is never overwritten. Malformed lines are quarantined in a run folder next to the report. With
    ``strict``, a malformed rating line fails the run instead.
    """
    report_path = f"{output_dir}/{GENRE_REPORT}"
    if files.exists(spark, report_path):
        raise FileExistsError(report_path)
    ratings, catalog = run_in_parallel(
        spark,
        partial(
            load_ratings_once,
            spark,
            f"{input_dir}/{RATINGS_FILE}",
            scratch_path(spark, "ratings"),
            strict,
        ),
        partial(
            load_catalog,
            spark,
            f"{input_dir}/{CATALOG_FILE}",
            scratch_path(spark, "catalog"),
        ),
    )
    with VersionedFolder(spark, output_dir).new_version("run") as run:
        _write_quarantine(run, ratings, catalog)
        lines = materialize(
            format_genre_report_lines(genre_top_users(ratings.rows, catalog.rows, k))
        )
    write_genre_report(lines, report_path)
    return lines


def write_recommendation_report(
    spark: SparkSession,
    input_dir: str,
    profiles_path: str,
    output_dir: str,
    strict: bool = False,
    k: int = NEIGHBORS,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Write ``n`` titled recommendations per profile file and return ``(file_name, rank, movie_id, prediction, line)``.

    Each run creates a new version of ``output_dir`` containing the text ``lists``, their rows, the quarantine, and the
    shapes of the rating and similarity matrices. With ``strict``, a malformed rating or catalog line or a duplicate
    user-movie pair fails the run.
    """
    load_results, matrix, scorer, titles = _prepare_inputs(
        spark, input_dir, profiles_path, strict
    )
    with VersionedFolder(spark, output_dir).new_version("run") as run:
        lines, *_ = run_in_parallel(
            spark,
            lambda: _write_recommendations(
                run, _format_recommendations(scorer, titles, k, n)
            ),
            lambda: _write_quarantine(run, *load_results),
            lambda: _report_matrix_shapes(run, matrix, scorer.slots),
        )
    return lines


def build_console_report(
    spark: SparkSession,
    input_dir: str,
    profiles_path: str,
    movie_id: int = SPOT_CHECK_MOVIE_ID,
    strict: bool = False,
    k: int = NEIGHBORS,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Return the console output for each profile file as ``(file_name, line_no, line)``.

    The output shows the rating matrix shape, the profile's movies, its similarity matrix shape, the similarities of
    ``movie_id`` if it is a candidate, the profile's ratings, and the list from :func:`write_recommendation_report`.
    """
    _, matrix, scorer, titles = _prepare_inputs(spark, input_dir, profiles_path, strict)
    recommendations, shapes, similarities = run_in_parallel(
        spark,
        partial(_format_recommendations, scorer, titles, k, n),
        partial(similarity_matrix_shape, scorer.slots, matrix.movies, matrix.size[0]),
        partial(similarity_lookup, scorer.slots, matrix, movie_id),
    )
    similarity_rows = similarities.groupBy("profile_id").agg(
        F.expr("sort_array(collect_list(struct(anchor_id, sim))) AS row")
    )
    anchor_ids = F.col("row.anchor_id")
    sparse_vector = (
        F.array_max(anchor_ids) + 1,
        format_array(anchor_ids, ","),
        format_array(format_decimals("row.sim"), ","),
    )
    profiles = profile_arrays(scorer.slots)
    header_lines = [
        (
            profiles,
            F.lit(
                formatting.RATING_MATRIX_LINE
                % (matrix.shape["n_rows"], matrix.shape["col_extent"] or 0)
            ),
        ),
        (profiles, F.col("movies_line")),
        (
            shapes,
            F.format_string(
                formatting.SIMILARITY_MATRIX_LINE, "row_extent", "col_extent"
            ),
        ),
        (
            similarity_rows,
            F.format_string(
                formatting.SIMILARITY_ROW_LINE, F.lit(movie_id), *sparse_vector
            ),
        ),
        (profiles, F.format_string(formatting.OWN_RATINGS_LINE, "ratings_line")),
    ]
    lines = recommendations.select("file_name", "rank", "line")
    for rank, (source_df, line) in enumerate(header_lines, -len(header_lines)):
        lines = lines.union(source_df.select("profile_id", F.lit(rank), line))
    return rank_per_group(lines, ["file_name"], ["rank"], "line_no").select(
        "file_name", "line_no", "line"
    )


def _prepare_inputs(
    spark: SparkSession, input_dir: str, profiles_path: str, strict: bool
) -> tuple[list[Loaded], CenteredMatrix, Scorer, DataFrame]:
    """Load the ratings, catalog and profiles, and return the load results with the matrix, scorer and titles."""

    def load_matrix() -> tuple[Loaded, CenteredMatrix]:
        load_result = load_ratings_once(
            spark, f"{input_dir}/{RATINGS_FILE}", scratch_path(spark, "ratings"), strict
        )
        return load_result, CenteredMatrix.of_ratings(load_result.rows, strict)

    (ratings, matrix), catalog, profiles = run_in_parallel(
        spark,
        load_matrix,
        partial(
            load_catalog,
            spark,
            f"{input_dir}/{CATALOG_FILE}",
            scratch_path(spark, "catalog"),
            strict,
        ),
        partial(load_profiles, spark, profiles_path, scratch_path(spark, "profiles")),
    )
    scorer = Scorer.of_matrix(
        profiles.rows.withColumnRenamed("file_name", "profile_id"), matrix
    )
    return [ratings, catalog, profiles], matrix, scorer, get_first_titles(catalog.rows)


def _format_recommendations(
    scorer: Scorer, titles: DataFrame, k: int, n: int
) -> DataFrame:
    formatted_df = attach_titles(scorer.top_predictions(k, n), titles).withColumn(
        "line", formatting.format_recommendation_line()
    )
    return formatted_df.selectExpr(
        "profile_id AS file_name", "rank", "movie_id", "prediction", "line"
    )


def _write_recommendations(run: Version, formatted_df: DataFrame) -> DataFrame:
    lines = run.write(ROWS_PART, formatted_df)
    write_recommendation_lists(lines, f"{run.path}/{LISTS}")
    return lines


def _write_quarantine(run: Version, *load_results: Loaded) -> None:
    run.write(
        QUARANTINE_PART,
        reduce(DataFrame.unionByName, (result.quarantine for result in load_results)),
    )


def _report_matrix_shapes(
    run: Version, matrix: CenteredMatrix, slots: DataFrame
) -> None:
    shape = matrix.shape
    run.write_note("rating_matrix_shape", shape)
    run.write(
        "similarity_matrix_shapes",
        similarity_matrix_shape(slots, matrix.movies, shape["n_rows"]),
    )
    log.info(
        "rating matrix: %s; similarity matrices: %s",
        shape,
        run.part_path("similarity_matrix_shapes"),
    )
