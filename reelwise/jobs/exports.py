"""Export matrices, similarity slices and yearly leaderboards for downstream jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.dates import utc_year, within_years
from reelwise.operators.genres import (
    LEADERBOARD_SCHEMA,
    LEADERBOARD_SIZE,
    genre_top_users,
)
from reelwise.operators.matrix import build_rating_matrix
from reelwise.operators.profiles import get_profile_anchors
from reelwise.operators.scoring import Scorer
from reelwise.operators.similarity import CenteredMatrix
from reelwise.sources.versioned import ROWS_PART, KeyedTable, VersionedFolder


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and return a DataFrame that reads it back."""
    with VersionedFolder(df.sparkSession, path).new_version("snapshot") as version:
        return version.write(ROWS_PART, df)


def write_rating_matrix(
    ratings: DataFrame, path: str, strict: bool = False
) -> DataFrame:
    """Write the matrix entries ``(movie_id, user_id, rating, n_rows)``. With ``strict``, fail on duplicate keys."""
    return write_snapshot(build_rating_matrix(ratings, strict).drop("last_ts"), path)


def similarity_slices(spark: SparkSession, path: str) -> KeyedTable:
    """Return the similarity slices table. A slice holds one anchor's similarities to all its profile's candidates."""
    schema = "profile_id bigint, anchor_id bigint, movie_id bigint, sim double"
    return KeyedTable(spark, path, schema, ["profile_id", "anchor_id"])


def write_similarity_slices(
    slots: DataFrame,
    matrix: CenteredMatrix,
    path: str,
    refresh_keys: DataFrame | None = None,
) -> DataFrame:
    """Write all slices, or upsert only the ``(profile_id, anchor_id)`` in ``refresh_keys``. Return the full table."""
    table = similarity_slices(slots.sparkSession, path)
    anchors = get_profile_anchors(slots, matrix.movies)
    if refresh_keys is not None:
        anchors = anchors.join(refresh_keys, table.key, "left_semi")
    similarities = matrix.similarities_to(anchors.selectExpr("anchor_id AS movie_id"))
    slices = Scorer(slots, matrix.movies, similarities).similarity_slices(anchors)
    if refresh_keys is None:
        table.replace(slices)
    else:
        table.upsert("redo", slices, cleared=refresh_keys)
    return table.read()


def yearly_leaderboards(spark: SparkSession, path: str) -> KeyedTable:
    """Return the leaderboard table, keyed by UTC year."""
    return KeyedTable(spark, path, f"year int, {LEADERBOARD_SCHEMA}", ["year"])


def write_yearly_leaderboards(
    ratings: DataFrame,
    movies: DataFrame,
    path: str,
    years: Sequence[int] | None = None,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Backfill the leaderboards for all years, or overwrite only the given ``years``. Return the full table."""
    table = yearly_leaderboards(ratings.sparkSession, path)
    filtered_ratings = ratings.filter(
        F.isnotnull("ts") if years is None else within_years("ts", years)
    )
    leaderboards = genre_top_users(
        filtered_ratings.withColumn("year", utc_year("ts")), movies, k, by=["year"]
    )
    if years is None:
        table.replace(leaderboards)
    else:
        refresh_keys = ratings.sparkSession.createDataFrame(
            [(year,) for year in years], "year int"
        )
        table.upsert("redo", leaderboards, cleared=refresh_keys)
    return table.read()
