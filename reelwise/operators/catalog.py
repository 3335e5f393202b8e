"""Transformations on the movie catalog ``(movie_id, title, genres)``, which may have multiple rows per movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import Lookup
from reelwise.cluster.settings import light_shard_count
from reelwise.functions.parsing import genre_tokens


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one ``(movie_id, genre)`` row per genre token, without trimming, case folding or deduplication."""
    return movies.select("movie_id", F.explode(genre_tokens("genres")).alias("genre"))


def explode_distinct_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct ``(movie_id, genre)`` pairs."""
    return explode_genres(movies).distinct()


def estimate_genre_task_count(cells: DataFrame, genres: Lookup) -> int:
    """Estimate the number of tasks needed after joining the materialized ``cells`` to their genres.

    Spark sizes partitions before the join fans out to one row per genre.
    """
    per_genre = genres.join(
        cells.groupBy("movie_id").count(), "movie_id", "left", hot_keys=False
    )
    return light_shard_count(
        cells.sparkSession, per_genre.selectExpr("coalesce(sum(count), 0)").first()[0]
    )


def movie_titles(movies: DataFrame) -> DataFrame:
    """Return ``(movie_id, title)`` with each movie's lexicographically smallest title, or null if it has none."""
    return movies.groupBy("movie_id").agg(F.min("title").alias("title"))


def get_first_titles(catalog: DataFrame) -> DataFrame:
    """Return ``(movie_id, title)`` with each movie's first non-null title in a loaded catalog file, by ``line_no``."""
    return (
        catalog.filter("title IS NOT NULL")
        .groupBy("movie_id")
        .agg(F.min_by("title", "line_no").alias("title"))
    )


def attach_titles(
    df: DataFrame, titles: DataFrame, id_col: str = "movie_id", title_col: str = "title"
) -> DataFrame:
    """Left join ``titles`` on ``id_col`` to add ``title_col``, which is null for movies without a title."""
    return Lookup.stored(
        titles.selectExpr(f"movie_id AS {id_col}", f"title AS {title_col}")
    ).join(df, id_col, "left")


def missing_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose movie has no title. ``in_catalog`` indicates whether its id is in ``titles``."""
    joined = Lookup.stored(titles.withColumn("in_catalog", F.lit(True))).join(
        df, "movie_id", "left"
    )
    return joined.filter("title IS NULL").selectExpr(
        *df.columns, "in_catalog IS NOT NULL AS in_catalog"
    )
