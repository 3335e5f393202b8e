"""The sparse movie-by-user rating matrix, in long form: one row per cell.

A cell is a user's highest rating of a movie. Duplicates are combined map-side, before any shuffle. After
deduplication a user has at most one row per movie, however skewed the log is, which bounds every per-user
window below.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.numeric import floor_divide
from reelwise.operators.ratings import GUEST_USER_ID, filter_valid_ratings

USERS_PER_BLOCK = 100_000

# Relative floating-point error in the mean of equal ratings such as 3.3, which a cosine would amplify to 1 or -1.
_ROUNDING_TOLERANCE = 1e-12


def build_rating_matrix(ratings: DataFrame, strict: bool = False) -> DataFrame:
    """Deduplicate valid ratings into cells ``(movie_id, user_id, rating, n_rows, last_ts)``.

    ``n_rows`` and ``last_ts`` are the count and latest timestamp of the pair's log rows. With ``strict``, a
    duplicate user-movie pair fails the job that computes the result.
    """
    cells = (
        filter_valid_ratings(ratings)
        .groupBy("movie_id", "user_id")
        .agg(
            F.expr("max(rating) AS rating"),
            F.expr("count(*) AS n_rows"),
            F.expr("max(ts) AS last_ts"),
        )
    )
    if not strict:
        return cells
    error_message = F.format_string(
        "user %s rated movie %s more than once", "user_id", "movie_id"
    )
    return cells.filter(
        F.when(F.col("n_rows") == 1, True).otherwise(F.raise_error(error_message))
    )


def merge_cells(cells: DataFrame) -> DataFrame:
    """Merge a union of rating matrices into one cell per movie and user."""
    return cells.groupBy("movie_id", "user_id").agg(
        F.expr("max(rating) AS rating"),
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("max(last_ts) AS last_ts"),
    )


def drop_guest_and_unrated(cells: DataFrame) -> DataFrame:
    """Drop cells that reflect no individual preference: the guest account's, and zeros, which mean unrated."""
    return cells.filter(f"user_id > {GUEST_USER_ID} AND rating != 0")


def summarize_rated_movies(cells: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Return each movie's nonzero cell count ``n_raters``, total ``n_cells`` and highest user id ``last_user``.

    ``extra_aggregates`` are SQL expressions appended as additional columns.
    """
    aggregates = (
        "count_if(rating != 0) AS n_raters",
        "count(*) AS n_cells",
        "max(user_id) AS last_user",
    )
    return cells.groupBy("movie_id").agg(*map(F.expr, aggregates + extra_aggregates))


def user_means(cells: DataFrame) -> DataFrame:
    """Return ``(user_id, user_mean)``, the mean of each user's nonzero cells."""
    return (
        cells.filter("rating != 0")
        .groupBy("user_id")
        .agg(F.avg("rating").alias("user_mean"))
    )


def center_rating(mean_col: str) -> Column:
    """Return ``rating`` minus ``mean_col``, or exactly 0 if the difference is within rounding tolerance."""
    return F.expr(
        f"IF(abs(rating - {mean_col}) < {_ROUNDING_TOLERANCE} * abs({mean_col}), 0D, rating - {mean_col})"
    )


def with_deviations(cells: DataFrame, exclude_users: Sequence[int] = ()) -> DataFrame:
    """Add ``user_mean`` and ``deviation``, the mean-centered rating, to every cell.

    ``deviation`` is null for zero cells, the guest account, ``exclude_users`` and users whose mean is not positive.
    """
    mean = F.expr("avg(nullif(rating, 0D))").over(Window.partitionBy("user_id"))
    is_eligible = F.expr(f"user_id > {GUEST_USER_ID} AND rating != 0 AND user_mean > 0")
    is_eligible &= ~F.col("user_id").isin(*exclude_users)
    return cells.withColumn("user_mean", mean).withColumn(
        "deviation", F.when(is_eligible, center_rating("user_mean"))
    )


def centered_ratings(cells: DataFrame, exclude_users: Sequence[int] = ()) -> DataFrame:
    """Return ``(movie_id, user_id, user_mean, deviation)`` for cells with a non-null deviation."""
    centered = with_deviations(drop_guest_and_unrated(cells), exclude_users).filter(
        "deviation IS NOT NULL"
    )
    return centered.select("movie_id", "user_id", "user_mean", "deviation")


def movie_vectors(
    cells: DataFrame, users_per_block: int = USERS_PER_BLOCK
) -> DataFrame:
    """Return each movie's sparse vector as parallel arrays, split into blocks of user ids to bound row size."""
    block = floor_divide("user_id", users_per_block).alias("block")
    blocks = cells.groupBy("movie_id", block).agg(
        F.expr("sort_array(collect_list(struct(user_id, rating))) AS cells")
    )
    return blocks.selectExpr(
        "movie_id", "block", "cells.user_id AS user_ids", "cells.rating AS ratings"
    )


def compute_matrix_shape(cells: DataFrame) -> DataFrame:
    """Return one row with the rated movie and cell counts, and the extents (highest movie and user id plus 1)."""
    counts = "count(*) AS n_rows", "coalesce(sum(n_cells), 0) AS n_cells"
    extents = "max(movie_id) + 1 AS row_extent", "max(last_user) + 1 AS col_extent"
    return summarize_rated_movies(cells).selectExpr(*counts, *extents)


def summarize_user_columns(cells: DataFrame) -> DataFrame:
    """Return each user's nonzero count ``nnz``, ``dense_mean`` over all rated movies and ``rated_mean`` over their own."""
    n_movies = cells.agg(F.count_distinct("movie_id")).scalar()
    user_totals = cells.groupBy("user_id").agg(
        F.expr("count_if(rating != 0) AS nnz"), F.expr("sum(rating) AS stars")
    )
    return user_totals.select(
        "user_id",
        "nnz",
        (F.col("stars") / n_movies).alias("dense_mean"),
        F.try_divide("stars", "nnz").alias("rated_mean"),
    )
