"""The rating log ``(user_id, movie_id, rating, ts)`` and its per-user and per-movie statistics.

Statistics cover every valid row, including duplicates, zero ratings and the guest account.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.cluster.ranking import with_row_number
from reelwise.functions.numeric import is_finite, round_half_up
from reelwise.operators.catalog import movie_titles

GUEST_USER_ID = 0


def is_valid_rating() -> Column:
    """Return a predicate for rows with a user, a movie and a finite rating. It never evaluates to null."""
    return F.expr(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
    ) & is_finite("rating")


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows that have a user, a movie and a finite rating."""
    return ratings.filter(is_valid_rating())


def build_rating_aggregates(prefix: str) -> list[Column]:
    """Build the ``<prefix>_count``, ``<prefix>_sum`` and ``<prefix>_mean`` aggregates of ``rating``."""
    return [
        F.expr(f"count(*) AS {prefix}_count"),
        F.expr(f"sum(rating) AS {prefix}_sum"),
        F.expr(f"sum(rating) / count(*) AS {prefix}_mean"),
    ]


def user_stats(ratings: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``total_count``, ``total_sum`` and ``total_mean`` per user, also grouping by any ``group_cols``."""
    return (
        filter_valid_ratings(ratings)
        .groupBy(*group_cols, "user_id")
        .agg(*build_rating_aggregates("total"))
    )


def users_by_activity(stats: DataFrame) -> DataFrame:
    """Return ``(rank, user_id, total_count)`` for all users by descending rating count; ties go to the lower id."""
    ranked = with_row_number(
        stats.select("user_id", "total_count"),
        [F.desc("total_count"), "user_id"],
        "rank",
    )
    return ranked.select("rank", "user_id", "total_count")


def movie_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating and user counts, mean, exact median and standard deviation per rated or catalogued movie."""
    valid_ratings = filter_valid_ratings(ratings)
    user_counts = valid_ratings.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("n_users")
    )
    stats = _compute_rating_distribution(valid_ratings).join(user_counts, "movie_id")
    return (
        movie_titles(movies)
        .join(stats, "movie_id", "full")
        .selectExpr(
            "movie_id",
            "title",
            "coalesce(n_ratings, 0) AS n_ratings",
            "coalesce(n_users, 0) AS n_users",
            "mean_rating",
            "median_rating",
            "stddev_rating",
        )
    )


def _compute_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute each movie's mean, median and standard deviation from a histogram of its ratings.

    The histogram limits skew by reducing even a popular movie to one row per rating value.
    """
    histogram = ratings.groupBy("movie_id", "rating").agg(F.count("*").alias("n"))
    movie_window = Window.partitionBy("movie_id")
    cumulative = histogram.withColumns(
        {
            "n_ratings": F.sum("n").over(movie_window),
            "mean_rating": F.expr("sum(rating * n)").over(movie_window)
            / F.sum("n").over(movie_window),
            "n_up_to": F.sum("n").over(movie_window.orderBy("rating")),
        }
    )
    summary = cumulative.groupBy("movie_id", "n_ratings", "mean_rating").agg(
        F.expr("min(IF(2 * n_up_to >= n_ratings, rating, NULL)) AS lower_middle"),
        F.expr("min(IF(2 * n_up_to > n_ratings, rating, NULL)) AS upper_middle"),
        F.expr("sum(n * pow(rating - mean_rating, 2)) AS scatter"),
    )
    return summary.withColumns(
        {
            "median_rating": F.expr("(lower_middle + upper_middle) / 2"),
            "stddev_rating": round_half_up("sqrt(scatter / n_ratings)", 9),
        }
    )
