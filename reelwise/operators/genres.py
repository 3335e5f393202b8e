"""The genre leaderboard and other per-genre statistics.

Unless otherwise noted, a rating counts once for every genre token in its movie's catalog rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import Lookup, lookup_join, shuffle_join
from reelwise.cluster.ranking import top_n_per_group
from reelwise.cluster.scratch import materialize
from reelwise.functions.formatting import format_genre_line, format_leaderboard_entry
from reelwise.functions.numeric import round_half_up
from reelwise.operators.catalog import (
    attach_titles,
    explode_distinct_genres,
    explode_genres,
    movie_titles,
)
from reelwise.operators.pairs import compute_pair_sums
from reelwise.operators.ratings import (
    build_rating_aggregates,
    filter_valid_ratings,
    user_stats,
)

LEADERBOARD_SIZE = 5
LEADERBOARD_SCHEMA = (
    "genre string, rank int, user_id bigint, genre_count bigint, total_count bigint, "
    "genre_mean double, total_mean double"
)
LEADERBOARD_COLUMNS = [field.split()[0] for field in LEADERBOARD_SCHEMA.split(", ")]


def join_ratings_with_genres(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Join valid ratings to the bridge table ``genres`` on ``movie_id``, producing one row per match."""
    return lookup_join(filter_valid_ratings(ratings), genres, "movie_id")


def compute_user_genre_stats(
    ratings: DataFrame, movies: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``genre_count``, ``genre_sum`` and ``genre_mean`` per user, genre and any ``by`` columns."""
    return (
        join_ratings_with_genres(ratings, explode_genres(movies))
        .groupBy(*by, "genre", "user_id")
        .agg(*build_rating_aggregates("genre"))
    )


def get_top_users_per_genre(
    stats: DataFrame, k: int = LEADERBOARD_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return each genre's top ``k`` rows by ``genre_count``, with ``rank``; ties go to the lower user id."""
    return top_n_per_group(stats, [*by, "genre"], [F.desc("genre_count"), "user_id"], k)


def attach_user_stats(
    top_users: DataFrame, ratings: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each top user's overall rating count and mean. Only these users' ratings are shuffled."""
    leaderboard = Lookup(materialize(top_users))
    join_keys = [*by, "user_id"]
    totals = user_stats(
        leaderboard.join(filter_valid_ratings(ratings), join_keys, "left_semi"), by
    )
    return leaderboard.join(totals, join_keys, hot_keys=False).select(
        *by, *LEADERBOARD_COLUMNS
    )


def genre_top_users(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = LEADERBOARD_SIZE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the leaderboard of each genre's ``k`` most active raters, with per-genre and overall count and mean.

    Overall statistics include ratings of uncatalogued movies. ``by`` lists extra grouping columns of ``ratings``,
    such as a year; each group gets its own leaderboard.
    """
    top_users = get_top_users_per_genre(
        compute_user_genre_stats(ratings, movies, by), k, by
    )
    return attach_user_stats(top_users, ratings, by)


def format_genre_report_lines(leaderboard: DataFrame) -> DataFrame:
    """Return ``(genre, line)``, with each genre's top users formatted on one line in rank order."""
    entries = F.sort_array(
        F.collect_list(F.struct("rank", format_leaderboard_entry().alias("entry")))
    )
    return leaderboard.groupBy("genre").agg(
        format_genre_line(entries["entry"]).alias("line")
    )


def get_top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the ``k`` most rated movies per genre, with titles. Each movie's genres are deduplicated."""
    aggregates = F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    movie_stats = filter_valid_ratings(ratings).groupBy("movie_id").agg(*aggregates)
    with_genres = movie_stats.join(explode_distinct_genres(movies), "movie_id")
    top_movies = top_n_per_group(
        with_genres, ["genre"], [F.desc("n_ratings"), "movie_id"], k
    )
    with_titles = attach_titles(top_movies, movie_titles(movies))
    return with_titles.select(
        "genre", "rank", "movie_id", "title", "n_ratings", "mean_rating"
    )


def genre_summary(
    ratings: DataFrame, movies: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Summarize each catalog genre: movie, rating and user counts, mean rating, and top users' share of ratings."""
    rated_movies = (
        filter_valid_ratings(ratings)
        .selectExpr("movie_id", "true AS is_rated")
        .distinct()
    )
    movie_counts = (
        explode_distinct_genres(movies)
        .join(rated_movies, "movie_id", "left")
        .groupBy("genre")
        .agg(
            F.count("*").alias("n_movies"), F.count("is_rated").alias("n_rated_movies")
        )
    )
    stats = materialize(compute_user_genre_stats(ratings, movies).drop("genre_mean"))
    genre_totals = stats.groupBy("genre").agg(
        F.sum("genre_count").alias("n_ratings"),
        F.sum("genre_sum").alias("stars"),
        F.count("*").alias("n_users"),
    )
    top_user_totals = (
        get_top_users_per_genre(stats, k)
        .groupBy("genre")
        .agg(F.sum("genre_count").alias("n_by_leaders"))
    )
    return movie_counts.join(
        genre_totals.join(top_user_totals, "genre"), "genre", "left"
    ).selectExpr(
        "genre",
        "n_movies",
        "n_rated_movies",
        "coalesce(n_ratings, 0) AS n_ratings",
        "coalesce(n_users, 0) AS n_users",
        "stars / n_ratings AS mean_rating",
        "n_by_leaders / n_ratings AS leader_share",
    )


def user_favorite_genres(
    ratings: DataFrame, movies: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each user's ``k`` most rated genres; ``lift`` is the user's genre mean minus their overall mean."""
    top_genres = top_n_per_group(
        compute_user_genre_stats(ratings, movies),
        ["user_id"],
        [F.desc("genre_count"), "genre"],
        k,
    )
    lift = round_half_up("genre_mean - total_mean", 9).alias("lift")
    with_totals = shuffle_join(top_genres, user_stats(ratings), "user_id")
    return with_totals.select(
        "user_id", "rank", "genre", "genre_count", "genre_mean", "total_mean", lift
    )


def genre_audience_overlap(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute audience sizes, shared user count and Jaccard index for each pair of genres with a common rater."""
    user_genres = materialize(
        join_ratings_with_genres(ratings, explode_genres(movies))
        .select("user_id", "genre")
        .distinct()
    )
    audience_sizes = user_genres.groupBy("genre").count()
    overlaps = compute_pair_sums(user_genres, "user_id", "genre").toDF(
        "genre_a", "genre_b", "n_both"
    )
    return (
        overlaps.join(audience_sizes.toDF("genre_a", "n_a"), "genre_a")
        .join(audience_sizes.toDF("genre_b", "n_b"), "genre_b")
        .selectExpr(
            "genre_a",
            "genre_b",
            "n_a",
            "n_b",
            "n_both",
            "n_both / (n_a + n_b - n_both) AS jaccard",
        )
    )
