"""Rating activity queries: the genre leaderboard and statistics per user, movie and genre."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.cluster.scratch import scratch_path
from reelwise.functions.formatting import format_user_line
from reelwise.jobs.exports import write_yearly_leaderboards
from reelwise.operators import catalog, estimates, genres, journeys, ratings
from reelwise.sources.tables import read_table, read_tables


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table from movies to their genre tokens."""
    return catalog.explode_genres(read_table(spark, data_dir, "movies"))


def movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one title per movie in the catalog."""
    return catalog.movie_titles(read_table(spark, data_dir, "movies"))


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings with genres, producing one row per rating and genre token."""
    joined = genres.join_ratings_with_genres(
        read_table(spark, data_dir, "ratings"), movie_genres(spark, data_dir)
    )
    return joined.select("genre", "user_id", "movie_id", "rating")


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, sum and mean, with a formatted summary line."""
    return ratings.user_stats(read_table(spark, data_dir, "ratings")).withColumn(
        "line", format_user_line()
    )


def users_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by rating count."""
    return ratings.users_by_activity(
        ratings.user_stats(read_table(spark, data_dir, "ratings"))
    )


def user_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, sum and mean per user and genre."""
    return genres.compute_user_genre_stats(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def genre_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leaderboard of each genre's five most active users."""
    return genres.genre_top_users(*read_tables(spark, data_dir, "ratings", "movies"))


def genre_top_users_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table with the leaderboard for each calendar year."""
    return write_yearly_leaderboards(
        *read_tables(spark, data_dir, "ratings", "movies"), scratch_path(spark, "years")
    )


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top five movies by rating count."""
    return genres.get_top_movies_per_genre(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each genre's movie and user counts, mean rating and share of ratings from its top users."""
    return genres.genre_summary(*read_tables(spark, data_dir, "ratings", "movies"))


def user_favorite_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five genres by rating count."""
    return genres.user_favorite_genres(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users shared by each pair of genres."""
    return genres.genre_audience_overlap(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per movie."""
    return ratings.movie_stats(*read_tables(spark, data_dir, "ratings", "movies"))


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count per genre and year."""
    return estimates.estimate_genre_audience(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of per-user rating counts in each genre."""
    return estimates.estimate_activity_quantiles(user_genre_stats(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter movies and users in the rating log, with estimated counts."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, "ratings"))


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and rating counts for user cohorts defined by first rating month."""
    return journeys.rater_retention(read_table(spark, data_dir, "ratings"))
