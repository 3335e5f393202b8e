"""Weekly rankings of trending movies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.cluster.ranking import top_n_per_group
from reelwise.functions.dates import utc_week
from reelwise.operators.ratings import filter_valid_ratings

CHART_LENGTH = 10


def count_weekly_ratings(ratings: DataFrame) -> DataFrame:
    """Aggregate batch or streaming ratings into ``(week_start, movie_id, n_ratings)``. Weeks start on Monday, UTC."""
    ratings_with_week = (
        filter_valid_ratings(ratings)
        .withColumn("week_start", utc_week("ts"))
        .filter("week_start IS NOT NULL")
    )
    return ratings_with_week.groupBy("week_start", "movie_id").agg(
        F.count("*").alias("n_ratings")
    )


def rank_trending_movies(weekly_counts: DataFrame, n: int = CHART_LENGTH) -> DataFrame:
    """Return each week's top ``n`` movies by week-over-week growth, from ``(week_start, movie_id, n_ratings)`` rows."""
    previous_row = F.lag(F.struct("week_start", "n_ratings")).over(
        Window.partitionBy("movie_id").orderBy("week_start")
    )
    previous_week_count = F.expr(
        "IF(earlier.week_start = date_sub(week_start, 7), earlier.n_ratings, 0)"
    )
    trending = (
        weekly_counts.withColumn("earlier", previous_row)
        .withColumn("n_before", previous_week_count)
        .filter("n_ratings > n_before")
    )
    top_movies = top_n_per_group(
        trending, ["week_start"], [F.expr("n_before - n_ratings"), "movie_id"], n
    )
    return top_movies.select("week_start", "rank", "movie_id", "n_ratings", "n_before")
