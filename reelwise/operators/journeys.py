"""User behavior over time: movie-to-movie transitions and cohort retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.ranking import top_n_per_group
from reelwise.functions.dates import utc_day
from reelwise.operators.matrix import drop_guest_and_unrated
from reelwise.operators.ratings import GUEST_USER_ID, filter_valid_ratings

NUM_NEXT_MOVIES = 10


def get_top_next_movies(ratings: DataFrame, n: int = NUM_NEXT_MOVIES) -> DataFrame:
    """Return the ``n`` movies most often rated right after each movie, as ``(movie_id, rank, next_id, n_users, share)``.

    Each user's movies are ordered by first rating time. Movies with tied timestamps have no known order, so no
    transition starts at, ends at or skips them. ``share`` is the fraction of all transitions from the movie. Every
    window partition is bounded by the number of movies.
    """
    cells = (
        filter_valid_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(F.expr("max(rating) AS rating"), F.expr("min(ts) AS ts"))
    )
    window = "OVER (PARTITION BY user_id ORDER BY ts)"
    has_no_ties = f"lag(ts) {window} IS DISTINCT FROM ts AND lead(ts, 2) {window} IS DISTINCT FROM lead(ts) {window}"
    transitions = (
        drop_guest_and_unrated(cells)
        .filter("ts IS NOT NULL")
        .selectExpr(
            "movie_id",
            f"lead(movie_id) {window} AS next_id",
            f"lead(ts) {window} > ts AND {has_no_ties} AS is_move",
        )
    )
    counts = (
        transitions.filter("is_move")
        .groupBy("movie_id", "next_id")
        .agg(F.count("*").alias("n_users"))
    )
    shares = counts.withColumn(
        "share", F.expr("n_users / sum(n_users) OVER (PARTITION BY movie_id)")
    )
    top_transitions = top_n_per_group(
        shares, ["movie_id"], [F.desc("n_users"), "next_id"], n
    )
    return top_transitions.select("movie_id", "rank", "next_id", "n_users", "share")


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Return ``(cohort, month_no, cohort_size, n_active, n_ratings, retention)`` per cohort and active month.

    A user's cohort is the UTC month of their first rating, and ``month_no`` is the number of calendar months since
    then. The guest account and ratings without a timestamp are excluded.
    """
    dated_ratings = (
        filter_valid_ratings(ratings)
        .filter(f"user_id > {GUEST_USER_ID}")
        .withColumn("day", utc_day("ts"))
        .filter("day IS NOT NULL")
    )
    monthly_activity = dated_ratings.groupBy(
        "user_id", F.expr("12 * year(day) + month(day) - 1 AS month")
    ).count()
    with_cohort = monthly_activity.withColumn(
        "first_month", F.expr("min(month) OVER (PARTITION BY user_id)")
    )
    aggregates = F.expr("count(*) AS n_active"), F.expr("sum(count) AS n_ratings")
    cohort_activity = with_cohort.groupBy("first_month", "month").agg(*aggregates)
    return cohort_activity.withColumn(
        "cohort_size", F.expr("max(n_active) OVER (PARTITION BY first_month)")
    ).selectExpr(
        "format_string('%04d-%02d', floor(first_month / 12), pmod(first_month, 12) + 1) AS cohort",
        "month - first_month AS month_no",
        "cohort_size",
        "n_active",
        "n_ratings",
        "n_active / cohort_size AS retention",
    )
