"""Data quality checks for input issues that would break or distort the leaderboard and the recommender."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import lookup_join
from reelwise.functions.dates import utc_month
from reelwise.functions.numeric import HIGHEST_RATING, LOWEST_RATING
from reelwise.functions.parsing import genre_tokens
from reelwise.operators.ratings import (
    GUEST_USER_ID,
    is_valid_rating,
    filter_valid_ratings,
)
from reelwise.sources.text import BAD_ID, BAD_RATING, TOO_FEW_FIELDS, parse_ratings


def check_rating_files(numbered_lines: DataFrame) -> DataFrame:
    """Report each file's line counts by parse error, its first malformed line, and whether it passes a strict load."""
    return (
        parse_ratings(numbered_lines)
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count_if(reason IS NULL) AS n_valid"),
            *(
                F.expr(f"count_if(reason = '{reason}') AS n_{reason}")
                for reason in (TOO_FEW_FIELDS, BAD_ID, BAD_RATING)
            ),
            F.expr("min(IF(reason IS NULL, NULL, line_no)) AS first_bad_line"),
            F.expr("count(reason) = 0 AS accepted"),
        )
    )


def rating_log_audit(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count total rows, invalid rows, and valid rows with each data quality issue, per UTC month.

    A row is *repeated* if its user-movie pair has another valid row in any month, and *conflicting* if those rows have
    different ratings. Duplicates are pre-aggregated before the window over each pair.
    """
    with_month = ratings.withColumn("first_day", utc_month("ts"))
    invalid_counts = (
        with_month.filter(~is_valid_rating())
        .groupBy("first_day")
        .agg(F.count("*").alias("n"))
    )
    valid_counts = (
        filter_valid_ratings(with_month)
        .groupBy("user_id", "movie_id", "first_day", "rating")
        .agg(F.count("*").alias("n"))
    )
    pair_window = "OVER (PARTITION BY user_id, movie_id)"
    flagged = valid_counts.selectExpr(
        "*",
        f"sum(n) {pair_window} > 1 AS is_repeated",
        f"min(rating) {pair_window} < max(rating) {pair_window} AS is_conflicting",
    )
    catalog_ids = movies.selectExpr("movie_id", "true AS in_catalog").distinct()
    all_counts = lookup_join(flagged, catalog_ids, "movie_id", "left").unionByName(
        invalid_counts, allowMissingColumns=True
    )

    is_on_scale = f"rating BETWEEN {LOWEST_RATING} AND {HIGHEST_RATING} AND 2 * rating = rint(2 * rating)"
    metrics = {
        "n_rows": "true",
        "n_unusable": "rating IS NULL",
        "n_zero": "rating = 0",
        "n_off_scale": f"rating != 0 AND NOT ({is_on_scale})",
        "n_guest": f"user_id = {GUEST_USER_ID}",
        "n_uncatalogued": "rating IS NOT NULL AND in_catalog IS NULL",
        "n_repeated": "is_repeated",
        "n_conflicting": "is_conflicting",
    }
    agg_exprs = [
        F.expr(f"sum(IF({condition}, n, 0)) AS {name}")
        for name, condition in metrics.items()
    ]
    monthly_counts = all_counts.groupBy("first_day").agg(*agg_exprs)
    return monthly_counts.selectExpr(
        "coalesce(date_format(first_day, 'yyyy-MM'), 'unknown') AS month", *metrics
    )


def catalog_gaps(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Find rated movies that leaderboards omit for having no genre, with the ``reason`` and rating and user counts."""
    coverage = movies.groupBy("movie_id").agg(
        F.bool_or(genre_tokens("genres").isNotNull()).alias("has_genre")
    )
    without_genre = lookup_join(
        filter_valid_ratings(ratings), coverage, "movie_id", "left"
    ).filter("has_genre IS NOT TRUE")
    reason = F.expr("IF(has_genre IS NULL, 'not_in_catalog', 'no_genres') AS reason")
    return without_genre.groupBy("movie_id", reason).agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.max("ts").alias("last_ts"),
    )
