"""Data quality checks and abuse detection."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import audit, campaigns, genres, lookalikes
from reelwise.operators.matrix import drop_guest_and_unrated
from reelwise.plans.inputs import load_rating_cells
from reelwise.sources.tables import read_table, read_tables


def check_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ratings files a strict load would reject, with the first invalid line and error counts by type."""
    return audit.check_rating_files(read_table(spark, data_dir, "rating_lines"))


def rating_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the rating log by month."""
    return audit.rating_log_audit(*read_tables(spark, data_dir, "ratings", "movies"))


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated movies that are excluded from the leaderboard because they have no genre."""
    return audit.catalog_gaps(*read_tables(spark, data_dir, "ratings", "movies"))


def approx_lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that rated nearly the same movies."""
    return lookalikes.find_lookalike_users(
        drop_guest_and_unrated(load_rating_cells(spark, data_dir))
    )


def detect_rating_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect throwaway accounts that coordinate to raise or lower a movie's rating, grouped by campaign."""
    return campaigns.detect_rating_campaigns(read_table(spark, data_dir, "ratings"))


def campaign_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each targeted movie's rating count and mean with and without campaign accounts."""
    return campaigns.compute_campaign_impact(
        read_table(spark, data_dir, "ratings"), detect_rating_campaigns(spark, data_dir)
    )


def genre_top_movies_without_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top five movies by rating count, excluding campaign accounts."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    unflagged_ratings = campaigns.exclude_flagged_accounts(
        ratings, campaigns.detect_rating_campaigns(ratings)
    )
    return genres.get_top_movies_per_genre(unflagged_ratings, movies)
