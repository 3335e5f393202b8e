"""Queries that train and evaluate models on the ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.cluster.scratch import scratch_path
from reelwise.jobs import experiments
from reelwise.models import labels, structure
from reelwise.operators.likes import get_liked_movies
from reelwise.operators.matrix import drop_guest_and_unrated
from reelwise.plans.inputs import load_rating_cells, load_centered_matrix
from reelwise.sources.tables import read_table, read_tables


def movie_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's PageRank in the graph of shared likes."""
    return structure.compute_movie_pagerank(
        get_liked_movies(read_table(spark, data_dir, "ratings"))
    )


def rating_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline model with separate movie and user biases."""
    return structure.fit_rating_bias_baseline(
        drop_guest_and_unrated(load_rating_cells(spark, data_dir))
    )


def matrix_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten largest singular values of the centered rating matrix."""
    return structure.compute_singular_values(
        load_centered_matrix(spark, data_dir).deviations
    )


def factor_profile_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 50 movies per profile, with titles, using a latent-factor model."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "profile_ratings")
    return experiments.recommend_by_factors(*tables, scratch_path(spark, "model"))


def factor_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's held-out latest rating with a latent-factor model's prediction."""
    return experiments.evaluate_factors(
        read_table(spark, data_dir, "ratings"), scratch_path(spark, "evaluation")
    )


def factor_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout error of latent-factor models across several ranks and regularization strengths."""
    return experiments.select_factor_model(
        read_table(spark, data_dir, "ratings"), scratch_path(spark, "model")
    )


def factor_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each frequently rated movie's ten nearest neighbors in latent-factor space."""
    return experiments.find_similar_movies_by_factors(
        read_table(spark, data_dir, "ratings"), scratch_path(spark, "model")
    )


def implicit_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 50 movies that each active user is most likely to watch next."""
    return experiments.recommend_next_movies(
        read_table(spark, data_dir, "ratings"), scratch_path(spark, "lists")
    )


def genre_aware_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's latest rating with a prediction from user, movie and genre statistics."""
    tables = read_tables(spark, data_dir, "ratings", "movies")
    return experiments.evaluate_genre_model(*tables, scratch_path(spark, "model"))


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active users into eight segments by the genre distribution of their ratings."""
    tables = read_tables(spark, data_dir, "ratings", "movies")
    return experiments.segment_users(*tables, scratch_path(spark, "clusters"))


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for each rated movie that has none."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return labels.predict_missing_genres(
        experiments.materialize_training_ratings(ratings), movies
    )
