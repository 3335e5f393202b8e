"""Queries for the rating matrix, its summary statistics and relationships between movies."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.cluster.scratch import scratch_path
from reelwise.jobs.exports import write_rating_matrix, write_snapshot
from reelwise.operators import (
    catalog,
    components,
    estimates,
    journeys,
    likes,
    links,
    matrix,
)
from reelwise.plans.inputs import load_rating_cells, load_centered_matrix
from reelwise.sources.tables import read_table


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the movie-by-user matrix, with one rating per cell."""
    return write_rating_matrix(
        read_table(spark, data_dir, "ratings"), scratch_path(spark, "matrix")
    )


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating over the movies that they rated."""
    return matrix.user_means(load_rating_cells(spark, data_dir))


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center each rating by subtracting the user's mean."""
    return matrix.centered_ratings(load_rating_cells(spark, data_dir))


def movie_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each movie's sparse rating vector, split into blocks by user ID."""
    return matrix.movie_vectors(load_rating_cells(spark, data_dir))


def rating_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dimensions of the rating matrix."""
    return matrix.compute_matrix_shape(load_rating_cells(spark, data_dir))


def user_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nonzero count and means of each user column in the rating matrix."""
    return matrix.summarize_user_columns(load_rating_cells(spark, data_dir))


def movie_similarity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the adjusted cosine similarity of all movie pairs with a common user."""
    return write_snapshot(
        load_centered_matrix(spark, data_dir).all_pairs(),
        scratch_path(spark, "similarities"),
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten similar movies for each movie, with titles."""
    titles = catalog.movie_titles(read_table(spark, data_dir, "movies"))
    return links.similar_movies(
        links.movie_links(load_centered_matrix(spark, data_dir).all_pairs()), titles
    )


def rated_next_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies most often rated directly after each movie, with titles."""
    titles = catalog.movie_titles(read_table(spark, data_dir, "movies"))
    with_titles = catalog.attach_titles(
        journeys.get_top_next_movies(read_table(spark, data_dir, "ratings")),
        titles,
        "next_id",
    )
    return with_titles.select(
        "movie_id", "rank", "next_id", "title", "n_users", "share"
    )


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs with high similarity and support, pruning pairs with very different rating counts."""
    return estimates.find_highly_similar_movies(
        load_centered_matrix(spark, data_dir).deviations
    )


def also_liked_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between liked movies, with confidence and lift."""
    return likes.also_liked_rules(
        likes.get_liked_movies(read_table(spark, data_dir, "ratings"))
    )


def frequent_liked_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of liked movies."""
    return likes.frequent_liked_sets(
        likes.get_liked_movies(read_table(spark, data_dir, "ratings"))
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie rating graph."""
    return components.find_rating_graph_components(
        matrix.drop_guest_and_unrated(load_rating_cells(spark, data_dir))
    )


def rating_graph_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the k-core of the rating graph, in which every user and movie has at least ten ratings."""
    k_core = components.find_k_core(
        matrix.drop_guest_and_unrated(load_rating_cells(spark, data_dir))
    )
    return write_snapshot(k_core, scratch_path(spark, "core"))
