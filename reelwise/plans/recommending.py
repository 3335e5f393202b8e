"""Queries for item-based recommendations, their intermediate results and their evaluation."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.cluster.scratch import materialize, scratch_path
from reelwise.jobs.experiments import evaluate_neighbors
from reelwise.jobs.exports import write_similarity_slices, write_snapshot
from reelwise.operators import (
    catalog,
    holdout,
    links,
    peers,
    profiles,
    recommendations,
    similarity,
)
from reelwise.operators.recommendations import SPOT_CHECK_MOVIE_ID
from reelwise.operators.scoring import Scorer
from reelwise.plans.activity import genre_top_users, movie_titles
from reelwise.plans.inputs import load_rating_cells, load_centered_matrix
from reelwise.sources.tables import read_table, read_tables


def _load_profile_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.get_profile_slots(read_table(spark, data_dir, "profile_ratings"))


def _build_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    return Scorer.of_matrix(
        _load_profile_slots(spark, data_dir), load_centered_matrix(spark, data_dir)
    )


def _load_rated_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(load_rating_cells(spark, data_dir).select("movie_id").distinct())


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 50 unseen movies for each profile, with titles."""
    return recommendations.recommend(
        *read_tables(spark, data_dir, "ratings", "movies", "profile_ratings")
    )


def profile_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each profile into parallel arrays of movies and ratings."""
    return profiles.profile_arrays(_load_profile_slots(spark, data_dir))


def profile_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the rating matrix to movies that appear in a profile."""
    cells = load_rating_cells(spark, data_dir).select("movie_id", "user_id", "rating")
    return profiles.filter_cells_by_profile_movies(
        cells, _load_profile_slots(spark, data_dir)
    )


def candidate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's candidates: the rated movies that it has not seen."""
    return profiles.candidate_movies(
        _load_profile_slots(spark, data_dir), _load_rated_movie_ids(spark, data_dir)
    )


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each candidate movie with each movie in the profile."""
    return profiles.candidate_pairs(
        _load_profile_slots(spark, data_dir), _load_rated_movie_ids(spark, data_dir)
    )


def profile_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted cosine similarity between profile movies and candidates with a common user."""
    return _build_scorer(spark, data_dir).similarities()


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-ratings of all users who rated both a profile movie and one of its candidates."""
    return similarity.get_co_ratings(
        load_centered_matrix(spark, data_dir).deviations,
        _load_profile_slots(spark, data_dir),
    )


def similarity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the spot-check movie's similarity to the movies in each profile."""
    return recommendations.similarity_lookup(
        _load_profile_slots(spark, data_dir),
        load_centered_matrix(spark, data_dir),
        SPOT_CHECK_MOVIE_ID,
    )


def similarity_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, for each profile and candidate, a vector of similarities to the profile's movies."""
    return _build_scorer(spark, data_dir).similarity_vectors()


def similarity_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dimensions of each profile's similarity matrix (candidates by profile movies)."""
    return profiles.similarity_matrix_shape(
        _load_profile_slots(spark, data_dir), _load_rated_movie_ids(spark, data_dir)
    )


def union_similarity_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the similarity slices of all profile movies and write them to one table."""
    return write_similarity_slices(
        _load_profile_slots(spark, data_dir),
        load_centered_matrix(spark, data_dir),
        scratch_path(spark, "slices"),
    )


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each candidate's ten most similar profile movies, with the profile's ratings of them."""
    return _build_scorer(spark, data_dir).nearest_neighbors()


def ranked_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all of each profile's candidates by predicted rating."""
    return (
        _build_scorer(spark, data_dir)
        .ranked_predictions()
        .select("profile_id", "movie_id", "rank", "prediction")
    )


def missing_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recommended movies that have no title in the catalog."""
    recommended_movies = (
        _build_scorer(spark, data_dir)
        .top_predictions()
        .select("profile_id", "rank", "movie_id")
    )
    return catalog.missing_titles(recommended_movies, movie_titles(spark, data_dir))


def recommend_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five unseen movies per profile and genre."""
    return recommendations.get_top_predictions_per_genre(
        _build_scorer(spark, data_dir).predictions(),
        read_table(spark, data_dir, "movies"),
    )


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return personalized recommendations, padded with the most rated movies as a fallback."""
    profile_ratings = read_table(spark, data_dir, "profile_ratings")
    return recommendations.recommend_with_fallback(
        profile_ratings, load_centered_matrix(spark, data_dir)
    )


def recommend_from_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 50 movies per profile, with titles, using user-based collaborative filtering."""
    profile_ratings = read_table(spark, data_dir, "profile_ratings")
    recommended_movies = peers.recommend_from_similar_users(
        load_rating_cells(spark, data_dir), profile_ratings
    )
    with_titles = catalog.attach_titles(
        recommended_movies, movie_titles(spark, data_dir)
    )
    return with_titles.select(
        "profile_id", "rank", "movie_id", "title", "n_neighbors", "prediction"
    )


def recommend_for_genre_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 50 unseen movies for each user on the genre leaderboard."""
    return recommendations.recommend_for_users(
        genre_top_users(spark, data_dir), load_centered_matrix(spark, data_dir)
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 'because you rated' explanation for each recommendation."""
    titles = movie_titles(spark, data_dir)
    return recommendations.explain_recommendations(
        _load_profile_slots(spark, data_dir),
        load_centered_matrix(spark, data_dir),
        titles,
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each movie is recommended with how often it is rated."""
    scorer = _build_scorer(spark, data_dir)
    return recommendations.recommendation_exposure(
        scorer.top_predictions(), scorer.rated
    )


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return recommendations for every user in the rating log, using the movie similarity graph."""
    return write_snapshot(
        links.recommend_all_users(load_centered_matrix(spark, data_dir)),
        scratch_path(spark, "lists"),
    )


def profile_walk_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies by a random walk on the movie similarity graph, starting from each profile's favorites."""
    graph = links.movie_links(load_centered_matrix(spark, data_dir).all_pairs())
    return links.walk_recommendations(
        read_table(spark, data_dir, "profile_ratings"), graph
    )


def holdout_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's held-out latest rating with an item-based prediction from the remaining ratings."""
    return evaluate_neighbors(
        read_table(spark, data_dir, "ratings"), scratch_path(spark, "evaluation")
    )


def neighbor_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout error for several neighbor counts."""
    return holdout.neighbor_count_sweep(
        holdout.Holdout(read_table(spark, data_dir, "ratings"))
    )


def holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often, and at what rank, each user's last-rated movie appears in their recommendations."""
    split = holdout.Holdout(read_table(spark, data_dir, "ratings"))
    return holdout.compute_ranking_metrics(
        links.recommend_all_users(similarity.CenteredMatrix(split.train)), split.held
    )
