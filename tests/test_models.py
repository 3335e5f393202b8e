"""Trained models beat simple baselines on held-out data and return well-formed results on any data."""

from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel

from reelwise.cluster.settings import TASK_ROWS
from reelwise.jobs import experiments
from reelwise.models.factors import FactorModel, FactorTrainer
from reelwise.operators.holdout import Holdout
from reelwise.operators.profiles import get_profile_slots
from reelwise.plans import learning
from reelwise.sources.tables import read_table, read_tables
from reelwise.sources.versioned import VersionedFolder
from tests import brute_force
from tests.samples import (
    make_rating_rows,
    make_dirty_tables,
    make_profile_rows,
    write_tables,
)
from tests.support import LARGE_SCALE_CONF, assert_same_rows, configured, rows

MODEL_QUERIES = [
    learning.factor_profile_recommendations,
    learning.factor_holdout_predictions,
    learning.factor_model_selection,
    learning.factor_similar_movies,
    learning.implicit_user_recommendations,
    learning.genre_aware_rating_model,
    learning.user_taste_clusters,
    learning.predict_missing_genres,
]


def get_latest_run(spark, output_dir):
    return VersionedFolder(spark, str(output_dir)).latest()


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def check_holdout_errors(predictions, data_dir):
    """Check the rows against the holdout set, and return the RMSE of the model and of the global mean baseline."""
    train, holdout = brute_force.split(data_dir)
    assert [row[:3] for row in predictions] == sorted(
        (*pair, rating) for pair, rating in holdout.items()
    )
    assert all(0.5 <= row[3] <= 5 for row in predictions)
    actual, predicted = np.array([row[2:] for row in predictions]).T
    return rmse(predicted - actual), rmse(np.mean(list(train.values())) - actual)


def check_ranked_lists(result):
    """Validate the ranking of sorted ``(key, rank, movie, score)`` rows and return ``{key: [movie, ...]}``."""
    rankings = {}
    for key, group in groupby(result, key=lambda row: row[0]):
        group = list(group)
        assert [row[1] for row in group] == list(range(1, len(group) + 1))
        assert group == sorted(group, key=lambda row: (-row[3], row[2]))
        rankings[key] = [row[2] for row in group]
        assert len(set(rankings[key])) == len(group)
    return rankings


def test_neighbor_evaluation_writes_error_metrics(spark, odd_data, tmp_path):
    result = rows(
        experiments.evaluate_neighbors(
            read_table(spark, odd_data, "ratings"), str(tmp_path)
        )
    )
    errors = np.array([prediction - actual for _, _, actual, _, prediction in result])
    coverage = np.mean([row[3] > 0 for row in result])
    expected = {
        "mae": np.abs(errors).mean(),
        "rmse": rmse(errors),
        "share_with_neighbors": coverage,
    }
    assert get_latest_run(spark, tmp_path).read_note("metrics") == pytest.approx(
        expected
    )


def test_factor_model_beats_mean_baseline(spark, medium_data, tmp_path):
    predictions = rows(
        experiments.evaluate_factors(
            read_table(spark, medium_data, "ratings"), str(tmp_path)
        )
    )
    model_rmse, baseline_rmse = check_holdout_errors(predictions, medium_data)
    assert model_rmse <= 0.87 * baseline_rmse
    metrics = get_latest_run(spark, tmp_path).read_note("metrics")
    assert (metrics["rmse"], metrics["baseline_rmse"]) == pytest.approx(
        (model_rmse, baseline_rmse)
    )


def test_genre_model_beats_mean_baseline_and_is_saved(spark, medium_data, tmp_path):
    ratings, movies = read_tables(spark, medium_data, "ratings", "movies")
    predictions = rows(experiments.evaluate_genre_model(ratings, movies, str(tmp_path)))
    model_rmse, baseline_rmse = check_holdout_errors(predictions, medium_data)
    assert model_rmse <= 0.87 * baseline_rmse
    assert (
        LinearRegressionModel.load(
            f"{get_latest_run(spark, tmp_path).path}/model"
        ).numFeatures
        == 4
    )


@pytest.mark.parametrize(
    "query", [learning.factor_holdout_predictions, learning.genre_aware_rating_model]
)
def test_holdout_ratings_do_not_leak_into_predictions(spark, odd_data, tmp_path, query):
    tables = make_dirty_tables()
    tables["ratings"] += [
        (*pair, 99.0, None) for pair in brute_force.split(odd_data)[1]
    ]
    original = rows(query(spark, odd_data))
    perturbed = rows(query(spark, write_tables(tmp_path, **tables)))
    check_holdout_errors(original, odd_data)
    assert_same_rows(
        [(user, movie, 99.0, pred) for user, movie, _, pred in original],
        perturbed,
        tolerance=2e-6,
    )


def test_model_selection_saves_model_with_lowest_rmse(spark, medium_data, tmp_path):
    ratings = read_table(spark, medium_data, "ratings")
    trials = experiments.select_factor_model(ratings, str(tmp_path)).collect()
    assert sorted(row[:2] for row in trials) == [
        (n, name) for n in (8, 12) for name in ("medium", "strong", "weak")
    ]
    [best] = [trial for trial in trials if trial.is_best]
    assert best.rmse == min(trial.rmse for trial in trials) <= 0.87 * best.baseline_rmse
    saved_model = FactorModel.load(get_latest_run(spark, tmp_path))
    predictions = rows(saved_model.predict(Holdout(ratings).held))
    assert check_holdout_errors(predictions, medium_data) == pytest.approx(
        (best.rmse, best.baseline_rmse)
    )


def test_profile_recommendations_are_well_rated_personalized_and_stable_after_reload(
    spark, medium_data, tmp_path
):
    ratings, profiles = read_tables(spark, medium_data, "ratings", "profile_ratings")
    slots = get_profile_slots(profiles)
    model = FactorTrainer(
        experiments.materialize_training_ratings(ratings)
    ).fit_ratings()
    with VersionedFolder(spark, str(tmp_path)).new_version("model") as version:
        model.save(version)
    result = rows(model.recommend_to_profiles(slots))
    assert rows(FactorModel.load(version).recommend_to_profiles(slots)) == result

    _, movies, matrix = brute_force.to_dense_matrix(
        brute_force.load_nonzero_user_ratings(medium_data)
    )
    mean_ratings = dict(zip(movies, matrix.sum(axis=0) / (matrix != 0).sum(axis=0)))
    seen = brute_force.group_by_key(rows(slots, "profile_id", "movie_id"))
    rankings = check_ranked_lists(result)
    assert set(rankings) == {
        profile for profile, rated_movies in seen.items() if rated_movies & set(movies)
    }
    assert all(
        len(ranking) == 50 and not seen[profile] & set(ranking)
        for profile, ranking in rankings.items()
    )
    assert len({tuple(ranking) for ranking in rankings.values()}) == len(rankings)
    assert np.mean([mean_ratings[row[2]] for row in result]) > np.mean(
        list(mean_ratings.values())
    )


def test_similar_movies_by_factors_are_nearest_neighbors_and_share_genres(
    spark, medium_data, tmp_path
):
    result = rows(
        experiments.find_similar_movies_by_factors(
            read_table(spark, medium_data, "ratings"), str(tmp_path)
        )
    )
    rating_counts = Counter(
        movie for _, movie in brute_force.load_nonzero_user_ratings(medium_data)
    )
    eligible = sorted(movie for movie, n in rating_counts.items() if n >= 20)
    movie_factors = dict(
        rows(
            FactorModel.load(get_latest_run(spark, tmp_path)).movies,
            "movie_id",
            "vector",
        )
    )
    unit_vectors = np.array(
        [
            movie_factors[movie] / np.linalg.norm(movie_factors[movie])
            for movie in eligible
        ]
    )
    cosines = np.round(unit_vectors @ unit_vectors.T, 9) - 9 * np.eye(len(eligible))
    nearest = np.array(eligible)[np.argsort(-cosines, axis=1, kind="stable")[:, :10]]
    assert check_ranked_lists(result) == dict(zip(eligible, nearest.tolist()))

    genres = brute_force.load_genres_by_movie(medium_data)
    baseline_overlap_rate = np.mean(
        [bool(genres[a] & genres[b]) for a in eligible for b in eligible if a != b]
    )
    assert (
        np.mean([bool(genres[a] & genres[b]) for a, _, b, _ in result])
        >= 1.4 * baseline_overlap_rate
    )


def test_next_movie_recommendations_beat_popularity_baseline(
    spark, medium_data, tmp_path
):
    ratings = read_table(spark, medium_data, "ratings")
    rankings = check_ranked_lists(
        rows(experiments.recommend_next_movies(ratings, str(tmp_path)))
    )
    train, holdout = brute_force.split(medium_data)
    seen = brute_force.group_by_key(train)
    rating_counts = Counter(movie for _, movie in train)
    assert set(rankings) == {user for user, _ in holdout}
    assert all(
        len(ranking) == 50 and not seen[user] & set(ranking)
        for user, ranking in rankings.items()
    )

    most_rated = sorted(rating_counts, key=lambda movie: (-rating_counts[movie], movie))
    baseline_hit_rate = np.mean(
        [
            movie in [other for other in most_rated if other not in seen[user]][:50]
            for user, movie in holdout
        ]
    )
    model_hit_rate = np.mean([movie in rankings[user] for user, movie in holdout])
    assert model_hit_rate > baseline_hit_rate
    metrics = get_latest_run(spark, tmp_path).read_note("metrics")
    assert metrics == pytest.approx(
        {"hit_rate": model_hit_rate, "most_rated_hit_rate": baseline_hit_rate}
    )


def test_factor_model_is_accurate_when_movies_span_many_shards(spark):
    """Two user groups give opposite ratings to every movie, and each user has one movie held out."""

    def true_rating(user, movie):
        return 4.5 if (user + movie) % 2 else 1.5

    schema = "user_id bigint, movie_id bigint, rating double"
    train_rows = [
        (user, movie, true_rating(user, movie))
        for user in range(1, 241)
        for movie in range(7)
        if movie != user % 7
    ]
    with configured(spark, {TASK_ROWS: "1600"}):
        model = FactorTrainer(spark.createDataFrame(train_rows, schema)).fit_ratings(
            n_factors=2
        )
    holdout_df = spark.createDataFrame(
        [(user, user % 7, true_rating(user, user % 7)) for user in range(1, 241)],
        schema,
    )
    assert model.movies.count() == 7
    assert (
        rmse(
            [
                pred - rating
                for rating, pred in rows(
                    model.predict(holdout_df), "rating", "prediction"
                )
            ]
        )
        < 0.5
    )


@pytest.mark.parametrize("fit", [FactorTrainer.fit_ratings, FactorTrainer.fit_choices])
def test_factor_model_is_independent_of_task_size(spark, odd_data, fit):
    ratings = experiments.materialize_training_ratings(
        read_table(spark, odd_data, "ratings")
    )
    single_shard_model = fit(FactorTrainer(ratings), passes=3)
    with configured(spark, LARGE_SCALE_CONF | {TASK_ROWS: "1600"}):
        multi_shard_model = fit(FactorTrainer(ratings), passes=3)
    assert_same_rows(rows(multi_shard_model.movies), rows(single_shard_model.movies))
    assert_same_rows(rows(multi_shard_model.users), rows(single_shard_model.users))


def check_centroid_distances(result, data_dir):
    """Check users and distances; return cluster labels, squared distances to all centroids and total sum of squares."""
    genres = brute_force.load_genres_by_movie(data_dir)
    movies_by_user = brute_force.group_by_key(
        pair
        for pair in brute_force.load_nonzero_user_ratings(data_dir)
        if genres[pair[1]]
    )
    active_users = sorted(
        (user, len(movies))
        for user, movies in movies_by_user.items()
        if len(movies) >= 5
    )
    assert [row[:2] for row in result] == active_users
    user_genre_counts = Counter(
        (user, genre)
        for user, _ in active_users
        for movie in movies_by_user[user]
        for genre in genres[movie]
    )
    counts = brute_force.to_dense_matrix(user_genre_counts)[2]
    vectors = counts / counts.sum(axis=1, keepdims=True)
    labels = np.unique([row[2] for row in result], return_inverse=True)[1]
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert [row[3] for row in result] == pytest.approx(
        distances[np.arange(len(labels)), labels], abs=1e-12
    )
    return labels, distances, ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_clustering_reduces_inertia_and_writes_cluster_sizes(
    spark, medium_data, tmp_path
):
    result = rows(
        experiments.segment_users(
            *read_tables(spark, medium_data, "ratings", "movies"), str(tmp_path)
        )
    )
    labels, distances, total_sum_of_squares = check_centroid_distances(
        result, medium_data
    )
    assert {row[2] for row in result} == set(range(8))
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.9
    assert sum(row[3] for row in result) <= 0.75 * total_sum_of_squares
    cluster_sizes = get_latest_run(spark, tmp_path).read(
        "clusters", "cluster int, n_users bigint"
    )
    assert dict(rows(cluster_sizes)) == Counter(row[2] for row in result)


def test_clustering_separates_user_groups_with_thousands_of_genres(spark, tmp_path):
    """Eight user groups each rate one genre, spaced 1,024 apart; one extra user rates a movie with all 8,192 genres."""
    movies = [(movie, None, f"{1024 * (movie % 8):04d}") for movie in range(40)]
    movies.append((40, None, "|".join(f"{genre:04d}" for genre in range(8192))))
    ratings = {
        user: dict.fromkeys(range(user % 8, 40, 8), 3) for user in range(1, 1201)
    }
    ratings[5000] = dict.fromkeys(range(41), 3)
    data_dir = write_tables(tmp_path, ratings=make_rating_rows(ratings), movies=movies)
    assignments = learning.user_taste_clusters(spark, data_dir).filter(
        "user_id != 5000"
    )
    labels = {
        (user % 8, cluster) for user, cluster in rows(assignments, "user_id", "cluster")
    }
    assert sorted(cluster for _, cluster in labels) == list(range(8))


def test_clustering_handles_dirty_data(spark, odd_data, as_if_huge):
    check_centroid_distances(
        rows(learning.user_taste_clusters(spark, odd_data)), odd_data
    )


@pytest.mark.parametrize("name", ["medium_data", "odd_data"])
def test_genre_predictions_beat_most_frequent_label_baseline(spark, request, name):
    data_dir = request.getfixturevalue(name)
    rating_counts = Counter(
        movie for _, movie in brute_force.load_nonzero_user_ratings(data_dir)
    )
    genres = brute_force.load_genres_by_movie(data_dir)
    labels = {
        movie: true_genres
        for movie in sorted(rating_counts)
        if (true_genres := genres[movie] - {"", "(unlisted)"})
    }
    test_movies = set(list(labels)[4::5])
    train_genre_counts = Counter(
        genre
        for movie, true_genres in labels.items()
        if movie not in test_movies
        for genre in true_genres
    )

    result = rows(learning.predict_missing_genres(spark, data_dir))
    roles = dict.fromkeys(set(rating_counts) - set(labels), "missing") | dict.fromkeys(
        test_movies, "test"
    )
    assert [row[:3] for row in result] == sorted(
        (movie, role, rating_counts[movie]) for movie, role in roles.items()
    )
    assert {row[3] for row in result} <= set(train_genre_counts)
    eval_pairs = [
        (labels[movie], genre)
        for movie, role, n, genre in result
        if role == "test" and n >= 20
    ]
    if name == "medium_data":
        assert sum(genre in true_genres for true_genres, genre in eval_pairs) > sum(
            train_genre_counts.most_common(1)[0][0] in true_genres
            for true_genres, _ in eval_pairs
        )


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_handles_empty_tables(spark, empty_data, query):
    assert rows(query(spark, empty_data)) == []


@pytest.mark.parametrize(
    "query, n_rows", list(zip(MODEL_QUERIES, [4, 1, 6, 0, 0, 1, 1, 1]))
)
def test_handles_single_user_with_constant_ratings(spark, tmp_path, query, n_rows):
    tables = {
        "ratings": make_rating_rows({1: dict.fromkeys(range(5), 3)}),
        "movies": [(movie, None, "Drama") for movie in range(5)],
        "profile_ratings": make_profile_rows(1, [(0, 5), (0, 1), (77, 3)])
        + make_profile_rows(2, [(77, 3)]),
    }
    assert len(rows(query(spark, write_tables(tmp_path, **tables)))) == n_rows
