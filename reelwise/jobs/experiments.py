"""Train and evaluate recommenders. Each run writes its model, results and metrics to a new output folder version."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import shuffle_join
from reelwise.cluster.scratch import materialize
from reelwise.cluster.threads import run_in_parallel
from reelwise.models import regression, segments
from reelwise.models.factors import FactorModel, FactorTrainer
from reelwise.operators.catalog import movie_titles
from reelwise.operators.holdout import (
    Holdout,
    build_error_metrics,
    compute_ranking_metrics,
    predict_holdout_ratings,
    compute_popularity_ranks,
)
from reelwise.operators.matrix import drop_guest_and_unrated, build_rating_matrix
from reelwise.operators.profiles import get_profile_slots
from reelwise.operators.recommendations import attach_recommendation_titles
from reelwise.operators.scoring import LIST_LENGTH, NEIGHBORS
from reelwise.sources.versioned import ROWS_PART, Version, VersionedFolder

METRICS = "metrics"
FACTOR_SIZES = (8, 12)
PENALTIES = {"weak": 0.05, "medium": 0.1, "strong": 0.2}

_TRIALS_SCHEMA = "n_factors int, penalty string, penalty_weight double, rmse double, baseline_rmse double, is_best boolean"

log = logging.getLogger(__name__)


def materialize_training_ratings(ratings: DataFrame) -> DataFrame:
    """Materialize the ``(user_id, movie_id, rating)`` rows used for model training."""
    return materialize(
        drop_guest_and_unrated(build_rating_matrix(ratings)).select(
            "user_id", "movie_id", "rating"
        )
    )


def _new_run(ratings: DataFrame, output_dir: str):
    return VersionedFolder(ratings.sparkSession, output_dir).new_version("run")


def _report_metrics(run: Version, metrics: Mapping[str, float | None]) -> None:
    run.write_note(METRICS, metrics)
    log.info("%s: %s", run.path, metrics)


def _compute_errors_with_baseline(
    predictions: DataFrame, mean_rating: float
) -> dict[str, float | None]:
    baseline_rmse = build_error_metrics(prediction=f"{mean_rating}D")[1].alias(
        "baseline_rmse"
    )
    return predictions.agg(*build_error_metrics(), baseline_rmse).first().asDict()


def evaluate_neighbors(
    ratings: DataFrame, output_dir: str, k: int = NEIGHBORS
) -> DataFrame:
    """Predict each user's latest rating from its ``k`` nearest neighbors and report error metrics and coverage."""
    predictions = predict_holdout_ratings(Holdout(ratings), [k]).drop("k", "has_weight")
    with _new_run(ratings, output_dir) as run:
        saved_predictions = run.write(ROWS_PART, predictions)
        coverage = F.expr("avg(int(n_neighbors > 0)) AS share_with_neighbors")
        _report_metrics(
            run,
            saved_predictions.agg(*build_error_metrics(), coverage).first().asDict(),
        )
    return saved_predictions


def evaluate_factors(ratings: DataFrame, output_dir: str) -> DataFrame:
    """Predict each user's latest rating with a factor model and report its error against a mean-rating baseline."""
    holdout = Holdout(ratings)
    model = FactorTrainer(holdout.train).fit_ratings()
    with _new_run(ratings, output_dir) as run:
        saved_predictions = run.write(ROWS_PART, model.predict(holdout.held))
        _report_metrics(
            run, _compute_errors_with_baseline(saved_predictions, model.mean)
        )
    return saved_predictions


def select_factor_model(
    ratings: DataFrame,
    output_dir: str,
    factor_sizes: Sequence[int] = FACTOR_SIZES,
    penalties: Mapping[str, float] = PENALTIES,
) -> DataFrame:
    """Grid search factor sizes and penalties, save the model with the lowest holdout RMSE, and return all trials."""
    spark = ratings.sparkSession
    holdout = Holdout(ratings)
    if holdout.held.isEmpty():
        return spark.createDataFrame([], _TRIALS_SCHEMA)
    trainer = FactorTrainer(holdout.train)

    def run_trial(n_factors: int, penalty_weight: float) -> tuple[FactorModel, dict]:
        model = trainer.fit_ratings(n_factors, penalty_weight)
        return model, _compute_errors_with_baseline(
            model.predict(holdout.held), model.mean
        )

    param_grid = [
        (n_factors, name, weight)
        for n_factors in factor_sizes
        for name, weight in penalties.items()
    ]
    trials = run_in_parallel(
        spark,
        *(partial(run_trial, n_factors, weight) for n_factors, _, weight in param_grid),
    )
    best_model, best_metrics = min(trials, key=lambda trial: trial[1]["rmse"])
    rows = [
        (*params, metrics["rmse"], metrics["baseline_rmse"], model is best_model)
        for params, (model, metrics) in zip(param_grid, trials)
    ]
    with _new_run(ratings, output_dir) as run:
        best_model.save(run)
        _report_metrics(run, best_metrics)
        return run.write(ROWS_PART, spark.createDataFrame(rows, _TRIALS_SCHEMA))


def recommend_by_factors(
    ratings: DataFrame,
    movies: DataFrame,
    profiles: DataFrame,
    output_dir: str,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Fit and save a factor model on all ratings, then reload it to return titled recommendations per profile."""
    with _new_run(ratings, output_dir) as run:
        FactorTrainer(materialize_training_ratings(ratings)).fit_ratings().save(run)
    return attach_recommendation_titles(
        FactorModel.load(run).recommend_to_profiles(get_profile_slots(profiles), n),
        movie_titles(movies),
    )


def find_similar_movies_by_factors(ratings: DataFrame, output_dir: str) -> DataFrame:
    """Fit and save an implicit-feedback factor model, and return the nearest neighbors of each popular movie."""
    with _new_run(ratings, output_dir) as run:
        FactorTrainer(materialize_training_ratings(ratings)).fit_choices().save(run)
    return FactorModel.load(run).similar_movies()


def recommend_next_movies(
    ratings: DataFrame, output_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Write next-movie recommendations for each active user, and report their hit rate on the held-out movies
    against a popularity baseline."""
    holdout = Holdout(ratings)
    model = FactorTrainer(holdout.train).fit_choices()

    def compute_hit_rate(recommendations: DataFrame) -> float | None:
        return compute_ranking_metrics(recommendations, holdout.held, [n]).first()[
            "hit_rate"
        ]

    with _new_run(ratings, output_dir) as run:
        saved_recommendations, baseline_hit_rate = run_in_parallel(
            ratings.sparkSession,
            lambda: run.write(
                ROWS_PART, model.rank_by_taste(holdout.held, holdout.train, n)
            ),
            lambda: compute_hit_rate(compute_popularity_ranks(holdout)),
        )
        _report_metrics(
            run,
            {
                "hit_rate": compute_hit_rate(saved_recommendations),
                "most_rated_hit_rate": baseline_hit_rate,
            },
        )
    return saved_recommendations


def evaluate_genre_model(
    ratings: DataFrame, movies: DataFrame, output_dir: str
) -> DataFrame:
    """Fit and save a regression model on user, movie and genre features, and predict each user's latest rating."""
    holdout = Holdout(ratings)
    if holdout.held.isEmpty():
        return holdout.held.withColumn("prediction", F.col("actual"))
    features = materialize(
        regression.build_rating_features(holdout.train, movies, holdout.held)
    )
    model = regression.fit_rating_regression(features)
    with _new_run(ratings, output_dir) as run:
        model.save(f"{run.path}/model")
        predictions = regression.predict_ratings(model, features)
        saved_predictions = run.write(
            ROWS_PART, shuffle_join(holdout.held, predictions, ["user_id", "movie_id"])
        )
        _report_metrics(
            run, saved_predictions.agg(*build_error_metrics()).first().asDict()
        )
    return saved_predictions


def segment_users(
    ratings: DataFrame,
    movies: DataFrame,
    output_dir: str,
    k: int = segments.NUM_CLUSTERS,
) -> DataFrame:
    """Cluster active users by genre shares, write each cluster's size and shares, and return the user assignments."""
    users, clusters = segments.cluster_users_by_genre(
        segments.compute_genre_shares(materialize_training_ratings(ratings), movies), k
    )
    with _new_run(ratings, output_dir) as run:
        run.write("clusters", clusters)
    return users
