"""Predict ratings with linear regression on user, movie and user-genre statistics.

Unlike the collaborative filtering models, this model can score cold-start movies that have no ratings.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.cluster.joins import Lookup, lookup_join
from reelwise.cluster.scratch import materialize
from reelwise.functions.numeric import PREDICTION_PLACES, clamp_rating, round_half_up
from reelwise.models.factors import BIAS_PRIOR
from reelwise.operators.catalog import (
    explode_distinct_genres,
    estimate_genre_task_count,
)


def build_rating_features(
    cells: DataFrame, movies: DataFrame, target_pairs: DataFrame
) -> DataFrame:
    """Return ``(user_id, movie_id, rating, features)`` for the materialized ``cells`` and for ``target_pairs``.

    Target pairs have a null rating. The features are the movie bias relative to the global mean, the user bias on top
    of that, and the mean and sum of the user's remaining bias in the movie's genres. Features are computed
    leave-one-out to avoid target leakage, so training rows resemble unrated pairs.
    """
    global_mean = cells.selectExpr("coalesce(avg(rating), 0D)").first()[0]
    centered = cells.withColumn("offset", F.col("rating") - global_mean)
    totals = materialize(
        centered.groupBy("movie_id").agg(
            F.count("*").alias("n"), F.sum("offset").alias("total")
        )
    )
    pairs = centered.unionByName(
        target_pairs.select("user_id", "movie_id"), allowMissingColumns=True
    )
    genres = Lookup(explode_distinct_genres(movies))
    n_tasks = estimate_genre_task_count(cells, genres)
    pairs = (
        lookup_join(pairs, totals, "movie_id", "left")
        .withColumn(
            "of_movie", _leave_one_out_mean("offset", F.col("total"), F.col("n"))
        )
        .withColumn("rest", F.expr("offset - of_movie"))
        .repartition(n_tasks, "user_id")
        .withColumn("of_user", _leave_one_out_group_mean("rest", "user_id"))
    )
    with_genres = genres.join(pairs, "movie_id", "left")
    per_genre = (
        (
            with_genres
            if genres.is_small
            else with_genres.repartition(n_tasks, "user_id")
        )
        .withColumn("one", F.expr("IF(rating IS NULL, NULL, 1D)"))
        .withColumn("in_genre", _leave_one_out_group_mean("rest", "user_id", "genre"))
        .withColumn("trust", _leave_one_out_group_mean("one", "user_id", "genre"))
        .withColumn(
            "of_genre", F.expr("IF(genre IS NULL, 0D, in_genre - trust * of_user)")
        )
    )
    features = F.expr(
        "array(max(of_movie), max(of_user), avg(of_genre), sum(of_genre)) AS features"
    )
    return per_genre.groupBy("user_id", "movie_id", "rating").agg(features)


def _leave_one_out_mean(value_col: str, total: Column, n: Column) -> Column:
    """Compute the group mean excluding the current row, shrunk towards 0, from the group's sum and count."""
    return (F.zeroifnull(total) - F.zeroifnull(value_col)) / (
        F.zeroifnull(n) - F.isnotnull(value_col).cast("int") + BIAS_PRIOR
    )


def _leave_one_out_group_mean(value_col: str, *group_cols: str) -> Column:
    window = Window.partitionBy(*group_cols)
    return _leave_one_out_mean(
        value_col, F.sum(value_col).over(window), F.count(value_col).over(window)
    )


def fit_rating_regression(features: DataFrame) -> LinearRegressionModel:
    """Fit a linear regression in a single pass over the rated rows from :func:`build_rating_features`."""
    train_df = features.filter("rating IS NOT NULL").withColumn(
        "features", array_to_vector("features")
    )
    return LinearRegression(labelCol="rating", regParam=1e-3, solver="normal").fit(
        train_df
    )


def predict_ratings(model: LinearRegressionModel, features: DataFrame) -> DataFrame:
    """Score the unrated rows from :func:`build_rating_features`.

    Returns ``(user_id, movie_id, prediction)``, with predictions clamped to the rating scale.
    """
    scored = model.transform(
        features.filter("rating IS NULL").withColumn(
            "features", array_to_vector("features")
        )
    )
    clamped = scored.withColumn("stars", clamp_rating("prediction"))
    return clamped.select(
        "user_id",
        "movie_id",
        round_half_up("stars", PREDICTION_PLACES).alias("prediction"),
    )
