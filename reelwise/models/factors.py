"""Latent-factor models trained with alternating least squares (ALS)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import lookup_join, shuffle_join
from reelwise.cluster.scratch import materialize
from reelwise.cluster.settings import shard_count
from reelwise.cluster.tiles import Columns, bucket, map_tiles
from reelwise.functions.arrays import run_starts, to_matrix, to_vectors
from reelwise.functions.numeric import (
    PREDICTION_PLACES,
    SIMILARITY_PLACES,
    clamp_rating,
    round_half_up,
)
from reelwise.models.least_squares import USERS, Objective, ShardedRatings
from reelwise.models.search import find_top_movies_by_dot_product
from reelwise.operators.scoring import LIST_LENGTH
from reelwise.sources.versioned import Version

FACTORS = 12
PENALTY = 0.1
PASSES = 8
CHOICE_FACTORS = 8
CHOICE_CONFIDENCE = 3.0

# Pseudo-count of neutral ratings that shrinks each bias towards zero.
BIAS_PRIOR = 5

_MOVIES = "movie_id bigint, n_cells bigint, bias double, vector array<double>"


def _dot(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, term) -> total + term)"


@dataclass(frozen=True)
class FactorModel:
    """Predicts ``mean + user bias + movie bias + user vector . movie vector``. Both DataFrames are materialized."""

    mean: float
    users: DataFrame
    movies: DataFrame

    def save(self, version: Version) -> None:
        """Write the model to a versioned directory."""
        version.write("users", self.users)
        version.write("movies", self.movies)
        version.write_note("model", {"mean": self.mean})

    @classmethod
    def load(cls, version: Version) -> "FactorModel":
        """Load a model written by :meth:`save`."""
        return cls(
            version.read_note("model")["mean"],
            version.read("users", USERS),
            version.read("movies", _MOVIES),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction``, clamped to the rating scale, to each ``(user_id, movie_id)`` pair.

        Falls back to the global mean for an unknown movie, and to the mean plus the movie bias for an unknown user.
        """
        movies = self.movies.selectExpr(
            "movie_id", "bias AS movie_bias", "vector AS movie_vector"
        )
        with_factors = lookup_join(
            shuffle_join(pairs, self.users, "user_id", "left"),
            movies,
            "movie_id",
            "left",
        )
        offset = f"coalesce(movie_bias + coalesce(bias + {_dot('vector', 'movie_vector')}, 0D), 0D)"
        predictions = with_factors.withColumn(
            "stars", clamp_rating(f"{self.mean}D + {offset}")
        )
        return predictions.select(
            *pairs.columns,
            round_half_up("stars", PREDICTION_PLACES).alias("prediction"),
        )

    def recommend_to_profiles(
        self, slots: DataFrame, n: int = LIST_LENGTH, penalty: float = PENALTY
    ) -> DataFrame:
        """Return ``(profile_id, rank, movie_id, prediction)`` recommendations for profiles not seen in training.

        Each profile's bias and vector are fitted by ridge regression of its ratings on the vectors of its known movies.
        """
        ratings = slots.groupBy("profile_id", "movie_id").agg(
            F.count("*").alias("n"), F.avg("rating").alias("rating")
        )
        n_shards = shard_count(slots.sparkSession, slots.count() * FACTORS)
        residuals = lookup_join(ratings, self.movies, "movie_id").select(
            "profile_id",
            "movie_id",
            "n",
            "vector",
            F.expr(f"rating - {self.mean}D - bias AS residual"),
            bucket("profile_id", n_shards).alias("tile"),
        )
        fit = partial(_fit_profiles, penalty=penalty)
        profiles = materialize(
            map_tiles(
                fit,
                "query_id bigint, vector array<double>",
                n_shards,
                evidence=residuals,
            )
        )
        movies = self.movies.selectExpr(
            "movie_id", f"concat(vector, array(1D, {self.mean}D + bias)) AS vector"
        )
        top_movies = find_top_movies_by_dot_product(
            profiles,
            movies,
            ratings.withColumnRenamed("profile_id", "query_id"),
            n,
            PREDICTION_PLACES,
        )
        return top_movies.toDF("profile_id", "rank", "movie_id", "prediction")

    def rank_by_taste(
        self, users: DataFrame, seen: DataFrame, n: int = LIST_LENGTH
    ) -> DataFrame:
        """Return ``(user_id, rank, movie_id, score)`` for ``users`` by dot product only, excluding ``seen`` pairs."""
        user_factors = shuffle_join(self.users, users, "user_id", "left_semi")
        queries = materialize(user_factors.withColumnRenamed("user_id", "query_id"))
        top_movies = find_top_movies_by_dot_product(
            queries,
            self.movies,
            seen.withColumnRenamed("user_id", "query_id"),
            n,
            SIMILARITY_PLACES,
        )
        return top_movies.withColumnRenamed("query_id", "user_id")

    def similar_movies(self, n: int = 10, min_ratings: int = 20) -> DataFrame:
        """Return nearest neighbours ``(movie_id, rank, similar_id, cosine)`` among movies with ``min_ratings`` or more."""
        norm = F.sqrt(F.expr(_dot("vector", "vector")))
        eligible = self.movies.filter(f"n_cells >= {min_ratings:d}").withColumn(
            "norm", norm
        )
        unit_vectors = eligible.selectExpr(
            "movie_id",
            "movie_id AS query_id",
            "transform(vector, x -> coalesce(try_divide(x, norm), 0D)) AS vector",
        )
        return find_top_movies_by_dot_product(
            unit_vectors, unit_vectors, unit_vectors, n, SIMILARITY_PLACES
        ).toDF("movie_id", "rank", "similar_id", "cosine")


def _fit_profiles(evidence: pa.Table, penalty: float) -> Iterator[Columns]:
    """Fit each profile's ``[*vector, bias, 1]``, for a dot product with a movie's ``[*vector, 1, mean + bias]``."""
    evidence = evidence.sort_by(
        [("profile_id", "ascending"), ("movie_id", "ascending")]
    )
    profile_ids, weights, residuals = (
        evidence[column].to_numpy() for column in ("profile_id", "n", "residual")
    )
    features = np.column_stack([to_matrix(evidence["vector"]), np.ones(len(evidence))])
    starts = run_starts(profile_ids)
    vectors = np.ones((len(starts), features.shape[1] + 1))
    for vector, (start, end) in zip(vectors, pairwise([*starts, len(evidence)])):
        weighted = features[start:end].T * weights[start:end]
        ridge = np.append(
            np.full(features.shape[1] - 1, penalty * weights[start:end].sum()),
            BIAS_PRIOR,
        )
        vector[:-1] = np.linalg.solve(
            weighted @ features[start:end] + np.diag(ridge),
            weighted @ residuals[start:end],
        )
    yield {"query_id": profile_ids[starts], "vector": to_vectors(vectors)}


class FactorTrainer:
    """Preprocesses materialized ``(user_id, movie_id, rating)`` rows once, for reuse across fits."""

    def __init__(self, ratings: DataFrame):
        self._spark = ratings.sparkSession
        aggregates = F.expr("count(*) AS n_cells"), F.expr("sum(rating) AS stars")
        movie_totals = materialize(ratings.groupBy("movie_id").agg(*aggregates))
        n_movies, n_ratings, rating_sum = movie_totals.selectExpr(
            "count(*)", "sum(n_cells)", "sum(stars)"
        ).first()
        self.n_cells = n_ratings or 0
        self.mean = rating_sum / n_ratings if n_ratings else 0.0
        movie_bias = (
            f"(stars - n_cells * {self.mean}D) / (n_cells + {BIAS_PRIOR}) AS bias"
        )
        self._movies = movie_totals.selectExpr("movie_id", "n_cells", movie_bias)

        residuals = lookup_join(ratings, self._movies, "movie_id")
        residuals = residuals.selectExpr(
            "user_id", "movie_id", f"rating - {self.mean}D - bias AS value"
        )
        self._residuals = ShardedRatings(residuals, self.n_cells, n_movies, BIAS_PRIOR)

    def fit_ratings(
        self, n_factors: int = FACTORS, penalty: float = PENALTY, passes: int = PASSES
    ) -> FactorModel:
        """Fit an explicit-feedback model to the rating residuals left after subtracting the biases."""
        return self._fit(Objective(n_factors, penalty), passes)

    def fit_choices(
        self,
        n_factors: int = CHOICE_FACTORS,
        penalty: float = PENALTY,
        passes: int = PASSES,
    ) -> FactorModel:
        """Fit an implicit-feedback model for ``rank_by_taste``, ignoring the rating values."""
        return self._fit(Objective(n_factors, penalty, CHOICE_CONFIDENCE), passes)

    def _fit(self, objective: Objective, passes: int) -> FactorModel:
        spark = self._spark
        if not self.n_cells:
            return FactorModel(
                self.mean,
                spark.createDataFrame([], USERS),
                spark.createDataFrame([], _MOVIES),
            )
        users, movies = self._residuals.fit(objective, passes)
        return FactorModel(
            self.mean,
            users,
            materialize(shuffle_join(self._movies, movies, "movie_id")),
        )
