"""Global analysis of the rating matrix: movie PageRank, regularized bias baselines and singular values."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import lookup_join
from reelwise.cluster.scratch import materialize
from reelwise.functions.numeric import clamp_rating
from reelwise.models.gram import build_gram_matrix
from reelwise.models.solvers import (
    BLOCK_WIDTH,
    BLOCKS_KEPT,
    WORKING_PANELS,
    compute_top_eigenvalues,
    solve,
)

DAMPING = 0.85
BIAS_PENALTY = 10.0
NUM_SINGULAR_VALUES = 10


def _solve_movie_linear_system(edges: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``movies`` with a column ``x`` that satisfies, for every movie,

        own_weight * x - (sum over its users of user_weight * (sum of x over the user's movies)) = target.

    ``edges`` has ``(user_id, movie_id, user_weight)``. ``movies`` is materialized and has ``(movie_id, n, own_weight,
    target)``, where ``n`` is the edge count. Scaling by the square roots of both weights makes the system symmetric.
    """
    n_movies, n_edges = movies.selectExpr("count(*)", "coalesce(sum(n), 0)").first()
    weighted_edges = lookup_join(
        edges, movies.select("movie_id", "own_weight"), "movie_id"
    )
    entries = weighted_edges.withColumn(
        "value", F.expr("sqrt(user_weight / own_weight)")
    )
    gram = build_gram_matrix(entries, n_edges, n_movies, WORKING_PANELS)
    scaled_solution = solve(
        gram, movies.selectExpr("movie_id", "target / sqrt(own_weight) AS value")
    )
    return movies.join(scaled_solution, "movie_id").withColumn(
        "x", F.expr("solution / sqrt(own_weight)")
    )


def compute_movie_pagerank(likes: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute movie PageRank on the bipartite graph of likes and return ``(movie_id, n_likes, score)``.

    With probability ``damping``, the random walk moves from a movie to a user who liked it, then to a movie that user
    liked. Otherwise, it teleports to a random liked movie.
    """
    edges = materialize(
        likes.selectExpr(
            "*", f"{damping}D / count(*) OVER (PARTITION BY user_id) AS user_weight"
        )
    )
    movies = materialize(edges.groupBy("movie_id").agg(F.count("*").alias("n")))
    teleport_prob = (1 - damping) / max(movies.count(), 1)
    score_per_like = _solve_movie_linear_system(
        edges,
        movies.withColumns({"own_weight": F.col("n"), "target": F.lit(teleport_prob)}),
    )
    return score_per_like.selectExpr("movie_id", "n AS n_likes", "n * x AS score")


def fit_rating_bias_baseline(
    cells: DataFrame, penalty: float = BIAS_PENALTY
) -> DataFrame:
    """Fit user and movie biases and return ``(kind, id, n_cells, baseline)`` for each user and movie.

    The baseline is the global mean plus the bias, clamped to the rating scale. The biases minimize the squared error
    of ``mean + user bias + movie bias`` with an L2 ``penalty``. User biases have a closed form given the movie biases,
    so only the movie biases are solved for.
    """
    user_window = "OVER (PARTITION BY user_id)"
    edges = materialize(
        cells.selectExpr(
            "user_id",
            "movie_id",
            "rating",
            f"count(*) {user_window} AS n_own",
            f"sum(rating) {user_window} AS stars",
        )
    )
    global_mean = edges.selectExpr("coalesce(avg(rating), 0D)").first()[0]
    edges = edges.withColumns(
        {"mean": F.lit(global_mean), "user_weight": 1 / (F.col("n_own") + penalty)}
    )
    movies = edges.groupBy("movie_id").agg(
        F.count("*").alias("n"),
        (F.count("*") + penalty).alias("own_weight"),
        F.expr("sum(rating - mean - user_weight * (stars - n_own * mean)) AS target"),
    )
    movies = materialize(
        _solve_movie_linear_system(edges, materialize(movies)).select(
            "movie_id", "n", "x"
        )
    )
    users = (
        lookup_join(edges, movies.drop("n"), "movie_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n"),
            F.expr("sum(user_weight * (rating - mean - x)) AS x"),
        )
    )
    biases = (
        movies.selectExpr("'movie'", "*")
        .union(users.selectExpr("'user'", "*"))
        .toDF("kind", "id", "n_cells", "x")
    )
    return biases.withColumn("baseline", clamp_rating(f"x + {global_mean}D")).drop("x")


def compute_singular_values(
    deviations: DataFrame, k: int = NUM_SINGULAR_VALUES
) -> DataFrame:
    """Compute the ``k`` largest singular values of the materialized ``deviations``.

    Returns ``(rank, singular_value, energy_share)``, where ``energy_share`` is the fraction of the total squared
    deviation that a model of that rank can explain.
    """
    agg_exprs = F.expr("count(*) AS n"), F.expr("sum(deviation * deviation) AS energy")
    movies = materialize(deviations.groupBy("movie_id").agg(*agg_exprs))
    n_movies, n_entries, energy = movies.selectExpr(
        "count(*)", "sum(n)", "sum(energy)"
    ).first()
    eigenvalues = np.zeros(k)
    energy_shares = pa.nulls(k, pa.float64())
    if energy:
        block_width = max(k, BLOCK_WIDTH)
        entries = deviations.withColumn("value", F.col("deviation"))
        gram = build_gram_matrix(
            entries, n_entries, n_movies, block_width * (BLOCKS_KEPT + WORKING_PANELS)
        )
        init_expr = f"transform(sequence(1, {block_width}), i -> xxhash64(movie_id, i) / 1e19) AS vector"
        eigenvalues = compute_top_eigenvalues(
            gram, movies.selectExpr("movie_id", init_expr), k
        )
        energy_shares = np.minimum(np.cumsum(eigenvalues) / energy, 1.0)
    ranks = np.arange(1, k + 1, dtype=np.int32)
    spectrum = pa.table(
        {
            "rank": ranks,
            "singular_value": np.sqrt(eigenvalues),
            "energy_share": energy_shares,
        }
    )
    return deviations.sparkSession.createDataFrame(spectrum)
