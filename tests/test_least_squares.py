"""Alternating least squares (ALS) minimizes its objective without shuffling the ratings on every iteration."""

import numpy as np

from reelwise.cluster.settings import BROADCAST_BYTES, TASK_ROWS
from reelwise.models import factors, least_squares
from reelwise.models.least_squares import Objective, ShardedRatings
from tests.support import assert_same_rows, configured, rows


def test_factor_vectors_match_ridge_regression_for_any_group_size():
    rng = np.random.default_rng(0)
    group_sizes = np.array([1, 1, 3, 4, 4, 9])
    fixed_factors = rng.normal(size=(group_sizes.sum(), 4))
    targets = rng.normal(size=group_sizes.sum())
    groups = zip(
        *(
            np.split(array, np.cumsum(group_sizes)[:-1])
            for array in (fixed_factors, targets)
        )
    )
    expected = [
        np.linalg.solve(x.T @ x + 0.1 * len(x) * np.eye(4), x.T @ y) for x, y in groups
    ]
    objective = Objective(4, 0.1)
    np.testing.assert_allclose(
        objective.vectors(group_sizes, fixed_factors, targets, None), expected
    )
    np.testing.assert_allclose(
        objective.solve(objective.terms(group_sizes, fixed_factors, targets), None),
        expected,
    )


def test_iterations_do_not_shuffle_ratings_when_movie_factors_are_broadcast(
    spark, monkeypatch
):
    ratings = spark.range(0, 200, 1, 1).selectExpr(
        "id % 31 AS user_id", "id % 17 AS movie_id", "sin(id) AS value"
    )
    with configured(spark, {TASK_ROWS: "1600"}):
        sharded = ShardedRatings(ratings, 200, 17)
    with configured(spark, {BROADCAST_BYTES: "0"}):
        shuffle_result = sharded.fit(Objective(3, 0.1), 2)
    monkeypatch.delattr(least_squares, "map_tiles")
    for actual, expected in zip(sharded.fit(Objective(3, 0.1), 2), shuffle_result):
        assert_same_rows(rows(actual), rows(expected))


def test_user_biases_are_computed_within_shards_without_join(spark, monkeypatch):
    join_keys = []
    original_shuffle_join = factors.shuffle_join

    def spy_shuffle_join(left, right, on):
        join_keys.append(on)
        return original_shuffle_join(left, right, on)

    monkeypatch.setattr(factors, "shuffle_join", spy_shuffle_join)
    # Both movies have a mean rating of 3, and the users deviate from it by -1, 0 and 1.
    ratings = spark.range(0, 6, 1, 1).selectExpr(
        "id % 3 AS user_id", "id % 2 AS movie_id", "2D + id % 3 AS rating"
    )
    model = factors.FactorTrainer(ratings).fit_ratings(2, passes=1)
    expected = [(user, 2 * (user - 1) / (2 + factors.BIAS_PRIOR)) for user in range(3)]
    assert_same_rows(rows(model.users, "user_id", "bias"), expected)
    assert join_keys == ["movie_id"]


def test_ratings_are_packed_before_shuffling_to_shards(spark, monkeypatch):
    shuffle_sizes = []
    original_map_tiles = least_squares.map_tiles

    def spy_map_tiles(step, schema, n_tiles, **inputs):
        shuffle_sizes.extend((n_tiles, df.count()) for df in inputs.values())
        return original_map_tiles(step, schema, n_tiles, **inputs)

    monkeypatch.setattr(least_squares, "map_tiles", spy_map_tiles)
    ratings = spark.range(0, 200, 1, 1).selectExpr(
        "id % 31 AS user_id", "id % 17 AS movie_id", "sin(id) AS value"
    )
    ShardedRatings(ratings, 200, 17)
    assert shuffle_sizes == [(1, 1)]
