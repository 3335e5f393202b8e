"""Compare iterative graph algorithms and solvers with brute-force reference implementations."""

import random

import pytest

from reelwise.cluster.settings import BROADCAST_BYTES, TASK_ROWS
from reelwise.models import solvers
from reelwise.plans import learning, matrices, matrices_sql
from tests import brute_force
from tests.samples import FOUR_RATERS, make_rating_rows, write_tables
from tests.support import assert_same_rows, configured, rows, fetch_sql_rows


def spectrum(data_dir):
    centered = fetch_sql_rows(data_dir, matrices_sql.CENTERED_RATINGS)
    return brute_force.spectrum(
        {(user, movie): deviation for movie, user, _, deviation in centered}
    )


def with_opinions_input(reference_fn):
    return lambda data_dir: reference_fn(
        brute_force.load_nonzero_user_ratings(data_dir)
    )


SOLVER_CASES = [
    pytest.param(
        matrices.rating_graph_components,
        with_opinions_input(brute_force.components),
        id="components",
    ),
    pytest.param(
        learning.movie_centrality,
        with_opinions_input(brute_force.centrality),
        id="centrality",
    ),
    pytest.param(
        learning.rating_bias_baseline,
        with_opinions_input(brute_force.baselines),
        id="baselines",
    ),
    pytest.param(learning.matrix_singular_values, spectrum, id="spectrum"),
]


@pytest.mark.parametrize("query, direct", SOLVER_CASES)
def test_matches_reference_on_sample_data(spark, small_data, query, direct):
    assert_same_rows(rows(query(spark, small_data)), direct(small_data), tolerance=1e-8)


@pytest.mark.parametrize("query, direct", SOLVER_CASES)
def test_matches_reference_on_dirty_data_with_many_shards(
    spark, odd_data, query, direct
):
    with configured(spark, {TASK_ROWS: "30", BROADCAST_BYTES: "300000"}):
        assert_same_rows(rows(query(spark, odd_data)), direct(odd_data), tolerance=1e-8)


@pytest.mark.parametrize("query, direct", SOLVER_CASES)
def test_matches_reference_without_broadcast(
    spark, tmp_path, as_if_huge, query, direct
):
    data_dir = write_tables(tmp_path, ratings=make_rating_rows(FOUR_RATERS))
    assert_same_rows(rows(query(spark, data_dir)), direct(data_dir), tolerance=1e-8)


def test_handles_empty_tables(spark, empty_data):
    for query in (
        matrices.rating_graph_components,
        learning.movie_centrality,
        learning.rating_bias_baseline,
    ):
        assert rows(query(spark, empty_data)) == []
    assert rows(learning.matrix_singular_values(spark, empty_data)) == [
        (rank, 0.0, None) for rank in range(1, 11)
    ]


def test_long_chain_is_one_connected_component(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ratings=make_rating_rows(
            {user: {user: 3, user + 1: 4} for user in range(1, 200)}
        ),
    )
    components = matrices.rating_graph_components(spark, data_dir)
    assert set(rows(components, "component", "n_users", "n_movies")) == {(1, 199, 200)}


def test_singular_values_keep_multiplicity_and_are_zero_beyond_rank(spark, tmp_path):
    rng = random.Random(1)
    rating_values = [rng.randint(1, 5) for _ in range(40)]
    disjoint_ratings = {
        user: dict(enumerate(rating_values, 100 * user)) for user in range(1, 8)
    }
    data_dir = write_tables(tmp_path, ratings=make_rating_rows(disjoint_ratings))
    actual = rows(learning.matrix_singular_values(spark, data_dir))
    assert_same_rows(actual, spectrum(data_dir), tolerance=1e-8)
    assert [value for _, value, _ in actual[7:]] == [0.0, 0.0, 0.0]


def test_eigensolver_converges_across_restarts(spark, small_data, monkeypatch):
    monkeypatch.setattr(solvers, "BLOCKS_KEPT", 4)
    assert_same_rows(
        rows(learning.matrix_singular_values(spark, small_data)),
        spectrum(small_data),
        tolerance=1e-8,
    )
