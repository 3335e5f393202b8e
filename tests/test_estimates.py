"""Approximate queries stay within their error bounds of the exact results."""

import random
from collections import Counter

import pytest

from reelwise.operators.estimates import find_highly_similar_movies
from reelwise.plans import activity, activity_sql, matrices, matrices_sql, quality
from reelwise.plans.common_sql import CATALOG_CTE, LOG_CTE, TAGS_CTE, UTC_TIMESTAMP_EXPR
from reelwise.plans.inputs import load_centered_matrix
from tests import brute_force
from tests.samples import make_rating_rows, write_tables
from tests.support import rows, fetch_sql_rows


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_audience_counts_are_within_five_percent(spark, data):
    statement = f"""WITH {LOG_CTE}, {CATALOG_CTE}, {TAGS_CTE}
        SELECT genre, period, count(DISTINCT user_id)
        FROM (SELECT *, unnest([year({UTC_TIMESTAMP_EXPR})::VARCHAR, 'all']) AS period FROM log) JOIN tags USING (movie_id)
        WHERE period IS NOT NULL GROUP BY ALL"""
    exact = {(genre, period): n for genre, period, n in fetch_sql_rows(data, statement)}
    estimated = {
        (genre, period): n
        for genre, period, n in rows(activity.approx_genre_audience(spark, data))
    }
    assert estimated == pytest.approx(exact, rel=0.05)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data):
    statement = f"SELECT genre, list(genre_count) FROM ({activity_sql.USER_GENRE_STATS}) GROUP BY genre"
    counts = dict(fetch_sql_rows(data, statement))
    quantiles = rows(activity.approx_activity_quantiles(spark, data))
    assert [row[:2] for row in quantiles] == [
        (genre, p) for genre in sorted(counts) for p in (25, 50, 75, 90, 99)
    ]
    for genre, percentile, n, value in quantiles:
        assert n == len(counts[genre]) and value in counts[genre]
        assert (
            sum(count < value for count in counts[genre])
            <= (percentile / 100 + 0.002) * n + 1
        )
        assert (
            sum(count <= value for count in counts[genre])
            >= (percentile / 100 - 0.002) * n - 1
        )


def assert_heavy_hitters(spark, data_dir):
    ratings = fetch_sql_rows(
        data_dir, f"WITH {LOG_CTE} SELECT user_id, movie_id FROM log"
    )
    exact = Counter(
        key for user, movie in ratings for key in (("user", user), ("movie", movie))
    )
    estimated = {
        (key_type, key_id): n
        for key_type, key_id, n in rows(activity.approx_heavy_keys(spark, data_dir))
    }
    assert {key for key, n in exact.items() if n >= 0.002 * len(ratings)} <= set(
        estimated
    )
    for key, n in estimated.items():
        assert exact[key] >= 0.001 * len(ratings) >= abs(n - exact[key])


def test_finds_all_heavy_hitters_with_bounded_count_error(spark, data):
    assert_heavy_hitters(spark, data)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    users = [*range(1000, 91_000), *[1] * 200, *[2] * 90, *[3] * 9710]
    random.Random(2).shuffle(users)
    assert_heavy_hitters(
        spark,
        write_tables(tmp_path, ratings=[(user, user % 7, 3.0, None) for user in users]),
    )


def assert_similar_movies(result_df, data_dir):
    rating_counts = Counter(
        row[0] for row in fetch_sql_rows(data_dir, matrices_sql.CENTERED_RATINGS)
    )
    statement = f"SELECT * FROM ({matrices_sql.MOVIE_SIMILARITY_MATRIX}) WHERE n_common >= 10 AND sim IS NOT NULL"
    pairs = fetch_sql_rows(data_dir, statement)
    exact = {(a, b): sim for a, b, _, sim in pairs}
    expected = {
        (a, b)
        for a, b, n, sim in pairs
        if sim >= 0.5 and 20 * n >= max(rating_counts[a], rating_counts[b])
    }
    estimated = {(a, b): sim for a, b, sim in rows(result_df)}
    assert len(expected & set(estimated)) >= 0.9 * len(expected)
    n_close = sum(
        exact[pair] >= 0.3 and abs(sim - exact[pair]) <= 0.2
        for pair, sim in estimated.items()
    )
    assert n_close >= 0.9 * len(estimated)
    return estimated, exact


def test_finds_highly_similar_movies(spark, data):
    assert_similar_movies(matrices.approx_similar_movies(spark, data), data)


def test_highly_similar_movies_are_scored_using_all_raters(spark, tmp_path):
    rng = random.Random(3)
    user_factors = {
        user: [rng.gauss(0, 1) for _ in range(4)] for user in range(1, 15_000)
    }
    ratings = {
        user: {
            movie: 8 + round(factors[movie % 4] + rng.gauss(0, 0.65))
            for movie in rng.sample(range(24), 12)
        }
        for user, factors in user_factors.items()
    }
    data_dir = write_tables(tmp_path, ratings=make_rating_rows(ratings))
    estimated, exact = assert_similar_movies(
        find_highly_similar_movies(load_centered_matrix(spark, data_dir).deviations),
        data_dir,
    )
    assert len(estimated) > 20 and estimated == pytest.approx(
        {pair: exact[pair] for pair in estimated}, abs=2e-9
    )


def test_finds_highly_similar_movies_across_rating_count_bands(spark, tmp_path):
    """A movie with n ratings is rated by the first n users, and each user gives all these movies the same rating."""
    rating_counts = {1: 10, 2: 11, 3: 200, 4: 220, 5: 4000, 6: 4400, 7: 4401}
    ratings = {
        user: {
            movie: 1 + 4 * (user % 2)
            for movie, count in rating_counts.items()
            if user <= count
        }
        | {100 + user: 3}
        for user in range(1, 4402)
    }
    result_df = find_highly_similar_movies(
        load_centered_matrix(
            spark, write_tables(tmp_path, ratings=make_rating_rows(ratings))
        ).deviations
    )
    assert rows(result_df) == [
        (a, b, 1.0)
        for a in rating_counts
        for b in rating_counts
        if a < b and 20 * rating_counts[a] >= rating_counts[b]
    ]


def assert_lookalikes(spark, data_dir):
    expected = brute_force.find_lookalike_pairs(
        brute_force.load_nonzero_user_ratings(data_dir)
    )
    actual = rows(quality.approx_lookalike_users(spark, data_dir))
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected)


def test_lookalikes_have_no_false_positives_and_high_recall(spark, data):
    assert_lookalikes(spark, data)


def test_finds_lookalikes_among_identical_users_and_at_threshold(
    spark, tmp_path, as_if_huge
):
    duplicates = {user: range(12 + user % 2) for user in range(1, 21)}
    borderline = {
        1000 + 2 * pair + side: range(100 * pair + 2 * side, 100 * pair + 2 * side + 18)
        for pair in range(1, 300)
        for side in (0, 1)
    }
    too_few_ratings = {user: range(500, 509) for user in (30, 31)}
    ratings = {
        user: dict.fromkeys(movies, 3)
        for user, movies in (duplicates | borderline | too_few_ratings).items()
    }
    assert_lookalikes(spark, write_tables(tmp_path, ratings=make_rating_rows(ratings)))


def test_finds_lookalikes_when_all_users_share_popular_movies(spark, tmp_path):
    rng = random.Random(4)
    ratings = {
        user: dict.fromkeys([*range(14), *rng.sample(range(100, 400), 2)], 3)
        for user in range(1, 1200)
    }
    assert_lookalikes(spark, write_tables(tmp_path, ratings=make_rating_rows(ratings)))
