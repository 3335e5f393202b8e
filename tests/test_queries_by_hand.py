"""Check the named queries against hand-computed results for a four-user ratings dataset.

The users' mean ratings are 3, 3, 3.5 and 3, so their mean-centered ratings are

    user 1: +2 (movie 10), -2 (20), +1 (30), -1 (40)        user 3: +0.5 (20), +1.5 (50), -2 (99)
    user 2: +1 (movie 10), -1 (20), +2 (30), -2 (40)        user 4: 0 (10), 0 (60)

The only positive similarities are 0.8 for (10, 30) and (20, 40), with two common raters each, and 1 for (20, 50),
with one. The single profile gives movie 10 five stars and movie 20 two stars.
"""

from math import log2, sqrt

import pytest

from reelwise.cli import named_queries
from reelwise.operators.components import find_k_core
from tests.samples import (
    SECONDS_PER_DAY,
    FOUR_RATERS,
    MOVIES,
    NAN,
    create_df,
    make_rating_rows,
    make_profile_rows,
    write_tables,
)
from tests.support import assert_same_rows, rows

ALPHA, BETA, GAMMA, HI, DELTA, BARE, UNRATED = (title for _, title, _ in MOVIES)
NO_GENRES = "(no genres listed)"
CANDIDATES = 30, 40, 50, 60, 99

EXPECTED = {
    "movie_titles": [
        (10, ALPHA),
        (20, BETA),
        (30, GAMMA),
        (40, HI),
        (50, DELTA),
        (60, BARE),
        (70, UNRATED),
    ],
    "user_stats": [
        (1, 4, 12, 3, "1:4, 3.0"),
        (2, 4, 12, 3, "2:4, 3.0"),
        (3, 3, 10.5, 3.5, "3:3, 3.5"),
        (4, 2, 6, 3, "4:2, 3.0"),
    ],
    "users_by_activity": [(1, 1, 4), (2, 2, 4), (3, 3, 3), (4, 4, 2)],
    "user_means": [(1, 3), (2, 3), (3, 3.5), (4, 3)],
    "user_column_summary": [
        (1, 4, 12 / 7, 3),
        (2, 4, 12 / 7, 3),
        (3, 3, 1.5, 3.5),
        (4, 2, 6 / 7, 3),
    ],
    "centered_ratings": [
        *[(10, 1, 3, 2), (20, 1, 3, -2), (30, 1, 3, 1), (40, 1, 3, -1)],
        *[(10, 2, 3, 1), (20, 2, 3, -1), (30, 2, 3, 2), (40, 2, 3, -2)],
        *[
            (20, 3, 3.5, 0.5),
            (50, 3, 3.5, 1.5),
            (99, 3, 3.5, -2),
            (10, 4, 3, 0),
            (60, 4, 3, 0),
        ],
    ],
    "movie_vectors": [
        *[
            (10, 0, [1, 2, 4], [5, 4, 3]),
            (20, 0, [1, 2, 3], [1, 2, 4]),
            (30, 0, [1, 2], [4, 5]),
        ],
        *[
            (40, 0, [1, 2], [2, 1]),
            (50, 0, [3], [5]),
            (60, 0, [4], [3]),
            (99, 0, [3], [1.5]),
        ],
    ],
    "profile_arrays": [(1, [10, 20], [5, 2], "[10, 20]", "[5.0, 2.0]")],
    "profile_movie_ratings": [
        (10, 1, 5),
        (10, 2, 4),
        (10, 4, 3),
        (20, 1, 1),
        (20, 2, 2),
        (20, 3, 4),
    ],
    "candidate_movies": [(1, movie) for movie in CANDIDATES],
    "candidate_pairs": [
        (1, movie, *slot) for movie in CANDIDATES for slot in ((0, 10), (1, 20))
    ],
    "profile_similarity": [
        *[
            (1, 30, 0, 10, 2, 0.8),
            (1, 30, 1, 20, 2, -0.8),
            (1, 40, 0, 10, 2, -0.8),
            (1, 40, 1, 20, 2, 0.8),
        ],
        *[(1, 50, 1, 20, 1, 1), (1, 60, 0, 10, 1, None), (1, 99, 1, 20, 1, -1)],
    ],
    "similarity_vectors": [
        (1, movie, [10, 20], sims)
        for movie, sims in zip(
            CANDIDATES, [[0.8, -0.8], [-0.8, 0.8], [-2, 1], [-2, -2], [-2, -1]]
        )
    ],
    "nearest_neighbors": [
        *[
            (1, 30, 1, 0, 10, 0.8, 5),
            (1, 30, 2, 1, 20, -0.8, 2),
            (1, 40, 1, 1, 20, 0.8, 2),
            (1, 40, 2, 0, 10, -0.8, 5),
        ],
        *[(1, 50, 1, 1, 20, 1, 2), (1, 99, 1, 1, 20, -1, 2)],
    ],
    "missing_titles": [(1, 5, 99, False)],
    "recommend_by_genre": [
        (1, NO_GENRES, 1, 50, 2),
        (1, "Action", 1, 30, 1.5),
        (1, "Comedy", 1, 40, -1.5),
    ],
    "recommend_with_fallback": [
        *[(1, 1, 50, "personal", 2), (1, 2, 30, "personal", 1.5)],
        *[
            (1, 3, 40, "popular", None),
            (1, 4, 60, "popular", None),
            (1, 5, 99, "popular", None),
        ],
    ],
    "recommend_for_genre_leaders": [
        *[
            (1, 1, 50, 1),
            (1, 2, 60, 0),
            (1, 3, 99, -1),
            (2, 1, 50, 2),
            (2, 2, 60, 0),
            (2, 3, 99, -2),
        ],
        *[(3, 1, 40, 4), (3, 2, 60, 0), (3, 3, 10, -4), (3, 4, 30, -4)],
        *[(4, 1, 30, 3), (4, 2, 50, 0), (4, 3, 99, 0), (4, 4, 20, -3), (4, 5, 40, -3)],
    ],
    "recommend_all_users": [
        (1, 1, 50, 1, 1),
        (2, 1, 50, 1, 2),
        (3, 1, 40, 1, 4),
        (4, 1, 30, 1, 3),
    ],
    # Users 1 and 2 are equally similar to the profile, whose mean rating is 3.5.
    "recommend_from_similar_users": [(1, 1, 30, GAMMA, 2, 5), (1, 2, 40, HI, 2, 2)],
    "explain_recommendations": [
        (1, 1, 50, 1, 20, BETA, 1, 2, 1),
        (1, 2, 30, 2, 10, ALPHA, 0.8, 5, 2),
        (1, 3, 60, 0, None, None, None, None, None),
        (1, 4, 40, 2, 20, BETA, 0.8, 2, 2),
        (1, 5, 99, 1, 20, BETA, -1, 2, 1),
    ],
    "recommendation_exposure": [
        *[(10, 3, 0, None, None), (20, 3, 0, None, None)],
        *[
            (30, 2, 1, 2, 2),
            (40, 2, 1, 4, 4),
            (50, 1, 1, 1, 1),
            (60, 1, 1, 3, 3),
            (99, 1, 1, 5, 5),
        ],
    ],
    # The score oscillates between movies 10 and 30; movie 30's score follows s -> 0.85 * (1 - s), starting at 0.
    "profile_walk_recommendations": [(1, 1, 30, 0.85 / 1.85 * (1 - 0.85**10))],
    "similar_movies": [
        *[(10, 1, 30, GAMMA, 2, 0.8, 1.6 / 52), (30, 1, 10, ALPHA, 2, 0.8, 1.6 / 52)],
        *[(20, 1, 40, HI, 2, 0.8, 1.6 / 52), (40, 1, 20, BETA, 2, 0.8, 1.6 / 52)],
        *[(20, 2, 50, DELTA, 1, 1, 1 / 51), (50, 1, 20, BETA, 1, 1, 1 / 51)],
    ],
    "rated_next_movies": [
        *[
            (10, 1, 20, BETA, 2, 2 / 3),
            (10, 2, 60, BARE, 1, 1 / 3),
            (20, 1, 30, GAMMA, 2, 2 / 3),
        ],
        *[(20, 2, 50, DELTA, 1, 1 / 3), (30, 1, 40, HI, 2, 1), (50, 1, 99, None, 1, 1)],
    ],
    "catalog_gaps": [(60, "no_genres", 1, 1, 12), (99, "not_in_catalog", 1, 1, 10)],
    "movie_stats": [
        *[
            (10, ALPHA, 3, 3, 4, 4, sqrt(2 / 3)),
            (20, BETA, 3, 3, 7 / 3, 2, sqrt(14 / 9)),
        ],
        *[
            (30, GAMMA, 2, 2, 4.5, 4.5, 0.5),
            (40, HI, 2, 2, 1.5, 1.5, 0.5),
            (50, DELTA, 1, 1, 5, 5, 0),
        ],
        *[
            (60, BARE, 1, 1, 3, 3, 0),
            (70, UNRATED, 0, 0, None, None, None),
            (99, None, 1, 1, 1.5, 1.5, 0),
        ],
    ],
    "genre_summary": [
        *[
            (NO_GENRES, 1, 1, 1, 1, 5, 1),
            ("Action", 2, 2, 5, 3, 21 / 5, 1),
            ("Comedy", 1, 1, 2, 2, 1.5, 1),
        ],
        *[("Drama", 2, 2, 6, 4, 19 / 6, 1), ("Horror", 1, 0, 0, 0, None, None)],
    ],
    "user_favorite_genres": [
        *[
            (1, 1, "Action", 2, 4.5, 3, 1.5),
            (1, 2, "Drama", 2, 3, 3, 0),
            (1, 3, "Comedy", 1, 2, 3, -1),
        ],
        *[
            (2, 1, "Action", 2, 4.5, 3, 1.5),
            (2, 2, "Drama", 2, 3, 3, 0),
            (2, 3, "Comedy", 1, 1, 3, -2),
        ],
        *[(3, 1, NO_GENRES, 1, 5, 3.5, 1.5), (3, 2, "Drama", 1, 4, 3.5, 0.5)],
        *[(4, 1, "Action", 1, 3, 3, 0), (4, 2, "Drama", 1, 3, 3, 0)],
    ],
    "genre_audience_overlap": [
        *[(NO_GENRES, "Drama", 1, 4, 1, 1 / 4), ("Action", "Comedy", 3, 2, 2, 2 / 3)],
        *[("Action", "Drama", 3, 4, 3, 3 / 4), ("Comedy", "Drama", 2, 4, 2, 2 / 4)],
    ],
}

# A fifth user shares the profile's ratings. Their held-out movie, 40, ranks second in their recommendations.
HOLDOUT_RATINGS = make_rating_rows(
    FOUR_RATERS | {5: {10: 5, 20: 2, 81: 3, 82: 4, 40: 1}}
)
# Eight users like at least one movie: seven like movie 1, six of those like movie 2, and five of those like movie 3.
FAN_RATINGS = make_rating_rows(
    {user: {1: 4, 2: 5, 3: 4.5} for user in range(6)}
    | {6: {1: 4, 2: 4, 3: 3.5}, 7: {1: 5}, 8: {9: 5}}
)
INVALID_RATINGS = [
    (1, 10, 4.0, 0),
    (1, 10, 3.25, 40 * SECONDS_PER_DAY),
    (0, 99, 0.0, 1),
    (3, 10, NAN, 2),
] + [(2, 20, 2.0, None)] * 2

CUSTOM_RATINGS_CASES = {
    "similarity_lookup": (
        make_rating_rows({1: {10: 5, 78499: 1}, 2: {20: 3}}),
        [(1, 10, -1), (1, 20, -2)],
    ),
    "holdout_prediction_error": (HOLDOUT_RATINGS, [(5, 40, 1, 2, -1.5)]),
    "neighbor_count_sweep": (
        HOLDOUT_RATINGS,
        [(1, 1, 1, 1, 1), *((k, 1, 1, 2.5, 2.5) for k in (5, 10, 15, 50))],
    ),
    "holdout_hit_rate": (
        HOLDOUT_RATINGS,
        [(1, 1, 0, 0, 0, 0), *((n, 1, 1, 1, 0.5, 1 / log2(3)) for n in (5, 10, 50))],
    ),
    "also_liked_rules": (
        FAN_RATINGS,
        [
            *[
                (1, 2, 6, 6 / 7, 8 / 7),
                (1, 3, 5, 5 / 7, 8 / 7),
                (2, 3, 5, 5 / 6, 8 / 6),
            ],
            *[(2, 1, 6, 1, 8 / 7), (3, 1, 5, 1, 8 / 7), (3, 2, 5, 1, 8 / 6)],
        ],
    ),
    "frequent_liked_sets": (
        FAN_RATINGS,
        [
            ("1,2", 2, 6, 1),
            ("1,3", 2, 5, 5 / 6),
            ("2,3", 2, 5, 5 / 6),
            ("1,2,3", 3, 5, 5 / 6),
        ],
    ),
    "rating_log_audit": (
        INVALID_RATINGS,
        [
            ("1970-01", 3, 1, 1, 0, 1, 1, 1, 1),
            ("1970-02", 1, 0, 0, 1, 0, 0, 1, 1),
            ("unknown", 2, 0, 0, 0, 0, 0, 2, 0),
        ],
    ),
    "rater_retention": (
        [
            *INVALID_RATINGS,
            (4, 1, 0.0, 5),
            (4, 1, 0.0, 5),
            (4, 2, 3.0, 365 * SECONDS_PER_DAY),
            (5, 1, 3.0, -1),
        ],
        [
            ("1969-12", 0, 1, 1, 1, 1),
            ("1970-01", 0, 2, 2, 3, 1),
            *(("1970-01", n, 2, 1, 1, 0.5) for n in (1, 12)),
        ],
    ),
}


@pytest.mark.parametrize("name", [*EXPECTED, *CUSTOM_RATINGS_CASES])
def test_query_matches_hand_computed_rows(spark, tmp_path, name):
    rating_rows, expected = CUSTOM_RATINGS_CASES.get(name) or (
        make_rating_rows(FOUR_RATERS),
        EXPECTED[name],
    )
    data_dir = write_tables(
        tmp_path,
        ratings=rating_rows,
        movies=MOVIES,
        profile_ratings=make_profile_rows(1, [(10, 5), (20, 2)]),
    )
    assert_same_rows(rows(named_queries()[name](spark, data_dir)), expected)


def test_k_core_iteratively_prunes_attached_chain(spark):
    core_ratings = {1: {1: 3, 2: 4}, 2: {1: 5, 2: 1}}
    chain_ratings = {user: {user - 1: 3, user: 3} for user in (3, 4, 5)}
    core = find_k_core(
        create_df(spark, "ratings", make_rating_rows(core_ratings | chain_ratings)), k=2
    )
    assert rows(core) == [
        (1, 1, 3, 2, 2),
        (1, 2, 5, 2, 2),
        (2, 1, 4, 2, 2),
        (2, 2, 1, 2, 2),
    ]


def test_rating_graph_core_requires_ten_ratings_per_user_and_movie(
    spark, tmp_path, empty_data
):
    ratings_by_user = {
        user: dict.fromkeys(range(10 + (user < 10)), 3) for user in range(11)
    } | {11: dict.fromkeys(range(1, 11), 0)}
    query = named_queries()["rating_graph_core"]
    core = query(
        spark, write_tables(tmp_path, ratings=make_rating_rows(ratings_by_user))
    )
    assert core.columns == [
        "movie_id",
        "user_id",
        "rating",
        "user_cells",
        "movie_cells",
    ]
    assert rows(core) == [
        (movie, user, 3, 10, 10) for movie in range(10) for user in range(1, 11)
    ]
    assert rows(query(spark, empty_data)) == []
