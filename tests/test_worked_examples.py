"""Small hand-computed cases that catch bugs shared by the Spark implementation and the reference SQL."""

import pytest
from pyspark.errors import SparkRuntimeException

from reelwise.operators.catalog import explode_genres
from reelwise.operators.genres import format_genre_report_lines, genre_top_users
from reelwise.operators.matrix import build_rating_matrix
from reelwise.operators.ratings import user_stats
from reelwise.operators.recommendations import recommend
from reelwise.operators.similarity import CenteredMatrix, compute_pair_similarity
from reelwise.plans import recommending
from tests.samples import (
    FOUR_RATERS,
    FOUR_RATERS_REPORT,
    MOVIES,
    create_df,
    make_rating_rows,
    make_profile_rows,
)
from tests.support import assert_same_rows, rows

# Only user 1 (mean rating 3) rates multiple movies, so all defined similarities are 1 or -1.
POLARIZED_RATINGS = {
    1: dict.fromkeys([*range(1, 9), 101], 4)
    | dict.fromkeys([*range(9, 16), 102, 103], 2),
    2: {104: 5},
}
FULL_PROFILE = [(movie, (movie - 1) % 5 + 1) for movie in range(1, 16)]


def make_ratings_df(spark, ratings_by_user):
    return create_df(spark, "ratings", make_rating_rows(ratings_by_user))


def get_profile_recommendations(spark, ratings_by_user, *profiles, **options):
    profile_rows = [
        row
        for profile_id, profile in enumerate(profiles)
        for row in make_profile_rows(profile_id, profile)
    ]
    tables = (
        make_ratings_df(spark, ratings_by_user),
        create_df(spark, "movies", MOVIES),
        create_df(spark, "profile_ratings", profile_rows),
    )
    result = rows(recommend(*tables, **options))
    return [
        [row[2:] for row in result if row[0] == profile_id]
        for profile_id in range(len(profiles))
    ]


def test_genre_report_lines(spark):
    top_users = genre_top_users(
        make_ratings_df(spark, FOUR_RATERS), create_df(spark, "movies", MOVIES)
    )
    assert [
        line for _, line in rows(format_genre_report_lines(top_users))
    ] == FOUR_RATERS_REPORT


@pytest.mark.parametrize(
    "counts, leaders",
    [
        ([9, 8, 7], [1, 2, 3]),
        ([1, 2, 3, 4, 5, 6], [6, 5, 4, 3, 2]),
        ([2] * 7, [1, 2, 3, 4, 5]),
    ],
)
def test_genre_top_users_ranks_top_five_by_count_then_lowest_user_id(
    spark, counts, leaders
):
    rating_rows = [
        (user, 20, 3.0, None)
        for user, count in enumerate(counts, 1)
        for _ in range(count)
    ]
    top_users = genre_top_users(
        create_df(spark, "ratings", rating_rows), create_df(spark, "movies", MOVIES)
    )
    assert rows(top_users, "rank", "user_id") == list(enumerate(leaders, 1))


def test_explode_genres_drops_only_trailing_empty_tokens(spark):
    genres = ["A|A", "A||b ", "A||", "|A", "|", "", None]
    movie_genres = explode_genres(
        create_df(
            spark, "movies", [(movie, None, text) for movie, text in enumerate(genres)]
        )
    )
    assert rows(movie_genres) == [
        (0, "A"),
        (0, "A"),
        (1, ""),
        (1, "A"),
        (1, "b "),
        (2, "A"),
        (3, ""),
        (3, "A"),
    ]


def test_predictions_are_unclamped_and_keep_untitled_and_unscored_movies(spark):
    baseline, with_unrated_movie = get_profile_recommendations(
        spark, FOUR_RATERS, [(10, 5), (20, 2)], [(70, 1), (10, 5), (20, 2)]
    )
    assert baseline == [
        (50, "Delta (1994)", 2.0),
        (30, "Gamma (1992)", 1.5),
        (60, "Bare", 0.0),
        (40, 'Say "Hi" (1993)', -1.5),
        (99, None, -2.0),
    ]
    assert with_unrated_movie == baseline


def test_top_ten_neighbors_are_ranked_by_signed_similarity_then_profile_position(spark):
    reordered_profile = sorted(FULL_PROFILE, key=lambda slot: slot[0] != 11)
    baseline, reordered = get_profile_recommendations(
        spark, POLARIZED_RATINGS, FULL_PROFILE, reordered_profile
    )
    assert baseline == [
        (102, None, 1.8),
        (103, None, 1.8),
        (101, None, 1.2),
        (104, None, 0.0),
    ]
    assert reordered[2] == (101, None, 1.6)


def test_neighbor_and_recommendation_counts_are_configurable(spark):
    assert get_profile_recommendations(
        spark, POLARIZED_RATINGS, FULL_PROFILE, k=1, n=2
    ) == [[(102, None, 4.0), (103, None, 4.0)]]


def test_similarity_counts_only_common_raters(spark):
    matrix = CenteredMatrix.of_ratings(make_ratings_df(spark, FOUR_RATERS))
    similarities = {(a, b): (n, sim) for a, b, n, sim in rows(matrix.all_pairs())}
    assert similarities[10, 30] == (2, 0.8)
    assert similarities[20, 99] == (1, -1.0)
    assert similarities[10, 60] == (1, None)
    assert (10, 50) not in similarities


def test_aggregated_co_ratings_match_profile_similarities(spark, odd_data):
    sims = recommending.profile_similarity(spark, odd_data).select(
        "movie_id", "anchor_id", "n_common", "sim"
    )
    recomputed_sims = compute_pair_similarity(
        recommending.co_ratings(spark, odd_data), ["movie_id", "anchor_id"]
    )
    assert_same_rows(rows(recomputed_sims), rows(sims.distinct()))


def test_similarity_is_null_for_zero_variance_ratings(spark):
    matrix = CenteredMatrix.of_ratings(
        make_ratings_df(spark, {1: dict.fromkeys([1, 2, 3], 3.3)})
    )
    assert rows(matrix.all_pairs()) == [
        (1, 2, 1, None),
        (1, 3, 1, None),
        (2, 3, 1, None),
    ]


def test_zero_ratings_and_guest_user_count_in_stats_but_not_in_similarity(spark):
    ratings = make_ratings_df(
        spark, {0: {1: 5, 2: 1}, 1: {1: 0, 2: 4}, 2: {1: -1, 2: 0.5}}
    )
    assert rows(user_stats(ratings)) == [
        (0, 2, 6.0, 3.0),
        (1, 2, 4.0, 2.0),
        (2, 2, -0.5, -0.25),
    ]
    assert rows(CenteredMatrix.of_ratings(ratings).all_pairs()) == []


def test_duplicate_ratings_resolve_to_max_or_fail_in_strict_mode(spark):
    ratings = create_df(spark, "ratings", [(1, 7, 4.0, 1), (1, 7, 2.0, 9)])
    assert rows(build_rating_matrix(ratings)) == [(7, 1, 4.0, 2, 9)]
    with pytest.raises(
        SparkRuntimeException, match="user 1 rated movie 7 more than once"
    ):
        build_rating_matrix(ratings, strict=True).select("movie_id").collect()
    with pytest.raises(Exception, match="more than once"):
        recommend(
            ratings,
            create_df(spark, "movies", MOVIES),
            create_df(spark, "profile_ratings", []),
            strict=True,
        )


def test_excluded_user_does_not_affect_scores_but_their_movies_remain_candidates(spark):
    [recommendations] = get_profile_recommendations(
        spark, FOUR_RATERS, [(10, 5), (20, 2)], exclude_users=[3]
    )
    assert [(movie, prediction) for movie, _, prediction in recommendations] == [
        (30, 1.5),
        (50, 0),
        (60, 0),
        (99, 0),
        (40, -1.5),
    ]
