"""Test that injected rating campaigns are flagged and organic activity is not. All accounts are synthetic."""

from datetime import date

import pytest

from reelwise.plans import quality
from tests.samples import SECONDS_PER_DAY, NAN, write_tables
from tests.support import rows

MONDAY = 1609718400
PUSHED, SUNK, PREMIERE, OBSCURE = 1, 2, 3, 4


def in_week(week):
    return MONDAY + week * 7 * SECONDS_PER_DAY + SECONDS_PER_DAY


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    baseline_ratings = [
        (user, movie, 3.0, in_week(user % 20))
        for user in range(1, 101)
        for movie in (PUSHED, SUNK, 9)
    ]
    premiere_ratings = [
        (user, PREMIERE, 5.0, in_week(2 if user > 9 else user))
        for user in [*range(1, 101), *range(500, 520)]
    ]
    low_volume_ratings = [
        (600 + week, PUSHED, 5.0, in_week(week)) for week in range(10, 20)
    ]
    first_push_campaign = [
        (1000 + n, PUSHED, 5.0, in_week(4 + n % 2)) for n in range(60)
    ]
    second_push_campaign = [(1100 + n, PUSHED, 4.5, in_week(8)) for n in range(20)]
    sink_campaign = [(2000 + n, SUNK, 0.5, in_week(7)) for n in range(25)] * 2
    no_baseline_campaign = [(3000 + n, OBSCURE, 5.0, in_week(1)) for n in range(8)]
    edge_cases = [
        (0, PUSHED, 5.0, in_week(4)),
        (None, PUSHED, 5.0, in_week(4)),
        (700, PUSHED, NAN, in_week(4)),
    ]
    edge_cases += [(701, PUSHED, 5.0, None), (702, SUNK, 0.0, in_week(7))]
    ratings = (
        baseline_ratings
        + premiere_ratings
        + low_volume_ratings
        + first_push_campaign
        + second_push_campaign
        + sink_campaign
        + no_baseline_campaign
        + edge_cases
    )
    movies = [(movie, None, "Drama") for movie in (PUSHED, SUNK, PREMIERE, OBSCURE)]
    return write_tables(
        tmp_path_factory.mktemp("planted"), ratings=ratings, movies=movies
    )


def test_flags_exactly_the_injected_accounts(spark, planted):
    flagged_df = quality.detect_rating_campaigns(spark, planted)
    assert rows(
        flagged_df.select(
            "movie_id", "direction", "first_week", "last_week", "n_accounts"
        ).distinct()
    ) == [
        (PUSHED, "push", date(2021, 2, 1), date(2021, 2, 8), 60),
        (PUSHED, "push", date(2021, 3, 1), date(2021, 3, 1), 20),
        (SUNK, "sink", date(2021, 2, 22), date(2021, 2, 22), 25),
        (OBSCURE, "push", date(2021, 1, 11), date(2021, 1, 11), 8),
    ]
    expected_users = [
        *range(1000, 1060),
        *range(1100, 1120),
        *range(2000, 2025),
        *range(3000, 3008),
    ]
    assert rows(flagged_df, "user_id", "n_ratings") == [
        (user, 2 if user // 1000 == 2 else 1) for user in expected_users
    ]


def test_detects_campaigns_with_multiple_targets_filler_ratings_or_decaying_volume(
    spark, tmp_path
):
    baseline_ratings = [
        (user, movie, 1.0 + user % 5, in_week((user // 5 + movie) % 60))
        for user in range(1, 301)
        for movie in range(9)
    ]
    multi_target_campaign = [
        (1000 + n, movie, 5.0, in_week(3)) for n in range(500) for movie in (0, 1, 2)
    ]
    filler_campaign = [
        (2000 + n, movie, 0.5 if movie == 3 else 3.0, in_week(9))
        for n in range(40)
        for movie in (3, 5, 6, 7, 8)
    ]
    weeks = [
        week
        for week, n_ratings in enumerate([80, 40, 20, 9, 4, 3, 2], 12)
        for _ in range(n_ratings)
    ]
    decaying_campaign = [
        (3000 + n, 4, 5.0, in_week(week)) for n, week in enumerate(weeks)
    ]
    data_dir = write_tables(
        tmp_path,
        ratings=baseline_ratings
        + multi_target_campaign
        + filler_campaign
        + decaying_campaign,
    )
    expected = [
        row[:2]
        for row in multi_target_campaign + filler_campaign + decaying_campaign
        if row[2] != 3.0
    ]
    assert (
        rows(quality.detect_rating_campaigns(spark, data_dir), "user_id", "movie_id")
        == expected
    )


def test_new_user_spike_with_typical_ratings_is_not_flagged(spark, tmp_path):
    weeks = [week for week in range(30) for _ in range(20)] + [30] * 400
    rating_values = [2.0, 3.0, 4.0, 4.5, 5.0]
    ts_by_user = dict(enumerate(map(in_week, weeks), 1))
    ratings = [
        (user, movie, rating_values[(user + movie) % 5], ts)
        for user, ts in ts_by_user.items()
        for movie in range(6)
    ]
    assert (
        rows(
            quality.detect_rating_campaigns(
                spark, write_tables(tmp_path, ratings=ratings)
            )
        )
        == []
    )


def test_sample_data_has_three_long_campaigns_per_direction_on_one_movie(
    spark, large_data
):
    """Use the large dataset: on smaller ones a campaign's tail is 1-2 ratings a week, indistinguishable from noise."""
    flagged_df = quality.detect_rating_campaigns(spark, large_data)
    columns = "first_week", "direction", "movie_id", "datediff(last_week, first_week)"
    campaigns = rows(flagged_df.selectExpr(*columns).distinct())
    assert [direction for _, direction, _, _ in campaigns] == ["push", "sink"] * 3
    assert len({movie for _, _, movie, _ in campaigns}) == 1 and all(
        days >= 42 for *_, days in campaigns
    )


def test_impact_compares_means_with_and_without_flagged_accounts(
    spark, planted, as_if_huge
):
    assert rows(quality.campaign_impact(spark, planted)) == [
        (PUSHED, 2, 80, 192, 750 / 192, 112, 360 / 112),
        (SUNK, 1, 25, 151, 325 / 151, 101, 300 / 101),
        (OBSCURE, 1, 8, 8, 5.0, 0, None),
    ]


def test_organically_popular_movie_ranks_first_when_campaigns_are_excluded(
    spark, planted
):
    top_movies_df = quality.genre_top_movies_without_campaigns(spark, planted)
    assert rows(top_movies_df, "rank", "movie_id", "n_ratings") == [
        (1, PREMIERE, 120),
        (2, PUSHED, 112),
        (3, SUNK, 101),
    ]


def test_empty_input_returns_no_rows(spark, empty_data):
    assert rows(quality.campaign_impact(spark, empty_data)) == []
