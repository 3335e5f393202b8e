"""Property-based tests of invariants that hold for any input."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwise.functions.dates import utc_day, utc_month, utc_week, utc_year
from reelwise.functions.formatting import format_decimal
from reelwise.functions.numeric import floor_divide, round_half_up
from reelwise.functions.parsing import parse_decimal, parse_integer
from reelwise.operators.profiles import get_profile_slots
from reelwise.operators.scoring import Scorer
from reelwise.operators.similarity import MAX_JOIN_ANCHORS, CenteredMatrix
from reelwise.plans.common_sql import CELLS_CTE, LOG_CTE, SIMS_CTE
from reelwise.plans.inputs import load_centered_matrix
from tests.samples import create_df, make_profile_rows
from tests.support import assert_matches_sql, rows

fast_settings = settings(max_examples=5, deadline=None, database=None, derandomize=True)
half_star_rating_tuples = st.tuples(
    st.integers(0, 6), st.integers(1, 12), st.integers(0, 10)
)
movie_rating_pairs = st.tuples(st.integers(1, 14), st.integers(1, 5))


def evaluate(spark, values, data_type, *expressions):
    """Evaluate the expressions over a column ``x`` containing ``values`` and collect the results."""
    return (
        spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        .select(*expressions)
        .collect()
    )


@fast_settings
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=100, max_size=200
    )
)
@example([4.0, -0.0, 1 / 3, 0.001, 0.000123, -2e-6, 1e7, 123456789.125, 2e23, 5e-324])
def test_format_decimal_returns_shortest_fixed_point_string(spark, values):
    fixed_point = [format(Decimal(repr(value + 0.0)), "f") for value in values]
    formatted = [
        text for (text,) in evaluate(spark, values, "double", format_decimal("x"))
    ]
    assert formatted == [text if "." in text else f"{text}.0" for text in fixed_point]


@fast_settings
@given(
    st.lists(st.text("0123456789+-.eE _\td١", max_size=5), min_size=200, max_size=300)
)
@example(["007", "+7", "-0", " 7", "7.", ".5", " 1e3 ", "1e999", "NaN", "inf", ""])
@example([str(2**63 - 1), str(2**63), str(-(2**63))])
def test_number_parsing_matches_python_for_allowed_characters(spark, texts):
    def try_parse(text, number_type, allowed_chars, low, high):
        try:
            return (
                number_type(text)
                if set(text) <= set(allowed_chars) and low < number_type(text) < high
                else None
            )
        except ValueError:
            return None

    integers = [
        try_parse(text, int, "+-0123456789", -(2**63) - 1, 2**63) for text in texts
    ]
    decimals = [
        try_parse(text, float, "+-0123456789.eE ", float("-inf"), float("inf"))
        for text in texts
    ]
    results = evaluate(
        spark, texts, "string", parse_integer(F.col("x")), parse_decimal(F.col("x"))
    )
    assert results == list(zip(integers, decimals))


@fast_settings
@given(st.lists(st.integers(-(10**9), 10**10), min_size=50, max_size=100))
def test_calendar_periods_use_utc(spark, timestamps):
    days = [date(1970, 1, 1) + timedelta(ts // 86400) for ts in timestamps]
    expected = [
        (day, day - timedelta(day.weekday()), day.replace(day=1), day.year)
        for day in days
    ]
    assert (
        evaluate(
            spark,
            timestamps,
            "bigint",
            utc_day("x"),
            utc_week("x"),
            utc_month("x"),
            utc_year("x"),
        )
        == expected
    )


def test_floor_division_is_exact_at_bigint_bounds(spark):
    values = [-(2**63), -100_001, -100_000, -1, 0, 99_999, 2**63 - 1]
    assert evaluate(spark, values, "bigint", floor_divide("x", 100_000)) == [
        (value // 100_000,) for value in values
    ]


def test_round_half_up_rounds_ties_away_from_zero_and_avoids_negative_zero(spark):
    results = evaluate(
        spark,
        [0.125, -0.125, 0.375, 0.1249, -0.001, None],
        "double",
        round_half_up("x", 2).cast("string"),
    )
    assert [text for (text,) in results] == [
        "0.13",
        "-0.13",
        "0.38",
        "0.12",
        "0.0",
        None,
    ]


@fast_settings
@given(
    st.lists(half_star_rating_tuples, min_size=25, max_size=60, unique=True),
    st.lists(
        st.lists(movie_rating_pairs, min_size=1, max_size=6), min_size=2, max_size=3
    ),
)
def test_predictions_are_bounded_exclude_rated_movies_and_ignore_order_duplicates_and_other_profiles(
    spark, cells, profiles
):
    def predict(rating_rows, profile_rows):
        slots = get_profile_slots(create_df(spark, "profile_ratings", profile_rows))
        return rows(
            Scorer.of_matrix(
                slots,
                CenteredMatrix.of_ratings(create_df(spark, "ratings", rating_rows)),
            ).predictions()
        )

    rating_rows = [
        (user, movie, half_stars / 2, None) for user, movie, half_stars in cells
    ]
    all_predictions = predict(
        rating_rows,
        [
            row
            for profile_id, slots in enumerate(profiles)
            for row in make_profile_rows(profile_id, slots)
        ],
    )
    for profile_id, movie, prediction in all_predictions:
        assert movie not in dict(profiles[profile_id])
        assert abs(prediction) <= max(rating for _, rating in profiles[profile_id])
    assert predict(
        rating_rows[::-1] + rating_rows, make_profile_rows(0, profiles[0])[::-1]
    ) == [row for row in all_predictions if row[0] == 0]


@pytest.mark.parametrize("n_anchors", [MAX_JOIN_ANCHORS, MAX_JOIN_ANCHORS + 1])
def test_join_and_tiled_similarities_match_sql(spark, odd_data, as_if_huge, n_anchors):
    sims = load_centered_matrix(spark, odd_data).similarities_to(
        spark.range(n_anchors).toDF("movie_id")
    )
    statement = f"""WITH {LOG_CTE}, {CELLS_CTE}, {SIMS_CTE}
        SELECT anchor_id, movie_id, n_common, sim FROM sims WHERE anchor_id BETWEEN 0 AND {n_anchors - 1}"""
    assert_matches_sql(sims, odd_data, statement)
