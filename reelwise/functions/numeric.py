"""Numeric column expressions. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places to round to before ranking, so that floating-point summation order cannot affect tie-breaking.
SIMILARITY_PLACES = 9
PREDICTION_PLACES = 6

# Bounds of the rating scale.
LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0


def is_finite(value: str) -> Column:
    """Check that the value is neither NaN nor infinite; null input gives null. Spark orders NaN above infinity."""
    return F.expr(f"abs({value}) < double('inf')")


def round_half_up(value: str, decimals: int) -> Column:
    """Round to ``decimals`` places, with ties away from zero. Never returns -0.0.

    Unlike Spark's built-in ``round``, this does not allocate a decimal object per row.
    """
    scaled = f"(({value}) * 1e{decimals})"
    rounded = f"IF(abs({scaled} - rint({scaled})) = 0.5D, {scaled} + 0.5D * sign({scaled}), rint({scaled}))"
    return F.expr(f"{rounded} / 1e{decimals} + 0D")


def floor_divide(value: str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for all 64-bit values."""
    return F.expr(f"({value}) DIV {divisor} - IF(({value}) % {divisor} < 0, 1, 0)")


def clamp_rating(value: str) -> Column:
    """Clamp the value to the rating scale."""
    return F.expr(f"least({HIGHEST_RATING}D, greatest({LOWEST_RATING}D, {value}))")
