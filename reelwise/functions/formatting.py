"""String formatting for numbers, arrays and report lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report line formats.
USER_LINE = "%s:%s, %s"
LEADERBOARD_ENTRY = "%s::%s::%s::%s::%s"
GENRE_LINE = "(%s,%s)"
RECOMMENDATION_LINE = "%s. ->%s<-%s's predicted rating is: %s"
UNTITLED_LINE = "not found:%s"
RATING_MATRIX_LINE = "The user matrix has %s rows and %s columns"
SIMILARITY_MATRIX_LINE = "SIM_MATRIX. Rows: %s Columns: %s"
SIMILARITY_ROW_LINE = "%s: (%s,%s,%s)"
OWN_RATINGS_LINE = "My ratings: %s"

# Spark formats very small and very large doubles in scientific notation, and not always with the fewest
# digits. For those, find the shortest scientific form that round-trips and shift its decimal point.
_PLAIN_DECIMAL = """
CASE WHEN NOT contains(string({x}), 'E') THEN string({x} + 0D)
ELSE IF({x} < 0, '-', '') || transform(transform(
    filter(transform(sequence(0, 17), n -> format_string('%.' || n || 'e', abs({x}))), s -> double(s) = abs({x})),
    s -> named_struct('digits', replace(split_part(s, 'e', 1), '.'), 'point', int(split_part(s, 'e', 2)) + 1)),
    n -> CASE WHEN n.point <= 0 THEN '0.' || repeat('0', -n.point) || n.digits
              WHEN n.point >= length(n.digits) THEN rpad(n.digits, n.point, '0') || '.0'
              ELSE left(n.digits, n.point) || '.' || substr(n.digits, n.point + 1) END)[0]
END"""


def format_decimal(column: str) -> Column:
    """Format a double as the shortest fixed-point string that round-trips, with at least one decimal place."""
    return F.expr(_PLAIN_DECIMAL.format(x=column))


def format_decimals(column: str) -> Column:
    """Apply :func:`format_decimal` to every element of an array."""
    return F.expr(
        f"transform({column}, element -> {_PLAIN_DECIMAL.format(x='element')})"
    )


def format_array(values: Column, separator: str = ", ") -> Column:
    """Format an array as ``[a, b, c]``."""
    return F.concat(
        F.lit("["), F.array_join(values.cast("array<string>"), separator), F.lit("]")
    )


def format_user_line() -> Column:
    """Format a row of user statistics as ``user:count, mean``."""
    return F.format_string(
        USER_LINE, "user_id", "total_count", format_decimal("total_mean")
    )


def format_leaderboard_entry() -> Column:
    """Format a leaderboard row as ``user::genre count::total count::genre mean::total mean``."""
    means = format_decimal("genre_mean"), format_decimal("total_mean")
    return F.format_string(
        LEADERBOARD_ENTRY, "user_id", "genre_count", "total_count", *means
    )


def format_genre_line(entries: Column) -> Column:
    """Format a genre and its leaderboard entries as ``(genre,[entry, entry])``."""
    return F.format_string(GENRE_LINE, "genre", format_array(entries))


def format_recommendation_line() -> Column:
    """Format a recommendation and its title as a report line. Displayed ranks are 0-based."""
    position = F.expr("rank - 1")
    titled_line = F.format_string(
        RECOMMENDATION_LINE, position, "movie_id", "title", format_decimal("prediction")
    )
    return F.when(
        F.isnull("title"), F.format_string(UNTITLED_LINE, "movie_id")
    ).otherwise(titled_line)
