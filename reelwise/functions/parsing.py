"""Strict parsers for text fields. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid number formats in input files. Spark's casts alone also accept whitespace, "NaN", "1d" and hexadecimal.
INTEGER = r"\A[+-]?[0-9]++\z"
DECIMAL = r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer consisting of an optional sign and ASCII digits."""
    return F.when(text.rlike(INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, fraction, exponent and surrounding spaces."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL) & (F.abs(value) < float("inf")), value + 0.0)


def genre_tokens(genres: str) -> Column:
    """Split a genres column on ``|`` into raw tokens, dropping trailing empty ones. Return null if none remain."""
    return F.expr(f"split(nullif(TRIM(TRAILING '|' FROM {genres}), ''), '[|]')")
