"""Readings of the text-typed year and rating columns, and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinecat.functions.text import as_column

# A year reads as an integer when, ignoring surrounding white space, it is an
# optional sign, digits, and optionally a point and digits.
YEAR_PATTERN = r"^\s*([+-]?\d+)(\.\d+)?\s*$"

# A rating has a number when, ignoring surrounding white space, it is a decimal number.
RATING_PATTERN = r"^\s*([+-]?\d+(\.\d+)?)\s*$"


def year_as_int(col) -> Column:
    """The integer part of a numeric year text (' 2020', '2020.0' -> 2020); otherwise NULL."""
    c = as_column(col)
    digits = F.regexp_extract(c, YEAR_PATTERN, 1)
    return F.when(c.rlike(YEAR_PATTERN), digits.try_cast("int"))


def rating_number(col) -> Column:
    """A rating's number ('7', '7.0', '7.5'); labels such as 'NR', '' and NULL give NULL."""
    c = as_column(col)
    return F.when(c.rlike(RATING_PATTERN), F.regexp_extract(c, RATING_PATTERN, 1).try_cast("double"))


def rating_band(col) -> Column:
    """The integer part of a rating's number, as text ('7' for 7.0 and 7.5); NULL without a number."""
    c = as_column(col)
    whole = F.regexp_extract(c, r"^\s*([+-]?\d+)", 1).try_cast("long")
    return F.when(c.rlike(RATING_PATTERN), whole.cast("string"))


def percent_half_up(part, whole) -> Column:
    """100 * part / whole rounded half up to 2 decimals, computed exactly on integers.

    NULL when ``whole`` is zero or NULL.
    """
    p = as_column(part).cast("long")
    w = as_column(whole).cast("long")
    numerator = p * 20000 + w
    denominator = w * 2
    hundredths = (numerator - F.pmod(numerator, denominator)) / denominator
    return F.when(w > 0, F.round(hundredths, 0) / 100.0)
