"""Reading the two date formats found in Date_Added."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinecat.functions.text import as_column, trim_spaces

# English month names, capitalized, in calendar order.
MONTHS = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]

ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})$"
LONG_PATTERN = r"^(" + "|".join(MONTHS) + r") ([1-9]\d?), (\d{4})$"


def added_date(col) -> Column:
    """'2021-03-30' or 'March 30, 2021' (surrounding white space ignored) as a date; else NULL.

    Impossible calendar dates such as 'February 30, 2021' give NULL.
    """
    text = trim_spaces(as_column(col))
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.regexp_extract(text, LONG_PATTERN, 1))
    long_as_iso = F.concat_ws(
        "-",
        F.regexp_extract(text, LONG_PATTERN, 3),
        F.lpad(month_no.cast("string"), 2, "0"),
        F.lpad(F.regexp_extract(text, LONG_PATTERN, 2), 2, "0"),
    )
    iso_text = F.when(text.rlike(ISO_PATTERN), text).when(text.rlike(LONG_PATTERN), long_as_iso)
    return F.try_to_date(iso_text, "yyyy-MM-dd")
