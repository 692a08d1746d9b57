"""Thin relational building blocks the catalog queries are made of."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecat.functions.numbers import percent_half_up, year_as_int
from cinecat.functions.text import as_column, preview_cell


def project(df: DataFrame, *columns: str, **aliases: str) -> DataFrame:
    """Select and reorder columns, renaming ``new=old`` pairs; duplicate rows are kept."""
    return df.select(*columns, *[F.col(old).alias(new) for new, old in aliases.items()])


def filter_equal(df: DataFrame, **values) -> DataFrame:
    """Rows whose columns equal the given texts exactly; NULL never matches."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def greater_than(col, value) -> Column:
    """Strict comparison in binary text order ('10' < '7' < '7.5' < 'NR')."""
    return as_column(col) > F.lit(str(value))


def equals_int(col, n: int) -> Column:
    """A text column compared with an integer: ' 2020' and '2020.0' equal 2020; other texts never match."""
    return year_as_int(col) == F.lit(int(n))


def in_range(col, low, high) -> Column:
    """Inclusive text range; reversed bounds match nothing."""
    return as_column(col).between(F.lit(str(low)), F.lit(str(high)))


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key; NULL is a group of its own. Partial counts are combined map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_rows(df: DataFrame, column: str | None = None, name: str = "count") -> DataFrame:
    """One row holding count(*) or count(column); one row even on empty input."""
    return df.agg(F.count(F.col(column) if column else F.lit(1)).alias(name))


def scalar_ratio(numerator: DataFrame, denominator: DataFrame, name: str = "ratio") -> DataFrame:
    """One row dividing two one-row, one-column results; NULL when the denominator is 0.

    Both sides become scalar subqueries of a single projection, so no join is planned.
    """
    spark = numerator.sparkSession
    return spark.range(1).select(F.try_divide(numerator.scalar(), denominator.scalar()).alias(name))


def sort_desc(df: DataFrame, by: str, *ties: str) -> DataFrame:
    """Global order: ``by`` descending, then the tie columns ascending with NULL last."""
    return df.orderBy(F.col(by).desc(), *[F.col(t).asc_nulls_last() for t in ties])


def preview(df: DataFrame, n: int = 20, width: int = 20) -> DataFrame:
    """The first ``n`` rows as a console preview shows them, each cell as cut text."""
    return df.limit(n).select(*[preview_cell(c, width).alias(c) for c in df.columns])


def percentage(part, whole) -> Column:
    """100 * part / whole, rounded half up to 2 decimals; NULL when whole is 0."""
    return percent_half_up(part, whole)
