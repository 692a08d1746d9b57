"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from cinecat.functions.dates import added_date
from cinecat.functions.digest import signed_md5
from cinecat.functions.numbers import percent_half_up, rating_number, year_as_int
from cinecat.functions.text import (
    like_contains,
    like_pattern,
    normalize_title,
    preview_cell,
    split_members,
    trim_spaces,
)

__all__ = [
    "added_date",
    "like_contains",
    "like_pattern",
    "normalize_title",
    "percent_half_up",
    "preview_cell",
    "rating_number",
    "signed_md5",
    "split_members",
    "trim_spaces",
    "year_as_int",
]
