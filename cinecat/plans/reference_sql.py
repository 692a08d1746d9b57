"""SQL fragments shared by the DuckDB reference queries of the plans modules.

The reference queries restate what a job returns in plain SQL over the same
tables (registered as views under their table names); the tests compare each
job with its reference query.
"""

# Integer reading of a year text: optional sign, digits, optional point and digits.
YEAR_INT = (
    "CASE WHEN regexp_full_match({col}, '\\s*[+-]?\\d+(\\.\\d+)?\\s*') "
    "THEN TRY_CAST(regexp_extract({col}, '^\\s*([+-]?\\d+)', 1) AS INTEGER) END"
)

# Number of a rating text, or NULL.
RATING_NUM = (
    "CASE WHEN regexp_full_match({col}, '\\s*[+-]?\\d+(\\.\\d+)?\\s*') "
    "THEN TRY_CAST(trim({col}) AS DOUBLE) END"
)

# Signed-decimal MD5 digest of a text.
DIGEST = (
    "array_to_string(list_transform(regexp_extract_all(md5({col}), '..'), "
    "lambda h: CAST((CAST('0x' || h AS INTEGER) + 128) % 256 - 128 AS VARCHAR)), '')"
)

# Members of a list-valued text split at the given characters, trimmed, non-empty, distinct.
MEMBERS = (
    "list_distinct(list_filter(list_transform(regexp_split_to_array({col}, '{seps}'), "
    "lambda x: trim(x)), lambda x: x <> ''{extra}))"
)

# 100 * n / d rounded half up to 2 decimals; NULL when d is 0.
PERCENT = "CASE WHEN {d} > 0 THEN ((20000 * {n} + {d}) // (2 * {d})) / 100.0 END"


def year_int(col: str) -> str:
    return YEAR_INT.format(col=col)


def rating_num(col: str) -> str:
    return RATING_NUM.format(col=col)


def digest(col: str) -> str:
    return DIGEST.format(col=col)


def members(col: str, seps: str = "[,|]", drop: str | None = None) -> str:
    extra = f" AND x <> '{drop}'" if drop else ""
    return MEMBERS.format(col=col, seps=seps, extra=extra)


def percent(n: str, d: str) -> str:
    return PERCENT.format(n=n, d=d)
