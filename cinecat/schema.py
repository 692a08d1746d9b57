"""Schemas of the title catalog and the account data."""

from pyspark.sql import types as T

# The twelve catalog columns, in the order the delivered CSV files and the
# delimited text table carry them.
TITLE_COLUMNS = [
    "ID",
    "Type",
    "Title",
    "Director",
    "Cast",
    "Country",
    "Date_Added",
    "release_year",
    "Rating",
    "Duration",
    "Genre",
    "Description",
]

# The header line of a delivered catalog file.
TITLE_HEADER = ",".join(TITLE_COLUMNS)

TITLE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TITLE_COLUMNS])

ACCOUNT_COLUMNS = ["name", "type", "username", "password"]

ACCOUNT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ACCOUNT_COLUMNS])

# The two roles an account may hold; any other text is not a role.
ROLES = ["User", "Admin"]

LOGIN_ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType(), True),
        T.StructField("username", T.StringType(), True),
        T.StructField("secret", T.StringType(), True),
        T.StructField("attempted_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

SIGNUP_SCHEMA = T.StructType(
    [
        T.StructField("signup_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("username", T.StringType(), True),
        T.StructField("secret", T.StringType(), True),
        T.StructField("submitted_at", T.TimestampType(), True),
    ]
)

PASSWORD_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("username", T.StringType(), True),
        T.StructField("old_secret", T.StringType(), True),
        T.StructField("new_secret", T.StringType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
    ]
)

CATALOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("delivered_at", T.TimestampType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
