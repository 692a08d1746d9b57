"""Column functions and the listing queries on a small hand-made CSV."""


import pytest

from cinecat.functions import added_date, like_pattern, rating_number, year_as_int
from cinecat.functions.numbers import percent_half_up
from cinecat.functions.text import normalize_title, preview_cell
from cinecat.plans import titles
from cinecat.sources.csv import read_csv, read_delimited

# A made-up catalog: the space before the year in s8 and the short last row are deliberate.
EDGE_CSV = """ID,Type,Title,Director,Cast,Country,Date_Added,release_year,Rating,Duration,Genre,Description
s1,Movie,Harbor Lights,Ana Reyes,Kim Lo|Sam Oh,US,2021-03-30,2020,7.5,101 min,Drama,Plain row
s2,Movie,Harbor Nights,Ana Reyes,Kim Lo,US,2021-03-30,2020,10,95 min,"Comedy, Drama",Two genres
s3,TV Show,The harbor,,Lee Wu,IN,,2020,7.0,2 Seasons,Drama,No director
s4,Movie,"Salt, Sea",Bo Tan,Lee Wu,GB,,2019,7,88 min,Drama,Comma before the year
s5,Movie,,Bo Tan,\\N,GB,,2020,9,90 min,Drama,No title
s6,Movie,100% Wool,Jo O'Neil,Sam Oh,IE,,2019,13+,80 min,Comedy,Wildcard and apostrophe
s7,Movie,100 Doors,Jo O'Neil,Sam Oh,IE,,,NR,70 min,Action,No year
s8,Movie,Padded,Cy Park,Kim Lo,KR,, 2020,,60 min,Drama,Year with a leading space
s9,TV Show,Café Noir,Cy Park,Lee Wu,FR,,2021,8.2,1 Season,Action|Drama,Pipe list
s10,Movie,Short Row
"""


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "titles.csv"
    path.write_text(EDGE_CSV, encoding="utf-8")
    return str(path)


@pytest.fixture(scope="module")
def df(spark, edge):
    return read_csv(spark, edge)


def ids(frame, column="ID"):
    return sorted(r[column] for r in frame.collect())


def ids_of(df, result, key):
    lookup = {r[key]: r["ID"] for r in df.collect() if r[key] is not None}
    return sorted(lookup[r[key]] for r in result.collect())


def test_csv_reader(df):
    rows = {r["ID"]: r for r in df.collect()}
    assert len(rows) == 10
    assert rows["s5"]["Title"] is None and rows["s5"]["Cast"] == "\\N"
    assert rows["s10"]["Director"] is None and rows["s8"]["release_year"] == " 2020"
    assert rows["s4"]["Title"] == "Salt, Sea"


def test_by_year_and_type(df):
    assert ids(titles.by_year_and_type(df, 2020, "Movie")) == ["s1", "s2", "s5"]


def test_rated_above_text_and_numeric(df):
    assert ids(titles.rated_above(df, 7)) == ["s1", "s3", "s5", "s7", "s9"]
    assert ids(titles.rated_above(df, 7, "numeric")) == ["s1", "s2", "s5", "s9"]


def test_releases_per_year_order(df):
    got = [tuple(r) for r in titles.releases_per_year(df).collect()]
    assert got == [("2020", 4), ("2019", 2), (None, 2), (" 2020", 1), ("2021", 1)]


def test_genre_percentage(df):
    def pct(*a, **k):
        return titles.genre_percentage(df, *a, **k).first()[0]

    assert pct(2020, "Drama") == 57.14
    assert pct(2020, "Drama", base="year") == 80.0
    assert pct(1900, "Drama") == 0.0
    assert pct(2020, "Western") is None


def test_by_type_year_genre(df):
    got = titles.by_type_year_genre(df, "Movie", 2020, "Drama")
    assert sorted(r["Title"] or "" for r in got.collect()) == ["", "Harbor Lights"]
    member = titles.by_type_year_genre(df, "Movie", 2020, "Drama", match="member")
    assert len(member.collect()) == 3


def test_released_between(df):
    assert ids(titles.released_between(df, 2019, 2020)) == ["s1", "s2", "s3", "s4", "s5", "s6"]
    assert titles.released_between(df, 2020, 2019).count() == 0


def test_searches(df):
    assert sorted(r["Title"] for r in titles.search_title(df, "Harbor").collect()) == ["Harbor Lights", "Harbor Nights"]
    assert sorted(r["Title"] for r in titles.search_title(df, "100%").collect()) == ["100 Doors", "100% Wool"]
    assert [r["Title"] for r in titles.search_title(df, "100\\%").collect()] == ["100% Wool"]
    assert titles.search_title(df, "").count() == 9
    assert titles.search_director(df, "O'Neil").count() == 2
    assert titles.search_director(df, "").count() == 8


def test_delimited_reader(spark, edge):
    rows = read_delimited(spark, edge).collect()
    assert len(rows) == 11
    by_id = {r["ID"]: r for r in rows}
    assert by_id["s4"]["Title"] == '"Salt' and by_id["s5"]["Title"] == "" and by_id["s5"]["Cast"] is None
    assert by_id["s10"]["Director"] is None


def test_like_pattern_escapes():
    assert like_pattern("Harbor") == "%Harbor%"
    assert like_pattern("100\\%") == "%100\\%%"
    assert like_pattern("a\\b") == "%a\\\\b%"


def test_year_rating_date_readings(spark):
    df = spark.createDataFrame(
        [(" 2020", "7.5", "March 30, 2021"), ("2020.0", "NR", " 2021-03-30"), ("unknown", "13+", "February 30, 2021"),
         ("", " 8 ", "march 3, 2021"), (None, None, None)],
        "y string, r string, d string",
    )
    got = df.select(year_as_int("y"), rating_number("r"), added_date("d").cast("string")).collect()
    assert [tuple(r) for r in got] == [
        (2020, 7.5, "2021-03-30"), (2020, None, "2021-03-30"), (None, None, None), (None, 8.0, None), (None, None, None)
    ]


def test_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (1, 0)], "n long, d long")
    assert [r[0] for r in df.select(percent_half_up("n", "d")).collect()] == [12.5, 33.33, 66.67, 0.0, None]


def test_preview_and_titles(spark):
    decomposed = "  Cafe\u0301  NOIR "
    df = spark.createDataFrame([("Wildcard and apostrophe",), (None,), (decomposed,)], "t string")
    assert [r[0] for r in df.select(preview_cell("t")).collect()] == ["Wildcard and apos...", "NULL", decomposed]
    assert df.select(normalize_title("t")).collect()[2][0] == "caf\u00e9 noir"


def test_equals_int_and_scalar_ratio(spark, df):
    from pyspark.sql import functions as F

    from cinecat.operators.basic import equals_int, scalar_ratio

    assert ids(df.where(equals_int("release_year", 2020))) == ["s1", "s2", "s3", "s5", "s8"]
    drama = df.where(F.col("Genre").contains("Drama"))
    ratio = scalar_ratio(drama.agg(F.count("Title")), df.agg(F.count(F.lit(1))))
    assert ratio.first()[0] == 6 / 10
    assert scalar_ratio(df.agg(F.count(F.lit(1))), df.where("1 = 0").agg(F.count(F.lit(1)))).first()[0] is None


def test_load_file_quoted_and_positional(spark, edge):
    import uuid

    from cinecat.sources.tables import load_file

    quoted = load_file(spark, edge, f"cinecat_test.q_{uuid.uuid4().hex[:6]}")
    positional = load_file(spark, edge, f"cinecat_test.p_{uuid.uuid4().hex[:6]}", quoted=False)
    assert quoted.count() == 10 and positional.count() == 11


def test_basic_operators(spark, df):
    from cinecat.operators.basic import count_by, count_rows, filter_equal, project, sort_desc

    assert project(df, "ID", name="Title").columns == ["ID", "name"]
    assert ids(filter_equal(df, Type="TV Show")) == ["s3", "s9"]
    by_type = {r["Type"]: r["n"] for r in count_by(df, "Type", name="n").collect()}
    assert by_type == {"Movie": 8, "TV Show": 2}
    assert count_rows(df).first()[0] == 10 and count_rows(df, "Title").first()[0] == 9
    assert count_rows(df.where("1 = 0")).first()[0] == 0
    ordered = [r["Type"] for r in sort_desc(count_by(df, "Type"), "count", "Type").collect()]
    assert ordered == ["Movie", "TV Show"]


def test_digest_column_and_classification(spark):
    from cinecat.plans.accounts import digest_column
    from cinecat.plans.logins import classify_attempts

    # Made-up accounts and attempts for the test.
    accounts = digest_column(
        spark.createDataFrame(
            [("Ann", "User", "ann", "pw1"), ("Bo", "Admin", "bo", "pw2"), ("Cy", "Guest", "cy", "pw3"),
             ("Di", "User", "di", "pw4"), ("Di2", "User", "di", "pw4")],
            "name string, type string, username string, secret string",
        ),
        "secret",
        "password",
    ).drop("secret")
    attempts = spark.createDataFrame(
        [(1, "ann", "pw1"), (2, "ann", "bad"), (3, "bo", "pw2"), (4, "cy", "pw3"), (5, "Ann", "pw1"),
         (6, None, "pw1"), (7, "ann", None), (8, "di", "pw4"), (1, "ann", "pw1")],
        "attempt_id long, username string, secret string",
    )
    got = sorted(tuple(r) for r in classify_attempts(attempts, accounts).collect())
    assert got == [
        (1, "ann", "Ann", "User"), (1, "ann", "Ann", "User"), (2, "ann", None, "Rejected"),
        (3, "bo", "Bo", "Admin"), (4, "cy", None, "Rejected"), (5, "Ann", None, "Rejected"),
        (6, None, None, "Rejected"), (7, "ann", None, "Rejected"), (8, "di", None, "Rejected"),
    ]


def test_exact_lines_keep_a_leading_byte_order_mark_across_splits(spark, tmp_path):
    from cinecat.sources.csv import exact_lines

    lines = [f"row {i}," + "x" * 50 for i in range(3000)]
    marked = tmp_path / "marked.csv"
    marked.write_bytes(("\ufeff" + "\n".join(lines) + "\n").encode("utf-8"))
    plain = tmp_path / "plain.csv"
    plain.write_bytes("a\r\nb".encode("utf-8"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = [r.value for r in exact_lines(spark, [str(marked), str(plain)]).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got) == sorted(["\ufeff" + lines[0]] + lines[1:] + ["a\r", "b"])
