"""Managed catalog tables: namespaces, create, drop, load, refresh and named views."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from cinecat.schema import TITLE_SCHEMA


def create_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a namespace if it is missing.

    A new namespace gets a fresh folder under the warehouse unless ``location``
    is given. With a session-scoped catalog, folders of tables from earlier
    sessions may still be in the warehouse; a fresh namespace folder means the
    managed tables created now never collide with them.
    """
    if spark.catalog.databaseExists(name):
        return
    if location is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        location = f"{warehouse}/{name}-{uuid.uuid4().hex[:12]}.db"
    spark.sql(
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
        args={"name": name, "location": location},
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a managed table if it exists."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})


def _namespace(name: str):
    parts = name.split(".")
    return ".".join(parts[:-1]) if len(parts) > 1 else None


def create_table(spark: SparkSession, name: str, schema=TITLE_SCHEMA, source: str = "parquet", **options) -> None:
    """Create a managed table of the given columns if it is missing.

    Tables are Parquet by default: columnar, compressed, filterable at scan,
    and exact for NULL versus '' and surrounding spaces. ``source="csv"`` with
    options such as ``sep`` gives a delimited-text table.
    """
    namespace = _namespace(name)
    if namespace:
        create_schema(spark, namespace)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, source=source, schema=schema, **options)


def append_rows(df: DataFrame, name: str) -> None:
    """Append rows to a table without any duplicate check.

    Inserts are positional, so columns are selected in the table's order.
    """
    columns = df.sparkSession.table(name).columns
    df.select(*columns).write.insertInto(name)


def refresh_table(df: DataFrame, name: str, schema=TITLE_SCHEMA) -> DataFrame:
    """Full refresh: drop the table, create it again, load every row, read it by name.

    A second refresh with the same rows leaves the same table.
    """
    spark = df.sparkSession
    namespace = _namespace(name)
    if namespace:
        create_schema(spark, namespace)
    drop_table(spark, name)
    create_table(spark, name, schema)
    append_rows(df, name)
    return spark.table(name)


def load_table(df: DataFrame, name: str, schema=TITLE_SCHEMA) -> DataFrame:
    """Create the table if it is missing, append the rows, read it back by name."""
    create_table(df.sparkSession, name, schema)
    append_rows(df, name)
    return df.sparkSession.table(name)


def load_file(spark: SparkSession, path: str, name: str, quoted: bool = True) -> DataFrame:
    """Append a delivered file to a table (created if missing) and read the table by name.

    ``quoted=True`` parses CSV with a header and quotes; ``quoted=False`` reads
    positional comma-delimited text where every line, the header included, is a row.
    """
    from cinecat.sources.csv import read_csv, read_delimited

    rows = read_csv(spark, path) if quoted else read_delimited(spark, path)
    return load_table(rows, name)


def query_view(df: DataFrame, name: str, sql: str, args=None) -> DataFrame:
    """Register ``df`` as a session view and run parameterized SQL over it.

    Values are bound as named parameters (``:year``), never spliced into the text.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql, args=args or {})
