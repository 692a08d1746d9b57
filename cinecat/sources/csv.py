"""Reading catalog deliveries: quoted CSV, positional delimited text and raw lines."""

import codecs
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecat.schema import TITLE_COLUMNS, TITLE_SCHEMA

# CSV as delivered: a header line, commas, '"' quoting with a doubled quote
# standing for one quote. Empty fields are NULL, white space is kept.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


#: Names of files that Spark unpacks while reading.
COMPRESSED = r"\.(gz|bz2|zst|lz4|snappy|deflate)$"


def read_csv(spark: SparkSession, path, schema: T.StructType = TITLE_SCHEMA) -> DataFrame:
    """Scan CSV files with a header into string columns.

    Missing trailing fields are NULL, extra fields are dropped, blank lines are
    skipped and the text ``\\N`` stays text. ``path`` may be a file, a folder or a list.
    """
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def read_delimited(
    spark: SparkSession, path, columns=TITLE_COLUMNS, sep: str = ",", null_text: str = "\\N"
) -> DataFrame:
    """Scan positional delimited text without quote or header handling.

    Every line gives a row, the header and blank lines included. Field k fills
    column k; fields beyond the columns are dropped, columns with no field are
    NULL, an empty field stays '' and a field equal to ``null_text`` is NULL.
    Only '\\n' ends a line, so a carriage return stays in the last field, and
    text is kept byte for byte, including a byte-order mark starting a file.
    """
    lines = exact_lines(spark, path)
    return split_positional(lines.value, columns, sep, null_text, lines)


def exact_lines(spark: SparkSession, path) -> DataFrame:
    """Lines of text files split only at '\\n', with a leading byte-order mark kept.

    The line reader drops a mark at the start of a file. A plain file whose size
    exceeds the bytes of its lines and newlines by two or three had one; of a
    compressed file the first unpacked bytes are looked at. The mark is put back on
    the file's first line: the earliest row read from the split that starts the file.
    Files stay splittable; the check costs a second scan of the files, aggregated to
    one small row per file (broadcast back).
    """
    raw = (
        spark.read.option("lineSep", "\n").option("encoding", "UTF-8").text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_size").alias("_size"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    )
    per_file = raw.groupBy("_file").agg(
        F.max("_size").alias("_size"),
        F.sum(F.octet_length("value") + 1).alias("_bytes"),
        F.min(F.when(F.col("_block") == 0, F.col("_seq"))).alias("_first"),
    )
    packed = F.col("_file").rlike(COMPRESSED)
    marked = per_file.where(~packed & (F.col("_size") - F.col("_bytes") >= 2)).select("_file", "_first")
    files = [r["_file"] for r in raw.where(packed).select("_file").distinct().collect()]
    if files:
        with ThreadPoolExecutor(16) as pool:
            found = [(f,) for f, mark in zip(files, pool.map(lambda f: _starts_with_mark(spark, f), files), strict=True) if mark]
        marked = marked.unionByName(per_file.join(spark.createDataFrame(found, "_file string"), "_file").select("_file", "_first"))
    joined = raw.join(marked, "_file", "left")
    restored = F.when(F.col("_seq") == F.col("_first"), F.concat(F.lit("\ufeff"), F.col("value"))).otherwise(
        F.col("value")
    )
    return joined.select(restored.alias("value"))


def _starts_with_mark(spark: SparkSession, file: str) -> bool:
    """Whether the unpacked text of a compressed file starts with a byte-order mark. Reads its first bytes only."""
    hadoop, settings = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    path = hadoop.fs.Path(spark._jvm.java.net.URI(file))
    stream = path.getFileSystem(settings).open(path)
    try:
        codec = hadoop.io.compress.CompressionCodecFactory(settings).getCodec(path)
        text = codec.createInputStream(stream) if codec else stream
        return all(text.read() == byte for byte in codecs.BOM_UTF8)
    finally:
        stream.close()


def split_positional(value: Column, columns, sep: str, null_text: str, frame: DataFrame) -> DataFrame:
    """Select ``columns`` from ``frame`` by splitting the text ``value`` at every ``sep``."""
    fields = F.split(value, _regex_literal(sep), -1)
    return frame.select(
        *[
            F.when(F.size(fields) > i, F.nullif(F.get(fields, i), F.lit(null_text))).alias(c)
            for i, c in enumerate(columns)
        ]
    )


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def strip_line_end(line) -> Column:
    """A line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def parse_csv_line(line, schema: T.StructType = TITLE_SCHEMA) -> Column:
    """Parse one CSV record line into a struct, with the same rules as ``read_csv``."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "multiLine", "encoding")}
    return F.from_csv(strip_line_end(line), schema.simpleString(), options)


def csv_field_count(line) -> Column:
    """Number of fields of a CSV line, honoring '"' quoting with doubled quotes."""
    bare = strip_line_end(line)
    # Doubled quotes go first; then a field that starts with a quote runs to the
    # next one, or to the end if it is never closed. The plain character class
    # takes text of any length without recursion.
    unquoted = F.regexp_replace(F.replace(bare, F.lit('""'), F.lit("")), r'(^|,)"[^"]*("|\z)', "$1")
    return F.size(F.split(unquoted, ",", -1))


def first_csv_field(line) -> Column:
    """The first field of a CSV line, unquoted; '' when it is empty."""
    parsed = F.from_csv(strip_line_end(line), "f string", {"escape": '"'})
    return F.coalesce(parsed.f, F.lit(""))


def delivered_records(lines: DataFrame) -> DataFrame:
    """Parse a log of delivered file lines into catalog records.

    ``lines`` holds ``file_name, delivered_at, line_no, line``. Repeated
    ``(file_name, line_no)`` lines are one line; line 1 of each file is its
    header; blank lines (nothing but white space) are skipped, as the CSV file
    reader does. Returns the twelve columns plus
    ``file_name, delivered_at, line_no``.
    """
    body = (
        lines.where(F.col("line_no") > 1)
        .dropDuplicates(["file_name", "line_no"])
        .where(~F.col("line").rlike(r"^\s*$"))
    )
    rec = parse_csv_line(F.col("line"))
    return body.select(*[rec[c].alias(c) for c in TITLE_COLUMNS], "file_name", "delivered_at", "line_no")
