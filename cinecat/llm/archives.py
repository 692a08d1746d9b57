"""Legacy ARC web archives converted to WARC.

An ARC file holds records of one header line, whose fields depend on the file's
version, and as many bytes as the line's last field declares. Conversion reads
the lines, and makes up what WARC asks for and ARC lacks: record identifiers, ISO
timestamps, record types and digests. Records whose payload another one already
has become ``revisit`` records, which refer to it and leave the payload out.

Archives are read file by file, one file's bytes at a time in a task, and written
by Spark's text writer, whose line separator is the one that ends WARC records; so
both work on any path that Spark can open.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a record's header line by the archive's version; the last is the record's length in bytes.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "mime", "length"],
    "2": ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
WARC_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CONVERTED = "record_id string, type string, date string, url string, ip string, mime string, head binary, payload binary, payload_digest string"
_READ = "record_id string, type string, date string, url string, refers_to string, payload_digest string, head binary, payload binary"


def _plain(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Each record of an ARC file: its offset, its header fields and its bytes.

    A ``filedesc:`` record names the version for the records after it, so files
    that were joined end to end can be read. Raises ValueError on a header line
    that doesn't fit the version, or a record longer than the rest of the file.
    """
    at, fields = 0, ARC_FIELDS["1"]
    while at < len(data):
        if data[at] in b"\r\n":  # ends the record before
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)].decode("utf-8", "replace").rstrip("\r")
        opening = line.startswith("filedesc:")
        names = ARC_FIELDS["1"] if opening and line.count(" ") == 4 else ARC_FIELDS["2"] if opening else fields
        values = line.rsplit(" ", len(names) - 1)  # a badly written URL can hold spaces
        if end < 0 or len(values) != len(names) or not values[-1].isdecimal() or end + 1 + int(values[-1]) > len(data):
            raise ValueError(f"no ARC record at byte {at}: {line[:200]!r}")
        body = data[end + 1 : end + 1 + int(values[-1])]
        if opening:
            fields = ARC_FIELDS[body.split(b" ", 1)[0].decode("ascii", "replace")]
        yield at, dict(zip(names, values, strict=True)), body
        at = end + 1 + len(body)


def _converted(path: str, data: bytes) -> Iterator[tuple]:
    for at, fields, body in arc_records(_plain(data)):
        url, stamp = fields["url"], fields["date"].ljust(14, "0")
        date = f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z"
        head, payload, kind = b"", body, "resource"
        if url.startswith("filedesc:"):
            kind = "warcinfo"
        elif body.startswith(b"HTTP/"):
            kind = "response"
            head, blank, payload = body.partition(b"\r\n\r\n")
            head += blank
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{at} {url} {fields['date']}")
        yield f"<urn:uuid:{name}>", kind, date, url, fields["ip"], fields["mime"], head, payload, _sha1(payload)


def _parsed(path: str, data: bytes) -> Iterator[tuple]:
    data, at = _plain(data), 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at} of {path}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        block = data[end + 4 : end + 4 + int(fields["content-length"])]
        head, payload = b"", block
        if fields.get("content-type", "").startswith("application/http"):
            head, blank, payload = block.partition(b"\r\n\r\n")
            head += blank
        kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:")
        if kind != "revisit" and digest and digest != _sha1(payload):
            raise ValueError(f"payload of the record at byte {at} of {path} doesn't have its digest")
        yield (
            fields["warc-record-id"], kind, fields["warc-date"], fields.get("warc-target-uri"), fields.get("warc-refers-to"),
            digest or None, head, None if kind == "revisit" else payload,
        )
        at = end + 4 + len(block) + 4


def _records(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    """The records that ``parse`` finds in each file under ``path``, a few MB of them at a time."""
    names = [field.split()[0] for field in schema.split(", ")]
    types = [pa.binary() if field.endswith(" binary") else pa.string() for field in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in batches:
            for source, content in zip(batch["path"], batch["content"], strict=True):
                rows, held = [], 0
                for row in parse(source.as_py(), content.as_py()):
                    rows.append(row)
                    held += sum(len(v) for v in row if v)
                    if held > 4 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", "content").mapInArrow(read, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the ARC files under ``path``, plain or gzipped, as WARC has them.

    Returns record_id, type, date, url, ip, mime, head (the HTTP header, up to its
    blank line), payload and payload_digest (SHA-1, base 32).
    """
    return _records(spark, path, _converted, _CONVERTED)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files under ``path``. A revisit has no payload, but its digest.

    Raises ValueError where a payload doesn't have the digest that its record states.
    """
    return _records(spark, path, _parsed, _READ)


def http_header(name: str) -> Column:
    """The value of a field of the HTTP header in ``head``, null if it has none."""
    return F.nullif(F.regexp_extract(F.col("head").cast("string"), rf"(?im)^{name}: *([^\r\n]*)", 1), F.lit(""))


def write_warc(records: DataFrame, path: str, prefer: Column, least_bytes: int = 0) -> None:
    """Write records from ``read_arc`` as WARC files in the new folder ``path``.

    Of responses with equal payloads of at least ``least_bytes``, the one with the
    largest ``prefer`` is written whole (null counts as smallest), and the others
    as revisits of it.
    """
    repeatable = (F.col("type") == "response") & (F.octet_length("payload") >= least_bytes)
    keyed = records.withColumn("digest", F.when(repeatable, F.col("payload_digest")))
    first = F.max(F.struct(prefer.isNotNull().alias("known"), prefer.alias("prefer"), "record_id", "url", "date")).alias("first")
    heads = keyed.where("digest is not null").groupBy(F.col("digest").alias("of")).agg(first)
    linked = keyed.join(heads, F.col("digest") == F.col("of"), "left")
    revisit = F.coalesce(F.col("first.record_id") != F.col("record_id"), F.lit(False))
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)  # null without a value, and then left out

    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("type"))),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("url"))),
        line("WARC-IP-Address", F.when(F.col("type") != "warcinfo", F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        line("WARC-Refers-To", F.when(revisit, F.col("first.record_id"))),
        line("WARC-Refers-To-Target-URI", F.when(revisit, F.col("first.url"))),
        line("WARC-Refers-To-Date", F.when(revisit, F.col("first.date"))),
        line("Content-Type", F.when(F.col("type") == "response", "application/http; msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length(block).cast("string")),
    )
    record = F.concat(F.concat(header, F.lit(WARC_END)).cast("binary"), block).cast("string")
    linked.select(record.alias("record")).write.text(path, compression="gzip", lineSep=WARC_END)


def archived_pages(warc: DataFrame, id_header: str) -> DataFrame:
    """Each archived response or revisit, revisits completed from the record they refer to.

    ``id_header`` names the HTTP header field that holds a page's id. Returns
    page_id, payload_bytes, payload_digest, record_type and refers_to, the id of
    the page that a revisit refers to.
    """
    pages = warc.where("type in ('response', 'revisit')").select(
        http_header(id_header).cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("own_bytes"),
        "payload_digest",
        F.col("type").alias("record_type"),
        "record_id",
        F.col("refers_to").alias("to"),
    )
    originals = pages.where("record_type = 'response'").select(
        F.col("record_id").alias("to"), F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("bytes")
    )
    return pages.join(originals, "to", "left").select(
        "page_id", F.coalesce("own_bytes", "bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
