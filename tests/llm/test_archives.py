import base64
import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from cinecat.llm.archives import arc_records, archived_pages, http_header, read_arc, read_warc, write_warc


def _arc(version, pages):
    """A small made-up ARC file."""
    about = f"{version} 0 test\nfields\n".encode()
    parts = [b"filedesc://t.arc 0.0.0.0 20240131120000 text/plain %d\n" % len(about) + about + b"\n"]
    for url, body in pages:
        more = b"" if version == 1 else b" 200 - - 0 t.arc"
        parts.append(url.encode() + b" 192.0.2.1 20240131115958 text/html" + more + b" %d\n" % len(body) + body + b"\n")
    return b"".join(parts)


def _page(page_id, payload):
    return f"HTTP/1.1 200 OK\r\nX-Id: {page_id}\r\n\r\n".encode() + payload


PAYLOADS = {1: b"<p>same</p>", 2: b"<p>same</p>", 3: b"", 4: b"", 5: b"a\r\n\r\nWARC/1.1\r\n\r\n", 6: bytes(range(256)), 7: "é".encode() * 300_000, 8: b"<p>same</p>"}


def test_archives_survive_conversion(spark, scratch):
    pages = [(f"http://h/{i} {i}", _page(i, p)) for i, p in PAYLOADS.items()]
    os.mkdir(f"{scratch}/arc")
    for name, data in (
        ("one.arc", _arc(1, pages[:3]) + _arc(2, pages[3:5])),
        ("two.arc.gz", gzip.compress(_arc(2, pages[5:])) + gzip.compress(_arc(1, [("dns:h", b"h A 192.0.2.1")]))),
    ):
        with open(f"{scratch}/arc/{name}", "wb") as f:
            f.write(data)
    records = read_arc(spark, f"{scratch}/arc")
    assert {r["type"]: r["count"] for r in records.groupBy("type").count().collect()} == {"warcinfo": 4, "response": 8, "resource": 1}
    write_warc(records, f"{scratch}/warc", prefer=http_header("X-Id").cast("long"))
    warc = read_warc(spark, f"{scratch}/warc").cache()
    assert warc.select("record_id").distinct().count() == 13
    kept = {int(r["id"]): bytes(r["payload"]) for r in warc.where("type = 'response'").select(http_header("X-Id").alias("id"), "payload").collect()}
    assert kept == {i: PAYLOADS[i] for i in (4, 5, 6, 7, 8)}
    assert {r["date"] for r in warc.where("type = 'revisit'").collect()} == {"2024-01-31T11:59:58Z"}
    first = {1: 8, 2: 8, 3: 4}
    expected = {
        (i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "revisit" if i in first else "response", first.get(i))
        for i, p in PAYLOADS.items()
    }
    assert {tuple(r) for r in archived_pages(warc, "X-Id").collect()} == expected


def test_small_payloads_are_not_linked(spark, scratch):
    with open(f"{scratch}/a.arc", "wb") as f:
        f.write(_arc(1, [("http://h/", _page(i, b"same")) for i in range(3)]))
    write_warc(read_arc(spark, f"{scratch}/a.arc"), f"{scratch}/warc", prefer=F.col("url"), least_bytes=5)
    assert read_warc(spark, f"{scratch}/warc").where("type = 'response'").count() == 3


@pytest.mark.parametrize("data", [b"http://h/ 192.0.2.1 2024 text/html 99\nshort", b"http://h/ text/html 2\nab\n", b"no newline 1 2 3 4"])
def test_broken_records_are_reported(data):
    with pytest.raises(ValueError, match="no ARC record at byte 0"):
        list(arc_records(data))
