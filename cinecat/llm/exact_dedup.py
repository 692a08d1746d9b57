"""Exact duplicates by Grace hashing: whole contents are compared, not digests.

Records are dealt to buckets by a hash of their content, through files that
Spark spills, shuffles and sorts. There are as many buckets as the bytes to place
ask for, and a task takes its buckets one after another. Each bucket fills a hash
table (a Python dict: open addressing, and a full comparison before two contents
count as equal). A table that reaches its share of memory takes no new content;
what an overfull bucket cannot place is partitioned again, by another hash and into
as many buckets as it needs, until nothing is left. So the number of rounds follows
how uneven the buckets are, not how much data there is. Copies
are merged where they are read first, so a text that makes up a third of all rows
reaches its bucket once per batch of rows.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.llm.rows import kept_rows
from cinecat.llm.words import WHITE_SPACE
from cinecat.sources.storage import materialize, read_table

#: Bytes of distinct contents that one table holds.
TABLE_BYTES = 64 << 20
#: Bytes that a table needs for a record besides its content.
RECORD_BYTES = 200


def _content(text: str | None) -> bytes:
    return (text or "").encode().translate(None, WHITE_SPACE)


def _better(a: tuple, b: tuple) -> tuple:
    """Of two (length, doc_id): the longer text, then the smaller id; no id comes last."""
    return min(a, b, key=lambda x: (-x[0], x[1] is None, x[1]))


def _place(batches: Iterator[pa.RecordBatch], limit: int, pass_on: bool) -> Iterator[pa.RecordBatch]:
    """Merge records of equal content in a table of ``limit`` bytes.

    ``pass_on``: a full table is put out and a new one begun, contents included;
    otherwise it stays until the next ``bucket`` begins, its groups come out without
    their contents, and records that it has no room for come out as they are.
    """
    names = ["content", "sha256", "rows", "length", "doc_id"]

    def groups() -> Iterator[pa.RecordBatch]:
        items = list(table.items())
        for i in range(0, len(items), 1000):
            part = items[i : i + 1000]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([c if pass_on else None for c, _ in part], pa.binary()),
                    pa.array([None if pass_on else hashlib.sha256(c).hexdigest() for c, _ in part], pa.string()),
                    pa.array([g[0] for _, g in part], pa.int64()),
                    pa.array([g[1][0] for _, g in part], pa.int64()),
                    pa.array([g[1][1] for _, g in part], ids),
                ],
                names,
            )

    table: dict[bytes, tuple[int, tuple]] = {}
    held, ids, current = 0, pa.int64(), 0
    for batch in batches:
        ids, left = batch["doc_id"].type, []
        columns = (batch[n].to_pylist() for n in ("content", "rows", "length", "doc_id"))
        buckets = [current] * len(batch) if pass_on else batch["bucket"].to_pylist()
        for i, (content, rows, length, doc_id, bucket) in enumerate(zip(*columns, buckets, strict=True)):
            if bucket != current:
                yield from groups()
                table, held, current = {}, 0, bucket
            content = _content(content) if isinstance(content, str | None) else content
            group = table.get(content)
            if group:
                table[content] = group[0] + rows, _better(group[1], (length, doc_id))
            elif held < limit or pass_on:
                if held >= limit:
                    yield from groups()
                    table, held = {}, 0
                table[content] = rows, (length, doc_id)
                held += len(content) + RECORD_BYTES
            else:
                left.append(i)
        if left:
            rest = batch.take(pa.array(left))
            yield pa.RecordBatch.from_arrays([rest[n] for n in names], names)
    yield from groups()


def _dealt(records: DataFrame, size: int, level: int) -> DataFrame:
    """Partition records of ``size`` bytes into buckets that half fill a table; each task gets its buckets in order."""
    buckets = max(1, -(-size // (TABLE_BYTES // 2)))
    tasks = min(buckets, int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    each = -(-buckets // tasks)
    keyed = records.withColumn("bucket", F.pmod(F.xxhash64(F.lit(-1 - level), "content"), F.lit(each)))
    dealt = keyed.repartition(tasks, F.xxhash64(F.lit(level), "content"))
    return dealt.sortWithinPartitions("bucket") if each > 1 else dealt


def _bytes(df: DataFrame, content: str) -> int:
    """What the contents take in tables, if all are different."""
    return df.agg(F.sum(F.coalesce(F.octet_length(content), F.lit(0)).cast("long") + RECORD_BYTES)).first()[0] or 0


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents whose texts are equal but for white space.

    ``docs`` has ``doc_id`` and ``text``; further columns are not looked at. A
    null text counts as empty. Of equal texts the row with the most code points
    stays, then the one with the smallest id (none last); of rows that repeat an
    id and a text, one. Returns one row per document: ``doc_id``; ``keep_id``, the
    id of the row that stays; ``group_size``; ``kept``; and ``text_sha256`` of the
    text without white space.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    length = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    schema = f"content binary, sha256 string, rows bigint, length bigint, doc_id {ids}"
    texts = docs.select(F.col("text").alias("content"), F.lit(1).cast("long").alias("rows"), length.alias("length"), "doc_id")
    pending = texts.mapInArrow(lambda batches: _place(batches, TABLE_BYTES // 2, pass_on=True), schema)
    groups, level, size = None, 0, _bytes(docs, "text")
    while groups is None or size:
        placed = materialize(_dealt(pending, size, level).mapInArrow(lambda batches: _place(batches, TABLE_BYTES, pass_on=False), schema), "exact-dedup")
        found = placed.where("content is null").drop("content")
        groups = found if groups is None else groups.unionByName(found)
        pending, level = placed.where("content is not null"), level + 1
        size = _bytes(pending, "content")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [hashlib.sha256(_content(t)).hexdigest() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["length"], pa.array(digests, pa.string())], ["id", "points", "text_sha256"])

    digests = docs.select("doc_id", length.alias("length"), "text").mapInArrow(digest, f"id {ids}, points bigint, text_sha256 string")
    rows = kept_rows(digests, "exact-dedup-rows").select("row", "record.*")
    # The row that stays is settled before the join: nothing that follows needs a text's rows in one task, so a large group can be split.
    best = F.min(F.struct(-F.col("points"), F.col("id").isNull(), "id", "row"))
    stays = rows.groupBy(F.col("text_sha256").alias("sha256")).agg(best["row"].alias("stays"))
    settled = materialize(groups.join(stays, "sha256"), "exact-dedup-groups")
    return rows.join(settled, F.col("text_sha256") == F.col("sha256")).select(
        F.col("id").alias("doc_id"),
        F.col("doc_id").alias("keep_id"),
        F.col("rows").alias("group_size"),
        (F.col("row") == F.col("stays")).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by their text without white space."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
