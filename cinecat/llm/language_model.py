"""A word bigram model with deleted interpolation, and the corpus scored by it.

A word's probability mixes its share after the word before it, its share of all
words, and an equal share for every known word and one unknown. The mixture
weights depend on how often the word before was seen. They are learned by
expectation-maximisation on one part of the training texts, with each of its words
taken out of the counts while it is predicted.

Counting works on chunks of documents. A chunk sends every bucket of hashes its
distinct words and pairs, as packed numbers, and gets their counts in the whole
corpus back in the same order; so a frequent word travels once per chunk, no count
table has to fit anywhere as a whole, and hot words make no large groups.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.llm.labels import in_fold
from cinecat.llm.words import mix, word_runs
from cinecat.sources.storage import materialize, read_table

#: Text bytes of a chunk, and chunks whose share of the counts fits a bucket.
CHUNK_BYTES = 4 << 20
CHUNKS_PER_BUCKET = 4
#: One chunk in so many is the part that the mixture weights are learned on.
HELD_BACK = 8
_END = mix(np.array([0xE0D], np.uint64))[0]
_REST = np.uint64((1 << 40) - 1)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of Arrow batches one at a time, as each can hold a whole chunk."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch[name][i].as_py() for name in batch.schema.names}


def pack_totals(totals: np.ndarray) -> bytes:
    """Counts as bytes, four each, or eight if one of them needs more."""
    return totals.astype(np.uint32 if totals.max(initial=0) < 1 << 32 else np.uint64).tobytes()


def unpack_totals(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, np.uint32 if len(data) == 4 * n else np.uint64).astype(np.float64)


def _chunks(docs: DataFrame) -> DataFrame:
    """(chunk, data): documents packed together, compressed as an Arrow stream."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                for part in held:
                    stream.write_batch(part)
            return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["data"])

        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                held.append(batch.slice(at, 250))
                size += held[-1].get_total_buffer_size() * held[-1].num_rows // max(1, batch.num_rows)
                if size >= CHUNK_BYTES:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()

    packed = docs.mapInArrow(pack, "data binary")
    return materialize(packed.select(F.monotonically_increasing_id().alias("chunk"), "data"), "model-chunks")


class _Tokens:
    """The tokens of a chunk: words and an end for each document, and the distinct words and pairs ("grams") among them."""

    def __init__(self, data: bytes, buckets: int):
        self.docs = pa.ipc.open_stream(data).read_all().combine_chunks()
        self.training = self.docs["training"].to_numpy()
        hashes, owners = [], []
        for begin, words in word_runs(self.docs["text"]):
            hashes.append(np.insert(words.hashes, words.first[1:], _END))
            owners.append(begin + np.repeat(np.arange(len(words.first) - 1), np.diff(words.first) + 1))
        token = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        self.owner = np.concatenate([*owners, np.zeros(0, np.int64)])
        before = np.concatenate([[_END], token[:-1]]).astype(np.uint64) if len(token) else token
        grams = np.concatenate([token & ~np.uint64(1), mix(before * np.uint64(3) + token) | np.uint64(1)])
        # Ordered by bucket, then by what is left of the hash. The last bit tells words from pairs.
        grams = (((grams >> np.uint64(40)) % np.uint64(buckets)) << np.uint64(40)) | (grams & _REST)
        self.grams, at = np.unique(grams, return_inverse=True)
        self.word, self.pair = at[: len(token)], at[len(token) :]
        self.ends = np.searchsorted(self.grams, np.arange(1, buckets + 1, dtype=np.uint64) << np.uint64(40))

    def training_counts(self) -> np.ndarray:
        learned = self.training[self.owner]
        return np.bincount(np.concatenate([self.word[learned], self.pair[learned]]), minlength=len(self.grams))

    def counted(self, totals: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token, with the totals of each bucket that has some of the chunk's grams: counts of it, of the token before it, and of the two together."""
        sizes = np.diff(self.ends, prepend=0)
        counts = np.concatenate([unpack_totals(t, n) for t, n in zip(totals, sizes[sizes > 0], strict=True)] + [np.zeros(0)])
        word = counts[self.word]
        ends = word[self.owner != np.append(self.owner[1:], -1)][:1]
        return word, np.concatenate([ends, word[:-1]]), counts[self.pair]


def _gram_counts(chunks: DataFrame, buckets: int) -> DataFrame:
    """(chunk, bucket, totals): corpus counts of each chunk's grams, in its order; and each bucket's words and tokens."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in _rows(batches):
            tokens = _Tokens(r["data"], buckets)
            counts = tokens.training_counts().astype(np.uint32)  # of one chunk
            rest, starts = tokens.grams & _REST, np.append(0, tokens.ends[:-1])
            # However many buckets there are, a chunk sends no more rows than it has grams.
            used = np.flatnonzero(tokens.ends > starts)
            parts = [slice(a, b) for a, b in zip(starts[used], tokens.ends[used], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r["chunk"]] * len(parts), pa.int64()),
                    pa.array(used.astype(np.int32)),
                    pa.array([rest[p].astype(np.uint32).tobytes() for p in parts], pa.binary()),
                    pa.array([(rest[p] >> np.uint64(32)).astype(np.uint8).tobytes() for p in parts], pa.binary()),
                    pa.array([counts[p].tobytes() for p in parts], pa.binary()),
                ],
                ["chunk", "bucket", "low", "high", "counts"],
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def added() -> pa.RecordBatch:
            low, high, counts = (np.frombuffer(b"".join(r[i] for r in held), t) for i, t in ((1, np.uint32), (2, np.uint8), (3, np.uint32)))
            grams, at = np.unique(low.astype(np.uint64) | (high.astype(np.uint64) << np.uint64(32)), return_inverse=True)
            totals = np.bincount(at, counts, len(grams))
            words = totals[(grams & np.uint64(1)) == 0]
            back, ends = totals[at], np.cumsum([len(r[2]) for r in held])
            first = [1] + [0] * (len(held) - 1)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([r[0] for r in held], pa.int64()),
                    pa.array([bucket] * len(held), pa.int32()),
                    pa.array([pack_totals(back[e - len(r[2]) : e]) for r, e in zip(held, ends, strict=True)], pa.binary()),
                    pa.array([int((words > 0).sum()) * f for f in first], pa.int64()),
                    pa.array([int(words.sum()) * f for f in first], pa.int64()),
                ],
                ["chunk", "bucket", "totals", "words", "tokens"],
            )

        bucket, held = None, []
        for r in _rows(batches):
            if r["bucket"] != bucket:
                if held:
                    yield added()
                bucket, held = r["bucket"], []
            held.append((r["chunk"], r["low"], r["high"], r["counts"]))
        if held:
            yield added()

    sent = chunks.mapInArrow(send, "chunk bigint, bucket int, low binary, high binary, counts binary")
    grouped = sent.repartition("bucket").sortWithinPartitions("bucket")
    return materialize(grouped.mapInArrow(add, "chunk bigint, bucket int, totals binary, words bigint, tokens bigint"), "model-counts")


def _level(context: np.ndarray) -> np.ndarray:
    """The bucket of a context's count: its power of two."""
    return np.log2(context + 1).astype(np.int64)


def _evidence(joined: DataFrame, buckets: int, tokens: int) -> list:
    """(level, pair, word, n): how often which probabilities meet, in quarters of a power of two; -999 for zero."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in _rows(batches):
            chunk = _Tokens(r["data"], buckets)
            learned = chunk.training[chunk.owner]
            word, context, pair = (np.maximum(c[learned] - 1, 0) for c in chunk.counted(r["totals"]))
            with np.errstate(divide="ignore"):
                logs = [np.log2(pair / np.maximum(context, 1)), np.log2(word / max(tokens - 1, 1))]
            cells = np.stack([_level(context), *(np.where(np.isfinite(x), np.round(4 * x), -999) for x in logs)], axis=1).astype(np.int64)
            cells, counts = np.unique(cells, axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, cells.T), pa.array(counts)], ["level", "pair", "word", "n"])

    cells = joined.mapInArrow(collect, "level bigint, pair bigint, word bigint, n bigint")
    return cells.groupBy("level", "pair", "word").agg(F.sum("n").alias("n")).collect()


def learn_weights(evidence: list, known_words: int, rounds: int = 50) -> np.ndarray:
    """Mixture weights (pair, word, equal share) for each level of the context's count, by expectation-maximisation."""
    weights = np.full((65, 3), [0.0, 0.9, 0.1])
    cells = np.array(evidence, float).reshape(-1, 4)
    for level in np.unique(cells[:, 0]).astype(int):
        _, pair, word, n = cells[cells[:, 0] == level].T
        shares = np.stack([np.where(x > -999, 2 ** (x / 4), 0) for x in (pair, word)] + [np.full(len(n), 1 / (known_words + 1))], axis=1)
        mixture = np.full(3, 1 / 3)
        for _ in range(rounds):
            parts = mixture * shares
            expected = n @ (parts / parts.sum(axis=1, keepdims=True)) + [0, 0, 0.5]  # never zero, for words not seen yet
            mixture = expected / expected.sum()
        weights[level] = mixture
    return weights


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Learn from the documents where ``training`` holds, and score all.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty. Tokens are
    runs of bytes other than white space, A-Z counting as a-z, and an end. Returns
    per row doc_id, training, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-0.1 shares of all tokens) and score, the model's
    log10 probability of the text.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    chunks = _chunks(docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("training"), "text"))
    buckets = 1 + chunks.count() // CHUNKS_PER_BUCKET
    counts = _gram_counts(chunks, buckets)
    known, tokens = counts.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    totals = counts.groupBy("chunk").agg(F.expr("transform(array_sort(collect_list(struct(bucket, totals))), x -> x.totals)").alias("totals"))
    first = chunks.agg(F.min_by("chunk", F.xxhash64("chunk"))).first()[0]  # so that the part is never empty
    part = (F.pmod(F.xxhash64("chunk"), F.lit(HELD_BACK)) == 0) | (F.col("chunk") == F.lit(first))
    weights = learn_weights(_evidence(chunks.where(part).join(totals.hint("merge"), "chunk"), buckets, tokens), known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in _rows(batches):
            chunk = _Tokens(r["data"], buckets)
            word, context, pair = chunk.counted(r["totals"])
            base = np.log10((word + 0.1) / (tokens + 0.1 * (known + 1)))
            shares = np.stack([pair / np.maximum(context, 1), word / max(tokens, 1), np.full(len(word), 1 / (known + 1))])
            model = np.log10((weights[_level(context)].T * shares).sum(axis=0))
            n = chunk.docs.num_rows
            sums = [np.bincount(chunk.owner, w, n) for w in (None, word > 0, base, model)]
            yield pa.RecordBatch.from_arrays(
                [
                    chunk.docs["doc_id"].combine_chunks(),
                    chunk.docs["training"].combine_chunks(),
                    *(pa.array(s.astype(np.int64)) for s in sums[:2]),
                    pa.array(np.full(n, tokens, np.int64)),
                    *map(pa.array, sums[2:]),
                ],
                ["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return chunks.join(totals.hint("merge"), "chunk").mapInArrow(
        score, f"doc_id {ids}, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model of nine tenths of them."""
    held_out = in_fold(F.col("doc_id"), 10, 0)
    scored = score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), *scored.columns[2:])
