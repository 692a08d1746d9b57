"""Hashes of the words of many texts at once.

The functions work on the byte buffers of an Arrow text column, so a batch of
documents costs a few array passes instead of a Python loop over its words. A
word's hash is a polynomial over its bytes, mixed; equal words have equal hashes
in every task and on every machine.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes between runs of letters: every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit (SplitMix64's finalizer)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _byte_codes()
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i up to n, kept and grown with the longest text seen."""
    global _powers
    if len(_powers[0]) <= n:
        both = []
        for base in (_BASE, _INVERSE):
            steps = np.full(max(n + 1, 1 << 20), base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(both)
    return _powers


class Words:
    """The words of a run of texts: ``hashes`` in order, and where each text's words begin.

    ``first`` has one entry more than there are texts, so text ``i`` has the
    words ``first[i]:first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: bytes):
        between = np.zeros(256, bool)
        between[list(separators)] = True
        inside = ~between[data]
        n = len(data)
        fresh = np.zeros(n + 1, bool)  # a text begins here, so no word runs across
        fresh[offsets] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | fresh[1:n]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | fresh[1:n]
        self.starts = np.flatnonzero(starts)
        self.ends = np.flatnonzero(ends) + 1
        powers, self._inverse = _power_tables(n)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[data] * powers[:n], out=self._sums[1:])
        self.hashes = self.spans(self.ends)
        self.first = np.searchsorted(self.starts, offsets)

    def spans(self, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each word's start to the given ends."""
        return mix((self._sums[ends] - self._sums[self.starts]) * self._inverse[self.starts])

    def prefixes(self, length: int) -> np.ndarray:
        """Hashes of each word's first bytes, or of the whole word if it is shorter."""
        return self.spans(np.minimum(self.starts + length, self.ends))


def text_runs(texts: pa.Array, run_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split an Arrow text column into runs of about ``run_bytes``.

    Yields the index of a run's first text, the run's bytes, and the offsets of
    its texts in them. Nulls are empty texts. A text is never split.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + run_bytes, "right")) - 1
        end = min(max(end, begin + 1), len(texts))
        yield begin, data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin]
        begin = end


def word_runs(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Iterator[tuple[int, Words]]:
    """The words of an Arrow text column, run by run: (index of the first text, Words).

    A-Z count as a-z; other letters are compared as they are.
    """
    for begin, data, offsets in text_runs(texts):
        yield begin, Words(data, offsets, separators)


def join_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive hashes; order matters."""
    n = max(0, len(hashes) - width + 1)
    joined = np.full(n, width, np.uint64)
    for i in range(width):
        joined = mix(joined * _BASE + hashes[i : i + n])
    return joined


def shingles(words: Words, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, sorted.

    A text of fewer words has its whole sequence as its one shingle, an empty
    one has none.
    """
    joined = join_hashes(words.hashes, width)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= width:
            sets.append(np.unique(joined[a : b - width + 1]))
        else:
            sets.append(join_hashes(words.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return sets
