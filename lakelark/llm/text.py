"""Words and shingles of whole texts as 64-bit hashes, a batch of texts at a time.

A word is a run of bytes other than blank, tab, newline, vertical tab, form
feed and carriage return; A-Z count as a-z.  A word's hash is a polynomial in
its bytes modulo 2**64, so one pass of array arithmetic hashes every word of a
batch, and equal words hash alike on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BLANKS = b" \t\n\v\f\r"

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[list(BLANKS)] = False
#: Bytes that part words when punctuation and symbols are ignored too.
ALNUM_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    lower = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
    return mix(lower.astype(np.uint64) + np.uint64(1))


_VALUE = _byte_values()
_EXACT_VALUE = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))
_powers: dict[str, np.ndarray] = {}


def _power(kind: str, base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0..n-1 modulo 2**64, kept for later batches."""
    if kind not in _powers or len(_powers[kind]) < n:
        steps = np.full(max(n, BATCH_BYTES), base % 2**64, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:n]


def text_bytes(column: str = "text") -> Column:
    """A text column as bytes for :func:`word_hashes`; null is the empty text."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one row.

    Workers live on after a task, so what its batches took is given back at the end.
    """
    for batch in batches:
        sizes = np.cumsum(np.diff(_offsets(batch.column(column))))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end
    batch = None
    pa.default_memory_pool().release_unused()


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    if not len(column):
        return np.zeros(1, np.int64)
    raw = np.frombuffer(column.buffers()[1], kind)
    return raw[column.offset:column.offset + len(column) + 1].astype(np.int64)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, and where each row starts (and the end)."""
    offsets = _offsets(column)
    data = column.buffers()[2]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array, word_byte: np.ndarray = _WORD_BYTE
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the rows in order, and how many words each row has."""
    data, offsets = flat_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(column), np.int64)
    inside = word_byte[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    rows = offsets[:-1][np.diff(offsets) > 0]
    first[rows] = inside[rows]
    starts = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    terms = _VALUE[data] * _power("up", BASE, len(data))
    terms[~inside] = 0
    inverse = pow(BASE, -1, 2**64)
    hashes = np.add.reduceat(terms, starts) * _power("down", inverse, len(data))[starts]
    return mix(hashes), counts


def span_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the stretches of ``data`` from each start to the next, case and all."""
    terms = _EXACT_VALUE[data] * _power("up", BASE, len(data))
    inverse = pow(BASE, -1, 2**64)
    return mix(np.add.reduceat(terms, starts) * _power("down", inverse, len(data))[starts])


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int = 5
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and how many runs each row has.

    A row with fewer words, but at least one, has its whole sequence as its
    only shingle.
    """
    ends = np.cumsum(counts)
    begins = ends - counts
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    factor = [np.uint64(pow(BASE, j + 2, 2**64)) for j in range(size)]
    total = np.zeros(len(words), np.uint64)
    for j in range(size):
        total += padded[j:j + len(words)] * factor[j]
    keep = np.ones(len(words), bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    for j in range(1, size):
        row = counts >= j
        keep[ends[row] - j] = False
    for row in short:
        begin, end = begins[row], ends[row]
        keep[begin] = True
        own = words[begin:end] * np.array(factor[:end - begin], np.uint64)
        total[begin] = own.sum(dtype=np.uint64)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(total[keep]), runs
