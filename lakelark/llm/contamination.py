"""Benchmark items that occur in documents, found by SimHash windows.

A document is read in windows as long as a benchmark item.  A window's fingerprint has
64 bits, each the majority of that bit over the hashes of its five-word shingles.
Fingerprints are indexed by each of their eight bytes: two that differ in at most
``RADIUS`` bits have a byte that differs in at most two, so looking up all such bytes
misses none of them.  The exact similarity of the shingles, counted as often as they
occur, then decides.  Fingerprints are only worked out for windows with so many
shingles of the benchmark that they can reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelark.llm.text import ALNUM_BYTE, pieces, shingle_hashes, word_hashes
from lakelark.llm.word_cache import runs
from lakelark.sources.lake import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bits in which fingerprints may differ; at the threshold ten are expected, with a
#: standard deviation of three.
RADIUS = 23
#: Items, and bytes of their texts, that are searched for in one pass over the documents.
PASS_ITEMS = 20_000
PASS_BYTES = 64 << 20

_FOUND = "doc_id long, item_id long, first_word long, n_words long, similarity double"
_NEAR_BYTES = np.array([x for x in range(256) if x.bit_count() <= 2], np.uint8)


def fingerprints(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHash of each stretch of ``shingles``, as rows of eight bytes."""
    out = np.zeros((len(starts), 8), np.uint8)
    width = int((ends - starts).max(initial=1))
    step = max(1, (1 << 18) // width)
    for i in range(0, len(starts), step):
        first, end = starts[i:i + step, None], ends[i:i + step, None]
        at = first + np.arange(width)
        hashes = shingles[np.minimum(at, len(shingles) - 1)]
        bits = np.unpackbits(hashes.view(np.uint8).reshape(len(first), width, 8), axis=2)
        votes = (bits * (at < end)[:, :, None]).sum(1, dtype=np.int64)
        out[i:i + step] = np.packbits(2 * votes > end - first, axis=1)
    return out


class ItemIndex:
    """Benchmark items by number of shingles and by each byte of their fingerprints."""

    def __init__(self, ids: list[int], texts: list[bytes], similarity: float):
        words, counts = word_hashes(pa.array(texts, pa.binary()), ALNUM_BYTE)
        shingles, sizes = shingle_hashes(words, counts, SHINGLE_WORDS)
        ends = np.cumsum(sizes)
        full = np.flatnonzero(sizes)
        self.similarity = similarity
        self.ids = np.array(ids)[full]
        self.sets = [np.unique(shingles[ends[i] - sizes[i]:ends[i]], return_counts=True) for i in full]
        self.known = np.unique(shingles)
        self.sizes, size = np.unique(sizes[full], return_inverse=True)
        self.prints = fingerprints(shingles, (ends - sizes)[full], ends[full])
        keys = (size[:, None] * 8 + np.arange(8)) * 256 + self.prints
        order = np.argsort(keys, axis=None, kind="stable")
        self.keys, self.items = keys.ravel()[order], order // 8

    def windows(self, shingles: np.ndarray, counts: np.ndarray, size: int
                ) -> tuple[np.ndarray, np.ndarray]:
        """Windows of ``size`` shingles that could be similar enough to an item of that size."""
        ends = np.repeat(np.cumsum(counts), counts)
        starts = np.arange(len(shingles))
        ends = np.minimum(starts + size, ends)
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        hits = np.concatenate([[0], np.cumsum(self.known[at] == shingles)])
        least = self.similarity / (1 + self.similarity) * (ends - starts + size)
        able = hits[ends] - hits[starts] >= least - 1e-9
        return starts[able], ends[able]

    def near(self, prints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a window and an item of one size within the radius."""
        values = prints[:, :, None] ^ _NEAR_BYTES
        keys = ((size * 8 + np.arange(8)) * 256)[None, :, None] + values
        first = np.searchsorted(self.keys, keys.ravel())
        found = np.searchsorted(self.keys, keys.ravel(), "right") - first
        window = np.repeat(np.arange(keys.size) // (8 * len(_NEAR_BYTES)), found)
        pairs = np.unique(window * len(self.ids) + runs(self.items, first, found))
        window, item = np.divmod(pairs, len(self.ids))
        apart = np.bitwise_count(prints[window] ^ self.prints[item]).sum(1)
        return window[apart <= RADIUS], item[apart <= RADIUS]

    def likeness(self, window: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of a window's shingles and an item's."""
        theirs, weights = self.sets[item]
        own, counts = np.unique(window, return_counts=True)
        at = np.minimum(np.searchsorted(theirs, own), len(theirs) - 1)
        shared = int(np.minimum(counts, weights[at])[theirs[at] == own].sum())
        return shared / (len(window) + int(weights.sum()) - shared)


def _search(index: ItemIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words, counts = word_hashes(batch.column("text"), ALNUM_BYTE)
            shingles, counts = shingle_hashes(words, counts, SHINGLE_WORDS)
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            if len(index.ids) and len(shingles):
                at = np.minimum(np.searchsorted(index.known, shingles), len(index.known) - 1)
                hits = np.concatenate([[0], np.cumsum(index.known[at] == shingles)])
                ends = np.cumsum(counts)
                rows = np.flatnonzero(hits[ends] - hits[ends - counts]
                                      >= index.similarity * index.sizes[0] - 1e-9)
                shingles = runs(shingles, (ends - counts)[rows], counts[rows])
                begins = np.cumsum(counts[rows]) - counts[rows]
                for k, size in enumerate(index.sizes if len(shingles) else []):
                    first, end = index.windows(shingles, counts[rows], int(size))
                    for window, item in zip(*index.near(fingerprints(shingles, first, end), k)):
                        a, b = int(first[window]), int(end[window])
                        if (alike := index.likeness(shingles[a:b], item)) >= index.similarity - 1e-9:
                            row = int(np.searchsorted(begins, a, "right")) - 1
                            found = (alike, int(begins[row]) - a, b - a)
                            best[rows[row], item] = max(found, best.get((rows[row], item), found))
            keys = np.array(list(best), np.int64).reshape(-1, 2)
            alike, first, size = (np.array([v[i] for v in best.values()]) for i in range(3))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(keys[:, 0])), pa.array(index.ids[keys[:, 1]], pa.int64()),
                 pa.array(-first, pa.int64()), pa.array(size + SHINGLE_WORDS - 1, pa.int64()),
                 pa.array(alike, pa.float64())],
                ["doc_id", "item_id", "first_word", "n_words", "similarity"])
    return search


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold an item of ``benchmark`` (item_id, text), or nearly so.

    Returns per row of ``docs`` (doc_id, text) and item found in it: doc_id, item_id,
    and the place (first word from 0, number of words) and similarity of the most similar
    window, the first of equals.  Case, punctuation and symbols are ignored.  An item of
    fewer than five words is only found as a whole text.  Texts and items that are null
    or have no words match nothing.  A benchmark of any size is searched for, in as many
    passes over the documents as it takes.
    """
    lowered = F.coalesce(F.lower("text"), F.lit("")).cast("binary")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), lowered.alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"),
                             lowered.alias("text")).distinct()
    size = items.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("b")).first()
    passes = max(1, math.ceil(size.n / PASS_ITEMS), math.ceil(size.b / PASS_BYTES))
    of_pass = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))

    def one_pass(i: int) -> DataFrame:
        rows = items.where((of_pass == i) & F.col("item_id").isNotNull()).collect()
        index = ItemIndex([r.item_id for r in rows], [bytes(r.text) for r in rows], similarity)
        return docs.mapInArrow(_search(index), _FOUND)
    return reduce(DataFrame.union, map(one_pass, range(passes)))


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Items of ``benchmark`` in all ``documents``."""
    return find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
