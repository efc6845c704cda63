"""Quality scores of texts by a factorisation machine.

A text is described by its words, hashed into buckets, by statistics of its structure and
by metadata.  The machine weighs each of these features, and each pair of them by the
product of two short vectors, one per feature.  The sum over all pairs is half the square
of the summed vectors less the sum of their squares, so a text is scored in time
proportional to its features, not to their pairs.

The machine is fitted to a bounded sample of labelled texts; it then scores any number of
texts where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelark.llm.text import BLANKS, flat_bytes, pieces, text_bytes, word_hashes
from lakelark.sources.lake import read_table

#: Labelled texts that the machine is fitted to at most.
SAMPLE_TEXTS = 8192
#: Buckets of words and of metadata values; bins of each structure statistic.
WORD_BUCKETS = 1 << 16
METADATA_BUCKETS = 1 << 10
BINS = 16
#: Numbers in a feature's vector.
FACTORS = 8
PASSES = 12
BATCH_TEXTS = 256
STEP = 0.1
SHRINK = 1e-4
#: Texts with at least this score count as good.
GOOD_FROM = 0.3

_LETTERS = {"upper": range(65, 91), "digit": range(48, 58), "beyond_ascii": range(128, 256), "line": b"\n",
            "symbol": [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"!?()-"],
            "mark": b"!?"}
_KINDS = np.zeros((len(_LETTERS), 256), bool)
for _i, _members in enumerate(_LETTERS.values()):
    _KINDS[_i, list(_members)] = True
_BLANK = np.zeros(256, bool)
_BLANK[list(BLANKS)] = True
_STATISTICS = len(_LETTERS) + 3
FEATURES = WORD_BUCKETS + _STATISTICS * BINS + METADATA_BUCKETS


@dataclass
class Features:
    """Features of several texts: where each text's begin, which ones, and their values."""

    starts: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def rows(self, first: int, end: int) -> Features:
        a = self.starts[first]
        b = self.starts[end] if end < len(self) else len(self.index)
        return Features(self.starts[first:end] - a, self.index[a:b], self.value[a:b])


def _statistics(column: pa.Array, counts: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Bin of each structure statistic (columns) of each text (rows)."""
    data, offsets = flat_bytes(column)
    share = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets]) / np.maximum(np.diff(offsets), 1)
    shares = [np.sqrt(share(kind[data])) for kind in _KINDS]
    in_words = (1 - share(_BLANK[data])) * np.diff(offsets)
    shares.append(np.minimum(in_words / np.maximum(counts, 1) / 16, 1))
    shares.append(distinct / np.maximum(counts, 1))
    shares.append(np.minimum(np.log2(counts + 1) / BINS, 1))
    return np.minimum(np.stack(shares, 1) * BINS, BINS - 1).astype(np.int64)


def describe(texts: pa.Array, metadata: pa.Array) -> Features:
    """Features of texts (bytes) with the hashes of their metadata values (lists of equal length)."""
    words, counts = word_hashes(texts)
    row = np.repeat(np.arange(len(texts)), counts)
    keys, often = np.unique(row * WORD_BUCKETS + (words >> np.uint64(48)).astype(np.int64), return_counts=True)
    row, bucket = np.divmod(keys, WORD_BUCKETS)
    value = np.sqrt(often / counts[row])

    distinct = np.bincount(row, minlength=len(texts))
    more = _statistics(texts, counts, distinct) + WORD_BUCKETS + np.arange(_STATISTICS) * BINS
    hashes = metadata.flatten().to_numpy().reshape(len(texts), -1)
    more = np.concatenate([more, hashes % METADATA_BUCKETS + FEATURES - METADATA_BUCKETS], 1)
    sizes = distinct + more.shape[1]
    starts = np.cumsum(sizes) - sizes
    index, values = np.empty(sizes.sum(), np.int64), np.empty(sizes.sum(), np.float32)
    own = starts[:, None] + np.arange(more.shape[1])
    index[own], values[own] = more, 1 / np.sqrt(more.shape[1])
    at = np.arange(len(row)) + (row + 1) * more.shape[1]
    index[at], values[at] = bucket, value
    return Features(starts, index, values)


class FactorisationMachine:
    """Weight and vector of each feature, both 0 for features that were never seen."""

    def __init__(self, seed: int = 0):
        self.bias = 0.0
        self.weight = np.zeros(FEATURES, np.float32)
        self.vector = np.random.default_rng(seed).normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32)

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = self.vector[x.index] * x.value[:, None]
        summed = np.add.reduceat(vectors, x.starts)
        pairs = (summed**2 - np.add.reduceat(vectors**2, x.starts)).sum(1) / 2
        return self.bias + np.add.reduceat(self.weight[x.index] * x.value, x.starts) + pairs, summed, vectors

    def score(self, x: Features) -> np.ndarray:
        """Chance of each text to be good."""
        return 1 / (1 + np.exp(-self._sums(x)[0].astype(np.float64))) if len(x) else np.zeros(0)

    def fit(self, x: Features, good: np.ndarray) -> None:
        """Lower the logistic loss on labelled texts, with steps that shrink where a weight has moved much."""
        seen = np.zeros(FEATURES, bool)
        seen[x.index] = True
        self.vector[~seen] = 0
        moved = [np.full(1, 1e-6), np.full(FEATURES, 1e-6), np.full((FEATURES, FACTORS), 1e-6)]
        for _ in range(PASSES):
            for first in range(0, len(x), BATCH_TEXTS):
                part = x.rows(first, min(first + BATCH_TEXTS, len(x)))
                logit, summed, vectors = self._sums(part)
                wrong = (1 / (1 + np.exp(-logit)) - good[first:first + BATCH_TEXTS]) / len(part)
                row = np.repeat(np.arange(len(part)), np.diff(part.starts, append=len(part.index)))
                pull = wrong[row] * part.value
                used, place = np.unique(part.index, return_inverse=True)
                each = pull[:, None] * (summed[row] - vectors)
                slope = np.stack([np.bincount(place, each[:, f], len(used)) for f in range(FACTORS)], 1)
                self.bias -= float(self._step(moved[0], np.zeros(1, int), np.array([wrong.sum()]))[0])
                self.weight[used] -= self._step(moved[1], used, np.bincount(place, pull, len(used)) + SHRINK * self.weight[used])
                self.vector[used] -= self._step(moved[2], used, slope + SHRINK * self.vector[used])

    @staticmethod
    def _step(moved: np.ndarray, at: np.ndarray, slope: np.ndarray) -> np.ndarray:
        moved[at] += slope**2
        return STEP * slope / np.sqrt(moved[at])


def _described(docs: DataFrame, metadata: Sequence[Column], *more: str | Column) -> DataFrame:
    hashes = F.array(*[F.pmod(F.xxhash64(F.lit(i), m), F.lit(METADATA_BUCKETS)) for i, m in enumerate(metadata)])
    return docs.select(*more, text_bytes().alias("text"), hashes.cast("array<long>").alias("metadata"))


def fit_machine(docs: DataFrame, labels: DataFrame, metadata: Sequence[Column] = (),
                sample_texts: int = SAMPLE_TEXTS) -> FactorisationMachine:
    """Fit a machine to the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, good) marks with 0 or 1.

    At most ``sample_texts`` labelled ids take part, those whose hashes are lowest, with their
    whole texts; ids with a null label or without a text row don't count.  Without any
    labelled text every score is 0.5.
    """
    chosen = (labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.max("good").alias("good"))
              .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts))
    rows = docs.select("doc_id", "text", *[m.alias(f"metadata_{i}") for i, m in enumerate(metadata)])
    sample = rows.join(F.broadcast(chosen), "doc_id")
    names = [F.col(f"metadata_{i}") for i in range(len(metadata))]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            x = describe(batch.column("text"), batch.column("metadata"))
            parts = [x.rows(i, i + 1) for i in range(len(x))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("good"),
                 pa.array([p.index.astype("<i4").tobytes() for p in parts], pa.binary()),
                 pa.array([p.value.astype("<f4").tobytes() for p in parts], pa.binary())],
                ["doc_id", "good", "index", "value"])

    described = _described(sample, names, "doc_id", F.col("good").cast("double").alias("good"))
    found = described.mapInArrow(features, "doc_id long, good double, index binary, value binary").toArrow()
    machine = FactorisationMachine()
    if not found.num_rows:
        machine.vector[:] = 0
        return machine
    found = found.sort_by([("doc_id", "ascending"), ("index", "ascending")])
    found = found.take(pa.array(np.random.default_rng(0).permutation(found.num_rows)))
    index = [np.frombuffer(i, "<i4") for i in found.column("index").to_pylist()]
    value = [np.frombuffer(v, "<f4") for v in found.column("value").to_pylist()]
    sizes = np.array([len(i) for i in index])
    machine.fit(Features(np.cumsum(sizes) - sizes, np.concatenate(index), np.concatenate(value)),
                found.column("good").to_numpy())
    return machine


def score_quality(docs: DataFrame, machine: FactorisationMachine, metadata: Sequence[Column] = ()) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text): doc_id and score, the chance from 0 to 1 that it is good.

    ``metadata`` are the columns that the machine was fitted with.  A null text is scored as
    an empty one, by its structure and metadata alone; repeated rows score alike; an empty
    table gives no rows.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            scores = machine.score(describe(batch.column("text"), batch.column("metadata")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    rows = _described(docs.withColumn("doc_id", F.col("doc_id").cast("long")), metadata, "doc_id")
    return rows.mapInArrow(score, "doc_id long, score double")


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all ``documents``, learnt from labelled ones of four fifths chosen by id."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").alias("good"))
    size = [F.floor(F.log2(F.col("n_chars") + 1))]
    scored = score_quality(docs, fit_machine(docs, labels, size), size)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
