"""Ranked search for words over an index in shards, by Block-Max MaxScore.

Texts are dealt into shards of about ``SHARD_BYTES``.  A shard has one posting list for
each term: document numbers, as steps of variable length, and how often each holds the
term.  Shorter documents have lower numbers, so the documents of a block are about
equally long, and its greatest frequency and least length give a close bound on what
any of them can score.

A search goes through the shards and keeps the best documents of each query.  The lowest of
their scores is the score to beat.  Terms whose greatest scores add up to less can't
lift a document over it alone: only the other, essential lists are read for candidates.
The remaining lists are then asked about these candidates, and a block is only
decompressed for candidates that its bound leaves a chance.  At last the best documents
of all tasks are merged.

The score is BM25 in whole numbers, so equal documents score alike everywhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelark.llm.storage import stored
from lakelark.llm.text import ALNUM_BYTE, pieces, text_bytes, word_hashes
from lakelark.llm.word_cache import runs
from lakelark.operators.ranking import top_k_per_group
from lakelark.session import new_work_dir
from lakelark.sources.lake import read_table

SHARD_BYTES = 8 << 20
BLOCK = 128
#: Weight of a document's length, in hundredths.
LENGTH_PERCENT = 75
#: Queries, and bytes of their texts, that are answered in one pass over the index.
PASS_QUERIES = 20_000
PASS_BYTES = 4 << 20

#: A shard's first row has no term; it holds ids and lengths of the documents.
_INDEX = "shard long, term long, n_docs int, n_terms long, blocks binary, postings binary"
_BEST = "query int, doc_id long, score long"


def pack_numbers(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in bytes of seven bits, the last of each below 128, and where each number ends."""
    sizes = np.ones(len(numbers), np.int64)
    for bits in range(7, 35, 7):
        sizes += numbers >> bits > 0
    ends = np.cumsum(sizes)
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    for j in range(int(sizes.max(initial=0))):
        has = sizes > j
        more = np.where(sizes[has] > j + 1, 128, 0)
        out[ends[has] - sizes[has] + j] = numbers[has] >> 7 * j & 127 | more
    return out, ends


def unpack_numbers(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data < 128) + 1
    starts = np.concatenate([[0], ends[:-1]])
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _shard(number: int, ids: np.ndarray, counts: np.ndarray, terms: np.ndarray) -> pa.RecordBatch:
    """Rows of one shard from its documents' ids and numbers of terms, and all terms in order."""
    order = np.argsort(counts, kind="stable")
    nth = np.empty(len(order), np.int64)
    nth[order] = np.arange(len(order))
    ids, lengths = ids[order], counts[order]
    known, term = np.unique(terms, return_inverse=True)
    keys, often = np.unique(term * len(ids) + np.repeat(nth, counts), return_counts=True)
    term, doc = np.divmod(keys, len(ids))
    sizes = np.bincount(term, minlength=len(known))
    first = np.cumsum(sizes) - sizes
    in_list = np.arange(len(term)) - np.repeat(first, sizes)
    steps = np.where(in_list == 0, doc + 1, np.diff(doc, prepend=0))

    starts = np.flatnonzero(in_list % BLOCK == 0)
    per_block = np.diff(starts, append=len(term))
    numbers = np.empty(2 * len(term), np.int64)
    at = np.arange(len(term)) + np.repeat(starts, per_block)
    numbers[at], numbers[at + np.repeat(per_block, per_block)] = steps, often - 1
    data, ends = pack_numbers(numbers)
    blocks = np.empty((len(starts), 4), np.int32)
    list_ends = np.cumsum(sizes)
    if len(starts):
        last = starts + per_block - 1
        block_ends = ends[2 * (last + 1) - 1]
        before = np.where(first > 0, ends[2 * first - 1], 0)
        blocks[:] = np.stack([doc[last], np.maximum.reduceat(often, starts), lengths[doc[starts]],
                              block_ends - before[term[starts]]], 1)
    n_blocks = np.cumsum(-(-sizes // BLOCK))
    head = _binary(np.concatenate([lengths.astype("<i4").view(np.uint8), blocks.view(np.uint8).ravel()]),
                   np.concatenate([[4 * len(ids)], 4 * len(ids) + 16 * n_blocks]))
    tail = _binary(np.concatenate([ids.astype("<i8").view(np.uint8), data]),
                   np.concatenate([[8 * len(ids)], 8 * len(ids) + ends[2 * list_ends - 1]]))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(known) + 1, number)),
         pa.array(np.concatenate([[0], known.view(np.int64)]), mask=np.arange(len(known) + 1) == 0),
         pa.array(np.concatenate([[len(ids)], sizes]).astype(np.int32)),
         pa.array(np.concatenate([[len(terms)], np.zeros(len(known), np.int64)])), head, tail],
        ["shard", "term", "n_docs", "n_terms", "blocks", "postings"])


def _index(shard_bytes: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0
        for batch in pieces(batches):
            terms, counts = word_hashes(batch.column("text"), ALNUM_BYTE)
            full = counts > 0
            held.append((batch.column("doc_id").to_numpy()[full], counts[full], terms))
            size += batch.column("text").nbytes
            if size >= shard_bytes:
                yield _shard(number, *map(np.concatenate, zip(*held)))
                number, size = number + 1, 0
                held.clear()
        if held:
            yield _shard(number, *map(np.concatenate, zip(*held)))
    return index


def impact(often: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds for each unit of its weight, from its frequency and the document's length measure."""
    return 1_000_000_000 * often // (1000 * often + 8 * length)


def term_weight(n_docs: int, with_term: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * with_term + 1)))


class _PostingList:
    """One term's postings in a shard; scores are for each unit of the term's weight."""

    def __init__(self, n: int, blocks: bytes, postings: bytes, shard: _LoadedShard):
        self.n, self._shard = n, shard
        self.last, self._often, shortest, self._end = np.frombuffer(blocks, "<i4").reshape(-1, 4).T.astype(np.int64)
        self._data = np.frombuffer(postings, np.uint8)
        self.bounds = impact(self._often, shard.measure(shortest))
        self.bound = int(self.bounds.max())
        self._all: tuple[np.ndarray, np.ndarray] | None = None

    def read(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of some blocks, or of all."""
        if self._all is None:
            chosen = np.arange(len(self.last)) if blocks is None else blocks
            begins = np.where(chosen > 0, self._end[chosen - 1], 0)
            numbers = unpack_numbers(runs(self._data, begins, self._end[chosen] - begins))
            sizes = np.minimum(BLOCK, self.n - chosen * BLOCK)
            starts = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(starts, sizes)
            steps, often = numbers[at], numbers[at + np.repeat(sizes, sizes)] + 1
            docs = np.cumsum(steps)
            base = np.where(chosen > 0, self.last[chosen - 1], -1)
            docs += np.repeat(base - (docs[starts] - steps[starts]), sizes)
            found = docs, impact(often, self._shard.lengths[docs])
            if blocks is not None:
                return found
            self._all = found
        return self._all


class _LoadedShard:
    """Documents of a shard and those posting lists that the queries ask for."""

    def __init__(self, ids: bytes, lengths: bytes, n_docs: int, n_terms: int):
        self.ids = np.frombuffer(ids, "<i8")
        self._n_docs, self._n_terms = n_docs, n_terms
        self.lengths = self.measure(np.frombuffer(lengths, "<i4"))
        self.lists: dict[int, _PostingList] = {}

    def measure(self, n: np.ndarray) -> np.ndarray:
        """Length compared with the mean; in Python's whole numbers, as the product can pass 64 bits."""
        of = LENGTH_PERCENT * n.astype(object) * self._n_docs // self._n_terms
        return (100 - LENGTH_PERCENT + of).astype(np.int64)

    def best(self, terms: list[tuple[int, int]], to_beat: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``to_beat`` for terms with their weights, and their scores."""
        lists = sorted(((w * found.bound, w, found) for t, w in terms if (found := self.lists.get(t))),
                       key=lambda x: x[0])
        reach = np.cumsum([0] + [x[0] for x in lists])
        others = int(np.searchsorted(reach, max(to_beat, 1), "left")) - 1
        total = np.zeros(len(self.ids), np.int64)
        for _, weight, found in lists[others:]:
            docs, scores = found.read()
            total[docs] += weight * scores
        docs = np.flatnonzero(total)
        for i in range(others - 1, -1, -1):
            docs = docs[total[docs] + reach[i + 1] >= to_beat]
            _, weight, found = lists[i]
            block = np.searchsorted(found.last, docs)
            inside = block < len(found.last)
            bound = np.zeros(len(docs), np.int64)
            bound[inside] = weight * found.bounds[block[inside]]
            able = total[docs] + bound + reach[i] >= to_beat
            docs, block = docs[able], block[able & inside]
            if len(block):
                listed, scores = found.read(np.unique(block))
                at = np.minimum(np.searchsorted(listed, docs), len(listed) - 1)
                total[docs] += np.where(listed[at] == docs, weight * scores[at], 0)
        docs = docs[total[docs] >= max(to_beat, 1)]
        return docs, total[docs]


def _search(queries: list[list[tuple[int, int]]], k: int, n_docs: int, n_terms: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

        def add(shard: _LoadedShard) -> None:
            for i, terms in enumerate(queries):
                ids, scores = best[i]
                docs, more = shard.best(terms, int(scores[-1]) if len(scores) == k else 0)
                if len(docs):
                    ids, scores = np.concatenate([ids, shard.ids[docs]]), np.concatenate([scores, more])
                    top = np.lexsort((ids, -scores))[:k]
                    best[i] = ids[top], scores[top]

        shard = None
        for batch in batches:
            for term, n, blocks, postings in zip(*(batch.column(c).to_pylist()
                                                   for c in ("term", "n_docs", "blocks", "postings"))):
                if term is None:
                    if shard is not None:
                        add(shard)
                    shard = _LoadedShard(postings, blocks, n_docs, n_terms)
                else:
                    shard.lists[term] = _PostingList(n, blocks, postings, shard)
        if shard is not None:
            add(shard)
        found = [len(ids) for ids, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best), dtype=np.int32), found)),
             *(pa.array(np.concatenate([b[j] for b in best] or [np.zeros(0, np.int64)])) for j in range(2))],
            ["query", "doc_id", "score"])
    return search


class LexicalIndex:
    """Index of the terms of ``docs`` (doc_id, text), written once to shared storage.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z
    count as a-z.  Texts without terms and rows without a doc_id are left out; a repeated
    row is a document of its own.  A very long text has a shard to itself.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"),
                                                              text_bytes().alias("text"))
        self._rows = stored(rows.mapInArrow(_index(shard_bytes), _INDEX),
                            f"{new_work_dir(docs.sparkSession, 'lexical-index')}/shards")

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """The ``k`` documents with the highest scores for each of ``queries`` (item_id, text).

        Returns item_id, rank (from 1), doc_id and score; equal scores rank by doc_id, and
        documents without any of the query's terms have none.  A term counts as often as
        the query repeats it.  Queries equal in both columns are answered once; null texts,
        and texts without terms, find nothing.  An empty index or no queries give no rows.
        Any number of queries is answered, in as many passes over the index as it takes.
        """
        items = queries.select(F.col("item_id").cast("long").alias("item_id"), text_bytes().alias("text")).distinct()
        size = items.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("b")).first()
        passes = max(1, math.ceil(size.n / PASS_QUERIES), math.ceil(size.b / PASS_BYTES))
        whole = self._rows.where("term is null").agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
        of_pass = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
        return reduce(DataFrame.union, (self._one_pass(items.where(of_pass == i), k, whole.docs or 0, whole.terms or 0)
                                        for i in range(passes)))

    def _one_pass(self, items: DataFrame, k: int, n_docs: int, n_terms: int) -> DataFrame:
        spark = items.sparkSession
        rows = items.collect()
        terms, counts = word_hashes(pa.array([bytes(r.text) for r in rows], pa.binary()), ALNUM_BYTE)
        asked = [np.unique(x, return_counts=True) for x in np.split(terms.view(np.int64), np.cumsum(counts)[:-1])]
        wanted = spark.createDataFrame([(int(t),) for t in np.unique(terms.view(np.int64))], "term long")
        lists = self._rows.join(F.broadcast(wanted), "term", "left_semi")
        weight = {r.term: term_weight(n_docs, r.n)
                  for r in lists.groupBy("term").agg(F.sum("n_docs").alias("n")).collect()}
        weighted = [[(t, weight[t] * n) for t, n in zip(*(x.tolist() for x in q)) if weight.get(t, 0) > 0] for q in asked]
        found = (lists.select(self._rows.columns).unionByName(self._rows.where("term is null")).repartition("shard")
                 .sortWithinPartitions("shard", F.col("term").asc_nulls_first())
                 .mapInArrow(_search(weighted, k, n_docs, n_terms), _BEST))
        ranked = top_k_per_group(found, ["query"], [F.desc("score"), F.col("doc_id")], k, salt_col=F.col("doc_id"))
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], "query int, item_id long")
        return ranked.join(F.broadcast(names), "query").select("item_id", F.col("rank").cast("int").alias("rank"),
                                                               "doc_id", "score")


def benchmark_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The ten best of all ``documents`` for each item of ``benchmark``."""
    return LexicalIndex(read_table(spark, root, "documents")).search(read_table(spark, root, "benchmark"), 10)
