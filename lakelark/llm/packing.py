"""Best-fit packing of documents into sequences of a fixed number of tokens.

Documents longer than a sequence are cut; pieces and the gaps of open sequences are then
matched in sweeps from the longest pieces down.  A sweep takes all pieces of one length
at once: ordered by rank, they go to the gaps that exceed them least, gap after gap in
order of size and sequence, which leaves no two pieces in one place.  The gaps are
updated and the sweep goes on until the length is used up; what no gap holds opens new
sequences.

Pieces of one length and gaps of one size are alike, so a sweep moves ranges of ranks,
and its work depends on the sequence length, not on the corpus.  Ranks are given
where the pieces lie: each partition numbers its own, and one count for each partition
and length says where they begin.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelark.llm.storage import stored
from lakelark.llm.text import pieces, text_bytes
from lakelark.llm.word_cache import token_ids, with_end
from lakelark.session import new_work_dir
from lakelark.sources.lake import read_table

SEQUENCE_TOKENS = 1024
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

_PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long")
_PACKED = ("doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, "
           "`offset` long")


def cut_documents(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, piece, start and length of every piece; only a first piece may be shorter."""
    count = -(-sizes // longest)
    doc = np.repeat(np.arange(len(sizes)), count)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    first = (sizes - (count - 1) * longest)[doc]
    start = np.where(piece == 0, 0, first + (piece - 1) * longest)
    return doc, piece, start, np.where(piece == 0, first, longest)


def ranks_within(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Rank of each piece among those of its length; ``seen`` counts earlier ones and is updated."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=len(seen))
    rank = np.empty(len(lengths), np.int64)
    begins = np.cumsum(counts) - counts
    rank[order] = np.arange(len(lengths)) - begins[lengths[order]]
    rank += seen[lengths]
    seen += counts
    return rank


def _cut(tokenizer: str, end: int, longest: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(longest + 1, np.int64)
        for batch in pieces(batches):
            ids, sizes = with_end(*token_ids(tokenizer)(batch.column("text")), end)
            data = memoryview(ids.astype("<u4")).cast("B")
            doc, piece, start, length = cut_documents(sizes, longest)
            at = ((np.cumsum(sizes) - sizes)[doc] + start) * 4
            crc = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(doc)), "piece": piece.astype(np.int32),
                "start": start, "length": length, "ids_crc32": pa.array(crc, pa.int64()),
                "part": np.full(len(doc), part, np.int32), "nth": ranks_within(length, seen)})
    return cut


def best_fit(counts: dict[int, int], longest: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places for ``counts[length]`` pieces of each length, as ranges of ranks.

    Gives per length the first rank, first sequence and offset of each range; the
    sequences of a range follow each other.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    places, opened = {}, 0
    for length in sorted(counts, reverse=True):
        rank, left, ranges = 0, counts[length], []
        gap = length
        while left:
            while gap <= longest and not gaps[gap]:
                gap += 1
            if gap > longest:
                new = -(-left // (longest // length))
                gaps[longest].append((opened, new))
                opened += new
                gap = longest
            sequence, there = gaps[gap].pop()
            taken = min(left, there)
            if taken < there:
                gaps[gap].append((sequence + taken, there - taken))
            gaps[gap - length].append((sequence, taken))
            ranges.append((rank, sequence, longest - gap))
            rank, left = rank + taken, left - taken
            gap = max(length, min(gap, gap - length))
        places[length] = tuple(np.array(ranges, np.int64).T)
    return places


def _place(places: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.zeros((2, len(rank)), np.int64)
            order = np.argsort(length, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
                first, sequences, offsets = places[int(length[rows[0]])]
                at = np.searchsorted(first, rank[rows], "right") - 1
                sequence[rows] = sequences[at] + rank[rows] - first[at]
                offset[rows] = offsets[at]
            kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(sequence), pa.array(offset)],
                [*kept, "sequence_id", "offset"])
    return place


def pack_documents(docs: DataFrame, tokenizer: str, longest: int = SEQUENCE_TOKENS,
                   end: int = END_ID) -> DataFrame:
    """Pack the token ids of every text of ``docs`` (doc_id, text) into sequences.

    ``tokenizer`` is a file that every executor can open; ``end`` follows each text.
    Returns per piece: doc_id, piece, start (the document's ids before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers), sequence_id and
    offset (its place there).  Sequences have no gaps before their last piece.  A null or
    empty text is its end id alone; repeated rows are packed as often as they occur; an
    empty table gives no rows.
    """
    path = new_work_dir(docs.sparkSession, "packing")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    cut = stored(rows.mapInArrow(_cut(tokenizer, end, longest), _PIECES), f"{path}/pieces")
    counts = stored(cut.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), f"{path}/counts")
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return (cut.join(begins, ["part", "length"]).withColumn("rank", F.col("first") + F.col("nth"))
            .mapInArrow(_place(best_fit(totals, longest)), _PACKED))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` in sequences; ``TOKENIZER_DIR`` names the tokenizer's folder."""
    return pack_documents(read_table(spark, root, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
