"""Token ids of a corpus in compact binary files, and back.

Ids are replaced by their rank of frequency in their block, so the common ones are
small, and written in one to four bytes each.  The lengths stand apart in control
bytes, two bits for each of four ids, so a block is decoded by looking up its control
bytes in a table that says which of 16 bytes are there.  A block holds its own ranking
and reads without any other.  Blocks are rows of Parquet files, which every store that
Spark reaches can hold.
"""

from __future__ import annotations

import os
import zlib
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

TOKENIZER = "word_bpe_49k.json"
END_ID = 2

_FILE = ("part int, start long, n_tokens long, doc_ids array<long>, sizes binary, ranking binary, "
         "control binary, data binary")
_SEQUENCES = "doc_id long, part int, start long, ids binary"

_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3
#: Which of the 16 bytes of four ids a control byte says are there.
_PRESENT = (np.arange(4) <= _LENGTHS[:, :, None]).reshape(256, 16)


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranking (ids by falling frequency), control bytes and data bytes of a block."""
    counts = np.bincount(ids)
    ranking = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[ranking] = np.arange(len(ranking))
    ranks = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    ranks[:len(ids)] = rank[ids]
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = (more.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return ranking.astype("<u4"), control, ranks.view(np.uint8).reshape(-1, 16)[_PRESENT[control]]


def decode_ids(ranking: np.ndarray, control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`encode_ids` was given."""
    ranks = np.zeros((len(control), 16), np.uint8)
    ranks[_PRESENT[control]] = data
    return ranking[ranks.view("<u4").ravel()[:n]]


def _write(tokenizer: str, end: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in pieces(batches):
            ids, sizes = with_end(*token_ids(tokenizer)(batch.column("text")), end)
            ranking, control, data = encode_ids(ids)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "start": [start], "n_tokens": [len(ids)],
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "sizes": [sizes.astype("<i8").tobytes()], "ranking": [ranking.tobytes()],
                "control": [control.tobytes()], "data": [data.tobytes()]})
            start += len(ids)
    return write


def _blocks(batches: Iterator[pa.RecordBatch]):
    """Each block's part and start, its doc_ids, and its ids per document."""
    for batch in batches:
        for row in range(batch.num_rows):
            b = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            as_bytes = lambda name: np.frombuffer(b[name], np.uint8)
            ids = decode_ids(np.frombuffer(b["ranking"], "<u4"), as_bytes("control"),
                             as_bytes("data"), b["n_tokens"])
            ends = np.cumsum(np.frombuffer(b["sizes"], "<i8"))
            yield b["part"], b["start"], b["doc_ids"], ids, ends


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, start, doc_ids, ids, ends in _blocks(batches):
        before = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(doc_ids, pa.int64()), "part": pa.array([part] * len(ends), pa.int32()),
            "start": start + before,
            "ids": pa.array([ids[a:b].tobytes() for a, b in zip(before, ends)], pa.binary())})


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array([len(x) // 4 for x in ids], pa.int64()),
             pa.array([zlib.crc32(x) for x in ids], pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end: int = END_ID) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and write the ids in order of doc_id.

    ``tokenizer`` is a file that every executor can open; ``end`` follows each text.  A
    null text is empty; a null doc_id comes first; rows with the same doc_id follow each
    other in the order of their texts.  Returns the files' blocks.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    tie = F.xxhash64("text")
    return stored(rows.repartitionByRange(partitions, "doc_id", tie)
                  .sortWithinPartitions("doc_id", tie, "text").mapInArrow(_write(tokenizer, end), _FILE), path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it) and its ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(_FILE).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (blocks.mapInArrow(_read, _SEQUENCES).join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "ids"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all ``documents``, read them back and give a digest of each.

    ``TOKENIZER_DIR`` names the tokenizer's folder.
    """
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"),
                      os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), path)
    return read_token_files(spark, path).mapInArrow(
        _digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
