"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a table; what it returns is written
before the next stage reads it.  Languages and quality are judged row by row.  The stages
after them drop documents by doc_id, and rows without an id pass them.  Empty and null
texts have no language and go first; an empty table stays empty.

Stages that read texts in Python lower the session's number of rows in an Arrow batch to
``BATCH_ROWS``.  It stays so, as Spark reads it when a stage's result is written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelark.llm.contamination import find_benchmark_items
from lakelark.llm.language_id import identify_languages
from lakelark.llm.near_duplicates import near_duplicates, one_row_per_id
from lakelark.llm.packing import TOKENIZER, pack_documents
from lakelark.llm.quality_rules import judge_texts
from lakelark.llm.storage import stored
from lakelark.session import new_work_dir
from lakelark.sources.lake import read_table

#: Documents at least this alike count as copies in training data, and the registers
#: in a band that find them.
COPY_PERCENT = 80
COPY_BAND = 5

#: Rows that go to Python at once.  Spark's default of 10,000 whole texts takes tens of MB
#: several times over in each task, on both sides, and executors keep much of it.
BATCH_ROWS = 1000


def _send_few_rows(spark: SparkSession) -> None:
    """Send at most ``BATCH_ROWS`` rows to Python at once; a smaller limit of the session stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids, which are stored first: Spark sees their size and spares
    the documents a shuffle while the ids are few."""
    ids = stored(rejected.select("doc_id").distinct(), new_work_dir(docs.sparkSession, "rejected"))
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; noise and texts without letters go."""
    _send_few_rows(spark)
    judged = identify_languages(docs, F.lit(False), known_only=True, whole_rows=True)
    return judged.where("lang_pred <> 'und'").select("doc.*")


def drop_poor_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents within the limits of their language and source."""
    return judge_texts(docs, docs.columns).where("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each doc_id."""
    _send_few_rows(spark)
    docs = one_row_per_id(docs)
    return _without(docs, near_duplicates(docs, COPY_PERCENT, COPY_BAND).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that hold no item of the benchmark."""
    _send_few_rows(spark)
    return _without(docs, find_benchmark_items(docs, read_table(spark, root, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left; ``TOKENIZER_DIR`` names the tokenizer's folder."""
    _send_few_rows(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language identification", drop_unknown_languages),
    ("quality rules", drop_poor_texts),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``root``."""
    work = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, root, "documents")
    for i, (_, stage) in enumerate(STAGES[:-1]):
        docs = stored(stage(spark, docs, root), f"{work}/{i}")
    return STAGES[-1][1](spark, docs, root)
