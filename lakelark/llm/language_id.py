"""Language identification by cross-parsing with suffix automata.

A suffix automaton of a language's sample text recognises every substring of it.
A text is parsed greedily into phrases, each the longest match in the sample; the
better the text fits the language, the longer and fewer its phrases.  Phrases
times log2 of the sample's length, per byte of text, estimates the text's cross
entropy in bits; the language with the least wins.

All texts of a batch are parsed side by side, one byte of each per step.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakelark.llm.text import flat_bytes, pieces, text_bytes
from lakelark.operators.ranking import top_k_per_group
from lakelark.sources.lake import read_table

#: The labelled sample that the automata are built from: at most this many stretches of
#: each language, of at most so many bytes, from anywhere in its texts.
SAMPLE_STRETCHES = 24
SAMPLE_BYTES = 2048
#: Texts are parsed in stretches of this many bytes; each starts a new phrase.
STRETCH = 1024
#: States whose parsing steps are worked out at once.
TABLE_STATES = 4096

Parser = tuple[np.ndarray, np.ndarray, np.ndarray]

_RESULT = "doc_id long, held_out boolean, lang_pred string, score double"


def byte_classes(samples: list[bytes]) -> np.ndarray:
    """Class of each byte: 0 for what is no letter, 1 for bytes in no sample."""
    classes = np.zeros(256, np.int64)
    classes[128:] = 1
    for b in sorted({b for s in samples for b in s.lower()}):
        if b >= 128 or chr(b).isalpha():
            classes[b] = classes.max() + 1 if classes.max() else 2
    for b in range(97, 123):
        classes[b] = classes[b] or 1
        classes[b - 32] = classes[b]
    return classes


def suffix_automaton(symbols: list[int], arcs: memoryview, width: int) -> int:
    """Build the smallest automaton that accepts all substrings, and return its number of states.

    ``arcs`` has ``width`` entries for each state, all 0 at first; the entry of a symbol is
    set to the state that it leads to.  No arc leads back to state 0, the root.
    """
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(link)
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and not arcs[p * width + c]:
            arcs[p * width + c] = new
            p = link[p]
        if p >= 0:
            q = arcs[p * width + c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(link)
                arcs[copy * width:(copy + 1) * width] = arcs[q * width:(q + 1) * width]
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = link[new] = copy
                while p >= 0 and arcs[p * width + c] == q:
                    arcs[p * width + c] = copy
                    p = link[p]
        last = new
    return len(link)


def parser(samples: tuple[bytes, ...]) -> Parser:
    """Byte classes, one table of all languages' parsing steps, and each root in it.

    An entry holds twice the row offset of the next state, plus one if the step
    ends a phrase.  A byte that ends a phrase starts the next one.

    The automata are built in the table itself, as every task holds one.  Room for the
    most states they can have only takes memory where it is written.
    """
    classes = byte_classes(list(samples))
    width = int(classes.max()) + 1
    most = sum(2 * len(sample) + 1 for sample in samples) * width
    table = np.zeros(most, np.int32 if 2 * most < 2**31 else np.int64)
    roots, offset = [], 0
    for sample in samples:
        states = suffix_automaton(classes[np.frombuffer(sample, np.uint8)].tolist(), memoryview(table)[offset:], width)
        restart = (offset + table[offset:offset + width].astype(np.int64) * width) * 2 + 1
        roots.append(offset)
        end = offset + states * width
        for first in range(offset, end, TABLE_STATES * width):
            rows = table[first:min(first + TABLE_STATES * width, end)].reshape(-1, width)
            rows[:] = np.where(rows == 0, restart, (offset + rows.astype(np.int64) * width) * 2)
        offset = end
    return classes, table[:offset], np.array(roots)


def count_phrases(column: pa.Array, steps: Parser) -> np.ndarray:
    """Phrases of each text (row) by each sample (column) of a parser."""
    classes, table, roots = steps
    data, offsets = flat_bytes(column)
    sizes = np.diff(offsets)
    stretches = -(-sizes // STRETCH)
    row = np.repeat(np.arange(len(sizes)), stretches)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    start = offsets[row] + nth * STRETCH
    length = np.minimum(STRETCH, offsets[row + 1] - start)
    order = np.argsort(-length, kind="stable")
    row, start, length = row[order], start[order], length[order]
    phrases = np.ones((len(row), len(roots)), np.int64)
    state = np.tile(roots, (len(row), 1))
    symbols = classes[data]
    running = np.searchsorted(-length, -np.arange(STRETCH), "left")
    for step in range(int(length.max(initial=0))):
        n = running[step]
        entry = table[state[:n] + symbols[start[:n] + step][:, None]]
        phrases[:n] += entry & 1
        state[:n] = entry >> 1
    total = np.zeros((len(sizes), len(roots)), np.int64)
    np.add.at(total, row, phrases)
    return total


def shuffled_phrases(samples: tuple[bytes, ...]) -> np.ndarray:
    """Phrases per byte that each sample's own characters take by it in random order."""
    mixed = []
    for sample in samples:
        characters = list(sample.decode(errors="ignore"))
        random.Random(0).shuffle(characters)
        mixed.append("".join(characters).encode())
    phrases = count_phrases(pa.array(mixed, pa.binary()), parser(samples)).diagonal()
    return phrases / np.array([max(len(m), 1) for m in mixed])


def _predict(languages: list[str], samples: tuple[bytes, ...], most: np.ndarray | None, columns: list[str]):
    bits = np.log2([max(len(s), 2) for s in samples])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Built by each task in under a second: workers live on, and would hold it in all later work.
        steps = None
        for batch in pieces(batches):
            read = batch.column("text")
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", read.fill_null("").cast(pa.binary()))
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            if languages:
                steps = steps or parser(samples)
                phrases = count_phrases(batch.column("text"), steps)
                entropy = phrases * bits
                best = entropy.argmin(1)
                if most is not None:
                    # The last phrase is cut off by the text's end and does not count.
                    sizes = np.diff(flat_bytes(batch.column("text"))[1])
                    lettered = lettered & (phrases[np.arange(len(best)), best] - 1 <= most[best] * sizes)
                least = entropy.min(1)
                entropy[np.arange(len(best)), best] = np.inf
                second = entropy.min(1)
                lead = np.where(np.isinf(second), 1.0, 1 - least / np.maximum(second, 1e-9))
                names = [languages[i] if ok else "und" for i, ok in zip(best, lettered)]
                lead = np.where(lettered, lead, 0.0)
            else:
                names, lead = ["und"] * len(lettered), np.zeros(len(lettered))
            answer = {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                      "lang_pred": pa.array(names, pa.string()), "score": pa.array(lead)}
            if columns:
                doc = batch.column("doc")
                answer["doc"] = pa.StructArray.from_arrays([read if c == "text" else doc.field(c) for c in columns], columns)
            yield pa.RecordBatch.from_pydict(answer)
    return predict


def language_samples(labelled: DataFrame) -> dict[str, bytes]:
    """Sample text of each ``lang``: at most ``SAMPLE_STRETCHES`` times ``SAMPLE_BYTES`` bytes.

    Whole texts are cut into stretches, and those whose text's id and place hash lowest are
    taken, so the choice is spread over all text and does not depend on how it is stored.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    last = F.expr(f"(octet_length(text) - 1) div {SAMPLE_BYTES}")
    places = rows.select("lang", "doc_id", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("nth")).distinct()
    chosen = top_k_per_group(places, ["lang"], [F.xxhash64("doc_id", "nth"), F.col("doc_id"), F.col("nth")],
                             SAMPLE_STRETCHES, salt_col=F.xxhash64("doc_id", "nth")).drop("rank")
    cut = F.substring(text_bytes(), F.col("nth") * SAMPLE_BYTES + 1, F.lit(SAMPLE_BYTES))
    texts = rows.join(F.broadcast(chosen), ["lang", "doc_id"]).select("lang", "doc_id", "nth", cut.alias("text"))
    samples: dict[str, list[bytes]] = {}
    for r in sorted(texts.distinct().collect(), key=lambda r: (r.lang, r.doc_id, r.nth, bytes(r.text))):
        samples.setdefault(r.lang, []).append(bytes(r.text))
    return {lang: b" ".join(texts[:SAMPLE_STRETCHES]) for lang, texts in samples.items()}


def identify_languages(docs: DataFrame, held_out: Column, known_only: bool = False,
                       whole_rows: bool = False) -> DataFrame:
    """Predict the language of every text of ``docs`` (doc_id, text, lang).

    Learns from rows that are not held out and have a ``lang``.  Returns per row:
    doc_id, held_out, lang_pred and score, the share by which the winner's cross
    entropy lies below the runner-up's (0 to 1); with ``whole_rows`` the row of ``docs``
    follows as the struct ``doc``.  A null text and one without any letter are ``und`` with
    score 0, and so is every text if there is nothing to learn from.  Ties go to the
    first language in alphabetical order; a null ``held_out`` counts as training;
    repeated rows are answered once each.  Texts are read whole, however long; an empty
    table gives no rows.

    With ``known_only``, a text is ``und`` too if it takes more phrases per byte than
    the winner's own characters in random order: it is noise or in no learnt language.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       lettered.alias("lettered"), F.col("text").cast("string").alias("text"),
                       *([F.struct(*[c for c in docs.columns if c != "text"]).alias("doc")] if whole_rows else []))
    samples = language_samples(docs.where(~F.coalesce(held_out, F.lit(False))))
    languages = sorted(samples)
    texts = tuple(samples[x] for x in languages)
    most = shuffled_phrases(texts) if known_only and languages else None
    answer = StructType.fromDDL(_RESULT)
    if whole_rows:
        answer = answer.add("doc", docs.schema)
    return rows.mapInArrow(_predict(languages, texts, most, docs.columns if whole_rows else []), answer)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all ``documents``, learnt from two thirds of them chosen by id."""
    docs = read_table(spark, root, "documents")
    return identify_languages(docs, F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
