"""Language-model scores of whole texts by a weighted backoff automaton.

The automaton has a state for every word and every pair of words seen in training, and a
root.  From the state of the last words an arc leads over each word that was seen after
them; its weight is that word's smoothed probability there.  A word without such an arc
takes the state's failure arc, at the price of the failure weight, to the state of one
word less, and so on to the root.  A word that the root doesn't know either is spelled by
a model of letter pairs.  So the probabilities of all words that could come next, seen or
not, add up to 1 in every state.  A text is read from left to right and adds up the log10
weights of its arcs.

The model grows with the corpus, so it is never in one place.  Texts are dealt into
chunks, and each chunk asks for the counts of just the word runs that occur in it.
Counts are added up by ranges of 64-bit hashes and the answers go back, so each chunk
holds the part of the automaton that its own texts visit.  Three words can only occur in
two chunks if both pairs in them do; all other counts of three words are known at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelark.llm.text import BLANKS, flat_bytes, mix, pieces, text_bytes, word_hashes
from lakelark.sources.lake import read_table

#: How often the state of a word, or of two, counts the guess of the next shorter one beside
#: the words seen after it.  The root counts spelling once for every word it knows, as often
#: as it has met a new one.
BACKOFF = 100.0
#: Bytes of text in a chunk, about; a worker holds one chunk at a time.
CHUNK_BYTES = 8 << 20

_END = np.uint64(0xE7D)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLANK = 32
_FOLDED = np.array([_BLANK if b in BLANKS else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_ASKED = "chunk int, range int, grams binary, counts binary"
_TOLD = "chunk int, range int, counts binary, types long"
_SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
           "base_score double, score double")


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers by byte position, compressed, after their number."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _letter_pairs(column: pa.Array) -> np.ndarray:
    """Each byte with the one before it, for texts that begin, part and end with a blank."""
    data, offsets = flat_bytes(column)
    joined = np.insert(_FOLDED[data], offsets, _BLANK).astype(np.int32)
    return joined[:-1] * 256 + joined[1:]


_NO_LETTER = _BLANK * 256 + _BLANK


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter pairs of the training texts; the end of a text counts as an empty word.  -1: bytes of all texts."""
    counts, size = np.zeros(1 << 16, np.int64), 0
    for batch in pieces(batches):
        size += int(flat_bytes(batch.column("text"))[1][-1])
        batch = batch.filter(pc.invert(batch.column("held_out")))
        found = np.bincount(_letter_pairs(batch.column("text")), minlength=1 << 16)
        found[_NO_LETTER] = batch.num_rows
        counts += found
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1).astype(np.int32)),
                                      pa.array(np.append(counts[seen], size))], ["pair", "n"])


def letter_model(counts: np.ndarray) -> np.ndarray:
    """log10 probability of each byte after each other one; a blank ends the word."""
    able = np.unique(_FOLDED)
    counts = counts.reshape(256, 256)[:, able] + 0.5
    chances = np.full((256, 256), -np.inf)
    chances[:, able] = np.log10(counts / counts.sum(1, keepdims=True))
    return chances.ravel()


def spell(column: pa.Array, letters: np.ndarray) -> np.ndarray:
    """log10 probability of the spelling of each word of the rows."""
    pairs = _letter_pairs(column)
    starts = np.flatnonzero((pairs >> 8 == _BLANK) & (pairs != _NO_LETTER))
    if not len(starts):
        return np.zeros(0)
    weights = letters[pairs]
    weights[pairs == _NO_LETTER] = 0
    return np.add.reduceat(weights, starts)


def _tokens(table: pa.Table, letters: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all rows with an end mark after each row, tokens per row, and spellings if asked for."""
    found, sizes, spelled = [], [], []
    for batch in pieces(table.to_batches()):
        words, counts = word_hashes(batch.column("text"))
        inner = np.ones(len(words) + len(counts), bool)
        inner[np.cumsum(counts + 1) - 1] = False
        tokens = np.full(len(inner), _END, np.uint64)
        tokens[inner] = words
        found.append(tokens)
        sizes.append(counts + 1)
        if letters is not None:
            weights = np.full(len(inner), letters[_NO_LETTER])
            weights[inner] = spell(batch.column("text"), letters)
            spelled.append(weights)
    return np.concatenate(found), np.concatenate(sizes), np.concatenate(spelled or [np.zeros(0)])


class _Runs:
    """The distinct runs of words of a chunk, where each occurs, and how often in training."""

    def __init__(self, hashes: np.ndarray, train: np.ndarray):
        self.grams, place = np.unique(hashes, return_inverse=True)
        self.place = place.astype(np.int32)
        self.counts = np.bincount(self.place, train, len(self.grams)).astype(np.uint64)


def _short_runs(tokens: np.ndarray, train: np.ndarray) -> _Runs:
    """Single tokens, then each token with the one before it; a text's first follows an end mark.

    The lowest bit of a hash tells pairs from single words.
    """
    before = np.concatenate([[_END], tokens[:-1]]).astype(np.uint64)
    hashes = np.concatenate([tokens << np.uint64(1), mix(before * _BASE + tokens) | np.uint64(1)])
    return _Runs(hashes, np.tile(train, 2))


def _long_runs(tokens: np.ndarray, sizes: np.ndarray, train: np.ndarray, short: _Runs,
               shared: np.ndarray) -> tuple[_Runs, np.ndarray]:
    """Each token with the two before it, and which of these runs other chunks may hold too.

    A text's first token has no such run; it stands as one that was never seen.
    """
    pair = short.place[len(tokens):]
    hashes = mix(np.concatenate([[_END, _END], short.grams[pair[:-1]]])[1:] * _BASE + tokens) | np.uint64(1)
    first = np.cumsum(sizes) - sizes
    hashes[first] = 1
    counted = train.copy()
    counted[first] = False
    runs = _Runs(hashes, counted)
    both = shared[pair]
    both[1:] &= both[:-1].copy()
    both[first] = False
    asked = np.zeros(len(runs.grams), bool)
    asked[runs.place[both]] = True
    return runs, asked


def _question(chunk: int, ranges: int, grams: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Runs with their counts in this chunk, cut by hash range; of hashes the gaps are sent."""
    edges = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)
    cuts = [*np.searchsorted(grams, edges), len(grams)]
    parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
    return pa.table({"chunk": pa.array([chunk] * ranges, pa.int32()), "range": pa.array(range(ranges), pa.int32()),
                     "grams": pa.array([_packed(np.diff(grams[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
                     "counts": pa.array([_packed(counts[p]) for p in parts], pa.binary())})


def _tell(table: pa.Table) -> pa.Table:
    """Add up one hash range over all chunks and answer each chunk in its own order.

    An answer is twice the count, plus one if several chunks asked.
    """
    asked = [np.cumsum(_unpacked(g), dtype=np.uint64) for g in table.column("grams").to_pylist()]
    counts = [_unpacked(c) for c in table.column("counts").to_pylist()]
    grams, place = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(place, np.concatenate(counts), len(grams)).astype(np.uint64)
    types = int(((grams & np.uint64(1) == 0) & (totals > 0)).sum())
    answers = (totals << np.uint64(1) | (np.bincount(place, minlength=len(grams)) > 1))[place]
    return pa.table({"chunk": table.column("chunk"), "range": table.column("range"),
                     "counts": pa.array([_packed(a) for a in np.split(answers, np.cumsum([len(g) for g in asked])[:-1])],
                                        pa.binary()),
                     "types": pa.array([types] * table.num_rows)})


def _answers(told: pa.Table, long: bool) -> tuple[np.ndarray, np.ndarray]:
    """Counts over all chunks, and whether other chunks have the run too."""
    rows = told.filter(pc.equal(told.column("long"), long)).sort_by("range")
    found = np.concatenate([_unpacked(c) for c in rows.column("counts").to_pylist()])
    return found >> np.uint64(1), found & np.uint64(1) == 1


def _ask_short(ranges: int):
    def ask(texts: pa.Table) -> pa.Table:
        tokens, sizes, _ = _tokens(texts)
        runs = _short_runs(tokens, np.repeat(~texts.column("held_out").to_numpy(), sizes))
        return _question(texts.column("chunk")[0].as_py(), ranges, runs.grams, runs.counts)
    return ask


def _ask_long(ranges: int):
    def ask(texts: pa.Table, told: pa.Table) -> pa.Table:
        tokens, sizes, _ = _tokens(texts)
        train = np.repeat(~texts.column("held_out").to_numpy(), sizes)
        runs, asked = _long_runs(tokens, sizes, train, _short_runs(tokens, train), _answers(told, False)[1])
        return _question(texts.column("chunk")[0].as_py(), ranges, runs.grams[asked], runs.counts[asked])
    return ask


def walk(seen: list[np.ndarray], states: list[np.ndarray], spelled: np.ndarray, backoffs: list[float]) -> np.ndarray:
    """log10 weight of all arcs that each token takes.

    ``seen`` has for runs of one, two and three words how often the run that the token ends
    was seen, ``states`` how often the state before it was; a state never seen costs nothing
    to leave.  ``backoffs`` says how often each kind of state counts the guess of the next
    shorter one.  A state is known from the words before it, so all tokens step side by side.
    """
    weight, arcs = 10.0**spelled, []
    for count, state, backoff in zip(seen, states, backoffs):
        weight = (count + backoff * weight) / (state + backoff)
        arcs.append(weight)
    total, failed = np.zeros(len(spelled)), np.arange(len(spelled))
    for count, state, arc, backoff in reversed(list(zip(seen, states, arcs, backoffs))):
        has_arc = count[failed] > 0
        total[failed[has_arc]] += np.log10(arc[failed[has_arc]])
        failed = failed[~has_arc]
        total[failed] += np.log10(backoff / (state[failed] + backoff))
    total[failed] += spelled[failed]
    return total


def _score(letters: np.ndarray, n: int, backoff: float):
    def score(texts: pa.Table, told: pa.Table) -> pa.Table:
        tokens, sizes, spelled = _tokens(texts, letters)
        train = np.repeat(~texts.column("held_out").to_numpy(), sizes)
        short = _short_runs(tokens, train)
        counts, shared = _answers(told, False)
        long, asked = _long_runs(tokens, sizes, train, short, shared)
        long.counts[asked] = _answers(told, True)[0]
        types = sum(told.column("types").to_pylist())

        word, pair = np.split(counts[short.place].astype(np.float64), 2)
        starts = np.cumsum(sizes) - sizes
        # A text begins in the state of the end mark, which was seen once for each text.
        ends = np.searchsorted(short.grams, _END << np.uint64(1))
        last, last_two = np.concatenate([[counts[ends]], word[:-1]]), np.concatenate([[0.0], pair[:-1]])
        last_two[starts] = 0
        weights = walk([word, pair, long.counts[long.place].astype(np.float64)],
                       [np.full(len(word), float(n)), last, last_two], spelled, [types + 1.0, backoff, backoff])
        base = np.log10((word + 0.5) / (n + 0.5 * (types + 1)))
        return pa.table({
            "doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"),
            "n_tokens": pa.array(sizes.astype(np.int64)),
            "n_known": pa.array(np.add.reduceat((word > 0).astype(np.int64), starts)),
            "train_tokens": pa.array([n] * len(sizes), pa.int64()),
            "base_score": pa.array(np.add.reduceat(base, starts)),
            "score": pa.array(np.add.reduceat(weights, starts))})
    return score


def score_texts(docs: DataFrame, held_out: Column, backoff: float = BACKOFF, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model of those not held out.

    Returns per row: doc_id, held_out, n_tokens (words and one end mark), n_known
    (tokens seen in training), train_tokens, base_score (by smoothed frequency of
    single words) and score (log10 probability by the automaton).  A null text is
    empty and has its end mark only; a null ``held_out`` counts as training;
    repeated rows are scored, and counted, as often as they occur.  An empty table
    gives no rows.  A text is read whole, however long.

    A worker needs some 40 times ``chunk_bytes`` of memory.  All chunks exchange counts with
    all hash ranges, so for many terabytes set it as high as the workers' memory allows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"), text_bytes().alias("text"))
    pairs = dict(texts.select("held_out", "text").mapInArrow(_count_letters, "pair int, n long")
                 .groupBy("pair").agg(F.sum("n")).collect())
    chunks = pairs.pop(-1, 0) // chunk_bytes + 1
    letters = np.zeros(1 << 16)
    letters[list(pairs)] = list(pairs.values())
    n = int(letters.reshape(256, 256)[_BLANK].sum())

    dealt = texts.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int").alias("chunk"), "*")
    by_chunk = dealt.groupBy("chunk")
    tell = lambda asked, long: asked.groupBy("range").applyInArrow(_tell, _TOLD).withColumn("long", F.lit(long))
    short = tell(by_chunk.applyInArrow(_ask_short(chunks), _ASKED), False)
    long = tell(by_chunk.cogroup(short.groupBy("chunk")).applyInArrow(_ask_long(chunks), _ASKED), True)
    return (by_chunk.cogroup(short.unionByName(long).groupBy("chunk"))
            .applyInArrow(_score(letter_model(letters), n, backoff), _SCORES))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all ``documents``, learning from four fifths of them chosen by id."""
    share = F.crc32(F.col("doc_id").cast("string")) % 5
    return score_texts(read_table(spark, root, "documents"), share == 1)
