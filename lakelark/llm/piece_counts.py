"""Token counts by a unigram vocabulary, without the tokens.

An Aho-Corasick automaton of the vocabulary finds every piece that ends at each letter
of a word; dynamic programming carries, for each place, the score of the best
segmentation so far and the number of its pieces.  As in unigram tokenizers, a longer
last piece wins between equal scores, a letter that is no piece costs ten below the
lowest score, and is then spelled in bytes.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelark.llm.text import pieces, text_bytes
from lakelark.llm.word_cache import WordCache
from lakelark.sources.lake import read_table

#: Leads every word.
WORD_START = "▁"
PIECES_FILE = "piece_bpe_32k.model"

_RESULT = "doc_id long, n_pieces long, score double"


def best_counts(vocabulary: list[tuple[str, float]]) -> Callable[[str], tuple[int, float]]:
    """A function that gives a word's number of pieces and the score of its best segmentation."""
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    letters = {piece for piece, _ in vocabulary if len(piece) == 1}
    unknown = min(score for _, score in vocabulary) - 10

    def count(word: str) -> tuple[int, float]:
        ending = [[] for _ in word]
        for end, match in automaton.iter(word):
            ending[end].append(match)
        scores, counts = [0.0], [0]
        for end, matches in enumerate(ending):
            best, number = -math.inf, 0
            for length, score in sorted(matches, reverse=True):
                if (total := scores[end + 1 - length] + score) > best:
                    best, number = total, counts[end + 1 - length] + 1
            if word[end] not in letters and scores[end] + unknown > best:
                best, number = scores[end] + unknown, counts[end] + len(word[end].encode())
            scores.append(best)
            counts.append(number)
        return counts[-1], scores[-1]
    return count


@lru_cache(maxsize=2)
def ranked_pieces(path: str) -> tuple[tuple[str, float], ...]:
    """The pieces of a tokenizer file with log-probabilities that fall with their rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.vocab_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return tuple((model.id_to_piece(i), -math.log(rank + 2)) for rank, i in enumerate(ids))


@lru_cache(maxsize=2)
def _piece_cache(path: str) -> WordCache:
    count = best_counts(list(ranked_pieces(path)))

    def answer(stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        out = np.zeros((len(stretches), 2))
        for i, stretch in enumerate(stretches):
            for word in stretch.split():
                out[i] += count(WORD_START + word)
        return np.full(len(stretches), 2), out.ravel()
    return WordCache(answer)


def _count(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            values, sizes = _piece_cache(path)(batch.column("text"))
            totals = np.concatenate([np.zeros((1, 2)), values.reshape(-1, 2)])
            full = sizes > 0
            found = np.zeros((len(sizes), 2))
            if full.any():
                found[full] = np.add.reduceat(totals[1:], ((np.cumsum(sizes) - sizes) // 2)[full])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found[:, 0].astype(np.int64)), pa.array(found[:, 1])],
                ["doc_id", "n_pieces", "score"])
    return count


def count_pieces(docs: DataFrame, pieces_file: str) -> DataFrame:
    """Number of vocabulary pieces of every text of ``docs`` (doc_id, text).

    ``pieces_file`` is a sentencepiece model that every executor can open.  Returns per
    row doc_id, n_pieces and score, the log-probability of the best segmentation.  Blanks
    only part words.  Null and blank texts have no pieces and score 0; repeated rows
    are answered once each.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
            .mapInArrow(_count(pieces_file), _RESULT))


def document_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Piece counts of all ``documents``; ``TOKENIZER_DIR`` names the vocabulary's folder."""
    return count_pieces(read_table(spark, root, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
