"""Scores of the backoff automaton against a plain recursive model of the same texts."""

from __future__ import annotations

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from lakelark.llm import language_model

SCHEMA = "doc_id long, text string, score double, chunk int, held_out string"
BACKOFF = 7.0


def words_of(text: str | None) -> list[bytes]:
    """Words with the end of the text, an empty word."""
    return [*(text or "").encode().lower().split(), b""]


def made_up_rows() -> list[tuple]:
    """Invented texts from a chain of few words, with odd ones and repeated rows."""
    rng = random.Random(4)
    names = ["ba", "Ke", "li", "mo", "né", "p,", "x."]
    texts = []
    for _ in range(120):
        at, words = 0, []
        for _ in range(rng.choice([1, 3, 40])):
            at = (at + rng.choice([1, 1, 1, 2])) % len(names)
            words.append(names[at])
        texts.append(" ".join(words))
    texts += [None, "", " \n\t", "\vba  ke\r\nli ", "ba " * 3000, "zzz qqq", texts[0], texts[0]]
    rows = [(i, t, 0.5, 1, "x") for i, t in enumerate(texts)]
    return [*rows, rows[2], rows[2], (None, "ba ke", None, None, None)]


class PlainModel:
    def __init__(self, texts: list[str | None]):
        self.runs, self.states = [collections.Counter() for _ in range(3)], [collections.Counter() for _ in range(3)]
        self.letters = collections.defaultdict(collections.Counter)
        for text in texts:
            words = [b"^", *words_of(text)]
            for i, word in enumerate(words[1:], 1):
                for n in range(min(i, 2) + 1):
                    self.runs[n][*words[i - n:i + 1]] += 1
                    self.states[n][*words[i - n:i]] += 1
                for a, b in zip(b" " + word, word + b" "):
                    self.letters[a][b] += 1

    def spelling(self, word: bytes) -> float:
        """Each of 225 bytes that can follow counts half a time more."""
        chance = 1.0
        for a, b in zip(b" " + word, word + b" "):
            chance *= (self.letters[a][b] + 0.5) / (self.letters[a].total() + 112.5)
        return chance

    def chance(self, before: tuple, word: bytes) -> float:
        n = len(before)
        shorter = self.chance(before[1:], word) if n else self.spelling(word)
        weight = BACKOFF if n else len(self.runs[0]) + 1
        return (self.runs[n][*before, word] + weight * shorter) / (self.states[n][before] + weight)

    def score(self, text: str | None) -> float:
        words = [b"^", *words_of(text)]
        return sum(math.log10(self.chance(tuple(words[max(0, i - 2):i]), words[i])) for i in range(1, len(words)))


@pytest.mark.parametrize("chunk_bytes", [300, 1 << 20])
def test_scores_match_a_plain_model(spark, chunk_bytes):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = language_model.score_texts(docs, F.col("doc_id") % 4 == 1, BACKOFF, chunk_bytes).collect()
    texts = {r[0]: r[1] for r in rows}
    model = PlainModel([r[1] for r in rows if r[0] is None or r[0] % 4 != 1])
    known = {w for w, in model.runs[0]}
    n = model.states[0][()]
    assert len(out) == len(rows)
    for r in out:
        words = words_of(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in known for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((model.runs[0][w,] + 0.5) / (n + 0.5 * (len(known) + 1)))
                                                 for w in words))
        assert r.score == pytest.approx(model.score(texts[r.doc_id]))


def test_chances_add_up_to_one():
    """In every state, over the words seen anywhere and what spelling leaves to all others."""
    model = PlainModel([r[1] for r in made_up_rows()])
    words = [w for w, in model.runs[0]]
    unseen = 1 - sum(map(model.spelling, words))
    for before in [*model.states[2], *model.states[1], ()]:
        left = 1.0
        for n in range(len(before) + 1):
            weight = BACKOFF if n else len(words) + 1
            left *= weight / (model.states[n][before[len(before) - n:]] + weight)
        assert sum(model.chance(before, w) for w in words) + left * unseen == pytest.approx(1)


def test_letter_noise_scores_below_text(spark):
    # Invented texts; the last two are a held-out text and random letters.
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(["stone", "river", "cloud", "green"]) for _ in range(50))) for i in range(40)]
    rows.append((99, " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(5)) for _ in range(50))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") >= 39).collect()}
    assert out[99] < 3 * out[39]


def test_no_texts(spark):
    assert language_model.score_texts(spark.createDataFrame([], SCHEMA), F.lit(False)).count() == 0
    held_out = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    (row,) = language_model.score_texts(held_out, F.lit(True)).collect()
    assert row.train_tokens == row.n_known == 0 and row.n_tokens == 3 and row.score < 0
