"""The quality classifier: its sum over pairs, and accuracy on texts held out."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakelark.llm.quality_classifier import FactorisationMachine, describe, fit_machine, score_quality

SCHEMA = "doc_id long, text string, good int, score double, kind string"


def test_score_is_the_sum_over_all_pairs():
    texts = pa.array([b"one two two three", b"", b"A! #4\n\xc3\xa9"], pa.binary())
    x = describe(texts, pa.array([[3], [4], [3]], pa.list_(pa.int64())))
    machine = FactorisationMachine()
    machine.weight[:] = np.random.default_rng(1).normal(size=len(machine.weight))
    for i, score in enumerate(machine.score(x)):
        row = x.rows(i, i + 1)
        logit = machine.bias + (machine.weight[row.index] * row.value).sum()
        for a in range(len(row.index)):
            for b in range(a):
                logit += machine.vector[row.index[a]] @ machine.vector[row.index[b]] * row.value[a] * row.value[b]
        assert score == pytest.approx(1 / (1 + np.exp(-logit)), rel=1e-4)


def made_up_rows(rng: random.Random) -> list[tuple]:
    """Invented texts: good if exactly one of two words occurs, so that only pairs of words tell."""
    filler = [f"f{i}" for i in range(30)]
    rows = []
    for i in range(1200):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        words = rng.sample(filler, 4) + ["alpha"] * a + ["beta"] * b
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(a != b), 0.0, "x"))
    return rows


def test_pairs_of_words_are_learnt(spark):
    rows = made_up_rows(random.Random(1))
    table = spark.createDataFrame(rows, SCHEMA)
    machine = fit_machine(table, table.where("doc_id % 5 <> 0").select("doc_id", "good"))
    scores = {r.doc_id: r.score for r in score_quality(table, machine).collect()}
    held_out = [(scores[i] >= 0.5) == bool(good) for i, _, good, *_ in rows if i % 5 == 0]
    assert np.mean(held_out) > 0.95


def test_odd_rows(spark):
    rows = [(1, None, 1, 0.0, None), (2, "", 0, 0.0, "a"), (3, "x " * 200_000, 1, 0.0, "b"), (3, "x", 0, 0.0, "b"),
            (None, "word", 1, 0.0, "a"), (4, "word", None, 0.0, "a"), (4, "word", None, 0.0, "a")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(2)
    kind = [F.col("kind")]
    machine = fit_machine(table, table.select("doc_id", "good"), kind)
    scores = score_quality(table, machine, kind).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    assert len({r.score for r in scores if r.doc_id == 4}) == 1
    assert score_quality(table.limit(0), machine, kind).count() == 0
    unfitted = fit_machine(table, table.select("doc_id", "good").limit(0))
    assert {r.score for r in score_quality(table, unfitted).collect()} == {0.5}
