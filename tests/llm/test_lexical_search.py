"""Ranked search against scores of every document, over many small shards."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from lakelark.llm.lexical_search import LexicalIndex, pack_numbers, unpack_numbers

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, term string, score long, query int"


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored(docs: list[tuple], query: str, k: int) -> list[tuple[int, int]]:
    """The k best documents by plain BM25 in whole numbers."""
    counts = [(i, collections.Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, length = len(counts), sum(c.total() for _, c in counts)
    found = []
    for i, count in counts:
        measure, score = 25 + 75 * count.total() * n // length, 0
        for term in terms(query):
            if count[term]:
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(c[term] > 0 for _, c in counts) + 1)))
                score += max(weight, 0) * (10**9 * count[term] // (1000 * count[term] + 8 * measure))
        if score > 0:
            found.append((-score, i))
    return [(i, -s) for s, i in sorted(found)[:k]]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Invented texts of frequent and rare words, with odd ones, repeated rows and a long text."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(200)] + ["Été", "ÉTÉ", "a-b", "x_y", "don't"]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(i, " ".join(rng.choices(words, weights, k=rng.choice([3, 20, 60])))) for i in range(900)]
    rows += [(i, rows[5][1]) for i in range(900, 930)]
    return [*rows, (1000, None), (1001, " \n--"), (1002, ""), (None, "w1"), rows[7], (1003, "w199 " * 30_000)]


def test_search_matches_scores_of_all_documents(spark, texts):
    docs = spark.createDataFrame([(*t, "x", 1, 2) for t in texts], SCHEMA).repartition(3)
    queries = [(1, "w0 w1 w2 w150"), (2, texts[5][1]), (3, "w199 W199 w120"), (4, None), (5, "nothing"), (6, "été don T"),
               (None, "w30 w0"), (2, "b")]
    items = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    found = LexicalIndex(docs, shard_bytes=4000).search(items, 7).collect()
    got = collections.defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        got[r.item_id].append((r.doc_id, r.score))
    for item, text in queries:
        if item != 2:
            assert got[item] == scored(texts, text or "", 7)
    both = [*scored(texts, texts[5][1], 7), *scored(texts, "b", 7)]
    assert sorted(got[2]) == sorted(both)


def test_empty_tables(spark, texts):
    docs = spark.createDataFrame([(1, "a b"), (2, "b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert LexicalIndex(docs.limit(0)).search(items, 3).count() == 0
    assert LexicalIndex(docs).search(items.limit(0), 3).count() == 0
    assert [r.doc_id for r in LexicalIndex(docs).search(items, 3).collect()] == [1]


def test_packed_numbers_round_trip():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 2**21, 2**28, 2**31 - 1] * 3)
    data, ends = pack_numbers(numbers)
    assert (unpack_numbers(data) == numbers).all() and ends[-1] == len(data)
