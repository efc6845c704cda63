"""Corpus operators on small tables with odd rows, against brute force and round trips."""

from __future__ import annotations

import collections
import math
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakelark.llm import (contamination, language_id, near_duplicates, packing,
                          piece_counts, quality_rules, revisits, token_files, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, part int"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "Ra") for b in ("st", "rn", "lé", "p,", "x.")]


def made_up_rows() -> list[tuple]:
    """Invented texts: null, empty, blank, repeated, near copies, one long, clashing columns."""
    rng = random.Random(7)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    base = text(120)
    texts = [None, "", "  \n\t ", "one", "ONE", base, base.upper(), base + " tail", text(60),
             "a\n\n b  c   d  e<|endoftext|>", "#" * 30, text(4000), "same line\n" * 30, text(40)]
    rows = [(i, t, ["en", "fr", None][i % 3], "web", 1, 0.5, 3) for i, t in enumerate(texts)]
    return [*rows, rows[-1], (None, text(30), None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def token_lists(name: str) -> list[tuple]:
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    model.encode_special_tokens = True
    return [(r[0], [*model.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in made_up_rows()]


def test_language_identification_on_held_out_texts(spark):
    # Two invented languages with letters of their own preference.
    rng = random.Random(1)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(5))
    rows = [(i, " ".join(word("aeklmn" if i % 2 else "oubrstz") for _ in range(40)), "ab"[i % 2]) for i in range(60)]
    table = spark.createDataFrame([*rows, (99, None, "a"), (98, "123 !", "b")], "doc_id long, text string, lang string")
    out = {r.doc_id: r for r in language_id.identify_languages(table, F.col("doc_id") % 3 == 1).collect()}
    assert all(out[i].lang_pred == lang for i, _, lang in rows)
    assert out[99].lang_pred == out[98].lang_pred == "und" and all(0 <= r.score <= 1 for r in out.values())


def test_language_tables_take_little_memory_and_are_given_back():
    """A task needs little more than its parsing table, and leaves nothing of it to the worker."""
    rng = random.Random(2)
    samples = tuple(" ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(4000)).encode()
                    for letters in ("abcdefghijklm", "nopqrstuvwxyz"))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "held_out": [False, False], "lettered": [True, True],
                                        "text": ["bad cab", "sun worn"]})
    tracemalloc.start()
    found = [b.column("lang_pred").to_pylist() for b in language_id._predict(["a", "b"], samples, None, [])(iter([batch]))]
    held, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    table = language_id.parser(samples)[1].nbytes
    assert found == [["a", "b"]] and peak < 3 * table and held < table / 4


def test_pipeline_drops_noise_and_unlearnt_languages(spark):
    # Invented languages of 60 words each; the third has no labelled text, and two texts are letter noise.
    rng = random.Random(5)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(3, 8)))
    languages = [[word(letters) for _ in range(60)] for letters in ("aeklmnst", "oubrstzi", "aeioykprvw")]
    text = lambda words, n=50: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, text(languages[i % 2]), "ab"[i % 2]) for i in range(80)]
    rows += [(100, text(languages[0]), None), (101, text(languages[1], 1), None), (102, text(languages[2]), None),
             *((i, " ".join(word("abcdefghijklmnopqrstuvwxyz") for _ in range(50)), None) for i in (103, 104))]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = corpus_pipeline.drop_unknown_languages(spark, table, "")
    assert sorted(r.doc_id for r in left.collect()) == [*range(80), 100, 101]


def test_near_duplicates_match_brute_force(docs, none):
    sets = {}
    for i, text, *_ in made_up_rows():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: min([i, *(j for j in sets if j is not None and sets[i] and
                          100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))]) for i in sets if i is not None}
    out = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in out} == least and len(out) == len(least)
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in out)
    assert near_duplicates.near_duplicates(none).count() == 0


def test_edited_copies_of_one_text_match_brute_force(spark):
    """Copies of one text with few or many words changed fill the same buckets."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(150):
        words = list(base)
        for _ in range(rng.choice([1, 2, 3, 4])):
            words[rng.randrange(120)] = f"x{rng.randrange(3)}"
        texts.append(words)
    sets = [{tuple(w[i:i + 5]) for i in range(116)} for w in texts]
    smallest = list(range(len(sets)))
    for _ in sets:
        before = list(smallest)
        for i, a in enumerate(sets):
            for j in range(i):
                if 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
        if smallest == before:
            break
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table).collect()}
    assert found == dict(enumerate(smallest)) and len(set(smallest)) > 1


def test_comparisons_follow_the_number_of_edited_copies(spark, monkeypatch):
    """Copies of one text with one to six words changed, made up for the test, are not all held against each other."""
    rng = random.Random(5)
    rows = []
    for i in range(800):
        words = [f"w{k}" for k in range(150)]
        for k in rng.sample(range(150), rng.randint(1, 6)):
            words[k] = f"x{rng.randrange(20)}"
        rows.append((i, " ".join(words)))
    compared, verified = [], near_duplicates.verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "verified", counted)
    near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 80, 5)
    assert sum(compared[1:]) < 4 * len(rows)


def test_pipeline_drops_copies_from_80_percent(spark):
    """Copies with two changed words are 84.6, 80.0 and 79.2 % alike, by the text's length."""
    rows = []
    for n in (124, 94, 90):
        words = [f"w{n}x{i}" for i in range(n)]
        rows += [(n, " ".join(words)), (1000 + n, " ".join([*words[:20], "new", *words[21:60], "new", *words[61:]]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert sorted(r.doc_id for r in left.collect()) == [90, 94, 124, 1090]


def test_repeated_ids_count_once(spark):
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(2, text("b", 40)), (2, text("c", 60)), (3, text("b", 40)), (4, text("c", 60))]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    out = near_duplicates.near_duplicates(table).collect()
    assert sorted((r.doc_id, r.component_id) for r in out) == [(2, 2), (3, 3), (4, 2)]


def test_pipeline_keeps_one_row_of_each_id(spark):
    """Of a repeated id the row with most shingles stays, and only that row can have copies."""
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("a", 50)), (1, text("a", 50)), (2, text("b", 40)), (2, text("c", 60)), (2, None),
            (3, text("b", 40)), (4, text("d", 30)), (None, text("e", 30)), (None, text("e", 30))]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert collections.Counter(map(tuple, left)) == collections.Counter([rows[0], rows[3], *rows[5:]])


def test_quality_rules(docs, none):
    out = {r.doc_id: r for r in quality_rules.judge_texts(docs).collect()}
    assert out[0].n_words == 0 and out[0].base_failed and not out[0].kept
    assert out[12].n_dup_lines == 29 and out[12].n_repeat_words == 60 and not out[12].kept
    assert out[5].kept and out[10].n_symbols == 30
    assert quality_rules.judge_texts(none).count() == 0


def test_quality_limits_follow_exact_quantiles(spark):
    """Two made-up sources of one language, small enough for sketches to be exact."""
    rng = random.Random(6)
    rows = [(i, "en", "ab"[i % 3 == 0], *(rng.random() for _ in quality_rules.SLACK)) for i in range(150)]
    table = spark.createDataFrame(rows, ["doc_id", "lang", "source", *quality_rules.SLACK])
    at = lambda values, rank: sorted(values)[max(math.ceil(rank * len(values)) - 1, 0)]
    for found in quality_rules.limits_by_source(table).collect():
        for i, (measure, slack) in enumerate(quality_rules.SLACK.items(), 3):
            own, every = [r[i] for r in rows if r[2] == found.source], [r[i] for r in rows]
            share = len(own) / (len(own) + quality_rules.LANGUAGE_TEXTS)
            middle, upper = (share * at(own, q) + (1 - share) * at(every, q) for q in (0.5, 0.75))
            assert found[f"most_{measure}"] == pytest.approx(middle + max(6 * (upper - middle), slack))


def test_url_rules(spark):
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    urls = ["https://A.Example.NET/en/x?q", "http://example.net/de/", "http://x.example.com/de/1", "ftp://w.org/fr/",
            "http://net", "no scheme", None, "http://notnet/", "http://example.com/d"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert out == {0: ("example.net/en/", "allow"), 1: ("net/", "block"), 2: ("example.com/de/", "block"),
                   3: ("org/fr/", "allow"), **{i: (None, "allow") for i in range(4, 9)}}


def test_revisits(spark):
    # Invented captures: a page, its confirmation, a changed one, and one too early.
    rows = [(1, "http://www.a.org/x/", 10, 200, {"ETag": "1", "Age": "5"}), (2, "https://a.org/x#f", 20, 304, {"etag": "W/1", "Age": "9"}),
            (3, "a.org/x", 30, 304, {"etag": "2"}), (4, "a.org/x", 10, 304, {"etag": "1"}),
            (5, "a.org/x", 40, 304, None), (6, None, 50, 304, {"etag": "1"})]
    captures = spark.createDataFrame(rows, "record_id long, url string, at long, status int, headers map<string,string>")
    out = {r.record_id: r for r in revisits.resolve_revisits(
        captures.withColumn("captured_at", F.timestamp_seconds("at"))).collect()}
    assert {i: (r.outcome, r.refers_to) for i, r in out.items()} == {
        2: ("resolved", 1), 3: ("changed", 1), 4: ("missing", None), 5: ("unverified", 1), 6: ("missing", None)}
    assert out[2].headers == {"etag": "W/1", "age": "9"}


def test_revisits_ignore_tracking_and_match_brute_force(spark):
    # Invented captures of few pages, so that a page's captures lie in several slices.
    page = revisits.canonical_url(F.col("url"))
    urls = ["http://a.org/x?utm_source=a&utm_medium=b", "http://a.org/x", "http://a.org/x?gclid=1&utm_a=2&q=1&fbclid=3",
            "http://a.org/x?q=1"]
    table = spark.createDataFrame([(u,) for u in urls], "url string").select(page.alias("page"))
    assert [r.page for r in table.collect()] == ["a.org/x", "a.org/x", "a.org/x?q=1", "a.org/x?q=1"]

    rng = random.Random(9)
    rows = [(i, rng.choice(urls[:2] + ["b.org"]), rng.randrange(300), rng.choice([200, 304]), {"etag": rng.choice("12")})
            for i in range(600)]
    captures = spark.createDataFrame(rows, "record_id long, url string, at long, status int, headers map<string,string>")
    found = revisits.resolve_revisits(captures.withColumn("captured_at", F.timestamp_seconds("at"))).collect()
    assert len(found) == sum(r[3] == 304 for r in rows)
    for r in found:
        _, url, at, _, headers = rows[r.record_id]
        earlier = [(t, i, h) for i, u, t, status, h in rows if status == 200 and t < at and u[-5:] == url[-5:]
                   or status == 200 and t < at and "a.org" in u and "a.org" in url]
        latest = max(earlier, key=lambda x: x[:2], default=None)
        assert r.refers_to == (latest and latest[1])
        assert r.outcome == ("missing" if not latest else "resolved" if latest[2] == headers else "changed")


def test_token_files_round_trip(docs, none, spark, tmp_path):
    name = token_files.TOKENIZER
    token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], name), f"{tmp_path}/ids")
    rows = token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
    assert got == sorted(token_lists(name), key=lambda x: -1 if x[0] is None else x[0])
    assert [r.start for r in rows] == [sum(len(x[1]) for x in got[:i]) for i in range(len(got))]


def test_codec_keeps_wide_ids():
    ids = np.random.default_rng(0).integers(0, 70_000, 200_001).astype(np.uint32)
    assert (token_files.decode_ids(*token_files.encode_ids(ids), len(ids)) == ids).all()


def test_packing(docs, none):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    rows = packing.pack_documents(docs, tokenizer, 256).collect()
    assert sum(r.length for r in rows) == sum(len(ids) for _, ids in token_lists(packing.TOKENIZER))
    by = collections.defaultdict(list)
    for r in rows:
        by[r.sequence_id].append((r.offset, r.length))
    for places in by.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert packing.pack_documents(none, tokenizer).count() == 0


def test_piece_counts_follow_the_unigram_tokenizer():
    from tokenizers import Tokenizer, models
    rng = random.Random(3)
    # Equal scores make ties frequent.
    pieces = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(1, 4))) for _ in range(40)} | {"a", "b"})
    vocabulary = [(p, -float(rng.randint(1, 3))) for p in pieces]
    low = min(s for _, s in vocabulary)
    byte_pieces = [(f"<0x{i:02X}>", low) for i in range(256)]
    model = Tokenizer(models.Unigram([*vocabulary, *byte_pieces, ("<unk>", low)], len(pieces) + 256, True))
    count = piece_counts.best_counts(vocabulary)
    for _ in range(500):
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(1, 12)))
        assert count(word)[0] == len(model.encode(word).ids)


def test_benchmark_items_are_found(docs, none, spark):
    texts = {r[0]: r[1] for r in made_up_rows()}
    item = " ".join(texts[11].split()[1000:1040])
    other = " ".join(w[::-1] for w in item.split())
    items = spark.createDataFrame([(1, item.upper()), (2, None), (3, "one"), (4, other)], "item_id long, text string")
    out = contamination.find_benchmark_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in out) == [(3, 3, 1.0), (4, 3, 1.0), (11, 1, 1.0)]
    assert contamination.find_benchmark_items(none, items).count() == 0
    assert contamination.find_benchmark_items(docs, items.limit(0)).count() == 0


def test_whole_pipeline(spark, tmp_path):
    """Invented texts of two languages with a copy, an edited copy, a leaked item, noise, and odd rows."""
    rng = random.Random(11)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(3, 8)))
    languages = [[word(letters) for _ in range(300)] for letters in ("aeklmnst", "oubrstzi")]
    text = lambda i, n=60: " ".join(rng.choice(languages[i % 2]) for _ in range(n))
    rows = [(i, text(i), "ab"[i % 2], "web") for i in range(60)]
    item = text(0, 30)
    odd = [(100, rows[0][1], None, "web"), (101, rows[1][1] + " " + text(1, 2), None, None), (102, f"{text(0)} {item} {text(0)}", None, "web"),
           (103, None, "a", "web"), (104, "", None, None), (105, "12 34 " * 20, None, "web"), (106, text(0, 5000), "a", "web"),
           (107, "same words again and again in one text " * 10, "a", "web"), rows[3], (None, text(1), "b", "web")]
    columns = "doc_id long, text string, lang string, source string"
    table = spark.createDataFrame([(*r, len(r[1] or ""), 1, 0.5) for r in rows + odd], columns + ", n_chars long, piece int, score double")
    table.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(60), 106, None}
    assert sum(r.piece == 0 for r in packed) == 62


def test_stages_send_few_rows_to_python_at_once(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    former = spark.conf.get(key)
    table = spark.range(0, 2500, 1, 1).selectExpr("id AS doc_id", "'some words' AS text", "'a' AS lang", "'web' AS source")
    sizes = lambda: [r.n for r in table.mapInArrow(
        lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long").collect()]
    try:
        for limit, most in (("10000", 1000), ("0", 1000), ("700", 700)):
            spark.conf.set(key, limit)
            corpus_pipeline.drop_unknown_languages(spark, table, "")
            assert max(sizes()) == most and sum(sizes()) == 2500
    finally:
        spark.conf.set(key, former)
