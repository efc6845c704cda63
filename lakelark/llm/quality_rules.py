"""Quality rules whose limits follow each language's and source's own texts.

Every text is measured: words, symbols, repeated lines, repeated passages.  For
each language and source a mergeable quantile sketch of every measure is built,
and a limit is set well beyond the sketch's upper quantiles, so that what is
normal for source code, tables or verse is judged by its like.  The fewer texts a
source has, the more the merged sketches of its language count.  The limits are joined
back to the texts, which are kept or rejected by them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelark.session import new_work_dir
from lakelark.sources.lake import read_table

BLANK = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

#: Parts that a group's sketch is built in before they are merged, so that a source
#: with most of the texts is spread over many tasks.
SKETCH_PARTS = 32
#: A source's language counts as much as this many texts of its own.
LANGUAGE_TEXTS = 200
#: A limit lies this many times the distance from median to upper quantile above the
#: median, and at least ``SLACK`` above it.
UPPER_QUANTILE = 0.75
SPREAD = 6.0
#: Measures with limits: the least distance from the median to the limit.
SLACK = {"word_length": 2.0, "symbol_share": 0.05, "dup_line_share": 0.3, "repeat_share": 0.2,
         "stutter_share": 0.1}


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _neighbours(values: Column, step: int, f) -> Column:
    """``f`` of each element and the one ``step`` places on, where there is one."""
    n = F.greatest(F.size(values) - step, F.lit(0))
    return F.zip_with(F.slice(values, 1, n), F.slice(values, step + 1, n), f)


def repeated_words(words: Column) -> Column:
    """Words that lie in any run of eight words found twice or more in the same text."""
    pair = lambda a, b: F.xxhash64(a, b)
    single = F.transform(words, lambda w: F.xxhash64(w))
    runs = _let(_let(_let(single, lambda h: _neighbours(h, 1, pair)),
                     lambda h: _neighbours(h, 2, pair)), lambda h: _neighbours(h, 4, pair))

    def covered(places: Column) -> Column:
        gaps = _neighbours(places, 1, lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS)))
        return F.aggregate(gaps, F.lit(WINDOW_WORDS), lambda total, gap: total + gap)

    def again(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
        twice = _let(ordered, lambda s: F.flatten(_neighbours(
            s, 1, lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"]))
            .otherwise(F.array().cast("array<int>")))))
        return _let(F.array_sort(F.array_distinct(twice)), covered)

    return _let(runs, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0)
                .otherwise(again(h))).cast("long")


def measure_texts(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """doc_id, lang and source of each row with the counts that the rules use, and ``carried`` columns as ``doc``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, f"{BLANK}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "lang", "source",
        (F.struct(*carried) if carried else F.lit(None)).alias("doc"),
        _let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.array_compact(_neighbours(w, 1, lambda a, b: F.when(a == b, 1)))).alias("stutters"),
            repeated_words(w).alias("n_repeat_words"))).alias("w"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(
            F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))
             ).alias("lines"))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return measured.select(
        "doc_id", "lang", "source", *(["doc"] if carried else []), "w.n_words", "w.word_chars", "n_symbols",
        F.col("lines.again").alias("n_dup_lines"), "w.n_repeat_words",
        share(F.col("w.word_chars"), F.col("w.n_words")).alias("word_length"),
        share(F.col("n_symbols"), F.col("w.word_chars")).alias("symbol_share"),
        share(F.col("lines.again"), F.col("lines.n")).alias("dup_line_share"),
        share(F.col("w.n_repeat_words"), F.col("w.n_words")).alias("repeat_share"),
        share(F.col("w.stutters"), F.col("w.n_words")).alias("stutter_share"))


def limits_by_source(measured: DataFrame) -> DataFrame:
    """Upper limit of each measure for every language and source."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SKETCH_PARTS))
    sketches = (measured.groupBy("lang", "source", part.alias("part"))
                .agg(F.count(F.lit(1)).alias("n"),
                     *[F.kll_sketch_agg_double(m).alias(m) for m in SLACK])
                .groupBy("lang", "source")
                .agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in SLACK]))
    whole = sketches.groupBy(F.col("lang").alias("whole")).agg(
        *[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in SLACK])

    def limit(m: str) -> Column:
        own = F.col("n") / (F.col("n") + LANGUAGE_TEXTS)
        at = lambda rank: (own * F.kll_sketch_get_quantile_double(m, F.lit(rank))
                           + (1 - own) * F.kll_sketch_get_quantile_double(f"all_{m}", F.lit(rank)))
        return at(0.5) + F.greatest((at(UPPER_QUANTILE) - at(0.5)) * SPREAD, F.lit(SLACK[m]))

    return (sketches.join(whole, F.col("lang").eqNullSafe(F.col("whole")))
            .select("lang", "source", *[limit(m).alias(f"most_{m}") for m in SLACK]))


def judge_texts(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Measure every text of ``docs`` (doc_id, text, lang, source) and keep or reject it.

    Returns per row: doc_id, the counts n_words, word_chars, n_symbols, n_dup_lines
    and n_repeat_words, base_failed (fewer than 20 words, or over 30 % of them in
    repeated passages), kept, and over_limit, the measures above the limits of the
    text's language and source.  Any ``carried`` columns of ``docs`` follow in the struct
    ``doc``.  A null text has no words and fails; null languages
    and sources are groups of their own; repeated rows are judged once each and
    count as often as they occur.  Texts that fail the base rules don't count
    towards the limits.  Texts are measured whole, however long; an empty table gives
    no rows.
    """
    path = f"{new_work_dir(docs.sparkSession, 'quality-rules')}/measures"
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    measure_texts(docs, carried).withColumn("base_failed", failed).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    limits = limits_by_source(measured.where("not base_failed")).withColumnsRenamed(
        {"lang": "its_lang", "source": "its_source"})
    same = F.col("lang").eqNullSafe(F.col("its_lang")) & F.col("source").eqNullSafe(F.col("its_source"))
    over = F.array_compact(F.array(*[F.when(F.col(m) > F.col(f"most_{m}"), m) for m in SLACK]))
    return (measured.join(limits, same, "left").withColumn("over_limit", over)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & (F.size("over_limit") == 0)).alias("kept"),
                    "over_limit", *(["doc"] if carried else [])))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts on all ``documents``."""
    return judge_texts(read_table(spark, root, "documents"))
