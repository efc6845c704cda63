"""URL rules looked up in a Bloom filter cascade, exactly and without joins.

A rule names a host (with its subdomains) and the start of a path.  The keys of a
URL are all its host suffixes, each with every path start as long as some rule's.
The first level of a cascade is a Bloom filter of the listed keys; the second holds
those keys of the corpus that pass the first by mistake; the third the listed keys
that pass the second by mistake, and so on until no mistake is left.  A key of the
corpus is listed if the first level that doesn't hold it is an even one.  The
cascade takes about two bytes per listed key and answers exactly for every key it
was built over, so the URLs themselves are judged where they are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelark.llm.storage import stored
from lakelark.session import new_work_dir
from lakelark.sources.lake import read_table

BITS_PER_KEY = 10
PROBES = 7
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: host, start of the path, what the rule says.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of a URL; both empty without a ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


class BloomFilter:
    """Bloom filter of the column ``key`` of ``keys``, kept as one row of 64-bit words.

    It has ten bits for each of the ``n`` keys, but at most ``most_bits``; filters of
    different ``level`` make different mistakes.
    """

    def __init__(self, keys: DataFrame, n: int, level: int, path: str, most_bits: int = 2**33):
        words = -(-min(n * BITS_PER_KEY, most_bits) // 64)
        self._level, self._bits = level, words * 64
        bit = F.explode(F.array(*self._places(F.col("key")))).alias("bit")
        set_bits = (keys.select(bit).groupBy(F.expr("bit div 64").alias("id"))
                    .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")))
        row = (keys.sparkSession.range(words).join(set_bits, "id", "left")
               .agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
                    .alias("w"))
               .select(F.transform("w", lambda w: w["bits"]).alias("words")))
        self._row = stored(row, path)

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self._level), F.lit(i)), F.lit(self._bits)) for i in range(PROBES)]

    def holds(self, key: Column) -> Column:
        """True for every key of the filter, and by mistake for a few others."""
        words = self._row.scalar()
        tests = [F.getbit(F.get(words, (p / 64).cast("int")), (p % 64).cast("int")) == 1
                 for p in self._places(key)]
        return reduce(lambda a, b: a & b, tests)


class Cascade:
    """Exact membership of ``listed`` keys among the keys of ``universe``.

    Both have one column, ``key``.  Listed keys outside the universe are ignored.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame, path: str):
        self._levels: list[BloomFilter] = []
        listed = stored(universe.join(listed, "key", "left_semi").distinct(), f"{path}/listed")
        inside, outside = listed, universe.join(listed, "key", "left_anti")
        while n := inside.count():
            level = len(self._levels) + 1
            self._levels.append(BloomFilter(inside, n, level, f"{path}/level-{level}"))
            wrong = outside.where(self._levels[-1].holds(F.col("key"))).distinct()
            inside, outside = stored(wrong, f"{path}/wrong-{level}"), inside

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        found = F.lit(False)
        for level in reversed(self._levels):
            found = level.holds(key) & ~found
        return found


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply URL rules (host, path, verdict) to ``pages`` (page_id, url).

    Returns per page: page_id, host, path, rule (host and path start of the longest
    rule that fits, else null) and verdict: the rule's, or ``allow`` if the cascade
    holds no key of the URL.  Of two rules of equal length the one with the longer
    host wins; if a rule both allows and blocks, it blocks.  A null URL and one
    without ``://`` have an empty host and path, which no rule fits.  Rows equal in
    page_id and url are answered once.
    """
    path = new_work_dir(pages.sparkSession, "url-filter")
    rules = rules.where("host <> '' and path is not null").select(
        F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
    lengths = rules.agg(F.array_sort(F.collect_set(F.length("path"))).alias("n"))
    host, rest = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), rest.alias("path"), lengths.scalar().alias("n"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(
        F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.transform(F.filter("n", lambda n: n <= F.length("path")),
                         lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = (urls.withColumns({"suffix": suffixes, "start": starts})
            .select("page_id", "url", "host", "path", F.explode("suffix").alias("suffix"), "start")
            .select("page_id", "url", "host", "path", "suffix", F.explode_outer("start").alias("start"))
            .withColumn("key", F.concat("suffix", "start")))
    universe = keys.where("key is not null").select("key").distinct()
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict")
    ruled = Cascade(listed.select("key"), universe, f"{path}/ruled")
    blocked = Cascade(listed.where("verdict = 'block'").select("key"),
                      listed.select("key").distinct(), f"{path}/blocked")
    fits = F.when(F.col("key").isNotNull() & ruled.contains(F.col("key")),
                  F.struct(F.length("key").alias("n"), F.length("suffix").alias("m"), F.col("key")))
    return (keys.groupBy("page_id", "url", "host", "path").agg(F.max(fits).alias("best"))
            .select("page_id", "host", "path", F.col("best.key").alias("rule"))
            .withColumn("verdict", F.when(F.col("rule").isNotNull() & blocked.contains(F.col("rule")),
                                          "block").otherwise("allow")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts of the standing rules on all ``pages``."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, root, "pages"), rules)
