"""Near-duplicate documents by SetSketch registers, register bands and exact checks.

A document is the set of its distinct five-word shingles.  Its sketch holds, for
each of ``REGISTERS`` hash functions, the smallest hash of any shingle on an
exponential scale, cut to two bytes.  Sketches of two texts merge to the sketch
of their union by taking the greater register, and two registers are equal the
more often the more alike the sets are.

Documents with equal sets form one class, and one representative stands for it.
Representatives that agree in a whole band of registers are candidates.  Within
a band's bucket each is first held against one leader; what is then linked
already needs no further comparison, so a group of n copies takes about n
comparisons rather than n squared.  Texts that then still lie apart put their
shingles in one order, the rarest first.  The place of the first shingle that two
texts share bounds how many they can share in all, so edited copies of one text
meet at the edits they have in common and not at the text that all of them hold.
Only such pairs are compared one by one.  Every candidate's similarity is
estimated from both sketches at once by likelihood, and what could reach the
threshold is settled on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelark.llm.storage import stored
from lakelark.llm.text import mix, pieces, shingle_hashes, text_bytes, word_hashes
from lakelark.llm.url_filter import BloomFilter
from lakelark.operators.graph import connected_components
from lakelark.session import checkpoint_root, new_work_dir
from lakelark.sources.lake import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
#: Registers, registers in a band, base of the exponential scale and its rate.  The finer the
#: scale, the fewer unrelated texts share a band by chance: at 1.001 about one pair in 10**17.
REGISTERS = 126
BAND = 6
SCALE = 1.001
RATE = 20.0
#: A pair is checked in full unless its estimated similarity is this many standard
#: deviations of the estimate below the threshold.
ESTIMATE_DEVIATIONS = 5

#: Holders from which those of a shingle look for each other by size class, and the width
#: of a class as a difference of natural logarithms.
MANY_HOLDERS = 100
SIZE_STEP = 0.01

#: Bits of the filter that spares texts without candidates the shuffle (8 MB).
FILTER_BITS = 2**26

_MULTIPLIERS = mix(np.arange(1, REGISTERS + 1)) | np.uint64(1)
_SKETCH = "doc_id long, n_shingles long, set_low long, set_high long, registers binary"


def registers_of(minima: np.ndarray) -> np.ndarray:
    """Register values of the smallest 64-bit hashes of a set."""
    smallest = -np.log1p(-(minima.astype(np.float64) + 1) / (2.0**64 + 2**12)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(SCALE)), 0, 2**16 - 1).astype("<u2")


def distinct_shingles(shingles: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles in ascending order, and their number per row."""
    sets = [np.unique(s) for s in np.split(shingles, np.cumsum(runs)[:-1])] if len(runs) else []
    counts = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate(sets) if sets else shingles), counts


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words = word_hashes(batch.column("text"))
        shingles, counts = distinct_shingles(*shingle_hashes(*words, SHINGLE_WORDS))
        full = counts > 0
        starts = (np.cumsum(counts) - counts)[full]
        minima = np.empty((REGISTERS, len(starts)), np.uint64)
        low, high = np.zeros((2, len(counts)), np.uint64)
        registers = np.zeros((len(counts), REGISTERS), "<u2")
        if len(starts):
            scaled = np.empty_like(shingles)
            for j, factor in enumerate(_MULTIPLIERS):
                np.multiply(shingles, factor, out=scaled)
                minima[j] = np.minimum.reduceat(scaled, starts)
            low[full] = np.add.reduceat(mix(shingles), starts)
            high[full] = np.add.reduceat(mix(shingles ^ np.uint64(0x5BD1E995)), starts)
            registers[full] = registers_of(minima).T
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts), pa.array(low.view(np.int64)),
             pa.array(high.view(np.int64)), pa.array([r.tobytes() for r in registers], pa.binary())],
            ["doc_id", "n_shingles", "set_low", "set_high", "registers"])


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Per document: size and 128-bit fingerprint of its shingle set, and its registers."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
            .mapInArrow(_sketches, _SKETCH))


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray,
                        size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, given their registers and sizes.

    ``a`` and ``b`` hold one row of registers per pair.  The likelihood of the
    counts of greater, smaller and equal registers is taken at similarities
    0, 0.01, ... up to the most that the two sizes allow.
    """
    greater, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - greater - less
    share = (size_a / (size_a + size_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :]
    alone_a, alone_b = share - (1 - share) * grid, 1 - share - share * grid
    chance = lambda x: -np.log1p(-np.maximum(x, 1e-12) * (SCALE - 1) / SCALE) / np.log(SCALE)
    p, q = chance(alone_a), chance(alone_b)
    likelihood = (greater * np.log(p) + less * np.log(q)
                  + equal * np.log(np.maximum(1 - p - q, 1e-300)))
    likelihood[(alone_a < 0) | (alone_b < 0)] = -np.inf
    return grid[0][np.argmax(likelihood, axis=1)]


def least_estimate(percent: int) -> float:
    """Estimated similarity, in whole hundredths, from which a pair is checked in full."""
    deviation = math.sqrt(percent * (100 - percent) / REGISTERS)
    return math.floor(percent - ESTIMATE_DEVIATIONS * deviation) / 100


def _plausible(least: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2")
                        .reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
                sizes = [batch.column(c).to_numpy() for c in ("n_a", "n_b")]
                near = estimate_similarity(a, b, *sizes) >= least
                yield batch.select(["a", "b"]).filter(pa.array(near))
    return keep


def _linked(percent: int):
    """Compare the rows of each group with the group's first row, which leads it."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, own = None, np.zeros(0, np.uint64)
        for batch in pieces(batches):
            words = word_hashes(batch.column("text"))
            shingles, counts = distinct_shingles(*shingle_hashes(*words, SHINGLE_WORDS))
            found: list[tuple[int, int]] = []
            rows = zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(),
                       np.split(shingles, np.cumsum(counts)[:-1]))
            for a, b, these in rows:
                if b is None:
                    leader, own = a, these
                    continue
                assert a == leader
                at = np.minimum(np.searchsorted(own, these), len(own) - 1)
                shared = int((own[at] == these).sum())
                if 100 * shared >= percent * (len(own) + len(these) - shared):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])
    return compare


def verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least ``percent`` % alike.

    ``texts`` has doc_id and text (bytes).  The partners of each ``a`` are dealt
    out in groups of about a thousand, each led by the text of ``a``, and stream
    past it, so that no task holds more than one leader and one batch.
    """
    per = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / 1000).alias("groups"))
    dealt = pairs.join(per, "a").select(
        "a", F.pmod(F.xxhash64("b"), "groups").alias("part"), "b")
    leaders = per.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part"),
                         F.lit(None).cast("long").alias("b"), F.col("a").alias("doc_id"))
    return (leaders.unionByName(dealt.withColumn("doc_id", F.col("b")))
            .join(texts, "doc_id").select("a", "part", "b", "text")
            .repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
            .mapInArrow(_linked(percent), "a long, b long"))


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        shingles, counts = distinct_shingles(*shingle_hashes(*word_hashes(batch.column("text")),
                                                             SHINGLE_WORDS))
        kept = ["doc_id", "n", "component_id"]
        yield pa.RecordBatch.from_arrays(
            [pa.array(shingles.view(np.int64)),
             *(pa.array(np.repeat(batch.column(c).to_numpy(), counts)) for c in kept)], ["shingle", *kept])


def held_shingles(texts: DataFrame) -> DataFrame:
    """One row per text and shingle; ``texts`` has doc_id, text, n (its shingles) and component_id."""
    return texts.mapInArrow(_shingle_rows, "shingle long, doc_id long, n long, component_id long")


def rarest_shingles(rows: DataFrame, percent: int) -> DataFrame:
    """The shingles by which a text can first meet one of another component that is alike enough.

    ``rows`` is from :func:`held_shingles`.  Each text's shingles are taken in one order for all: those that a
    single component holds, then the others by their number of holders.  If two texts of
    n and m shingles share none before a text's k-th, they share at most s = n - k + 1, and
    are alike enough only if (100 + percent) * s >= percent * (n + m).  ``least`` and
    ``most`` are the sizes m for which that can be; shingles that leave none are dropped.
    """
    held = rows.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("holders"),
        (F.min("component_id") < F.max("component_id")).alias("shared"))
    order = Window.partitionBy("doc_id").orderBy("shared", "holders", "shingle")
    left = F.col("n") - F.row_number().over(order) + 1
    return (rows.join(held, "shingle")
            .withColumns({"least": F.ceil(F.col("n") * percent / 100),
                          "most": F.least(F.floor(left * (100 + percent) / percent) - F.col("n"),
                                          F.floor(F.col("n") * 100 / percent))})
            .where("shared and least <= most").drop("shared"))


def _size_class(size: str) -> Column:
    return F.floor(F.log(F.col(size)) / SIZE_STEP)


_WITHIN_REACH = ("l.component_id <> r.component_id"
                 " and r.n between l.least and l.most and l.n between r.least and r.most")
_PAIR = ["least(l.doc_id, r.doc_id) a", "greatest(l.doc_id, r.doc_id) b"]


def central_pairs(rarest: DataFrame) -> DataFrame:
    """Pairs (a, b) within reach of which one is the shingle's most central holder.

    That is the one with the fewest rarer shingles for its size.  Where a text's edited copies
    are there but not the text itself, it comes closest to it.
    """
    holder = F.struct((F.col("most") / F.col("n")).alias("reach"), "doc_id", "component_id", "n", "least", "most")
    return (rarest.groupBy("shingle").agg(F.max(holder).alias("l")).join(rarest.alias("r"), "shingle")
            .where(_WITHIN_REACH).selectExpr(*_PAIR))


def pairs_within_reach(rarest: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that could be alike enough.

    ``rarest`` is from :func:`rarest_shingles`.  Of two components that hold a shingle one is
    not the largest there, so only texts outside the largest look for others.  Where there are
    many, they look in the size classes within their reach.
    """
    largest = rarest.groupBy("shingle").agg(F.mode("component_id", True).alias("largest"))
    many = F.col("holders") > MANY_HOLDERS
    any_size = F.lit(-1).cast("long")
    seeking = rarest.join(largest, "shingle").where("component_id <> largest").withColumn("class", F.explode(
        F.when(many, F.sequence(_size_class("least"), _size_class("most"))).otherwise(F.array(any_size))))
    found = rarest.withColumn("class", F.when(many, _size_class("n")).otherwise(any_size))
    return (seeking.alias("l").join(found.alias("r"), ["shingle", "class"])
            .where(_WITHIN_REACH).where("r.component_id = l.largest or l.doc_id < r.doc_id").selectExpr(*_PAIR))


def _components(reps: DataFrame, links: DataFrame) -> DataFrame:
    """Per representative the smallest id it is linked with, directly or not."""
    ends = links.select(F.xxhash64("a", "b").alias("link"), F.explode(F.array("a", "b")).alias("doc_id"))
    joined = connected_components(ends, "link", "doc_id").select("doc_id", "component_id")
    return (reps.select("doc_id").join(joined, "doc_id", "left")
            .select("doc_id", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT, band: int = BAND) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % alike.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row
    per doc_id: doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (doc_id is that smallest id).  A null or blank text has
    no shingles and links with nothing; rows that repeat a doc_id count once, as
    the row with the greatest set; a null doc_id is left out.  An empty table
    gives an empty result.

    ``band`` registers make a band.  A lower ``percent`` needs shorter bands: two sets
    just at the threshold share no band about once in 20,000 pairs with 6 registers at
    85 % and with 5 at 80 %, but once in 600 with 6 at 80 %.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near-duplicates")
    docs = one_row_per_id(docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text"))
    sketches = stored(sketch_documents(docs), f"{work}/sketches")
    key = ["set_low", "set_high", "n_shingles"]
    full = sketches.where(F.col("n_shingles") > 0)
    reps = stored(full.groupBy(*key).agg(F.min("doc_id").alias("doc_id"),
                                          F.count(F.lit(1)).alias("copies"),
                                          F.first("registers").alias("registers")), f"{work}/classes")
    bands = F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // band - 1)),
        lambda i: F.xxhash64(i, F.substring("registers", i * 2 * band + 1, F.lit(2 * band)))))
    entries = reps.select("doc_id", "copies", bands.alias("bucket"))
    leaders = (entries.groupBy("bucket")
               .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                    F.max(F.struct("copies", "doc_id"))["doc_id"].alias("most_copied"))
               .where("first < last"))
    entries = stored(entries.join(leaders, "bucket").select("bucket", "doc_id", "most_copied", "first"),
                      f"{work}/buckets")
    ids = stored(entries.select(F.col("doc_id").alias("key")).distinct(), f"{work}/candidate-ids")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    if n := ids.count():
        likely = BloomFilter(ids, n, 1, f"{work}/filter", FILTER_BITS)
        texts = texts.where(likely.holds(F.col("doc_id")))
    texts = stored(texts.join(ids.withColumnRenamed("key", "doc_id"), "doc_id"), f"{work}/texts")

    sketch = reps.select("doc_id", F.col("n_shingles").alias("n"), "registers")

    def links_among(pairs: DataFrame, step: str) -> DataFrame:
        near = (pairs.distinct()
                .join(sketch.toDF("a", "n_a", "registers_a"), "a")
                .join(sketch.toDF("b", "n_b", "registers_b"), "b")
                .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
                .mapInArrow(_plausible(least_estimate(percent)), "a long, b long"))
        near = stored(near, f"{work}/{step}-candidates")
        return stored(verified(near, texts, percent), f"{work}/{step}-links")

    led = entries.select(F.explode(F.array("most_copied", "first")).alias("a"), F.col("doc_id").alias("b"))
    links = links_among(led.where("a <> b").select(F.least("a", "b").alias("a"),
                                                   F.greatest("a", "b").alias("b")), "leader")
    components = stored(_components(reps, links), f"{work}/leader-components")

    labelled = entries.join(components, "doc_id").select("bucket", "doc_id", "component_id")
    split = (labelled.groupBy("bucket").agg(F.min("component_id").alias("x"),
                                            F.max("component_id").alias("y"))
             .where("x < y").select("bucket"))
    apart = stored(labelled.join(split, "bucket").select("doc_id", "component_id").distinct(), f"{work}/apart")
    apart = apart.join(reps.select("doc_id", F.col("n_shingles").alias("n")), "doc_id")
    shingles = stored(held_shingles(texts.join(apart, "doc_id")), f"{work}/shingles")
    rarest = stored(rarest_shingles(shingles, percent), f"{work}/rarest-shingles")
    central = links_among(central_pairs(rarest), "central")
    if not central.isEmpty():
        links = links.unionByName(central)
        components = stored(_components(reps, links), f"{work}/central-components")
        rarest = stored(rarest.drop("component_id").join(components, "doc_id"), f"{work}/joined-shingles")
    more = links_among(pairs_within_reach(rarest), "rest")
    if not more.isEmpty():
        components = stored(_components(reps, links.unionByName(more)), f"{work}/components")

    classes = reps.join(components, "doc_id").select(*key, "component_id")
    return (sketches.join(classes, key, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Keep of the rows that repeat a doc_id the one with the greatest shingle set.

    Rows without a doc_id all stay.  Only repeated ids are sketched and compared.
    """
    work = new_work_dir(docs.sparkSession, "repeated-ids")
    repeated = stored(docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select("doc_id"), f"{work}/ids")
    if repeated.isEmpty():
        return docs
    rows = stored(docs.join(repeated, "doc_id").select(F.monotonically_increasing_id().alias("row"),
                                                       F.struct(*docs.columns).alias("doc")), f"{work}/rows")
    sets = sketch_documents(rows.select(F.col("row").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "row")
    order = F.struct("n_shingles", "set_low", "set_high", "content", "row")
    greatest = (sets.join(rows.select("row", "doc.doc_id", F.xxhash64("doc").alias("content")), "row")
                .groupBy("doc_id").agg(F.max(order)["row"].alias("row")).select("row"))
    chosen = stored(rows.join(greatest, "row").select("doc.*"), f"{work}/chosen")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(chosen)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    checkpoint_root(spark)
    return near_duplicates(read_table(spark, root, "documents"))
