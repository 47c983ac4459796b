"""Benchmark passages in documents, found with DataFrame functions only.

A window as long as a benchmark item is compared with the item by SimHash, and verified by the
weighted similarity of their word shingles. Windows are cut where a document holds a shingle of an item,
lined up as in the item, and where they begin with such a shingle: moving a window on past a shingle that
the item lacks never lowers its similarity, so one of the latter is always a most similar window. Of
these, windows with too few shared shingles to reach the least similarity are left out. The
fingerprints are cut into one block more than bits may differ: two within the radius agree on a
block, so a join on equal blocks finds them all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.context import checkpoint_dir
from loadline.llm.batches import documents
from loadline.operators.joins import join_small

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At similarity 0.8 fingerprints differ in 10 of 64 bits on average, with a deviation of 3.
RADIUS = 24
BITS = 64
MOST_BROADCAST = 200_000


def _words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words in order; empty if there are fewer words."""
    starts = F.sequence(F.lit(0), F.size(words) - size)
    hashed = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))
    return F.when(F.size(words) >= size, hashed).otherwise(F.array().cast("array<bigint>"))


def _simhash(shingles: Column) -> Column:
    """A bit is set if it is set in over half of the shingles."""

    def bit(i: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, i))
        return F.when(ones * 2 > F.size(shingles), F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))

    parts = [bit(F.lit(i)) * F.lit(1 << i if i < BITS - 1 else -(1 << i)).cast("long") for i in range(BITS)]
    return reduce(Column.bitwiseOR, parts)


def _blocks(fingerprint: Column) -> Column:
    """The blocks of a fingerprint, numbered; one more than ``RADIUS``."""
    cuts = [BITS * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    blocks = [
        F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1).cast("long")) + (i << 8)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ]
    return F.array(*blocks)


def _similarity(a: Column, b: Column) -> Column:
    """Shared weight over all weight, a shingle weighing as often as it occurs."""

    def count(side: Column, shingle: Column) -> Column:
        return F.size(F.filter(side, lambda x: x == shingle))

    def total(pick) -> Column:
        return F.aggregate(F.array_union(a, b), F.lit(0), lambda n, s: n + pick(count(a, s), count(b, s)))

    return total(F.least) / total(F.greatest)


def _starts(places: Column, length: Column, size: Column, words: Column) -> Column:
    """Those of the sorted ``places`` of shared shingles where a window begins that can be similar enough."""
    reach = length - size  # from a window's first shingle to its last

    def enough(place: Column, i: Column) -> Column:
        held = F.least(reach, words - size - place) + 1  # fewer shingles where the text ends
        needed = F.ceil((reach + 1 + held) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6).cast("int")
        return F.coalesce(F.get(places, i + needed - 1) <= place + reach, F.lit(False))

    return F.filter(places, enough)


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: (``doc_id``, ``item_id``, ``start``, ``similarity``).

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns don't
    matter. One row per document and item with its most similar window, the earliest of equal ones that were cut;
    ``start`` counts words from 0. Words are runs of letters and digits in lower case. Items of fewer
    than five words are compared as one shingle. Null or empty texts and null ids match nothing,
    repeated rows count once, and an empty table on either side gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    items = (
        benchmark.select("item_id", _words(F.col("text")).alias("words"))
        .where("item_id IS NOT NULL AND size(words) > 0")
        .distinct()
        .withColumn("size", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
    )
    by_size = [
        items.where(F.col("size") == k).withColumn("shingles", _shingles(F.col("words"), k))
        for k in range(1, SHINGLE_WORDS + 1)
    ]
    items = (
        reduce(DataFrame.union, by_size)
        .select("item_id", "size", F.size("words").alias("length"), "shingles", _simhash(F.col("shingles")).alias("item_bits"))
        .checkpoint()
    )
    known = items.select("size", "length", F.posexplode("shingles").alias("at", "shingle")).distinct().checkpoint()
    worded = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    found = []
    for size in [r["size"] for r in items.select("size").distinct().collect()]:
        shingles = worded.select("doc_id", _words(F.col("text")).alias("words")).select(
            "doc_id", F.size("words").alias("total"), F.posexplode(_shingles(F.col("words"), size)).alias("place", "shingle")
        )
        hits = join_small(shingles, known.where(F.col("size") == size), "shingle", "inner", max_rows=MOST_BROADCAST)
        lined_up = F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("lined_up")
        found.append(hits.select("doc_id", "total", "size", "length", "place", lined_up))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start int, similarity double")
    begins = _starts(*map(F.col, ("places", "length", "size", "total")))
    starts = (
        reduce(DataFrame.union, found)
        .groupBy("doc_id", "total", "size", "length")
        .agg(F.sort_array(F.collect_set("place")).alias("places"), F.collect_set("lined_up").alias("lined_up"))
        .select("doc_id", "size", "length", F.explode(F.array_union("lined_up", begins)).alias("start"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("size", "length", "start")).alias("cuts"))
        .checkpoint()
    )
    windows = (
        join_small(worded, starts, "doc_id", "inner", max_rows=MOST_BROADCAST)
        .select("doc_id", _words(F.col("text")).alias("words"), "cuts")
        .select("doc_id", "words", F.explode("cuts").alias("cut"))
        .select("doc_id", "cut.*", F.slice("words", F.col("cut.start") + 1, F.col("cut.length")).alias("words"))
    )
    cases = F.coalesce(
        *(F.when(F.col("size") == k, _shingles(F.col("words"), k)) for k in range(1, SHINGLE_WORDS + 1))
    )
    windows = (
        windows.select("doc_id", "size", "length", "start", cases.alias("window"))
        .checkpoint()
        .withColumn("bits", _simhash(F.col("window")))
    )
    near = (
        windows.withColumn("block", F.explode(_blocks(F.col("bits"))))
        .join(items.withColumn("block", F.explode(_blocks(F.col("item_bits")))), ["size", "length", "block"])
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
        .select("doc_id", "item_id", "start", "window", "shingles")
        .distinct()
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before")))
    return (
        near.select("doc_id", "item_id", "start", _similarity(F.col("window"), F.col("shingles")).alias("similarity"))
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", (-F.col("best.before")).alias("start"), "best.similarity")
    )


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it stands."""
    return find_passages(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
