"""How far the vocabularies of a language's sources diverge, term by term and source by source.

Terms are counted per task and stored with their texts, next to a 64-bit digest of each. All shuffles of
counts read only the digests; the texts stay in the table. Two terms of one digest would be counted as one,
so the smallest and largest text of every digest that is kept are compared, and where they differ its
counts are taken again per text. Texts are joined back only to the terms that are reported.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadline.context import checkpoint_dir, write_table
from loadline.llm.batches import batch, documents, small_batches, utf8
from loadline.operators.joins import join_small

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Unit in which shares of terms are expressed, and what is added to every count.
UNIT = 1_000_000_000
PRIOR = 2
#: Distinct terms that a task holds before it writes them out, and bytes of text that it splits at once.
HELD_TERMS = 400_000
PIECE = 1 << 22
#: Terms and sources compared at a time.
BLOCK_TERMS = 4096
BLOCK_SOURCES = 128

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The runs of letters and non-ASCII characters of a UTF-8 text, A-Z in lower case, in several lists."""
    at = 0
    while at < len(text):
        end = at + PIECE
        while end < len(text) and _LETTERS[text[end]] != 32:  # a term must not be cut
            end += 1
        yield text[at:end].translate(_LETTERS).split()
        at = end


def _counted(docs: DataFrame, bits: int) -> DataFrame:
    """Term counts of each task: (``lang_id``, ``group_id``, ``digest``, ``term``, ``n``, ``docs``)."""
    numbers = [(n, pa.int64()) for n in ("lang_id", "group_id", "digest")]
    schema = pa.schema([*numbers, ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], tuple[Counter, Counter]] = {}

        def emptied() -> Iterator[pa.RecordBatch]:
            for (lang, group), (n, docs) in held.items():
                found = list(n)
                digests = np.fromiter((xxhash.xxh64_intdigest(t) >> (64 - bits) for t in found), np.uint64, len(found))
                same = (np.full(len(found), k, np.int64) for k in (lang, group))
                texts = pa.array(found, pa.binary()).cast(pa.string())
                yield batch(schema, *same, digests.view(np.int64), texts, list(n.values()), [docs[t] for t in found])
            held.clear()

        for b in batches:
            for lang, group, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), utf8(b.column(2))):
                n, docs = held.setdefault((lang, group), (Counter(), Counter()))
                seen: set[bytes] = set()
                for piece in terms(text):
                    n.update(piece)
                    seen.update(piece)
                docs.update(seen)
            if sum(len(n) for n, _ in held.values()) > HELD_TERMS:
                yield from emptied()
        yield from emptied()

    fields = "lang_id long, group_id long, digest long, term string, n long, docs long"
    return docs.select("lang_id", "group_id", "text").mapInArrow(run, fields)


def _seed(groups: DataFrame) -> int:
    """A seed under which the hashes of all groups, and those of all languages, differ."""
    seed = 0
    while True:
        lang, group = F.xxhash64(F.lit(seed), "lang"), F.xxhash64(F.lit(seed), "lang", "source")
        found = groups.agg(
            F.count("*"), F.count_distinct(group), F.count_distinct("lang"), F.count_distinct(lang)
        ).first()
        if found[0] == found[1] and found[2] == found[3]:
            return seed
        seed += 1


def _share(n: Column, total: Column, kept: Column) -> Column:
    """One more than the share of a count in whole units, exactly; each term counts ``PRIOR`` more than it occurs."""
    part, whole = ((x + PRIOR * k).cast("decimal(19,0)") for x, k in ((n, 1), (total, kept)))
    return F.when(kept > 0, 1 + F.call_function("div", part * F.lit(UNIT), whole)).otherwise(1)


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a - b) ** 2 // (a + b)


def _between_sources(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed distance between the shares of any two sources of a language: (``group_id``, ``other_id``, ``value``).

    Terms are dealt into blocks and sources into stripes. A task gets the shares of one block in two stripes,
    and the share that each of these sources gives a term it lacks.
    """
    blocks = F.greatest(F.ceil(F.col("kept") / BLOCK_TERMS), F.lit(1))
    lacking = groups.select(
        "lang_id", "group_id", "stripe", "stripes", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"),
        F.lit(None).cast("long").alias("digest"), F.lit("").alias("split"), F.col("lacking").alias("p"),
    )
    found = shares.select(
        "lang_id", "group_id", "stripe", "stripes", F.pmod(F.xxhash64("digest"), blocks).alias("block"), "digest", "split", "p"
    )
    own = F.col("stripe")
    others = F.transform(F.sequence(F.lit(0).cast("long"), F.col("stripes") - 1), lambda o: F.struct(F.least(own, o).alias("a"), F.greatest(own, o).alias("b")))
    dealt = found.union(lacking).withColumn("pair", F.explode(others))
    keys = ["lang_id", "pair", "block"]
    schema = pa.schema([(n, pa.int64()) for n in ("group_id", "other_id", "value", "seen")])

    def compared(table: pa.Table) -> pa.Table:
        ids, at = np.unique(table.column("group_id").to_numpy(), return_inverse=True)
        p, stripe = table.column("p").to_numpy(), table.column("stripe").to_numpy()
        none = table.column("digest").is_null().to_numpy()
        absent, of = np.empty(len(ids), np.int64), np.empty(len(ids), np.int64)
        absent[at[none]], of[at[none]] = p[none], stripe[none]
        names = zip(table.column("digest").filter(~none).to_pylist(), table.column("split").filter(~none).to_pylist())
        number: dict = {}
        term = np.fromiter((number.setdefault(x, len(number)) for x in names), np.int64)
        share = np.repeat(absent[:, None], len(number), axis=1)
        share[at[~none], term] = p[~none]
        rows = []
        apart = of.min() != of.max()
        for i in range(len(ids)):
            # Sources of one stripe are compared where that stripe meets itself.
            mates = np.flatnonzero((of != of[i]) if apart else (np.arange(len(ids)) != i))
            value = _distances(share[i][None, :], share[mates]).sum(axis=1)
            rows.append((np.full(len(mates), ids[i]), ids[mates], value, np.full(len(mates), len(number))))
        return pa.table([np.concatenate(x) for x in zip(*rows)], schema=schema)

    parts = dealt.groupBy(*keys).applyInArrow(compared, "group_id long, other_id long, value long, seen long")
    summed = parts.groupBy("group_id", "other_id").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    one, two = (
        groups.select(F.col("group_id").alias(n), F.col("lacking").alias(p), F.col("kept").alias(f"{n}_kept"))
        for n, p in (("group_id", "p"), ("other_id", "q"))
    )
    # Terms that none of a task's sources has are missing from its sum; all of them are equally far apart.
    rest = (F.col("group_id_kept") - F.col("seen")) * _distance(F.col("p"), F.col("q"))
    joined = join_small(join_small(summed, one, "group_id"), two, "other_id")
    return joined.select("group_id", "other_id", (F.col("value") + rest).alias("value"))


def _kept_terms(counted: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Counts of the terms in at least ``least`` documents of their language, and the terms' texts.

    The counts are (``lang_id``, ``group_id``, ``digest``, ``split``, ``n``), the texts (``lang_id``, ``digest``,
    ``text``). ``split`` is empty, or the text where a digest stands for several terms.
    """
    key = ["lang_id", "digest"]
    often = counted.groupBy(*key).agg(F.sum("docs").alias("in_docs")).where(F.col("in_docs") >= least).select(*key).checkpoint()
    texts = join_small(counted, often, key, "left_semi").groupBy(*key).agg(F.min("term").alias("text"), F.max("term").alias("last"))
    texts = texts.checkpoint()
    alone = texts.where("text = last").select(*key, "text")
    shared = texts.where("text <> last").select(*key).checkpoint()
    counts = join_small(counted, alone.select(*key), key, "left_semi").groupBy("lang_id", "group_id", "digest")
    counts = counts.agg(F.sum("n").alias("n")).select("lang_id", "group_id", "digest", F.lit("").alias("split"), "n")
    apart = join_small(counted, shared, key, "left_semi").withColumnRenamed("term", "split")
    frequent = apart.groupBy(*key, "split").agg(F.sum("docs").alias("in_docs")).where(F.col("in_docs") >= least)
    apart = apart.join(frequent, [*key, "split"], "left_semi").groupBy("lang_id", "group_id", "digest", "split")
    return counts.union(apart.agg(F.sum("n").alias("n"))).checkpoint(), alone


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """How far each source's use of terms is from the other sources of its language, and by which terms.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty, and other columns change nothing.
    Each language keeps the terms that stand in at least ``least`` of its documents. Rows (``lang``,
    ``source``, ``part``, ``item``, ``value``, ``rank``): part ``pair`` has the summed distance to every other
    source of the language, part ``term`` the ``top`` terms that the source uses more than the language
    does. Ties go to the smaller text. Repeated rows count as often as they occur. A source without
    terms has pairs only; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/terms-{uuid.uuid4().hex}"
    small_batches(spark)
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    named = rows.groupBy("lang", "source").count().checkpoint()
    seed = _seed(named)
    ids = {"lang_id": F.xxhash64(F.lit(seed), "lang"), "group_id": F.xxhash64(F.lit(seed), "lang", "source")}
    counted = write_table(_counted(rows.withColumns(ids), digest_bits), folder)
    counts, texts = _kept_terms(counted, least)

    kept = counts.groupBy("lang_id").agg(F.count_distinct("digest", "split").alias("kept"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("group_id").agg(F.sum("n").alias("total"))
    groups = named.withColumns(ids).join(kept, "lang_id", "left").join(totals, "group_id", "left").na.fill(0)
    # Sources are numbered by language to deal them into stripes; there is one row per source.
    place = F.row_number().over(Window.partitionBy("lang_id").orderBy("source")) - 1
    most = F.count("*").over(Window.partitionBy("lang_id"))
    groups = groups.withColumns({
        "stripe": F.floor(place / BLOCK_SOURCES),
        "stripes": F.ceil(most / BLOCK_SOURCES),
        "lacking": _share(F.lit(0), F.col("total"), F.col("kept")),
    }).checkpoint()

    in_lang = F.sum("n").over(Window.partitionBy("lang_id", "digest", "split"))
    shares = join_small(counts.withColumn("in_lang", in_lang), groups.drop("lang_id", "count"), "group_id", "inner")
    shares = shares.withColumns({
        "p": _share(F.col("n"), F.col("total"), F.col("kept")),
        "q": _share(F.col("in_lang"), F.col("lang_total"), F.col("kept")),
    })
    pairs = _between_sources(shares, groups)
    others = groups.select(F.col("group_id").alias("other_id"), F.col("source").alias("item"))
    pairs = join_small(pairs, others, "other_id").select("group_id", F.lit("pair").alias("part"), "item", "value")

    far = shares.where("p > q").select("group_id", "lang_id", "digest", "split", _distance(F.col("p"), F.col("q")).alias("value"))
    by_value = Window.partitionBy("group_id").orderBy(F.desc("value"))
    last = far.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)
    last = last.groupBy("group_id").agg(F.min("value").alias("last"))
    reached = join_small(far, last, "group_id", "inner").where("value >= last").join(texts, ["lang_id", "digest"], "left")
    item = F.when(F.col("split") != "", F.col("split")).otherwise(F.col("text"))
    reached = reached.select("group_id", F.lit("term").alias("part"), item.alias("item"), "value")
    order = Window.partitionBy("group_id", "part").orderBy(F.desc("value"), "item")
    reached = reached.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    found = pairs.withColumn("rank", F.row_number().over(order)).union(reached)
    found = join_small(found, groups.select("group_id", "lang", "source"), "group_id")
    return found.select("lang", "source", "part", "item", "value", "rank")


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of all sources of the documents."""
    return source_divergence(documents(spark, root))
