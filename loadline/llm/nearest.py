"""Exact nearest vectors by distributed histogram selection.

Vectors are packed into blocks, and each block of queries meets each block of candidates once per
pass. A pass scores all pairs of both blocks and returns, per query, a histogram of the highest
scores. Summed over all blocks, the histograms show which bin holds the k-th highest score; the next
pass splits that bin. When bins are one wide the k-th score is known exactly, and a last pass
returns only the scores that reach it. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.context import checkpoint_dir
from loadline.llm.batches import batch, small_batches

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 2048
BINS = 1 << 12
MOST_SHARES = 256
#: Largest integer up to which sums of products are exact in double precision.
EXACT_DOUBLE = 1 << 53

BLOCK = "ids binary, vectors binary, dims int"


def quantise(vectors: DataFrame, scale: float, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Integer vectors (``vec_id``, ``vector``): floor(scale * x) of every component x as a double.

    Rows with a null id, and vectors that are null, empty or hold a null, infinite or undefined
    component, are left out.
    """
    values = F.transform(F.col(f"`{embedding}`"), lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col(f"`{vec_id}`").isNotNull() & (F.size(values) > 0) & finite)
        .select(
            F.col(f"`{vec_id}`").cast("long").alias("vec_id"),
            F.transform(values, lambda x: F.floor(x * scale).cast("long")).alias("vector"),
        )
    )


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors of one dimension, each as two byte strings."""

    schema = pa.schema([("ids", pa.binary()), ("vectors", pa.binary()), ("dims", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, list[int]]]] = {}

        def block(dims: int) -> pa.RecordBatch:
            ids, values = zip(*held.pop(dims))
            return batch(schema, [np.array(ids, "<i8").tobytes()], [np.array(values, "<i8").tobytes()], [dims])

        for b in batches:
            for i, v in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                held.setdefault(len(v), []).append((i, v))
                if len(held[len(v)]) == rows:
                    yield block(len(v))
        for dims in list(held):
            yield block(dims)

    return vectors.select("vec_id", "vector").mapInArrow(run, BLOCK)


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products: in double precision where that is exact, else in integers."""
    largest = int(np.abs(queries).max()) * int(np.abs(candidates).max()) * queries.shape[1]
    if largest < EXACT_DOUBLE:
        return (queries.astype(np.float64) @ candidates.astype(np.float64).T).astype(np.int64)
    return queries @ candidates.T


def _histograms(keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row of ``keys`` the counts of its k highest: (row, key, count). Lower ones can't decide the k-th."""
    if keys.shape[1] > k:
        keys = np.partition(keys, keys.shape[1] - k, axis=1)[:, -k:]
    keys = np.sort(keys, axis=1)
    rows = np.repeat(np.arange(len(keys)), keys.shape[1])
    flat = keys.ravel()
    starts = np.flatnonzero((np.diff(flat, prepend=flat[0] - 1) != 0) | (np.diff(rows, prepend=-1) != 0))
    return rows[starts], flat[starts], np.diff(np.append(starts, len(flat)))


def nearest(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query: (``query_id``, ``rank``, ``vec_id``, ``score``).

    Both tables hold (``vec_id``, ``vector``) of integers. A query's own id is no candidate. Ties go to
    the smaller id; fewer candidates than ``k`` are all returned. Vectors of different length don't
    meet. Repeated candidate rows count as often as they occur, and every repeated query row gets its own ranks. Scores must fit 64 bits.
    """
    spark = queries.sparkSession
    checkpoint_dir(spark)
    small_batches(spark)
    asked = _packed(queries, QUERY_BLOCK).withColumn("block", F.monotonically_increasing_id() * QUERY_BLOCK).checkpoint()
    held = _packed(candidates, CANDIDATE_BLOCK).checkpoint()
    bound = candidates.select(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("m"))
    wide = queries.select(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("m"))
    longest = (bound.first().m or 0.0) * (wide.first().m or 0.0)
    # No inner product is larger than the product of both lengths.
    width = 1
    while width * BINS < 2 * longest**0.5 + 2:
        width *= BINS
    # Candidate blocks are dealt into shares, and every query block visits every share.
    shares = min(held.count(), MOST_SHARES)
    dealt = held.select(
        F.pmod(F.xxhash64("ids"), F.lit(max(shares, 1))).alias("share"),
        "dims",
        F.col("ids").alias("near_ids"),
        F.col("vectors").alias("near"),
    )
    visiting = asked.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(shares, 1) - 1).cast("long"))))
    pairs = dealt.join(visiting, ["share", "dims"])

    def unpacked(b: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        for near_ids, near, dims, ids, vectors, block, low in zip(*(b.column(i).to_pylist() for i in range(7))):
            shape = (-1, dims)
            own, theirs = np.frombuffer(ids, "<i8"), np.frombuffer(near_ids, "<i8")
            scores = _scores(np.frombuffer(vectors, "<i8").reshape(shape), np.frombuffer(near, "<i8").reshape(shape))
            known = np.frombuffer(low, "<i8") if low else None
            rows = block + np.arange(len(own))  # a number for each query row, as ids may repeat
            yield rows, own, theirs, scores, own[:, None] == theirs[None, :], known

    count_schema = pa.schema([(n, pa.int64()) for n in ("query", "bin", "n")])
    none = np.iinfo(np.int64).min

    def counted(width: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for queries, _, _, scores, same, low in unpacked(b):
                    bins = scores // width
                    if low is not None:  # scores above the bin under refinement are counted together
                        top = low[:, None] + BINS
                        bins = np.where(bins < low[:, None], none, np.minimum(bins, top))
                    bins[same] = none
                    row, at, n = _histograms(bins, k)
                    real = at != none
                    yield batch(count_schema, queries[row[real]], at[real], n[real])

        return run

    result_schema = pa.schema([(n, pa.int64()) for n in ("query", "query_id", "vec_id", "score")])

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for queries, own, theirs, scores, same, low in unpacked(b):
                order = np.argsort(theirs, kind="stable")
                good = ((scores >= low[:, None]) & ~same)[:, order]
                tied = good & (scores[:, order] == low[:, None])
                good &= ~tied | (np.cumsum(tied, axis=1) <= k)  # of ties only the smallest ids can count
                row, at = np.nonzero(good)
                at = order[at]
                yield batch(result_schema, queries[row], own[row], theirs[at], scores[row, at])

    def with_low(low: DataFrame | None) -> DataFrame:
        """Block pairs with the lowest value still in question per query, in the block's order."""
        columns = ["near_ids", "near", "dims", "ids", "vectors", "block"]
        if low is None:
            return pairs.select(*columns, F.lit(None).cast("binary").alias("low"))
        lows = low.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "low"))).alias("found"))
        schema = pa.schema([("block", pa.int64()), ("low", pa.binary())])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                found = [np.array([x["low"] for x in f], "<i8").tobytes() for f in b.column(1).to_pylist()]
                yield batch(schema, b.column(0), found)

        return pairs.join(lows.mapInArrow(run, "block long, low binary"), "block").select(*columns, "low")

    members = asked.select("block", "ids").mapInArrow(_members, "block long, at int, query long").checkpoint()
    low = None
    while True:
        bins = with_low(low).mapInArrow(counted(width), "query long, bin long, n long")
        bins = bins.groupBy("query", "bin").agg(F.sum("n").alias("n"))
        above = F.collect_list(F.struct((-F.col("bin")).alias("bin"), "n"))
        kth = F.aggregate(
            F.sort_array(above),
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("bin")),
            lambda s, x: F.struct(
                (s["n"] + x["n"]).alias("n"), F.when(s["n"] < k, -x["bin"]).otherwise(s["bin"]).alias("bin")
            ),
        )["bin"]
        found = bins.groupBy("query").agg(kth.alias("bin"))
        finer = max(width // BINS, 1)
        # A query without any candidate has no bin; nothing reaches the highest value.
        value = F.coalesce(F.col("bin") * (width // finer), F.lit(np.iinfo(np.int64).max - 2 * BINS))
        low = members.join(found, "query", "left").select("block", "at", value.alias("low")).checkpoint()
        if width == 1:
            break
        width = finer
    best = with_low(low).mapInArrow(reached, "query long, query_id long, vec_id long, score long")
    ranked = best.groupBy("query", "query_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k).alias("best")
    )
    return ranked.select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.vec_id").alias("vec_id"), (-F.col("col.s")).alias("score")
    )


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("block", pa.int64()), ("at", pa.int32()), ("query", pa.int64())])
    for b in batches:
        for block, ids in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
            at = np.arange(len(ids) // 8)
            yield batch(schema, np.full(len(at), block), at.astype(np.int32), block + at)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, against all others."""
    vectors = quantise(spark.read.parquet(f"{root}/embeddings.parquet"), 64.0)
    return nearest(vectors.where("vec_id % 20 = 0"), vectors, 20)
