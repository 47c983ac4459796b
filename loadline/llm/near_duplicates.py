"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits; near copies differ in few. Distinct fingerprints are dealt into tiles by
the population counts (set bits) of their segments. Two fingerprints within the radius can't differ
by more than the radius in those counts, so only tiles that close are compared; all others are
skipped without losing a link. Inside a tile numpy compares by exclusive-or and bit counts, and
keeps a spanning forest of what it finds, so a group of thousands of near copies yields links in
proportion to its size. Groups of equal fingerprints are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.context import checkpoint_dir
from loadline.llm.batches import documents, small_batches, utf8
from loadline.llm.components import connected_components

SEED = 42
BITS = 64
#: Distinct fingerprints up to which four segments make tiles small enough; eight above.
FEW_FINGERPRINTS = 20_000_000
SUMMED_AT_ONCE = 1 << 14


def simhash(text: bytes, words: int) -> int:
    """Fingerprint of UTF-8 text as a signed 64-bit integer; zero if it has no word.

    A-Z count as a-z, words end at white space. A bit is set if it is set in over half of the XXH64
    hashes of all runs of ``words`` words, repeats included; fewer words are one run.
    """
    found = text.lower().split()
    if not found:
        return 0
    runs = [b" ".join(found)] if len(found) <= words else map(b" ".join, zip(*(found[i:] for i in range(words))))
    hash_of = xxhash.xxh64_intdigest
    hashes = np.array([hash_of(run, SEED) for run in runs], "<u8")
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), SUMMED_AT_ONCE):
        part = hashes[at : at + SUMMED_AT_ONCE]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Replace column ``text`` by its SimHash as a signed 64-bit ``fingerprint``; null counts as empty."""
    small_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (text, fingerprint)]
    source = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string").alias(text))
    schema = source.drop(text).withColumn(fingerprint, F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([simhash(t, words) for t in utf8(b.column(len(kept)))], pa.int64())
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], found], names=[*kept, fingerprint])

    return source.mapInArrow(run, schema)


def _tile(fingerprint: Column, segments: int) -> Column:
    """Population counts of the segments, as the digits of one number."""
    width = BITS // segments
    mask = F.lit((1 << width) - 1).cast("long")
    counts = [F.bit_count(F.shiftrightunsigned(fingerprint, i * width).bitwiseAND(mask)) for i in range(segments)]
    tile = F.lit(0).cast("long")
    for count in counts:
        tile = tile * (width + 1 + 2 * BITS) + count
    return tile


def _steps(segments: int, distance: int) -> list[int]:
    """Differences between the numbers of tiles whose counts differ by at most ``distance`` in all.

    Of two opposite steps only one is kept, so that each pair of tiles meets once.
    """
    base = BITS // segments + 1 + 2 * BITS
    found = []
    for counts in product(range(-distance, distance + 1), repeat=segments):
        if sum(map(abs, counts)) <= distance and counts > (0,) * segments:
            step = 0
            for c in counts:
                step = step * base + c
            found.append(step)
    return sorted(found)


def _forest(own: np.ndarray, other: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all of a tile's fingerprints that own-own and own-other pairs join, without cycles."""
    links = []
    left, right = own, other
    waiting: list[tuple[np.uint64, bool]] = []
    while waiting or len(left):
        if waiting:
            value, is_own = waiting.pop()
        else:
            value, is_own, left = left[-1], True, left[:-1]
        if len(left):
            near = np.bitwise_count(left ^ value) <= distance
            if near.any():
                links += [(value, x) for x in left[near]]
                waiting += [(x, True) for x in left[near]]
                left = left[~near]
        if is_own and len(right):
            near = np.bitwise_count(right ^ value) <= distance
            if near.any():
                links += [(value, x) for x in right[near]]
                waiting += [(x, False) for x in right[near]]
                right = right[~near]
    return links


def near_links(distinct: DataFrame, distance: int, segments: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``distance`` bits.

    Pairs reachable through other links are left out; connectivity is exact.
    """
    tile = _tile(F.col("fingerprint"), segments)
    steps = F.array(*(F.lit(s).cast("long") for s in _steps(segments, distance)))
    own = distinct.select(tile.alias("tile"), F.lit(True).alias("own"), "fingerprint")
    lent = distinct.select(F.explode(F.transform(steps, lambda s: tile - s)).alias("tile"), F.lit(False), "fingerprint")
    dealt = own.union(lent).repartition("tile").sortWithinPartitions("tile")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compared(tiles: np.ndarray, own: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        links: list[tuple[int, int]] = []
        edges = np.flatnonzero(np.diff(tiles, prepend=tiles[0] - 1, append=tiles[-1] + 1))
        counts = np.add.reduceat(own.astype(np.int64), edges[:-1])
        for at in np.flatnonzero((counts > 0) & (np.diff(edges) > 1)):
            mine, part = own[edges[at] : edges[at + 1]], values[edges[at] : edges[at + 1]]
            links += _forest(part[mine], part[~mine], distance)
        found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for b in batches:
            if not b.num_rows:
                continue
            tiles, own, values = (b.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            held.append((tiles, own, values.view(np.uint64)))
            if tiles[-1] == held[0][0][0]:
                continue  # still the same tile
            tiles, own, values = (np.concatenate(x) for x in zip(*held))
            last = np.searchsorted(tiles, tiles[-1])  # the last tile may go on in the next batch
            yield compared(tiles[:last], own[:last], values[:last])
            held = [(tiles[last:], own[last:], values[last:])]
        if held:
            yield compared(*(np.concatenate(x) for x in zip(*held)))

    return dealt.mapInArrow(run, "a long, b long")


def group_near_duplicates(
    docs: DataFrame, words: int = 3, distance: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The ``fingerprint`` of every document and its ``component_id``, the smallest id it is linked to.

    Fingerprints link at ``distance`` or fewer differing bits; a component holds everything reachable.
    One row (``doc_id``, ``fingerprint``, ``component_id``) per input row, repeated rows included. A null
    or empty text has fingerprint zero and links like any other. A row with a null id gets the component
    its fingerprint belongs to, null if no row of that component has an id. An empty table gives none.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    marked = fingerprints(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")), words)
    marked = marked.checkpoint()
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    segments = 4 if first.count() <= FEW_FINGERPRINTS else 8
    links = near_links(first.select("fingerprint"), distance, segments).checkpoint()
    roots = connected_components(links)
    # The components are of fingerprints; each is named after its smallest document.
    classes = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    names = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = classes.join(names, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document, with its fingerprint in hexadecimal."""
    found = group_near_duplicates(documents(spark, root))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))).select(
        "doc_id", "fingerprint", "component_id"
    )
