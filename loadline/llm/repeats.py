"""Repeated passages across documents by suffix trees, partitioned by prefix.

A passage of ``window`` words that two documents share also shares the place of its least word run
(of ``PREFIX_WORDS`` words, by hash). Only suffixes that start at such places enter the trees. They
are split into groups by that prefix, and groups of a single document are dropped. A group's suffixes
are sorted, which gives its suffix tree; a second tree holds the words before each suffix, read
backwards. Two suffixes share a window if they meet in a deep node of both trees, with depths that
add up to the window. Per node only the smallest document is compared, so no pairs are formed. A
group too large for one task is split further, and its parts are compared by the windows that each
part saw first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.context import checkpoint_dir
from loadline.llm.batches import batch, documents, small_batches, utf8

WINDOW = 50
PREFIX_WORDS = 8
#: Suffixes that one task sorts at a time; larger groups are split.
GROUP_SUFFIXES = 1 << 16
CACHED_WORDS = 300_000
PLACES = 24  # bits for the place of a word run in one stretch of text
STRETCH = 1 << 22
MIX = np.uint64(0x9E3779B97F4A7C15)


class _Codes(dict):
    """Hashes of words, computed once while they are remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code


def _codes(words: list[bytes], known: _Codes) -> np.ndarray:
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def _places(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the least word run of each window starts, and the hashes of those runs."""
    found, prefixes = [], []
    for at in range(0, len(codes) - window + 1, STRETCH):
        part = codes[at : at + STRETCH + window - 1]
        n = len(part) - PREFIX_WORDS + 1
        runs = np.zeros(n, np.uint64)
        for k in range(PREFIX_WORDS):
            runs = (runs ^ part[k : k + n]) * MIX
            runs ^= runs >> np.uint64(29)
        order = (runs >> np.uint64(PLACES) << np.uint64(PLACES)) | np.arange(n, dtype=np.uint64)
        reach, width = 1, window - PREFIX_WORDS + 1
        least = order
        while reach * 2 <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        windows = n - width + 1
        least = np.minimum(least[:windows], least[width - reach : width - reach + windows])
        places = np.unique(least & np.uint64((1 << PLACES) - 1)).astype(np.int64)
        found.append(places + at)
        prefixes.append(runs[places])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places, first = np.unique(np.concatenate(found), return_index=True)
    return places, np.concatenate(prefixes)[first]


def _depths(rows: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of rows of codes within their group, and how many codes each shares with the one before it."""
    keys = np.concatenate([group[:, None], rows], axis=1).astype(">u4")
    order = np.argsort(np.ascontiguousarray(keys).view(f"S{keys.shape[1] * 4}").ravel(), kind="stable")
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    depth = np.where(same.all(axis=1), rows.shape[1], same.argmin(axis=1) - 1)
    return order, np.concatenate([[-1], depth])


def _shared_windows(group: np.ndarray, doc: np.ndarray, before: np.ndarray, after: np.ndarray, window: int):
    """Per suffix, as bits by words taken from before it: windows that a smaller document of its group holds.

    Rows come sorted by document. Also returns the windows' node numbers for suffixes that met none, by bit.
    """
    right, right_depth = _depths(after, group)
    left, left_depth = _depths(before[:, ::-1], group)
    covered = np.zeros(len(doc), np.uint64)
    room_left, room_right = (before[:, ::-1] != 0).sum(1), (after != 0).sum(1)
    number = np.empty(len(doc), np.int64)
    for taken in range(before.shape[1] + 1):
        inside = (room_left >= taken) & (room_right >= window - taken)
        if not inside.any():
            continue
        number[right] = np.cumsum(right_depth < window - taken)
        node = number * (len(doc) + 1)
        number[left] = np.cumsum(left_depth < taken)
        node = (node + number)[inside]
        rows = np.flatnonzero(inside)
        order = np.argsort(node, kind="stable")  # the smallest document of a node comes first
        starts = np.flatnonzero(np.diff(node[order], prepend=-1))
        first = np.repeat(doc[rows[order[starts]]], np.diff(np.append(starts, len(order))))
        repeated = rows[order[doc[rows[order]] > first]]
        covered[repeated] |= np.uint64(1 << taken)
    return covered, room_left, room_right


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Starts of windows that also stand in a document with a smaller id.

    Rows (``doc_id``, ``version``, ``place``, ``taken``): bit b of ``taken`` marks the window that starts b
    words before ``place``. ``version`` is a hash of the text.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    small_batches(spark)
    back = window - PREFIX_WORDS
    source = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.hash("text").cast("long").alias("version"), "text")
    suffix_schema = pa.schema([(n, pa.int64()) for n in ("prefix", "doc_id", "version", "place")])

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Codes()
        for b in batches:
            found = []
            for doc, version, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), utf8(b.column(2))):
                places, prefixes = _places(_codes(text.split(), known), window)
                found.append((prefixes.view(np.int64), np.full(len(places), doc), np.full(len(places), version), places))
            if found:
                yield batch(suffix_schema, *(np.concatenate(x).astype(np.int64) for x in zip(*found)))

    suffixes = source.mapInArrow(sampled, "prefix long, doc_id long, version long, place long").checkpoint()
    groups = suffixes.groupBy("prefix").agg(
        F.count("*").alias("members"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    groups = groups.where("first < last").select("prefix", F.ceil(F.col("members") / GROUP_SUFFIXES).alias("parts"))
    wanted = (
        suffixes.join(groups, "prefix")
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("place", "prefix", "parts")).alias("places"))
    )
    width = back + window
    tree_schema = pa.schema([(n, pa.int64()) for n in ("prefix", "parts", "doc_id", "version", "place")] + [("words", pa.binary())])

    def surrounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Codes()
        for b in batches:
            for i, text in enumerate(utf8(b.column(2))):
                cut = b.column(3)[i].values
                place, prefix, parts = (cut.field(k).to_numpy() for k in range(3))
                codes = (_codes(text.split(), known) & np.uint64(0xFFFFFFFF)).astype(np.uint32) | np.uint32(1)
                padded = np.concatenate([np.zeros(back, np.uint32), codes, np.zeros(window, np.uint32)])
                for at in range(0, len(place), 4096):
                    p = place[at : at + 4096]
                    rows = padded[p[:, None] + np.arange(width)]
                    same = (np.full(len(p), b.column(k)[i].as_py()) for k in (0, 1))
                    yield batch(
                        tree_schema, prefix[at : at + 4096], parts[at : at + 4096], *same, p, [r.tobytes() for r in rows]
                    )

    fields = "prefix long, parts long, doc_id long, version long, place long, words binary"
    members = source.join(wanted, ["doc_id", "version"]).select("doc_id", "version", "text", "places").mapInArrow(surrounded, fields)
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    members = members.withColumn("part", part).repartition("prefix", "part").sortWithinPartitions("prefix", "part")
    out_schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "version", "place", "taken")] + [("open", pa.binary())])

    def compared(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        prefix, parts, doc, version, place, part = (
            table.column(n).to_numpy() for n in ("prefix", "parts", "doc_id", "version", "place", "part")
        )
        words = np.frombuffer(b"".join(table.column("words").to_pylist()), np.uint32).reshape(-1, width)
        group = np.cumsum((np.diff(prefix, prepend=prefix[0]) != 0) | (np.diff(part, prepend=part[0]) != 0)) + 1
        order = np.argsort(doc, kind="stable")
        group, doc, version, place, parts, words = (x[order] for x in (group, doc, version, place, parts, words))
        taken, left, right = _shared_windows(group, doc, words[:, :back], words[:, back:], window)
        some = taken != 0
        none = pa.nulls(int(some.sum()), pa.binary())
        yield batch(out_schema, doc[some], version[some], place[some], taken[some].view(np.int64), none)
        for b in range(back + 1):  # parts of one group still have to compare what each saw first
            rows = np.flatnonzero((parts > 1) & (left >= b) & (right >= window - b) & (taken >> np.uint64(b) & np.uint64(1) == 0))
            if len(rows):
                keys = [xxhash.xxh128_digest(words[r, back - b : back - b + window].tobytes()) for r in rows]
                yield batch(out_schema, doc[rows], version[rows], place[rows], np.full(len(rows), 1 << b), keys)

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for b in batches:
            if not b.num_rows:
                continue
            held.append(b)
            rows += b.num_rows
            if rows < GROUP_SUFFIXES:
                continue
            prefix, part = b.column(0).to_numpy(), b.column(6).to_numpy()
            last = np.flatnonzero((prefix != prefix[-1]) | (part != part[-1]))
            if len(last):  # the last group may go on in the next batch
                held[-1] = b.slice(0, int(last[-1]) + 1)
                yield from compared(held)
                held = [b.slice(int(last[-1]) + 1)]
                rows = held[0].num_rows
        if held:
            yield from compared(held)

    found = members.mapInArrow(grown, "doc_id long, version long, place long, taken long, open binary").checkpoint()
    opened = found.where("open IS NOT NULL")
    first = opened.groupBy("open").agg(F.min("doc_id").alias("first"))
    late = opened.join(first, "open").where("doc_id > first")
    columns = ["doc_id", "version", "place", "taken"]
    return found.where("open IS NULL").select(*columns).union(late.select(*columns))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Texts without the words of passages that a document with a smaller id also holds.

    ``docs`` has ``doc_id`` and ``text``. A passage is ``window`` words in a row, split at white space and
    compared as they are; windows are judged on the input. Rows (``doc_id``, ``n_words``, ``n_removed``,
    ``kept``), one per input row, repeated rows included: the rows of one id are no repeats of each other.
    ``kept`` joins the remaining words by one space. A null text has no words; a null id loses none.
    """
    source = docs.select("doc_id", F.hash("text").cast("long").alias("version"), "text")
    marks = (
        repeated_windows(docs, window)
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("place", "taken")).alias("marks"))
    )
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for i, text in enumerate(utf8(b.column(1))):
                words = text.split()
                removed = 0
                if b.column(2)[i].is_valid:
                    marked = b.column(2)[i].values
                    place, taken = (marked.field(k).to_numpy() for k in range(2))
                    change = np.zeros(len(words) + 1, np.int64)
                    for bit in range(window - PREFIX_WORDS + 1):
                        starts = place[(taken >> bit) & 1 == 1] - bit
                        np.add.at(change, starts, 1)
                        np.add.at(change, starts + window, -1)
                    covered = np.cumsum(change[:-1]) > 0
                    removed = int(covered.sum())
                    words_kept = [words[k] for k in np.flatnonzero(~covered)]
                else:
                    words_kept = words
                rows.append((len(words), removed, b" ".join(words_kept).decode("utf-8", "replace")))
            if rows:
                yield batch(schema, b.column(0), *zip(*rows))

    joined = source.join(marks, ["doc_id", "version"], "left").select(F.col("doc_id").cast("long"), "text", "marks")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many of them repeat a smaller document, and a digest of the rest."""
    found = remove_repeats(documents(spark, root).select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
