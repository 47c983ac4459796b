"""Removal of byte strings that repeat across documents, by a run-length index of their surroundings.

Every ``WINDOW`` bytes hold an anchor: their ``GRAM`` bytes of least hash. Equal windows have equal anchors, so
only text around anchors that several documents share is indexed. It is cut into fragments, which meet in
the task of the smallest document that has the anchor. There, the surroundings of each anchor are lined
up at it, and their Burrows-Wheeler transform is built column by column, from the anchor leftwards. A column
consists of runs of equal bytes, which are long where texts are copies. Inside a run, neighbours stay
neighbours in the next column and their match grows by one byte; only at the ends of runs are texts
looked up and compared. So the lengths of all matches are carried from column to column. Rows that match
over a whole window form a block, and the block's smallest document decides which rows repeat it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.context import checkpoint_dir, write_table
from loadline.llm.batches import batch, documents, release_steps, small_batches, utf8
from loadline.operators.joins import join_small

WINDOW = 50
GRAM = 24
BACK = WINDOW - GRAM  # how far a window reaches to the left of its anchor
AROUND = BACK + WINDOW
STRETCH_BITS = 18
#: Anchors that are indexed at a time, unless one group has more.
GROUP_ANCHORS = 1 << 17
#: Largest group that one task indexes, in about 300 MB; larger ones are split by document.
LARGEST_GROUP = 1 << 20
MIX = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
NO_DOCUMENT = np.iinfo(np.int64).max


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes at every place that has as many."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    n = len(data) - GRAM + 1
    found = words[:n] * MIX[0]
    for at in range(8, GRAM, 8):
        found ^= found >> np.uint64(32)
        found += words[at : at + n]
        found *= MIX[at // 8]
    return found ^ (found >> np.uint64(29))


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all windows in texts laid end to end; ``ends`` are the texts' ends."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    number = np.uint64((1 << STRETCH_BITS) - 1)
    width = WINDOW - GRAM + 1
    for at in range(0, len(data) - WINDOW + 1, (1 << STRETCH_BITS) - WINDOW):
        part = np.ascontiguousarray(data[at : at + (1 << STRETCH_BITS) - 1])
        found = _hashes(part)
        least = (found & ~number) | np.arange(len(found), dtype=np.uint64)
        reach = 1
        while reach * 2 <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        n = len(part) - WINDOW + 1
        least = np.minimum(least[:n], least[width - reach : width - reach + n])
        inside = np.ones(n, bool)
        for end in ends[np.searchsorted(ends, at, "right") : np.searchsorted(ends, at + len(part))]:
            inside[max(0, end - at - WINDOW + 1) : end - at] = False  # windows that run into the next text
        chosen = (least[inside] & number).astype(np.int64)
        chosen = chosen[np.diff(chosen, prepend=-1) != 0]
        places.append(chosen + at)
        hashes.append(found[chosen])
    return np.concatenate(places), np.concatenate(hashes)


def _anchored(docs: DataFrame) -> DataFrame:
    """All anchors: (``anchor``, ``key``, ``doc_id``, ``place``)."""
    schema = pa.schema([(n, pa.int64()) for n in ("anchor", "key", "doc_id", "place")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = utf8(b.column(2))
            ends = np.cumsum([len(t) for t in found])
            places, hashes = anchors(np.frombuffer(b"".join(found), np.uint8), ends)
            row = np.searchsorted(ends, places, "right")
            starts = ends - [len(t) for t in found]
            key, doc = (b.column(k).to_numpy()[row] for k in (0, 1))
            yield batch(schema, hashes.view(np.int64), key, doc, places - starts[row])

    return docs.mapInArrow(run, "anchor long, key long, doc_id long, place long")


def repeated_windows(doc: np.ndarray, around: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows around each anchor also stand around an anchor of a smaller document, and which exist.

    ``around`` has a row of ``AROUND`` bytes per anchor, which starts at column ``BACK``; ``left`` and ``right`` tell
    how many bytes before and from the anchor belong to the document. Column b of both results is the
    window that starts b bytes before the anchor.
    """
    n = len(doc)
    taken = np.arange(BACK + 1)
    whole = (left[:, None] >= taken) & (right[:, None] >= WINDOW - taken)
    repeated = np.zeros((n, BACK + 1), bool)
    order = np.argsort(np.ascontiguousarray(around[:, BACK:]).view(f"S{WINDOW}").ravel(), kind="stable")
    matched = _matches(around, order[:-1], order[1:], BACK)
    for start in range(BACK, -1, -1):
        block = np.flatnonzero(np.concatenate([[True], matched < WINDOW]))
        held = np.where(whole[order, BACK - start], doc[order], NO_DOCUMENT)
        first = np.repeat(np.minimum.reduceat(held, block), np.diff(np.append(block, n)))
        repeated[order, BACK - start] = (first < held) & (held != NO_DOCUMENT)
        if start:
            column = around[order, start - 1]
            rank = np.argsort(column, kind="stable")
            order = order[rank]
            ends = np.flatnonzero(np.diff(rank) != 1)  # elsewhere both rows are from one run
            matched = np.concatenate([[0], matched])[rank[1:]] + 1
            turned = np.flatnonzero(column[rank[1:]] != column[rank[:-1]])
            matched[ends] = _matches(around, order[ends], order[ends + 1], start - 1)
            matched[turned] = 0
    return repeated, whole


def _matches(around: np.ndarray, one: np.ndarray, two: np.ndarray, start: int) -> np.ndarray:
    """How many bytes from column ``start`` on rows ``one`` and ``two`` share."""
    apart = around[one, start:] != around[two, start:]
    return np.where(apart.any(axis=1), apart.argmax(axis=1), apart.shape[1])


FRAGMENT = "first long, parts long, key long, doc_id long, start long, bytes binary, places binary"


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around the shared anchors of each document, cut where it goes to another task or pauses."""
    names = ("first", "parts", "key", "doc_id", "start")
    schema = pa.schema([(n, pa.int64()) for n in names] + [("bytes", pa.binary()), ("places", pa.binary())])
    for b in batches:
        rows = []
        for i, text in enumerate(utf8(b.column(2))):
            place, first, parts = (b.column(3)[i].values.field(k).to_numpy() for k in range(3))
            order = np.lexsort((place, first))
            place, first, parts = place[order], first[order], parts[order]
            cuts = np.flatnonzero((np.diff(first) != 0) | (np.diff(place) > AROUND)) + 1
            key, doc = b.column(0)[i].as_py(), b.column(1)[i].as_py()
            for a, z in zip([0, *cuts.tolist()], [*cuts.tolist(), len(place)]):
                start = max(0, int(place[a]) - BACK)
                cut = text[start : int(place[z - 1]) + WINDOW]
                rows.append((first[a], parts[a], key, doc, start, cut, (place[a:z] - start).astype("<i4").tobytes()))
        if rows:
            yield batch(schema, *zip(*rows))


FOUND = "key long, doc_id long, start long, stop long, open binary"


def _indexed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches among fragments; windows that other parts may have seen first are left ``open``."""
    schema = pa.schema([(n, pa.int64()) for n in ("key", "doc_id", "start", "stop")] + [("open", pa.binary())])
    table = pa.Table.from_batches(held)
    cuts, lists = table.column("bytes").to_pylist(), table.column("places").to_pylist()
    sizes = np.array([len(c) for c in cuts])
    begins = np.cumsum(sizes + AROUND) - sizes
    data = np.frombuffer(bytes(AROUND) + bytes(AROUND).join(cuts) + bytes(AROUND), np.uint8)
    of = np.repeat(np.arange(len(cuts)), [len(p) // 4 for p in lists])
    place = np.frombuffer(b"".join(lists), "<i4").astype(np.int64)
    around = np.lib.stride_tricks.sliding_window_view(data, AROUND)[begins[of] + place - BACK]
    key, doc, start, parts = (table.column(n).to_numpy()[of] for n in ("key", "doc_id", "start", "parts"))
    repeated, whole = repeated_windows(doc, around, place, sizes[of] - place)
    place = place + start

    some = np.flatnonzero(repeated.any(axis=1))
    if len(some):
        # Windows of one anchor overlap, so together they are one stretch; stretches that meet are joined.
        low = place[some] - (BACK - repeated[some, ::-1].argmax(axis=1))
        high = place[some] - repeated[some].argmax(axis=1) + WINDOW
        new = np.flatnonzero(np.concatenate([[True], (np.diff(of[some]) != 0) | (low[1:] > high[:-1])]))
        at = some[new]
        yield batch(schema, key[at], doc[at], np.minimum.reduceat(low, new), np.maximum.reduceat(high, new), pa.nulls(len(at), pa.binary()))
    row, taken = np.nonzero(whole & ~repeated & (parts > 1)[:, None])
    for at in range(0, len(row), GROUP_ANCHORS):
        r, t = row[at : at + GROUP_ANCHORS], taken[at : at + GROUP_ANCHORS]
        digests = [xxhash.xxh128_digest(around[i, BACK - b : BACK - b + WINDOW].tobytes()) for i, b in zip(r, t)]
        yield batch(schema, key[r], doc[r], place[r] - t, place[r] - t + WINDOW, digests)


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index as many whole groups at a time as hold ``GROUP_ANCHORS``."""
    held: list[pa.RecordBatch] = []
    size = 0
    for b in batches:
        if not b.num_rows:
            continue
        held.append(b)
        size += b.column(6).nbytes // 4
        if size < GROUP_ANCHORS:
            continue
        first, part = b.column(0).to_numpy(), b.column(7).to_numpy()
        last = np.flatnonzero((first != first[-1]) | (part != part[-1]))
        if len(last):  # the last group may go on in the next batch
            held[-1] = b.slice(0, int(last[-1]) + 1)
            yield from _indexed(held)
            held = [b.slice(int(last[-1]) + 1)]
            size = sum(len(p) for p in held[0].column(6).to_pylist()) // 4
    if held:
        yield from _indexed(held)


def _shared_anchors(texts: DataFrame) -> DataFrame:
    """Anchors of several documents, with the smallest and the number of parts that its task is split into."""
    shared = _anchored(texts).groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    shared = shared.where("first < last").select("anchor", "first", "n").checkpoint()
    crowded = shared.groupBy("first").agg(F.ceil(F.sum("n") / LARGEST_GROUP).alias("parts")).where("parts > 1").checkpoint()
    return join_small(shared, crowded, "first").select("anchor", "first", F.coalesce("parts", F.lit(1).cast("long")).alias("parts"))


def _compared(texts: DataFrame, places: DataFrame) -> DataFrame:
    """What the tasks find in the fragments around ``places``."""
    fragments = texts.join(places, "key").select("key", "doc_id", "text", "places").mapInArrow(_fragments, FRAGMENT)
    dealt = fragments.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    dealt = dealt.repartition("first", "part").sortWithinPartitions("first", "part")
    return dealt.mapInArrow(_grouped, FOUND).checkpoint()


def _repeated_stretches(texts: DataFrame) -> DataFrame:
    """Stretches (``key``, ``start``, ``stop``) covered by windows that also start in a smaller document."""
    spark = texts.sparkSession
    shared = _shared_anchors(texts)
    release_steps(spark)
    places = _anchored(texts).join(shared, "anchor").groupBy("key").agg(F.collect_set(F.struct("place", "first", "parts")).alias("places"))
    places = write_table(places, f"{checkpoint_dir(spark)}/places-{uuid.uuid4().hex}")
    release_steps(spark)
    stretches = _compared(texts, places)
    release_steps(spark)
    opened = stretches.where("open IS NOT NULL")
    seen = opened.groupBy("open").agg(F.min("doc_id").alias("first"))
    late = opened.join(seen, "open").where("doc_id > first")
    return stretches.where("open IS NULL").select("key", "start", "stop").union(late.select("key", "start", "stop"))


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Texts without the bytes of ``WINDOW``-byte strings that also start in a document with a smaller id.

    ``docs`` has ``doc_id`` and ``text``; other columns change nothing. Texts are compared as UTF-8, and strings are
    judged on the input. Rows (``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``), one per input row:
    ``n_spans`` counts the removed runs, and ``kept`` joins the remaining bytes, which may cut a character.
    A null text is empty. Rows of one id are no repeats of each other, and a null id loses nothing.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    small_batches(spark)
    source = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long"), "text")
    stretches = _repeated_stretches(source.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= WINDOW)))
    stretches = stretches.groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("stretches"))
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "n_bytes", "n_removed", "n_spans")] + [("kept", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, found in zip(utf8(b.column(1)), b.column(2).to_pylist()):
                kept, at, spans, last = [], 0, 0, -1
                for start, stop in sorted((s["start"], s["stop"]) for s in found or ()):
                    if start > last:
                        kept.append(text[at:start])
                        spans += 1
                    last = at = max(last, stop)
                kept = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(kept), spans, kept))
            if rows:
                yield batch(schema, b.column(0), *zip(*rows))

    joined = source.join(stretches, "key", "left").select("doc_id", "text", "stretches")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document, how many of them repeat a smaller document, and a digest of the rest."""
    found = remove_repeated_bytes(documents(spark, root))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
