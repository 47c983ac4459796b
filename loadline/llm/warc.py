r"""Web archives (WARC): writing pages, and reading archives back even when parts are damaged.

Archives are written by Spark's text writer: one row is one record without its closing blank
lines, which the writer adds as line separator. Reading checks every record (version line, length,
closing lines, digest). After a failed check the reader looks for the next version line or gzip
member that starts a valid record, goes on there, and reports the skipped bytes as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.context import checkpoint_dir, workspace
from loadline.llm.batches import batch, small_batches
from loadline.operators.joins import join_small

#: Records in one archive; bounds the size of the files that readers take whole.
RECORDS_PER_FILE = 1024
#: Repeated payloads up to which their table is sent to every task instead of shuffling all pages.
MOST_BROADCAST = 200_000
#: Bytes unpacked at once: what precedes damage in a gzip member stays readable up to the piece before it.
PIECE = 256
END = b"\r\n\r\n"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
RECORD_ID = "urn:page:"
WARC_DATE = "2000-01-01T00:00:00Z"

READ_SCHEMA = (
    "path string, kind string, start long, end long, reason string, record_type string, record_id string, "
    "refers_to string, target string, payload_digest string, full_length long, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    """One record up to its closing blank lines: a response, or a revisit of page ``first`` without payload.

    A revisit keeps the length of the payload it stands for in an extension field. A page without an id gets a random one.
    """
    revisit = first is not None and first != page_id
    body = b"" if revisit else payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{uuid.uuid4().urn if page_id is None else f'{RECORD_ID}{page_id}'}>",
        f"WARC-Date: {WARC_DATE}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"WARC-Block-Digest: sha1:{payload_digest(body)}",
        f"Full-Payload-Length: {len(payload)}",
        "Content-Type: text/html",
        f"Content-Length: {len(body)}",
    ]
    if revisit:
        fields.insert(3, f"WARC-Refers-To: <{RECORD_ID}{first}>")
        fields.insert(4, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(fields).encode() + END + body


def write_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write every page (``page_id``, ``url``, ``html``) as a record of archives under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the one with the smallest
    ``page_id`` is a response and the others revisit it. A null ``html`` is an empty payload and a null
    ``url`` an empty target. Pages without ``page_id`` get a random record id and are only revisits of pages
    that have one; repeated rows each get a record, the first kind if they share the smallest id.
    """
    small_batches(pages.sparkSession)
    checkpoint_dir(pages.sparkSession)
    source = (
        pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
        .withColumn("digest", F.sha1("html"))
    )
    repeated = (
        source.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("rows"))
        .where("rows > 1 AND first IS NOT NULL")
        .select("digest", "first")
        .checkpoint()
    )
    named = join_small(source, repeated, "digest", max_rows=MOST_BROADCAST).select("page_id", "url", "html", "first")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record", pa.binary())])
        for b in batches:
            ids, urls, html, first = (b.column(i) for i in range(4))
            rows = zip(ids.to_pylist(), urls.to_pylist(), html.cast(pa.binary()).to_pylist(), first.to_pylist())
            yield batch(schema, [format_record(i, u, h, f) for i, u, h, f in rows])

    (
        named.mapInArrow(run, "record binary")
        .select(F.col("record").cast("string").alias("value"))
        .write.option("lineSep", END.decode())
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def _parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | str:
    """Fields, payload and end of the record at ``at``, or why it isn't valid."""
    if not VERSION.match(data, at):
        return "no version line"
    head = data.find(END, at)
    if head < 0:
        return "header without end"
    fields = {}
    for line in data[at:head].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            return "malformed header"
        fields[name.strip().lower().decode("utf-8", "replace")] = value.strip().decode("utf-8", "replace")
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return "no content length"
    start, end = head + len(END), head + len(END) + int(length)
    if data[end : end + len(END)] != END:
        return "record does not end where its length says"
    block = data[start:end]
    expected = fields.get("warc-block-digest", "")
    if expected.startswith("sha1:") and expected[5:] != payload_digest(block):
        return "block digest differs"
    return fields, block, end + len(END)


def _member(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """Content of the gzip member at ``at`` as far as it can be read, where that ends, and why it isn't whole."""
    unpack = zlib.decompressobj(zlib.MAX_WBITS | 16)
    parts = []
    end = at
    try:
        while end < len(data) and not unpack.eof:
            parts.append(unpack.decompress(data[end : end + PIECE]))
            end = min(end + PIECE, len(data))
    except zlib.error as e:
        return b"".join(parts), end, f"damaged gzip member ({e})"
    return b"".join(parts), end - len(unpack.unused_data), None if unpack.eof else "gzip member without end"


def salvage(data: bytes) -> Iterator[tuple[str, int, int, str | None, dict[str, str], bytes]]:
    """Everything in an archive as (kind, start, end, reason, fields, payload): records, and gaps between them.

    Plain records and gzip members may follow each other. Offsets are those in ``data``; what a member
    holds has the member's. A gap's reason is that of the first failed check in it. Records that can still
    be read from a damaged member come before the gap that covers it.
    """
    at = 0
    gap: tuple[int, str] | None = None
    while at < len(data):
        found: list = []
        if data[at : at + 2] == b"\x1f\x8b":
            content, end, result = _member(data, at)
            inner = [(kind, at, end, reason, f, p) for kind, _, _, reason, f, p in salvage(content)]
            if result:
                inner = [part for part in inner if part[0] == "record"]
                if inner and gap:
                    yield "gap", gap[0], at, gap[1], {}, b""
                    gap = None
                yield from inner
            elif any(part[0] == "record" for part in inner):
                found = inner
            else:
                result = inner[0][3] if inner else "empty gzip member"
        else:
            result = _parse(data, at)
            if not isinstance(result, str):
                fields, block, end = result
                found = [("record", at, end, None, fields, block)]
        if found:
            if gap:
                yield "gap", gap[0], at, gap[1], {}, b""
                gap = None
            yield from found
            at = end
        else:
            gap = gap or (at, str(result))
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
    if gap:
        yield "gap", gap[0], len(data), gap[1], {}, b""


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives under ``path``: rows of kind ``record`` or ``gap``.

    Gaps are the quarantined byte ranges with the reason; their record columns are null. An empty
    archive gives no rows.
    """
    small_batches(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    schema = pa.schema(
        [(n, pa.int64() if t == "long" else getattr(pa, t)()) for n, t in (c.split() for c in READ_SCHEMA.split(", "))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, data in zip(b.column(0).to_pylist(), b.column(1)):
                rows = []
                for kind, start, end, reason, fields, block in salvage(data.as_py()):
                    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    length = fields.get("full-payload-length", len(block))
                    rows.append(
                        (name, kind, start, end, reason, fields.get("warc-type"))
                        + tuple(fields[k].strip("<>") if k in fields else None for k in ("warc-record-id", "warc-refers-to"))
                        + (fields.get("warc-target-uri"), digest)
                        + ((int(length), block) if kind == "record" else (None, None))
                    )
                    if len(rows) == 256:
                        yield batch(schema, *zip(*rows))
                        rows = []
                if rows:
                    yield batch(schema, *zip(*rows))

    return files.mapInArrow(run, READ_SCHEMA)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all stored pages and list the records as read back from the archives."""
    path = workspace(spark, root, "page_archive", uuid.uuid4().hex)
    write_pages(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"), path)

    def page(column: str) -> Column:
        return F.substring(F.col(column), len(RECORD_ID) + 1, 20).try_cast("long")

    return (
        read_archives(spark, path)
        .where("kind = 'record'")
        .select(
            page("record_id").alias("page_id"),
            F.col("full_length").alias("payload_bytes"),
            "payload_digest",
            "record_type",
            page("refers_to").alias("refers_to"),
        )
    )
