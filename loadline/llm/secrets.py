"""Secrets in texts: fixed credential patterns, and strings whose compressed novelty gives them away.

A random key cannot be compressed, even when the compressor already knows the text around it and
the usual identifiers. Strings in a sensitive context (after a word such as "key", "auth" or
"bearer") are therefore measured by the bytes they add to a zstandard frame that is primed with a
dictionary of identifiers and holds the surrounding text. Those that add nearly as many bytes as
random characters would are reported beside the fixed patterns. Names are new to the compressor as well, but
consist of words that can be spoken, which random characters seldom form; they are no secrets, nor are
record ids in the form of a UUID.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.llm.batches import documents, small_batches, texts

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN_LENGTH, ACCESS_LENGTH = 6, 20
KINDS = ("assign", "access", "hex", "novel")

#: Words after which a string may be a credential, and how far after them or after the last credential found.
SENSITIVE = re.compile(
    r"(?:api|access|private|signing|encryption|client|account|session|shared|master|deploy)[\s_-]?(?:key|token|secret|id)|"
    r"authorization|bearer|credentials?|passphrase|password|passwd|pwd|secret|token|webhook|connection[\s_-]?string",
    re.IGNORECASE | re.ASCII,
)
REACH = 64
SHORTEST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=~.-]{{{SHORTEST},}}")
#: Keys are folded at 64, 70 or 76 characters; an escaped line break adds one. Their last line can be too short to measure.
FOLDED = range(64, 78)
NEXT_LINE = re.compile(r"""(?:\\r)?(?:\\n|\r?\n)[ \t]*([A-Za-z0-9+/]+={0,2})(?=[\s\\"']|$)""")
CONTEXT = 256
#: Compressed bytes per character at which a string counts as random; base64 text carries 0.75.
NOVELTY = 0.6
#: Words inside a name such as ``getUserName2``, and letters in a row that make one unspeakable.
WORD = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}")
VOWEL, CLUSTER = re.compile(r"[aeiouy]", re.IGNORECASE), re.compile(r"[^aeiouy]{5,}", re.IGNORECASE)
#: Share of the letters and digits of a name that its words hold.
WORDY = 0.7
UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
#: Names that code and configuration use all the time; they prime the compressor.
IDENTIFIERS = (
    "access_token refresh_token client_id client_secret api_key apikey password username user_name authorization bearer "
    "content-type application/json configuration environment connection_string database hostname localhost endpoint "
    "https://www.example.com/ http://localhost:8080/ function return import export const public private static string "
    "integer boolean undefined null true false default description version package requirements abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000 xxxxxxxx your_api_key_here changeme placeholder example test sample"
).encode()


class NoveltyMeter:
    """Marginal compressed size of a string against identifiers and its surrounding text."""

    def __init__(self) -> None:
        dictionary = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        options = {"write_checksum": False, "write_content_size": False, "write_dict_id": False}
        params = zstandard.ZstdCompressionParameters.from_level(9, window_log=17, **options)
        self._compress = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params).compress

    def bytes_per_character(self, string: str, around: str) -> float:
        known = around.encode()
        return (len(self._compress(known + string.encode())) - len(self._compress(known))) / len(string)


def is_name(string: str) -> bool:
    """Whether a string is a UUID or mostly made of words, like file names and identifiers."""
    words = (w for w in WORD.findall(string) if len(w) > 3 and VOWEL.search(w) and not CLUSTER.search(w))
    return bool(UUID.fullmatch(string)) or sum(map(len, words)) >= WORDY * sum(c.isalnum() for c in string)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of the fixed patterns; kinds count in the order of ``KINDS``."""
    found = []
    lowered = text.lower()
    if any(w in lowered for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGN_LENGTH]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= ACCESS_LENGTH]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def novel_spans(text: str, known: list[tuple[int, int, int]], meter: NoveltyMeter) -> list[tuple[int, int, int]]:
    """Spans of incompressible strings in a sensitive context that no known span covers.

    The context goes on after each credential, so that all lines of a key are found.
    """
    found, searched = [], 0
    for word in SENSITIVE.finditer(text):
        at, end = max(word.end(), searched), word.end() + REACH
        while at < end and (near := CANDIDATE.search(text, at, end + SHORTEST - 1)):
            start = near.start()
            string = CANDIDATE.match(text, start)[0]
            at = searched = start + len(string)
            if any(s <= start and at <= e for s, _, e in known):
                end = at + REACH
                continue
            if not (any(c.isdigit() for c in string) and any(c.isalpha() for c in string)) or is_name(string):
                continue
            around = text[max(0, start - CONTEXT) : start] + text[at : at + CONTEXT]
            if meter.bytes_per_character(string, around) < NOVELTY:
                continue
            found.append((start, 3, at))
            width = len(string)
            while width in FOLDED and (line := NEXT_LINE.match(text, at)) and len(line[1]) <= width:
                at = searched = line.end(1)
                width = len(line[1])
                found.append((line.start(1), 3, at))
            end = at + REACH
    return found


def all_spans(text: str, meter: NoveltyMeter) -> list[tuple[int, int, int]]:
    """Spans of both kinds of secrets, by start."""
    known = pattern_spans(text)
    return sorted(known + novel_spans(text, known, meter))


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "secret_spans") -> DataFrame:
    """Add the secrets of each text as ``spans``: an array of (kind, start, end) by start, then kind.

    Offsets count code points, the end is exclusive. One row per input row, other columns unchanged,
    repeated rows included; a null or empty text has no spans. Column ``text`` is kept.
    """
    small_batches(docs.sparkSession)
    source = docs.drop(spans)
    at = source.columns.index(text)
    names = [*source.columns, spans]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter()
        for b in batches:
            rows = []
            for t in texts(b.column(at)):
                rows.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in all_spans(t, meter)])
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(rows, kind)], names=names)

    return source.mapInArrow(run, source.withColumn(spans, empty).schema)


def masked(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    """The text with each span (start, kind, end) replaced by ``mark``; overlapping spans are replaced together."""
    kept, at = [], 0
    for start, _, end in spans:
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows with every secret in ``text`` replaced by ``mark``; a null text stays null."""
    small_batches(docs.sparkSession)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter()
        for b in batches:
            clean = [t and masked(t, all_spans(t, meter), mark) for t in b.column(at).to_pylist()]
            yield b.set_column(at, b.schema.field(at), pa.array(clean, b.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts per fixed pattern, their digest, and all spans as text."""
    found = find_secrets(documents(spark, root).select("doc_id", "text")).drop("text")
    spans = F.col("secret_spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_joined(F.filter(spans, lambda x: x["kind"] != "novel")), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
    )
