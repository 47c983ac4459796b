"""Byte-pair encoding and decoding with a public vocabulary file.

A word is merged on one contiguous array that holds the start of every part and the rank of the
pair that begins there. The array is scanned for the lowest rank, the boundary inside that pair is
deleted, and the two neighbouring ranks are looked up again. Long words, where repeated scans
would be quadratic, take the same merges from a heap. Words repeat, so each task keeps their ids.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadline.llm.batches import documents, small_batches, texts

VOCABULARY = "word_bpe_49k.json"
NO_PAIR = 1 << 30
SHORT_WORD = 64
CACHED_WORDS = 400_000
#: Characters outside these ranges are classed differently between Unicode versions or regex engines.
#: Texts that hold one are split by the tokenizer library itself.
RARE = re.compile(
    r"[^\0-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u0557\u0561-\u0586\u05d0-\u05ea\u0620-\u064a\u0905-\u0939"
    r"\u1e00-\u1eff\u2010-\u205e\u20ac\u2190-\u21ff\u2500-\u26ff\u3001-\u3003\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5"
    r"\uac00-\ud7a3\U0001f300-\U0001f5ff]"
)
#: The vocabulary's split pattern (contractions, runs of letters, single digits, runs of other signs) for all other texts.
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if printable, else the next from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a lower-case vocabulary with word ends, as its JSON file defines it."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.word_end: str = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self._special_parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._letters = _byte_letters()
        self._library = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}

    def _merge_short(self, text: str, starts: list[int]) -> list[int]:
        rank = self.ranks.get
        parts = [text[a:b] for a, b in zip(starts, starts[1:])]
        pairs = [rank(pair, NO_PAIR) for pair in zip(parts, parts[1:])]
        pairs.append(NO_PAIR)
        while (lowest := min(pairs)) != NO_PAIR:
            i = pairs.index(lowest)
            del starts[i + 1], pairs[i + 1]
            start, end = starts[i], starts[i + 1]
            part = text[start:end]
            pairs[i] = rank((part, text[end : starts[i + 2]]), NO_PAIR) if i + 2 < len(starts) else NO_PAIR
            if i:
                pairs[i - 1] = rank((text[starts[i - 1] : start], part), NO_PAIR)
        return starts

    def _merge_long(self, text: str, starts: list[int]) -> list[int]:
        """The same merges for long words: pairs wait in a heap, parts are linked by position."""
        n, ranks = len(starts) - 1, self.ranks
        after, before, alive = list(range(1, n + 1)), list(range(-1, n - 1)), [True] * n
        waiting: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and (j := after[i]) < n:
                k = after[j]
                rank = ranks.get((text[starts[i] : starts[j]], text[starts[j] : starts[k]]))
                if rank is not None:
                    heapq.heappush(waiting, (rank, i, j, k))

        for i in range(n):
            offer(i)
        while waiting:
            _, i, j, k = heapq.heappop(waiting)
            if alive[i] and j < n and alive[j] and after[i] == j and after[j] == k:
                alive[j], after[i] = False, k
                if k < n:
                    before[k] = i
                offer(before[i])
                offer(i)
        return [starts[i] for i in range(n) if alive[i]] + [starts[n]]

    def _merge(self, letters: str) -> bytes:
        text = letters + self.word_end
        starts = [*range(len(letters)), len(text)]
        starts = (self._merge_short if len(letters) <= SHORT_WORD else self._merge_long)(text, starts)
        ids = [self.ids[text[a:b]] for a, b in zip(starts, starts[1:])]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _chunk(self, chunk: str) -> bytes:
        """Packed ids of text without white space; the store is emptied when full, so it stays bounded."""
        words = WORDS.findall(chunk)
        if len(words) == 1:
            found = self._merge("".join(map(self._letters.__getitem__, chunk.encode())))
        else:
            found = b"".join([self._known.get(w) or self._chunk(w) for w in words])
        if len(chunk) <= SHORT_WORD:
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            self._known[chunk] = found
        return found

    def _plain(self, text: str) -> bytes:
        if RARE.search(text):
            pieces = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(text))
            return b"".join([self._merge(letters) for letters, _ in pieces])
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        known, missing = self._known.get, self._chunk
        return b"".join([known(w) or missing(w) for w in text.lower().split()])

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if "<|" not in text:
            return self._plain(text)
        parts = self._special_parts.split(text)
        return b"".join(struct.pack("<I", self.special[p]) if p in self.special else self._plain(p) for p in parts)

    def decode(self, packed: bytes) -> str:
        """Tokens of packed ids, joined as the vocabulary's missing decoder leaves them: by one space."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordBpe:
    return WordBpe(path)


def vocabulary_file(folder: str | None = None) -> str:
    """Path of the vocabulary in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replace column ``text`` by binary column ``ids``: the packed little-endian 32-bit token ids.

    One row per input row, other columns unchanged, repeated rows included. A null or empty text
    gives no ids. ``vocabulary`` is a file that every executor can read.
    """
    small_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (text, ids)]
    source = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string").alias(text))
    schema = source.drop(text).withColumn(ids, F.lit(b"")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(vocabulary)
        for b in batches:
            packed = pa.array([bpe.encode(t) for t in texts(b.column(len(kept)))], pa.binary())
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], packed], names=[*kept, ids])

    return source.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add column ``text``: the tokens of packed ``ids`` joined by one space; null ids give an empty text."""
    small_batches(encoded.sparkSession)
    source = encoded.drop(text)
    names = [*source.columns, text]
    at = source.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(vocabulary)
        for b in batches:
            found = pa.array([bpe.decode(x or b"") for x in b.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*b.columns, found], names=names)

    return source.mapInArrow(run, source.withColumn(text, F.lit("")).schema)


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    path = vocabulary or vocabulary_file()
    encoded = encode(documents(spark, root).select("doc_id", "text"), path)
    return decode(encoded, path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
