"""Toxic texts by a learned lexicon that also catches misspelled terms and weighs their context.

The lexicon is a trie learned from labelled documents: whole words, and word beginnings that cover
inflected forms, each with the log odds that a text holding it is toxic. A word that the trie
doesn't hold is matched by a Levenshtein automaton that runs over the trie, so "idi0t" still counts.
Each hit is weighed by a window of words around it: quotation marks and reporting verbs lower it,
direct address raises it. A logistic model turns a text's hits into a score between 0 and 1.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.context import checkpoint_dir
from loadline.llm.batches import batch, documents, small_batches, texts

#: Labelled rows a model is fitted on at most; which ones is decided by a hash of their ids.
TRAINING_ROWS = 20_000
FOLDS = 5

WORD = re.compile(r"[^\W_]+")
END = "$"  # marks a whole word in the trie; word beginnings have no mark
SHORTEST, LONGEST = 3, 24
#: A term must stand in this share of the toxic documents, and in this many of them.
TERM_SHARE, TERM_DOCUMENTS = 0.02, 3
TERM_WEIGHT = math.log(5)
#: A longer term replaces its beginning if it has this share of its texts, and joins it if its weight is this much higher.
SAME_TEXTS, MORE_TELLING = 0.95, math.log(2)
#: Edits allowed by length of the term, and what a hit keeps per edit.
EDITS = ((9, 2), (5, 1))
PER_EDIT = 0.7
#: Terms that a toxic text needs before no further one is looked for.
COVERED = 3

WINDOW = 8
QUOTES = re.compile(r"[\"“”„«»‹›]")
REPORTING = frozenset("said says wrote called quoted quote quoting alleged reported reportedly term word phrase means".split())
ADDRESS = frozenset("you your youre yourself u ur".split())
QUOTED, ADDRESSED = 0.4, 1.3


class LevenshteinAutomaton:
    """Accepts strings within ``limit`` edits of ``word``; a state is a row of edit distances."""

    def __init__(self, word: str, limit: int) -> None:
        self.word, self.limit = word, limit
        self.start = tuple(min(i, limit + 1) for i in range(len(word) + 1))

    def step(self, state: tuple[int, ...], letter: str) -> tuple[int, ...]:
        row = [min(state[0] + 1, self.limit + 1)]
        for i, own in enumerate(self.word):
            row.append(min(row[i] + 1, state[i + 1] + 1, state[i] + (own != letter), self.limit + 1))
        return tuple(row)

    def distance(self, state: tuple[int, ...]) -> int | None:
        return state[-1] if state[-1] <= self.limit else None

    def alive(self, state: tuple[int, ...]) -> bool:
        return min(state) <= self.limit


class Lexicon:
    """Weighted terms with exact and fuzzy lookup; ``ordinary`` words never count as misspellings."""

    def __init__(self, weights: dict[str, float], ordinary: Iterable[str] = ()) -> None:
        self.weights, self.ordinary = weights, frozenset(ordinary)
        self.trie: dict = {}
        # Of a term cut into one piece more than edits are allowed, one piece stays intact: by word length,
        # these are the places where a piece can stand, and the pieces that can stand there.
        self._pieces: dict[int, dict[tuple[int, int], set[str]]] = {}
        for term, weight in weights.items():
            if term.endswith(END) and (limit := self._limit(len(term) - 1)):
                self._add(term[:-1], weight, limit)
        self._known: dict[str, float] = {}

    @staticmethod
    def _limit(length: int) -> int:
        return next((edits for least, edits in EDITS if length >= least), 0)

    def _add(self, term: str, weight: float, limit: int) -> None:
        node = self.trie
        for letter in term:
            node = node.setdefault(letter, {})
        node[END] = weight
        cuts = [len(term) * i // (limit + 1) for i in range(limit + 2)]
        for length in range(len(term) - limit, len(term) + limit + 1):
            places = self._pieces.setdefault(length, {})
            for a, b in zip(cuts, cuts[1:]):
                # Edits stand only behind the first piece, only before the last, and on both sides of others.
                shifts = (0,) if a == 0 else (length - len(term),) if b == len(term) else range(1 - limit, limit)
                for shift in shifts:
                    places.setdefault((a + shift, b + shift), set()).add(term[a:b])

    def fuzzy(self, word: str) -> float:
        """Weight of the closest term within the edits its length allows, lowered per edit; else 0."""
        places = self._pieces.get(len(word))
        if not places or word in self.ordinary or not any(word[a:b] in found for (a, b), found in places.items()):
            return 0.0
        automaton = LevenshteinAutomaton(word, self._limit(len(word) + EDITS[0][1]))
        best, waiting = 0.0, [(self.trie, automaton.start, 0)]
        while waiting:
            node, state, depth = waiting.pop()
            for letter, below in node.items():
                if letter == END:
                    edits = automaton.distance(state)
                    if edits is not None and edits <= self._limit(depth):
                        best = max(best, below * PER_EDIT**edits)
                elif automaton.alive(after := automaton.step(state, letter)):
                    waiting.append((below, after, depth + 1))
        return best

    def exact(self, word: str) -> float:
        """Highest weight of the word itself and of its beginnings in the lexicon, else 0."""
        weight = self.weights.get
        return max([weight(word + END, 0.0), *(weight(word[:k], 0.0) for k in range(SHORTEST, min(len(word), LONGEST) + 1))])

    def lookalikes(self, text: str) -> set[str]:
        """Words of a text that only fuzzy lookup finds."""
        return {w for w in set(WORD.findall(text.lower())) if self[w] and not self.exact(w)}

    def __getitem__(self, word: str) -> float:
        found = self._known.get(word)
        if found is None:
            if len(self._known) > 500_000:
                self._known.clear()
            found = self._known[word] = self.exact(word) or self.fuzzy(word)
        return found

    def features(self, text: str) -> tuple[float, float]:
        """What the logistic model sees: weight of the distinct hits, and weight of all hits per word."""
        lowered = text.lower()
        words = WORD.findall(lowered)
        hits = [i for i, w in enumerate(map(self.__getitem__, words)) if w]
        if not hits:
            return 0.0, 0.0
        quoted = _quoted_words(lowered, set(hits)) if QUOTES.search(lowered) else set()
        distinct: dict[str, float] = {}
        total = 0.0
        for i in hits:
            around = words[max(0, i - WINDOW) : i + WINDOW + 1]
            weight = self[words[i]]
            if i in quoted or not REPORTING.isdisjoint(around):
                weight *= QUOTED
            if not ADDRESS.isdisjoint(around):
                weight *= ADDRESSED
            distinct[words[i]] = max(weight, distinct.get(words[i], 0.0))
            total += weight
        return math.log1p(sum(distinct.values())), math.log1p(100 * total / len(words))


def _quoted_words(text: str, wanted: set[int]) -> set[int]:
    """Which of the ``wanted`` word numbers stand between quotation marks at most a window apart."""
    found = set()
    for number, m in enumerate(WORD.finditer(text)):
        if number in wanted:
            before, after = text[max(0, m.start() - 60) : m.start()], text[m.end() : m.end() + 60]
            if len(QUOTES.findall(before)) % 2 and QUOTES.search(after):
                found.add(number)
    return found


def _terms(text: str) -> set[str]:
    """Whole words and word beginnings of a text."""
    words = {w for w in WORD.findall(text.lower()) if len(w) >= SHORTEST}
    return {w[:k] for w in words for k in range(SHORTEST, min(len(w), LONGEST) + 1)} | {w + END for w in words}


def held_out(doc_id: Column, folds: int = FOLDS) -> Column:
    """Whether a document is kept from learning: the CRC-32 of its id as text leaves no remainder."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def _document_counts(sample: DataFrame, terms_of) -> dict[str, int]:
    """In how many texts of a bounded sample each term occurs."""
    schema = pa.schema([("term", pa.string()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts = Counter(term for t in texts(b.column(0)) for term in terms_of(t))
            yield batch(schema, list(counts), list(counts.values()))

    counted = sample.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term: r.n for r in counted.where(F.col("n") >= TERM_DOCUMENTS).toLocalIterator()}


def _telling(weights: dict[str, float], counts: dict[str, int]) -> dict[str, float]:
    """The branching points of the trie that say more about toxicity than the beginnings above them.

    Of a run of terms that stand in the same texts only the longest is kept.
    """
    below: dict[str, int] = {}
    for term, n in counts.items():
        below[term[:-1]] = max(n, below.get(term[:-1], 0))
    kept: dict[str, float] = {}
    for term in sorted(weights, key=len):
        above = max((kept.get(term[:k], 0.0) for k in range(SHORTEST, len(term))), default=0.0)
        if below.get(term, 0) < SAME_TEXTS * counts[term] and weights[term] >= max(TERM_WEIGHT, above + MORE_TELLING):
            kept[term] = weights[term]
    return kept


def _cover(texts_terms: list[list[str]], weights: dict[str, float], least: float) -> dict[str, float]:
    """The few terms that explain the toxic texts: each next one speaks for the most texts still in need.

    A text needs ``COVERED`` terms. Words that only ride along in copies of a toxic text explain
    nothing that the real terms leave open, and so stay out.
    """
    terms = sorted(weights)
    number = {t: i for i, t in enumerate(terms)}
    held = np.zeros((len(texts_terms), len(terms)), bool)
    for row, found in enumerate(texts_terms):
        held[row, [number[t] for t in found]] = True
    value, need, chosen = np.array([weights[t] for t in terms]), np.full(len(held), COVERED), {}
    while len(chosen) < len(terms):
        count = held[need > 0].sum(0)
        best = int(np.argmax(count * value))
        if count[best] < least:
            break
        chosen[terms[best]] = weights[terms[best]]
        need -= held[:, best]
        held[:, best] = False
    return chosen


def _fit(features: np.ndarray, label: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton steps to convergence."""
    x = np.column_stack([np.ones(len(features)), features])
    penalty = ridge * np.diag([1e-6, *np.ones(x.shape[1] - 1)])
    beta = np.zeros(x.shape[1])
    while True:  # the ridge makes the loss strictly convex, and damped steps reach its only minimum
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (label - p) - penalty @ beta)
        beta += step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            return beta


class ToxicityModel:
    """A lexicon with the coefficients of its logistic model."""

    def __init__(self, lexicon: Lexicon, beta: np.ndarray) -> None:
        self.lexicon, self.beta = lexicon, [float(b) for b in beta]

    def score(self, text: str) -> float:
        held = self.lexicon.features(text)
        z = self.beta[0] + self.beta[1] * held[0] + self.beta[2] * held[1]
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` labelled documents outside the held-out fold.

    ``docs`` holds ``doc_id`` and ``text``, ``labels`` holds ``doc_id`` and ``toxic``. Null ids and labels
    teach nothing; of repeated labels the highest counts. Without any toxic or any clean label the
    lexicon is empty and every text scores the share of toxic labels (a half if there are none).
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    part = F.xxhash64(F.lit("part"), "doc_id") % 3 == 0
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic") > 0, part).toDF("text", "toxic", "tuning")
    sample = sample.checkpoint()
    sizes = {(r.toxic, r.tuning): r["count"] for r in sample.groupBy("toxic", "tuning").count().collect()}
    toxic, clean = sizes.get((True, False), 0), sizes.get((False, False), 0)
    if not toxic or not clean:
        bad = toxic + sizes.get((True, True), 0)
        share = (bad + 0.5) / (sum(sizes.values()) + 1)
        return ToxicityModel(Lexicon({}), np.array([math.log(share / (1 - share)), 0.0, 0.0]))

    least = max(TERM_DOCUMENTS, TERM_SHARE * toxic)
    seen = {t: n for t, n in _document_counts(sample.where("toxic AND NOT tuning"), _terms).items() if n >= least}
    common = _document_counts(sample.where("NOT toxic AND NOT tuning"), lambda t: _terms(t) & seen.keys())
    weights = {
        t: math.log((n + 0.5) / (toxic + 1)) - math.log((common.get(t, 0) + 0.5) / (clean + 1)) for t, n in seen.items()
    }
    # With so many terms to choose from, a few texts can agree on one by chance.
    chance, odds = math.log(max(len(seen), 1)), (toxic + clean) / toxic
    weights = {t: w for t, w in weights.items() if seen[t] * math.log(odds * seen[t] / (seen[t] + common.get(t, 0))) > chance}
    weights = _telling(weights, seen)

    def terms_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("terms", pa.list_(pa.string()))])
        for b in batches:
            yield batch(schema, [sorted(_terms(t) & weights.keys()) for t in texts(b.column(0))])

    toxic_texts = sample.where("toxic AND NOT tuning").select("text").mapInArrow(terms_held, "terms array<string>")
    weights = _cover([r.terms for r in toxic_texts.toLocalIterator()], weights, least)
    lexicon = Lexicon(weights)
    # Words of clean texts that merely look like a term are ordinary words.
    ordinary = _document_counts(sample.where("NOT toxic"), lexicon.lookalikes)
    lexicon = Lexicon(weights, ordinary)

    schema = pa.schema([("label", pa.float64()), ("distinct", pa.float64()), ("density", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [lexicon.features(t) for t in texts(b.column(0))]
            if found:
                yield batch(schema, b.column(1).cast(pa.int8()).cast(pa.float64()), *zip(*found))

    tuning = sample.where("tuning") if sizes.get((True, True)) and sizes.get((False, True)) else sample
    rows = tuning.select("text", "toxic").mapInArrow(run, "label double, distinct double, density double").toPandas()
    rows = rows.sort_values(list(rows.columns)).to_numpy()  # the same order in every run
    return ToxicityModel(lexicon, _fit(rows[:, 1:], rows[:, 0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add ``score`` between 0 and 1 to every row; other columns, ``text`` included, are unchanged.

    A null or empty text has no hits and gets the score of such texts. Repeated rows stay.
    """
    small_batches(docs.sparkSession)
    source = docs.drop(score)
    at, names = source.columns.index(text), [*source.columns, score]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([model.score(t) for t in texts(b.column(at))], pa.float64())
            yield pa.RecordBatch.from_arrays([*b.columns, found], names=names)

    return source.mapInArrow(run, source.withColumn(score, F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision of every document, and whether it was kept from learning."""
    docs = documents(spark, root).select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
