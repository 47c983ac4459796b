import random
import re
from collections import Counter

import pytest

from loadline.llm import source_terms

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain_divergence(rows, least, top):
    """The same rows from counts of every term in every source."""
    rows = [tuple(x or "" for x in r) for r in rows]
    found = set()
    for lang in {r[1] for r in rows}:
        docs, counts = Counter(), {}
        for text, _, source in (r for r in rows if r[1] == lang):
            words = [lowered(w) for w in TERM.findall(text)]
            docs.update(set(words))
            counts.setdefault(source, Counter()).update(words)
        kept = [t for t in docs if docs[t] >= least]

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(n) for s, n in counts.items()}
        q = shares(sum(counts.values(), Counter()))

        def apart(a, b):
            return (a - b) ** 2 // (a + b)

        for s in p:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in p if o != s]
            terms = [(-apart(p[s][t], q[t]), t.encode(), t) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item, -value, rank + 1) for rank, (value, _, item) in enumerate(items)}
    return found


@pytest.mark.parametrize("bits", [64, 5])
def test_divergence_equals_plain_counts(spark, monkeypatch, bits):
    # Few terms a block and few sources a stripe; 5 bits make many terms share a digest.
    for name, value in (("BLOCK_TERMS", 16), ("BLOCK_SOURCES", 2), ("PIECE", 64), ("HELD_TERMS", 100)):
        monkeypatch.setattr(source_terms, name, value)
    pick = random.Random(5)
    words = [f"{a}{b}" for a in ("Ab", "é", "z", "straße", "語", "İ") for b in "abcdefghij"]
    rows = []
    for i in range(240):
        some = pick.sample(words, 12) + pick.choices(words[: 10 + i % 7], k=20)
        rows.append((pick.choice(" -3\n'").join(some), pick.choice(["en", "fr", None]), f"s{i % 5}" if i % 11 else None))
    rows += [(None, "en", "silent"), ("", "xx", "one"), ("12 34", "xx", "two"), ("x" * 500 + " 1" * 300, "en", "s1"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, n int, term string")
    found = [tuple(r) for r in source_terms.source_divergence(docs, 6, 4, bits).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_divergence(rows, 6, 4)
    assert source_terms.source_divergence(docs.limit(0)).count() == 0
