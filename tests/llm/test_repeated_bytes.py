import random

import pytest

from loadline.llm import repeated_bytes


def plain_removal(rows, window=50):
    """What is left of each text, judged window by window."""
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for k in range(len(t) - window + 1 if i is not None else 0):
            w = t[k : k + window]
            first[w] = min(first.get(w, i), i)
    found = []
    for i, t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - window + 1 if i is not None else 0):
            if first[t[k : k + window]] < i:
                gone[k : k + window] = [True] * window
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        found.append((i, len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(found, key=str)


@pytest.mark.parametrize("group", [1 << 20, 40])
def test_removal_equals_comparison_of_all_windows(spark, monkeypatch, group):
    monkeypatch.setattr(repeated_bytes, "LARGEST_GROUP", group)  # small groups are compared in parts
    pick = random.Random(3)

    def text(n, letters="abcdefgh ,é語"):
        return "".join(pick.choices(letters, k=n))

    shared, other = text(170), text(64)
    rows = [(i, text(pick.randrange(90)) + shared[i % 7 : 170 - i % 5] + text(30) + (other if i % 3 else other[:40])) for i in range(60)]
    rows += [(100 + i, text(60, "ab")) for i in range(40)] + [(200, "a" * 130), (201, "b" + "a" * 90), (202, "ab" * 60), (203, "\0" * 80)]
    rows += [(204, shared[:49].ljust(49, "x")), (205, other * 3), (206, None), (207, ""), (208, "short\0"), (None, shared), (90, shared + "\0" * 60)]
    rows += [rows[3], (3, shared * 2), (300, " ".join(t for _, t in rows[:50])), (301, shared[40:100] + "\0" * 9), (302, text(4000) + shared)]
    docs = repeated_bytes.remove_repeated_bytes(spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, start int"))
    found = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in docs.collect()), key=str)
    assert found == plain_removal(rows)


def test_no_documents(spark):
    assert repeated_bytes.remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
