import hashlib
import random

import numpy as np
import pytest

from loadline.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks of (id, vector) rows, one part and entry at a time."""
    rows = sorted(rows)
    size = len(rows[0][1]) // parts
    codes, errors, books = {i: [] for i, _ in rows}, {i: 0 for i, _ in rows}, []
    for part in range(parts):
        cut = {i: v[part * size : (part + 1) * size] for i, v in rows}
        book = [cut[i] for i, _ in rows[:entries]]

        def nearest(v):
            return min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book))

        for _ in range(rounds):
            met = {}
            for v in cut.values():
                met.setdefault(nearest(v)[1], []).append(v)
            book = [[sum(x) // len(met[k]) for x in zip(*met[k])] if k in met else e for k, e in enumerate(book)]
        for i, v in cut.items():
            error, k = nearest(v)
            codes[i].append(k)
            errors[i] += error
        books.append(book)
    return codes, errors, books


@pytest.mark.parametrize("reach", [9, 10**11])
def test_codes_equal_comparing_every_part_with_every_entry(spark, monkeypatch, reach):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 50)
    pick = random.Random(reach)
    rows = [(i * 7 % 400, [pick.randint(-reach, reach) for _ in range(8)]) for i in range(300)]
    rows += [(1000 + i, rows[i][1]) for i in range(20)]
    vectors = spark.createDataFrame([(i, None, v) for i, v in rows], "vec_id long, label int, vector array<long>")
    found, books = vector_codes.compress_vectors(vectors, 4, 6, 2)
    codes, errors, want = plain_codes(rows, 4, 6, 2)
    assert {r.vec_id: (list(r.code), r.error) for r in found.collect()} == {
        i: (codes[i], errors[i] if errors[i] < 2**63 else None) for i in codes}
    assert [p.tolist() for p in np.split(books, 4, axis=1)] == want


def test_embeddings_without_usable_vectors_are_left_out(spark, tmp_path):
    def stored(rows):
        df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, error string")
        df.write.mode("overwrite").parquet(f"{tmp_path}/embeddings.parquet")
        return vector_codes.embedding_codes(spark, str(tmp_path)).collect()

    good = [(i, [(i * d % 11 - 5) / 7 for d in range(32)], i % 3 or None, "x") for i in range(1, 90)]
    bad = [(200, None, 1, "x"), (201, [None] + [0.5] * 31, 1, "x"), (202, [float("nan")] * 32, 1, "x"), (203, [float("inf")] * 32, None, "x"), (0, [], 1, "x")]
    found = {r.vec_id: r for r in stored(good + bad)}
    whole = [(i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int).tolist()) for i, v, *_ in good]
    codes, errors, books = plain_codes(whole, 16, 64, 2)
    labels = {i: label for i, _, label, _ in good}
    assert found.keys() == codes.keys()
    digest = hashlib.sha256(",".join(str(x) for p in books for e in p for x in e).encode()).hexdigest()
    for i, r in found.items():
        assert (r.code, r.error) == (bytes(codes[i]).hex(), errors[i])
        assert r.label_error == sum(errors[j] for j in errors if labels[j] == labels[i])
        assert r.codebooks_sha256 == digest
    assert stored(bad) == []
