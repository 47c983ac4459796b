"""The stages of the corpus pipeline on rows with null and repeated ids, made up for the test."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row_note string"


def prose(seed, n=60):
    pick = random.Random(seed)
    return " ".join(f"{pick.choice('abcdefgh')}{pick.randrange(4000)}" for _ in range(n))


@pytest.fixture
def corpus(spark, tmp_path):
    item = prose(1, 50)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, int(i % 2 == 0)) for i in range(100, 180)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    def stored(name, rows):
        rows = [(i, t, "en", "s", len(t or ""), "kept") for i, t in rows]
        spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
        return spark.read.parquet(f"{tmp_path}/{name}.parquet")

    return str(tmp_path), item, stored


def left(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_near_copies_go_row_by_row(spark, corpus):
    root, _, stored = corpus
    a, b, c = prose(2), prose(3), prose(4)
    docs = stored("copies", [(7, a), (5, a), (5, a), (None, a), (5, b), (None, c), (None, c), (9, None), (8, "")])
    found = corpus_pipeline.drop_near_duplicates(spark, docs, root)
    assert left(found) == sorted([(5, a), (5, b), (None, c), (8, "")], key=str) and found.columns == docs.columns


def test_benchmark_passages_go_row_by_row(spark, corpus):
    root, item, stored = corpus
    a = prose(2)
    docs = stored("leaks", [(None, f"{a} {item}"), (5, f"{item} {a}"), (5, a), (None, a), (6, None), (7, "")])
    found = corpus_pipeline.drop_benchmark_passages(spark, docs, root)
    assert left(found) == sorted([(5, a), (None, a), (6, None), (7, "")], key=str) and found.columns == docs.columns


def test_secrets_are_masked_row_by_row(spark, corpus):
    root, _, stored = corpus
    # The passwords are made up for the test.
    docs = stored("secrets", [(1, "password = hunter2x and more"), (1, "nothing"), (None, "token: abcdef1"), (2, None), (3, "")])
    found = corpus_pipeline.redact_secrets(spark, docs, root)
    assert left(found) == sorted([(1, "[secret] and more"), (1, "nothing"), (None, "[secret]"), (2, None), (3, "")], key=str)
    assert found.columns == docs.columns and all(r.n_chars == (r.text and len(r.text) or r.n_chars) for r in found.collect())


def test_all_stages_in_a_row(spark, corpus):
    root, item, stored = corpus
    rows = [(i, prose(i) + (" you are a wretched grobnik" if i % 2 == 0 and i < 180 else "")) for i in range(100, 200)]
    rows += [(300, prose(101)), (301, f"{item} more"), (302, "password = hunter2x " + prose(302)), (None, None), (303, "")]
    stored("documents", rows)
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert found.keys() == {i for i in range(100, 200) if i % 2 or i >= 180} | {302, 303}
    assert all(r.n_tokens * 4 == len(r.token_ids) for r in found.values())


def test_no_documents(spark, corpus):
    root, _, stored = corpus
    stored("documents", [])
    assert corpus_pipeline.run(spark, root).count() == 0
