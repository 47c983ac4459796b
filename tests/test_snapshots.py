"""Standing tables: merges, replays and earlier readers."""

import random

import pytest
from pyspark.sql import functions as F

from loadline.operators.snapshots import merge_newest, part_folders, read_parts, replace_parts


def test_merges_in_any_grouping_and_leaves_readers_alone(spark, tmp_path):
    pick = random.Random(2)
    rows = [(pick.randrange(40), pick.randrange(90), f"v{i}") for i in range(300)]
    rows = list({(k, at): (k, at, v) for k, at, v in rows}.values())
    want = {k: max((at, v) for j, at, v in rows if j == k) for k, *_ in rows}
    table = str(tmp_path / "t")

    def merge(some):
        return merge_newest(spark.createDataFrame(some, "k long, at int, v string"), table, ["k"], ["at"], parts=8)

    first = merge(rows[:100])
    before = sorted(first.collect())
    for some in (rows[200:], rows[50:220]):
        found = merge(some)
    assert {r.k: (r["at"], r.v) for r in found.collect()} == want and found.count() == len(want)
    assert sorted(first.collect()) == before
    folders = part_folders(spark, table)
    merge(rows)
    assert part_folders(spark, table) == folders
    merge([(rows[0][0], 1000, "new")])
    changed = part_folders(spark, table)
    assert sum(changed[p] != folders[p] for p in folders) == 1


def test_parts_are_replaced_or_go(spark, tmp_path):
    table = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    replace_parts(df, table, F.col("k"), [1, 2])
    replace_parts(df.limit(0), table, F.col("k"), [1])
    assert [tuple(r) for r in read_parts(spark, table, df.schema).collect()] == [(2, "b")]
    assert read_parts(spark, table, df.schema, [1, 7]).count() == 0
    with pytest.raises(ValueError):
        replace_parts(df, table, F.col("k"), [1])
