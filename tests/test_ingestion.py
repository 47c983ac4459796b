"""Delivered batches in three formats, with odd texts, missing columns and damaged rows."""

import datetime as dt

from loadline.plans.ingestion import ingest_deliveries
from loadline.sources.deliveries import CSV_FORMAT

WHEN = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
SCHEMA = "id bigint, name string, at timestamp, days bigint"
ODD = [None, "", "  padded ", 'say "so", twice', "two\nlines", "back\\slash", "carriage\r\nreturn", "Ünï", "#x", "null", '""', "a\tb", "\\", "-"]
AT = dt.datetime(2024, 3, 4, 15, 0, 0, 123456, tzinfo=dt.timezone.utc)


def deliver(spark, folder, fmt, number, columns=("id", "name", "at", "days")):
    rows = [(number * 100 + i, text, AT if i % 2 else None, i or None) for i, text in enumerate(ODD)]
    df = spark.createDataFrame(rows, SCHEMA).select(*columns)
    options = {"csv": CSV_FORMAT, "json": {"ignoreNullFields": "false"}, "parquet": {}}[fmt]
    options = options | {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    df.coalesce(1).write.format(fmt).options(**options).save(f"{folder}/{fmt}/delivery={number}")


def ingest(spark, tmp_path, batches, contracts):
    manifest = spark.createDataFrame(batches, "delivery int, format string, source_id string, batch_id string")
    return ingest_deliveries(spark, str(tmp_path / "in"), manifest, SCHEMA, str(tmp_path / "out"), contracts=contracts, ingestion_ts=WHEN)


def test_formats_contracts_and_replay(spark, tmp_path):
    folder = str(tmp_path / "in")
    for number, fmt in enumerate(("csv", "json", "parquet")):
        deliver(spark, folder, fmt, number)
        deliver(spark, folder, fmt, number + 3, ("days", "name", "id"))
    deliver(spark, folder, "json", 6)
    formats = ["csv", "json", "parquet", "csv", "json", "parquet", "json"]
    batches = [(n, f, "007" if n < 6 else "other", f"b{n}") for n, f in enumerate(formats)]
    contracts = {"007": ["id", "at"]}
    first = ingest(spark, tmp_path, batches, contracts)
    rows = first.collect()
    assert len(rows) == 7 * len(ODD)
    for n in range(7):
        mine = sorted((r for r in rows if r.batch_id == f"b{n}"), key=lambda r: r.id)
        assert [r.name for r in mine] == ODD and [r.days for r in mine] == [i or None for i in range(len(ODD))]
        assert [r.id for r in mine] == [n * 100 + i for i in range(len(ODD))]
        stamps = {r["at"].replace(tzinfo=dt.timezone.utc) for r in mine if r["at"]}
        assert stamps == ({AT} if n < 3 or n == 6 else set())
        reason = None if n < 3 else "missing_column" if n < 6 else "no_contract"
        assert {(r.reason, r.accepted, r.source_id) for r in mine} == {(reason, n < 3, "007" if n < 6 else "other")}
    assert ingest(spark, tmp_path, batches, contracts).exceptAll(first).count() == 0
    assert ingest(spark, tmp_path, batches[:2], contracts).count() == 2 * len(ODD) and first.count() == len(rows)


def test_damaged_rows_are_set_aside(spark, tmp_path):
    # Rows damaged on purpose: a word in a number column, a row of too many fields, a cut JSON line.
    for fmt, text in (("csv", "id,name,days\n1,a,2\n2,b,soon\n3,c,4,5\n"), ("json", '{"id":4,"name":"d","days":1}\n{"id":5,"na\n')):
        folder = tmp_path / "in" / fmt / f"delivery={len(fmt)}"
        folder.mkdir(parents=True)
        (folder / f"part.{fmt}").write_text(text)
    found = ingest(spark, tmp_path, [(3, "csv", "s", "x"), (4, "json", "s", "y")], {"s": ["id"]}).collect()
    assert sorted((r.id or 0, r.reason) for r in found if r.accepted) == [(1, None), (4, None)]
    assert [r.reason for r in found if not r.accepted] == ["unreadable_value"] * 3
