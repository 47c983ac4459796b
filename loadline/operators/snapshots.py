"""Standing tables that are changed part by part while earlier readers go on.

Rows are stored in parts, such as one per day or per group of keys. A change writes the touched parts to a
new folder and then a list of where each part now lies. Readers follow the newest complete list. Nothing is
overwritten, so a reader of an older list is never disturbed and a failed change leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadline.operators.dedupe import latest_per_key

PART = "part"
MERGE_PARTS = 64


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern`` on its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [s.getPath().toString() for s in statuses or ()]


def _lists(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the complete lists of parts, oldest first."""
    return sorted(int(p.split("/")[-2]) for p in _found(spark, f"{table}/lists/*/_SUCCESS"))


def part_folders(spark: SparkSession, table: str) -> dict[str, str]:
    """Where each part of the table now lies: one entry per part."""
    numbers = _lists(spark, table)
    if not numbers:
        return {}
    return {r[PART]: r["folder"] for r in spark.read.parquet(f"{table}/lists/{numbers[-1]}").collect()}


def read_parts(spark: SparkSession, table: str, schema: T.StructType, parts: Iterable | None = None) -> DataFrame:
    """Rows of the table, or of some of its parts; parts that don't exist have no rows."""
    folders = part_folders(spark, table)
    wanted = folders.values() if parts is None else [folders[str(p)] for p in parts if str(p) in folders]
    return spark.read.schema(schema).parquet(*wanted) if wanted else spark.createDataFrame([], schema)


def replace_parts(rows: DataFrame, table: str, part: Column, touched: Iterable) -> None:
    """Replace the ``touched`` parts by ``rows``, of which ``part`` tells the part. A part left without rows goes.

    Of two changes at a time the later one fails, as both write the same list.
    """
    spark = rows.sparkSession
    numbers, folders = _lists(spark, table), part_folders(spark, table)
    data = f"{table}/data/{uuid.uuid4().hex}"
    rows.withColumn(PART, part).repartitionByRange(PART, *rows.columns[:1]).write.partitionBy(PART).parquet(data)
    written = {p.rpartition("=")[2]: p for p in _found(spark, f"{data}/{PART}=*")}
    gone = {str(p) for p in touched}
    if not written.keys() <= gone:
        raise ValueError(f"rows of parts that were not to change: {sorted(written.keys() - gone)[:5]}")
    standing = {p: f for p, f in folders.items() if p not in gone} | written
    listed = spark.createDataFrame(sorted(standing.items()), f"{PART} string, folder string")
    listed.coalesce(1).write.parquet(f"{table}/lists/{numbers[-1] + 1 if numbers else 0}")


def merge_newest(changes: DataFrame, table: str, keys: Sequence[str], order: Sequence[Column | str], parts: int = MERGE_PARTS) -> DataFrame:
    """Insert or replace rows by key in a standing table, and return it: the greatest ``order`` wins.

    Rows are dealt into ``parts`` by their keys, and only parts that change are written again; ``parts`` must stay
    the same for a table. Changes that are applied again, or in another grouping, change nothing.
    """
    spark = changes.sparkSession
    newest = latest_per_key(changes, keys, order).checkpoint()
    part = F.pmod(F.xxhash64(*keys), F.lit(parts))
    rank = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    reached = [r[0] for r in newest.select(part).distinct().collect()]
    stored = read_parts(spark, table, newest.schema, reached)
    known = stored.select(*keys, rank.alias("_known"))
    fresh = newest.withColumn("_rank", rank).join(known, list(keys), "left").where("_known IS NULL OR _rank > _known")
    touched = [r[0] for r in fresh.select(part).distinct().collect()]
    if touched:
        merged = latest_per_key(stored.unionByName(newest).where(part.isin(touched)), keys, order)
        replace_parts(merged, table, part, touched)
    return read_parts(spark, table, newest.schema)
