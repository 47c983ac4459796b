"""Delivered batches of one feed, read alike from CSV, JSON lines and Parquet.

A delivery folder holds one subfolder per format and in it one folder ``delivery=<number>`` per batch. A
manifest tells each batch's source, batch id and format. CSV and JSON are read as text and then
converted by the same rule as Parquet columns, so the format never shows in the values.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How text is written in delivered files. Quotes are doubled, and values may hold line breaks and outer spaces.
CSV_FORMAT = {
    "header": "true", "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
#: Nothing between two commas is null, and two quotes are empty text. The reader tells them apart only if
#: null has a mark of its own, which no text equals.
CSV_NULL = "\0\0"
UNREADABLE = "_unreadable"


def batch_columns(spark: SparkSession, folder: str, fmt: str, numbers: Sequence[int]) -> dict[int, list[str]]:
    """The columns that each batch of one format holds, in file order for CSV.

    CSV headers and Parquet schemas are read from one file of a batch. JSON has no header: its keys are
    collected from all lines in one pass.
    """
    if fmt == "json":
        lines = spark.read.text(f"{folder}/json").select("delivery", F.explode(F.expr("json_object_keys(value)")).alias("key"))
        found = lines.where(F.col("delivery").isin(list(numbers))).groupBy("delivery").agg(F.sort_array(F.collect_set("key")).alias("keys"))
        return {n: [] for n in numbers} | {r["delivery"]: r["keys"] for r in found.collect()}
    reader = spark.read.options(**CSV_FORMAT) if fmt == "csv" else spark.read
    return {n: reader.format(fmt).load(f"{folder}/{fmt}/delivery={n}").columns for n in numbers}


def _converted(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of the declared types; rows with a value that has no such reading are marked ``UNREADABLE``."""
    present = {c.lower() for c in raw.columns}
    values, failed = [], F.lit(False)
    for field in schema.fields:
        if field.name not in present:
            values.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(f"`{field.name}`").try_cast(field.dataType)
        values.append(value.alias(field.name))
        failed = failed | (F.col(f"`{field.name}`").isNotNull() & value.isNull())
    if UNREADABLE in present:
        failed = failed | F.col(UNREADABLE).isNotNull()
    return raw.select("delivery", *values, failed.alias(UNREADABLE))


def delivered_rows(spark: SparkSession, folder: str, manifest: DataFrame, schema: str) -> tuple[DataFrame, dict[int, set[str]]]:
    """All delivered rows with their ``delivery`` number, and the columns that each batch holds.

    ``manifest`` has one row per batch: ``delivery``, ``format`` and what identifies the batch. ``schema`` declares
    the feed's columns; those that a batch lacks are null, others are left out. Batches of one format
    and the same columns are read in one scan.
    """
    declared = T.StructType.fromDDL(schema)
    by_format = defaultdict(list)
    for row in manifest.select("delivery", "format").collect():
        by_format[row["format"]].append(row["delivery"])
    parts, held = [], {}
    for fmt, numbers in sorted(by_format.items()):
        columns = batch_columns(spark, folder, fmt, numbers)
        held |= {n: {c.lower() for c in found} for n, found in columns.items()}
        alike = defaultdict(list)
        for n, found in columns.items():
            alike[tuple(found)].append(n)
        for found, members in alike.items():
            reader = spark.read.option("basePath", f"{folder}/{fmt}")
            if fmt != "parquet":
                text = [T.StructField(c, T.StringType()) for c in [*found, UNREADABLE]]
                reader = reader.schema(T.StructType([*text, T.StructField("delivery", T.IntegerType())]))
                reader = reader.option("columnNameOfCorruptRecord", UNREADABLE)
            if fmt == "csv":
                reader = reader.options(multiLine="true", nullValue=CSV_NULL, **CSV_FORMAT)
            paths = [f"{folder}/{fmt}/delivery={n}" for n in members]
            parts.append(_converted(reader.format(fmt).load(paths), declared))
    if not parts:
        empty = T.StructType([T.StructField("delivery", T.IntegerType()), *declared.fields, T.StructField(UNREADABLE, T.BooleanType())])
        return spark.createDataFrame([], empty), held
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows, held


def batch_reasons(manifest: DataFrame, held: Mapping[int, set[str]], contracts: Mapping[str, Sequence[str]]) -> DataFrame:
    """The manifest with ``reason``: why a whole batch is refused, or null.

    ``contracts`` names the columns that each source must deliver. A source that is not among them, compared
    exactly, has no contract.
    """
    rows = []
    for row in manifest.collect():
        required = contracts.get(row["source_id"])
        if required is None:
            reason = "no_contract"
        else:
            reason = None if {c.lower() for c in required} <= held[row["delivery"]] else "missing_column"
        rows.append((row["delivery"], row["source_id"], row["batch_id"], reason))
    return manifest.sparkSession.createDataFrame(rows, "delivery int, source_id string, batch_id string, reason string")
