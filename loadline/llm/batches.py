"""Helpers for operators that run Python over Arrow batches inside Spark tasks."""

from __future__ import annotations

import gc
import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Rows and bytes that Spark hands to Python at once; texts vary from empty to very long.
ROWS_PER_BATCH = 1024
BYTES_PER_BATCH = 16 << 20
#: Python passes on within about a second which plans it no longer refers to.
RELEASE_S = 2


def small_batches(spark: SparkSession) -> None:
    """Keep the batches between the JVM and Python small enough for very long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH))


def release_steps(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of steps whose results are stored: it does so once nothing refers to them."""
    gc.collect()
    time.sleep(RELEASE_S)
    spark.sparkContext._jvm.System.gc()


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of the dataset at ``root``."""
    return spark.read.parquet(f"{root}/documents.parquet")


def utf8(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def texts(column: pa.Array) -> list[str]:
    """A string column as texts; null counts as empty."""
    return [x or "" for x in column.to_pylist()]


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch of ``columns`` in the order of ``schema``."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches cut to at most ``rows`` rows each."""
    for b in batches:
        for at in range(0, b.num_rows, rows):
            yield b.slice(at, rows)
