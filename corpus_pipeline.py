"""Training corpus in five stages: filter, de-duplicate, decontaminate, redact and encode documents.

Each stage reads a stored Parquet table of documents. It judges rows one by one, so a null or repeated ``doc_id``
neither saves a row nor takes others with it. Null and empty texts are copies of each other; otherwise they
pass. Empty tables give empty tables, and columns beyond those of the documents are carried along.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.context import workspace, write_table
from loadline.llm import bpe, decontamination, near_duplicates, secrets, toxicity
from loadline.operators.joins import join_small

#: Ids up to which a list of rejected documents is sent to every task instead of shuffling all texts.
MOST_BROADCAST = 500_000


def _with_rows(docs: DataFrame) -> DataFrame:
    """The documents with ``row``, a key of each stored row: ids can be null or repeat, places in files can't."""
    return docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row"))


def _texts(rows: DataFrame) -> DataFrame:
    """The texts under the keys of their rows, as operators take documents."""
    return rows.select(F.col("row").alias("doc_id"), "text")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    return join_small(rows, rejected, "row", "left_anti", max_rows=MOST_BROADCAST).drop("row")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones among them, does not reject."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity.score_toxicity(docs, model).where("toxicity < 0.5").drop("toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id. Rows without an id come last."""
    rows = _with_rows(docs)
    groups = near_duplicates.group_near_duplicates(_texts(rows)).select(F.col("doc_id").alias("row"), "component_id")
    members = groups.join(rows.select("row", "doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = members.groupBy("component_id").agg(first.alias("row")).select("row")
    return _without(rows, groups.select("row").join(kept, "row", "left_anti").checkpoint())


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Rows whose text holds no benchmark item."""
    rows = _with_rows(docs)
    found = decontamination.find_passages(_texts(rows), spark.read.parquet(f"{root}/benchmark.parquet"))
    return _without(rows, found.select(F.col("doc_id").alias("row")).distinct().checkpoint())


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    redacted = secrets.redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, packed as little-endian 32-bit integers, with their count."""
    encoded = bpe.encode(docs, bpe.vocabulary_file())
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents at ``root``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = uuid.uuid4().hex
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, root), workspace(spark, root, "corpus", folder, str(number)))
    return docs
