"""Ingestion of delivered batches: read, tag, check against contracts, and store."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadline.context import ensure_utc
from loadline.functions.columns import utc_date
from loadline.operators.maintenance import append_new_batches
from loadline.sources.deliveries import UNREADABLE, batch_reasons, delivered_rows

INJURY_COLUMNS = ("player_id", "date_start", "injury_type", "days_missed")
INJURY_CONTRACTS = {"feed_alpha": INJURY_COLUMNS, "feed_beta": INJURY_COLUMNS}
TAGS = "source_id string, batch_id string, ingestion_ts timestamp"


def ingest_deliveries(
    spark: SparkSession,
    folder: str,
    manifest: DataFrame,
    schema: str,
    table: str,
    *,
    contracts: Mapping[str, Sequence[str]],
    ingestion_ts: dt.datetime,
) -> DataFrame:
    """Store the batches in ``folder`` and return their rows as stored.

    Rows are tagged with ``source_id``, ``batch_id`` and ``ingestion_ts``. Those of batches that keep their
    source's contract are appended to ``<table>/bronze``, all others to ``<table>/quarantine`` with a
    ``reason``: ``no_contract``, ``missing_column``, or ``unreadable_value`` for a row with a value that is not of its
    declared type. Both tables are partitioned by source and ingestion date. A batch that a table already
    holds adds nothing to it, so a stopped run can be repeated.
    """
    ensure_utc(spark)
    rows, held = delivered_rows(spark, folder, manifest, schema)
    batches = batch_reasons(manifest, held, contracts)
    when = F.lit(ingestion_ts).cast("timestamp")
    tagged = rows.join(F.broadcast(batches), "delivery").select(
        *T.StructType.fromDDL(schema).names, "source_id", "batch_id", when.alias("ingestion_ts"),
        F.coalesce("reason", F.when(F.col(UNREADABLE), F.lit("unreadable_value"))).alias("reason"),
        utc_date(when).alias("ingest_date"),
    )
    stored = []
    for name, part in (("bronze", tagged.where("reason IS NULL").drop("reason")), ("quarantine", tagged.where("reason IS NOT NULL"))):
        found = append_new_batches(part, f"{table}/{name}", schema=part.schema)
        stored.append(found.join(F.broadcast(batches.select("batch_id").distinct()), "batch_id", "left_semi"))
    accepted = stored[0].withColumns({"accepted": F.lit(True), "reason": F.lit(None).cast("string")})
    refused = stored[1].withColumn("accepted", F.lit(False))
    names = [*T.StructType.fromDDL(schema).names, *T.StructType.fromDDL(TAGS).names, "accepted", "reason"]
    return accepted.select(*names).unionByName(refused.select(*names))
