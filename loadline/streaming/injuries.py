"""Incremental ingestion of injury reports from a stream.

A report is keyed by (player_id, report_date), the UTC date of its start. It
is late when it arrives more than ``LATE_HOURS`` after the end of that date;
late reports go to a side table (the daily batch recovers them). Among the
other reports of a key, the first to arrive wins: smallest ``reported_ts``,
then smallest ``injury_id``.

Each micro-batch keeps its best report per key, merges it with the stored
row of that key and rewrites only the report-date partitions it touched.
Taking the minimum is idempotent and order-free, so replaying a batch after a
restart, or receiving reports in any grouping, yields the same table. Late
rows are written under their batch id, so a replayed batch replaces its own
late rows instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadline.context import HOUR_US
from loadline.functions.columns import micros, utc_date
from loadline.operators.maintenance import path_exists

LATE_HOURS = 72

INJURY_STREAM_COLUMNS = [
    "player_id", "report_date", "injury_id", "injury_type", "date_start", "days_missed",
    "source_id", "reported_ts",
]


def with_report_date(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("player_id").isNotNull() & F.col("date_start").isNotNull()) \
        .withColumn("report_date", utc_date("date_start"))


def is_late(late_hours: int = LATE_HOURS):
    day_end = micros(F.date_add("report_date", 1).cast("timestamp"))
    return micros("reported_ts") > day_end + F.lit(late_hours * HOUR_US)


def first_per_key(rows: DataFrame) -> DataFrame:
    """One row per (player_id, report_date): the smallest (reported_ts, injury_id)."""
    best = F.min_by(F.struct(*INJURY_STREAM_COLUMNS), F.struct("reported_ts", "injury_id"))
    return rows.groupBy("player_id", "report_date").agg(best.alias("r")).select("r.*")


def injury_batch_writer(silver_path: str, late_path: str, staging_path: str,
                        late_hours: int = LATE_HOURS):
    """The foreachBatch function of the injury stream."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = with_report_date(batch).persist()
        late = rows.where(is_late(late_hours))
        (
            late.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(late_path)
        )
        fresh = first_per_key(rows.where(~is_late(late_hours)).select(*INJURY_STREAM_COLUMNS))
        days = sorted(r[0] for r in fresh.select("report_date").distinct().collect())
        if days:
            merged = fresh
            if path_exists(spark, silver_path):
                stored = spark.read.parquet(silver_path).where(F.col("report_date").isin(days))
                merged = merged.unionByName(stored.select(*INJURY_STREAM_COLUMNS))
            # Staged first: the partitions being replaced are also being read.
            stage = f"{staging_path}/batch_id={batch_id}"
            first_per_key(merged).write.mode("overwrite").parquet(stage)
            (
                spark.read.parquet(stage).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("report_date").parquet(silver_path)
            )
        rows.unpersist()

    return write


def start_injury_stream(injuries: DataFrame, silver_path: str, late_path: str,
                        staging_path: str, checkpoint: str, *, available_now: bool = True,
                        late_hours: int = LATE_HOURS) -> StreamingQuery:
    """Start the injury ingestion stream over a streaming DataFrame of raw reports."""
    writer = (
        injuries.writeStream
        .foreachBatch(injury_batch_writer(silver_path, late_path, staging_path, late_hours))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_injuries_table(spark, silver_path: str) -> DataFrame:
    return spark.read.parquet(silver_path).select(*INJURY_STREAM_COLUMNS)
