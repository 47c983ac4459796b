"""Injuries as several sources report them: where they agree, and how many all of them miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.context import run_folder, write_table
from loadline.functions.columns import season_label, strip_ws, utc_date
from loadline.sources import pages as P
from loadline.sources.tables import read_table

PAGE = "page"
#: Texts that stand for an unknown injury type.
UNKNOWN_TYPES = ("", "-")


def reported_injuries(injuries: DataFrame, pages: DataFrame) -> DataFrame:
    """All dated reports of feeds and profile pages in one form."""
    feeds = injuries.select(
        "player_id", utc_date("date_start").alias("injury_date"), F.col("source_id").alias("source"), "injury_type",
        "days_missed", F.lit(False).alias("on_page"),
    )
    found = P.type_injury_rows(P.injury_page_rows(pages)).select(
        "player_id", F.col("date_start").cast("date").alias("injury_date"), F.lit(PAGE).alias("source"), "injury_type",
        F.col("days_missed").cast("long"), F.lit(True).alias("on_page"),
    )
    return feeds.unionByName(found).where("player_id IS NOT NULL AND injury_date IS NOT NULL")


def reconcile_injuries(reports: DataFrame) -> DataFrame:
    """One row per player and date, with the sources that report the injury and whether they differ.

    ``in_feeds`` and ``in_pages`` tell which kind of source has it. Unknown types and absences are no conflict.
    """
    kind = F.lower(strip_ws("injury_type"))
    known = F.when(~kind.isin(*UNKNOWN_TYPES), kind)
    days = F.when(F.col("days_missed") > 0, F.col("days_missed"))
    found = reports.groupBy("player_id", "injury_date").agg(
        F.count("*").alias("reports"),
        F.sort_array(F.collect_set("source")).alias("sources"),
        F.sort_array(F.collect_set(known)).alias("injury_types"),
        F.min(days).alias("days_low"),
        F.max(days).alias("days_high"),
        F.max((~F.col("on_page")).cast("int")).alias("in_feeds"),
        F.max(F.col("on_page").cast("int")).alias("in_pages"),
    )
    differ = (F.size("injury_types") > 1) | F.coalesce(F.col("days_low") < F.col("days_high"), F.lit(False))
    return found.withColumn("conflict", differ)


def injury_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The reconciled injury records, written as a table."""
    reports = reported_injuries(read_table(spark, root, "injuries"), read_table(spark, root, "injury_pages"))
    return write_table(reconcile_injuries(reports).drop("in_feeds", "in_pages"), run_folder(spark, root, "injuries", "reconciled"))


def coverage_by_season(injuries: DataFrame) -> DataFrame:
    """Chapman's estimate of all injuries from those that both, or only one, of two kinds of source have.

    One row per season and one for ``all``, which is estimated from its own counts.
    """
    both = F.col("in_feeds") * F.col("in_pages")
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for c, n in (("in_feeds", "in_feeds"), ("in_pages", "in_pages"), (both, "in_both"))]
    seasons = injuries.groupBy(season_label("injury_date").alias("season")).agg(*counts)
    found = seasons.unionByName(injuries.agg(*counts).withColumn("season", F.lit("all")))
    total = (F.col("in_feeds") + 1.0) * (F.col("in_pages") + 1.0) / (F.col("in_both") + 1.0) - 1.0
    reported = F.col("in_feeds") + F.col("in_pages") - F.col("in_both")
    return found.withColumn("estimated_total", total).withColumn("coverage", F.try_divide(reported.cast("double"), "estimated_total"))


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of all injuries that the sources report, among players who have a profile page."""
    pages = read_table(spark, root, "injury_pages")
    found = reconcile_injuries(reported_injuries(read_table(spark, root, "injuries"), pages))
    return coverage_by_season(found.join(pages.select("player_id").distinct(), "player_id", "left_semi"))
