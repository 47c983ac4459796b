"""The enriched injury table and the dashboard panels built on it.

Every panel reads the enriched table (injuries joined to the player roster)
and reduces it to a small result; the enriched table itself is written once
as the gold injury table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadline.context import run_folder, write_table
from loadline.operators import reports as R
from loadline.sources.tables import read_table

DEFAULT_SEASONS = ("2022-23", "2023-24")
DEFAULT_POSITIONS = ("CB", "CM", "ST", "UNK")
DEFAULT_VENUES = ("Away",)


def enriched_injuries(spark: SparkSession, root: str) -> DataFrame:
    """Lazy enriched injury rows, including the reporter's player name."""
    return R.enrich_injuries(read_table(spark, root, "injuries"), read_table(spark, root, "players"))


def gold_injuries(spark: SparkSession, root: str) -> DataFrame:
    """Write the gold injury table and return it."""
    gold = enriched_injuries(spark, root).select(*R.GOLD_INJURY_COLUMNS)
    return write_table(gold, run_folder(spark, root, "gold", "injuries"))


def dimension_filter(
    spark: SparkSession,
    root: str,
    seasons: Sequence[str] = DEFAULT_SEASONS,
    positions: Sequence[str] = DEFAULT_POSITIONS,
    venues: Sequence[str] = DEFAULT_VENUES,
) -> DataFrame:
    rows = R.dimension_filter(enriched_injuries(spark, root), seasons, positions, venues)
    return rows.select(
        "injury_id", "player_id", "season", "position", "last_match_venue", "injury_type",
        "days_missed",
    )


def injury_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.injury_kpis(enriched_injuries(spark, root))


def season_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.season_type_counts(enriched_injuries(spark, root))


def top_injury_types(spark: SparkSession, root: str) -> DataFrame:
    return R.top_injury_types(read_table(spark, root, "injuries"))


def player_burden(spark: SparkSession, root: str) -> DataFrame:
    return R.player_burden(enriched_injuries(spark, root))


def top_players(spark: SparkSession, root: str) -> DataFrame:
    return R.top_players(enriched_injuries(spark, root), read_table(spark, root, "players"))


def season_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    return R.season_month_pivot(read_table(spark, root, "injuries"))


def category_shares(spark: SparkSession, root: str) -> DataFrame:
    return R.category_shares(read_table(spark, root, "injuries"))


def position_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.position_counts(enriched_injuries(spark, root))


def severity_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.severity_distribution(read_table(spark, root, "injuries"))


def age_trend_ols(spark: SparkSession, root: str) -> DataFrame:
    return R.age_trend_ols(enriched_injuries(spark, root))


def injury_listing(spark: SparkSession, root: str) -> DataFrame:
    return R.injury_listing(enriched_injuries(spark, root))


def filter_domains(spark: SparkSession, root: str) -> DataFrame:
    return R.filter_domains(enriched_injuries(spark, root))
