"""Descriptive injury reports over the enriched injury table.

Each report is a function from the (optionally filtered) enriched injury
DataFrame to a small result DataFrame. Aggregates run partial-then-final;
windows only ever run over already-aggregated rows (a handful of seasons,
positions or bands), never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadline.functions.columns import (
    POSITIONS,
    SEVERITY_BANDS,
    injury_flags,
    last_word,
)

BIRTH_YEAR_DEFAULT = 1995
UNKNOWN_POSITION = "UNK"


def enrich_injuries(injuries: DataFrame, players: DataFrame) -> DataFrame:
    """Raw injury columns plus body-part flags, calendar parts, position and age."""
    p = players.select(
        F.col("player_id").alias("_pid"), F.col("position").alias("_pos"),
        F.year("dob").alias("_birth_year"),
    )
    j = injuries.join(p, injuries["player_id"] == p["_pid"], "left")
    flags = injury_flags("injury_type")
    return j.select(
        "injury_id", "player_id", "player_name", "season", "injury_type", "date_start", "date_end",
        "days_missed", "matches_missed", "last_match_venue", "competition",
        *[v.alias(k) for k, v in flags.items()],
        F.month("date_start").cast("int").alias("month"),
        F.date_format("date_start", "EEEE").alias("day_of_week"),
        F.coalesce(F.col("_pos"), F.lit(UNKNOWN_POSITION)).alias("position"),
        F.when(
            F.col("date_start").isNotNull(),
            F.year("date_start") - F.coalesce(F.col("_birth_year"), F.lit(BIRTH_YEAR_DEFAULT)),
        ).cast("int").alias("age_at_injury"),
    )


GOLD_INJURY_COLUMNS = [
    "injury_id", "player_id", "season", "injury_type", "date_start", "date_end", "days_missed",
    "matches_missed", "last_match_venue", "competition", "is_muscular", "is_acl", "is_ankle",
    "month", "day_of_week", "position", "age_at_injury",
]


def _in_list(col: str, values: Sequence[str]) -> Column:
    if not values:
        return F.lit(False)
    return F.coalesce(F.col(col).isin(list(values)), F.lit(False))


def dimension_filter(
    gold: DataFrame, seasons: Sequence[str], positions: Sequence[str], venues: Sequence[str]
) -> DataFrame:
    """Rows whose season, position and venue are each in their list (exact text)."""
    return gold.where(
        _in_list("season", seasons) & _in_list("position", positions)
        & _in_list("last_match_venue", venues)
    )


def injury_kpis(gold: DataFrame) -> DataFrame:
    return gold.agg(
        F.count(F.lit(1)).alias("injuries"),
        F.countDistinct("season").alias("seasons"),
        F.countDistinct("player_id").alias("players"),
        F.coalesce(F.sum("is_muscular"), F.lit(0)).cast("bigint").alias("muscular"),
        F.avg("is_muscular").cast("double").alias("muscular_share"),
        F.avg("days_missed").cast("double").alias("mean_days_missed"),
    )


def season_type_counts(gold: DataFrame) -> DataFrame:
    by_type = (
        gold.where(F.col("season").isNotNull())
        .withColumn("type", F.when(F.col("is_muscular") == 1, "Muscular").otherwise("Other"))
        .groupBy("season", "type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = by_type.groupBy("season").agg(F.sum("n").cast("bigint").alias("n")).select(
        "season", F.lit("Total").alias("type"), "n"
    )
    return by_type.unionByName(totals)


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Top ``k`` rows in ``order`` with rank 1..k; the window sees at most k rows."""
    top = df.orderBy(*order).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_injury_types(injuries: DataFrame, k: int = 8) -> DataFrame:
    counts = injuries.where(F.col("injury_type").isNotNull()).groupBy("injury_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _ranked(counts, [F.desc("n"), F.asc("injury_type")], k).select("rank", "injury_type", "n")


def player_burden(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.count("injury_type").alias("injuries"),
        F.coalesce(F.sum("days_missed"), F.lit(0)).cast("bigint").alias("days_missed"),
        F.avg("is_muscular").cast("double").alias("muscular_share"),
    )


def top_players(gold: DataFrame, players: DataFrame, k: int = 12) -> DataFrame:
    top = _ranked(player_burden(gold), [F.desc("injuries"), F.asc("player_id")], k)
    names = players.select(F.col("player_id").alias("_pid"), last_word("name").alias("label"))
    return top.join(names, top["player_id"] == names["_pid"], "left").select(
        "rank", "player_id", "label", "injuries", "days_missed", "muscular_share"
    )


def season_month_pivot(injuries: DataFrame) -> DataFrame:
    rows = injuries.where(F.col("season").isNotNull() & F.col("date_start").isNotNull())
    piv = (
        rows.withColumn("_m", F.month("date_start"))
        .groupBy("season")
        .pivot("_m", list(range(1, 13)))
        .count()
    )
    return piv.select(
        "season",
        *[F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(f"m{m:02d}") for m in range(1, 13)],
    )


def category_shares(injuries: DataFrame) -> DataFrame:
    parts = []
    for dim, col in (("venue", "last_match_venue"), ("competition", "competition")):
        parts.append(
            injuries.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(dim).alias("dimension"), "value", "n")
        )
    counts = parts[0].unionByName(parts[1])
    # One row per distinct value: the window runs over aggregated rows only.
    total = F.sum("n").over(Window.partitionBy("dimension"))
    return counts.withColumn("share", F.col("n").cast("double") / total.cast("double"))


def position_counts(gold: DataFrame) -> DataFrame:
    order = F.array(*[F.lit(p) for p in POSITIONS])
    counts = (
        gold.where(F.col("position").isin(POSITIONS))
        .groupBy("position")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("ordinal", F.array_position(order, F.col("position")).cast("int"))
    )
    # At most nine rows.
    whole = Window.partitionBy(F.lit(0))
    return counts.withColumn("_max", F.max("n").over(whole)).withColumn(
        "_med", F.median("n").over(whole)
    ).select(
        "position", "ordinal", "n",
        F.when(F.col("n") == F.col("_max"), "max")
        .when(F.col("n") > F.col("_med"), "above_median")
        .otherwise("other")
        .alias("class"),
    )


def severity_distribution(injuries: DataFrame) -> DataFrame:
    d = F.col("days_missed")
    band = None
    for name, lo, hi, _ in SEVERITY_BANDS:
        cond = (d > lo) & (d <= hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    top = SEVERITY_BANDS[-1][2]
    band = band.when(d == 0, F.lit("Zero")).when((d < 0) | (d > top), F.lit("Out of range"))
    counts = injuries.where(d.isNotNull()).groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    spark = injuries.sparkSession
    bands = spark.createDataFrame(
        [(name, ordinal) for name, _, _, ordinal in SEVERITY_BANDS]
        + [("Zero", 0), ("Out of range", len(SEVERITY_BANDS) + 1)],
        "band string, ordinal int",
    )
    return bands.join(counts, "band", "left").select(
        "band", "ordinal", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n")
    )


def age_trend_ols(gold: DataFrame, points: int = 60) -> DataFrame:
    pts = gold.where(F.col("age_at_injury").isNotNull() & F.col("days_missed").isNotNull())
    x = F.col("age_at_injury").cast("double")
    y = F.col("days_missed").cast("double")
    fit = pts.agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.min(x).alias("_lo"),
        F.max(x).alias("_hi"),
        F.countDistinct(x).alias("_nx"),
    ).where(F.col("_nx") >= 2)
    steps = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_no"))
    age = F.col("_lo") + F.col("point_no") * (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)
    return steps.select(
        F.col("point_no").cast("int").alias("point_no"),
        age.alias("age"),
        (F.col("intercept") + F.col("slope") * age).alias("fitted_days"),
        "slope",
        "intercept",
    )


def injury_listing(gold: DataFrame) -> DataFrame:
    return gold.select(
        "injury_id", "player_name", "season", "injury_type", "date_start", "date_end",
        "days_missed", "last_match_venue", "competition", "position", "is_muscular",
        "age_at_injury",
    ).orderBy(F.desc_nulls_last("season"), F.desc_nulls_last("date_start"))


def filter_domains(gold: DataFrame) -> DataFrame:
    parts = [
        gold.where(F.col(col).isNotNull()).select(F.lit(dim).alias("dimension"),
                                                  F.col(col).alias("value"))
        for dim, col in (("season", "season"), ("position", "position"), ("venue", "last_match_venue"))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()
