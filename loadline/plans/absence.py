"""Who is out injured: shares of squads, times until players return, and weeks with unusually many injuries."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadline.functions.columns import utc_date
from loadline.operators.dedupe import current_fixtures
from loadline.operators.joins import join_small
from loadline.operators.silver import silver_injuries, split_appearances
from loadline.operators.temporal import asof_match, running_position
from loadline.plans.risk import UNKNOWN
from loadline.plans.tables import player_history
from loadline.sources.tables import read_table

SIGNIFICANT = 0.05


def absences(injuries: DataFrame) -> DataFrame:
    """Periods (``player_id``, ``out_from``, ``out_to``) in which players are out, overlapping ones joined.

    A player is out from the day after the report until the day before the return. Injuries without a
    known length are left out. ``injuries`` has at most one row per player and day, which bounds a player's rows.
    """
    length = F.when(F.col("days_out") > 0, F.col("days_out")).when(F.col("days_missed") > 0, F.col("days_missed"))
    spans = injuries.select(
        "player_id", F.date_add("report_date", 1).alias("a"), F.date_add("report_date", length.cast("int")).alias("z")
    ).where("a < z")
    earlier = Window.partitionBy("player_id").orderBy("a", "z").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("player_id").orderBy("a", "z").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = spans.withColumn("new", F.coalesce(F.col("a") > F.max("z").over(earlier), F.lit(True)).cast("int"))
    numbered = starts.withColumn("period", F.sum("new").over(so_far))
    return numbered.groupBy("player_id", "period").agg(
        F.min("a").cast("timestamp").alias("out_from"), F.max("z").cast("timestamp").alias("out_to")
    ).drop("period")


def available_squads(fixtures: DataFrame, history: DataFrame, injuries: DataFrame) -> DataFrame:
    """Size of each side's squad at kickoff and how many of its players are out.

    Memberships and absences enter a team's count when they begin and leave it when they end, so no match is
    compared with every player.
    """
    played = fixtures.where("kickoff_ts IS NOT NULL")
    sides = played.select("match_id", F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("team_id"), "kickoff_ts")
    out = history.join(absences(injuries), "player_id").select(
        "team_id",
        F.greatest("active_from", "out_from").alias("active_from"),
        F.least("active_to", "out_to").alias("active_to"),
    ).where("active_from < active_to")

    def changes(spans: DataFrame, what: str) -> DataFrame:
        ends = F.array(F.struct(F.col("active_from").alias("at"), F.lit(f"{what}_in").alias("kind")),
                       F.struct(F.col("active_to").alias("at"), F.lit(f"{what}_out").alias("kind")))
        return spans.select("team_id", F.explode(ends).alias("c")).select(
            "team_id", F.col("c.at").alias("at"), F.lit(None).cast("long").alias("match_id"), "c.kind").where("at IS NOT NULL")

    matches = sides.select("team_id", F.col("kickoff_ts").alias("at"), "match_id", F.lit("match").alias("kind"))
    rows = matches.unionByName(changes(history, "squad")).unionByName(changes(out, "injured"))
    kinds = ("squad_in", "squad_out", "injured_in", "injured_out")
    # What changes at the instant of kickoff has changed.
    counted = running_position(
        rows, entity="team_id", time="at", order=["at", F.col("kind") == "match"], counters={k: F.col("kind") == k for k in kinds}
    )
    squad, injured = F.col("squad_in") - F.col("squad_out"), F.col("injured_in") - F.col("injured_out")
    return counted.where("kind = 'match'").select(
        "match_id", "team_id", F.col("at").alias("kickoff_ts"), squad.alias("squad"), injured.alias("injured"),
        F.try_divide(injured.cast("double"), squad.cast("double")).alias("share"),
    )


def squad_availability(spark: SparkSession, root: str) -> DataFrame:
    """Share of each team's squad that is out injured at each of its matches."""
    return available_squads(
        current_fixtures(read_table(spark, root, "fixtures")), player_history(read_table(spark, root, "player_changes")),
        silver_injuries(read_table(spark, root, "injuries")),
    )


def return_times(injuries: DataFrame, appearances: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of players still out, by injury type and days since the report.

    A player is back on the first day with a match after the report. Who isn't back by the last day of
    all matches counts as out until then. ``reported_out`` is the share by the absences that were reported.
    """
    days = appearances.select("player_id", utc_date("match_date").cast("timestamp").alias("day")).distinct()
    end = days.agg(F.max("day")).first()[0]
    probes = injuries.select("injury_id", "player_id", F.col("report_date").cast("timestamp").alias("reported"),
                             F.col("injury_type_std").alias("injury_type"), "days_out").where(F.col("reported") < F.lit(end))
    found = asof_match(
        probes, days.withColumn("tie", F.lit(0)), entity="player_id", probe_time="reported", target_time="day",
        target_tiebreak="tie", target_cols=["day"], direction="forward", keep_all=True,
    )
    back = F.col("m_day").isNotNull()
    times = found.select("injury_type", F.datediff(F.coalesce("m_day", F.lit(end)), "reported").alias("days"),
                         F.lit(1).alias("timed"), back.cast("int").alias("back"), F.lit(0).alias("reported"))
    reported = found.where("days_out IS NOT NULL").select("injury_type", F.col("days_out").alias("days"), F.lit(0).alias("timed"),
                                                          F.lit(0).alias("back"), F.lit(1).alias("reported"))
    # From here on there is one row per type and number of days.
    by_day = times.union(reported).groupBy("injury_type", "days").agg(
        F.sum("timed").alias("timed"), F.sum("back").alias("returned"), F.sum("reported").alias("reported"))
    by_type = Window.partitionBy("injury_type")
    order = by_type.orderBy("days")
    from_here = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    later = order.rowsBetween(1, Window.unboundedFollowing)
    counted = by_day.withColumns({
        "at_risk": F.sum("timed").over(from_here),
        "reported_out": F.try_divide(F.coalesce(F.sum("reported").over(later), F.lit(0)).cast("double"), F.sum("reported").over(by_type).cast("double")),
    }).where("returned > 0")
    stays = F.product(1 - F.col("returned") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counted.select("injury_type", "days", "at_risk", "returned", stays.alias("share_out"), "reported_out")


def return_to_play(spark: SparkSession, root: str) -> DataFrame:
    """How long players stay out after each type of injury."""
    appearances = split_appearances(read_table(spark, root, "appearances"))[0]
    return return_times(silver_injuries(read_table(spark, root, "injuries")), appearances)


def poisson_tail(count: int, mean: float) -> float:
    """Probability that a Poisson variable with ``mean`` is at least ``count``."""
    if count <= 0:
        return 1.0
    if mean <= 0:
        return 0.0
    upper = count > mean  # add up the side with the smaller terms
    k = count if upper else count - 1
    term = math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
    total = 0.0
    while term > total * 1e-17 and k >= 0:
        total += term
        term *= mean / (k + 1) if upper else k / mean
        k += 1 if upper else -1
    return min(total if upper else 1 - total, 1.0)


@F.pandas_udf(T.DoubleType())
def _poisson_tails(count: pd.Series, mean: pd.Series) -> pd.Series:
    return pd.Series([None if math.isnan(m) else poisson_tail(int(c), m) for c, m in zip(count, mean.astype(float))], dtype=float)


def risk_by_week(played: DataFrame, injured: DataFrame) -> DataFrame:
    """Weeks of each league whose injuries exceed what its time played lets expect.

    ``played`` has ``league``, ``match_date`` and ``minutes_played``; ``injured`` the league and date of each injury's match.
    """
    def week(df: DataFrame) -> DataFrame:
        return df.withColumn("week_start", F.trunc(utc_date("match_date"), "week"))

    minutes = week(played).groupBy("league", "week_start").agg(F.coalesce(F.sum("minutes_played"), F.lit(0)).alias("minutes"))
    counts = week(injured).groupBy("league", "week_start").agg(F.count("*").alias("injuries"))
    # One row per league and week: its size is bounded by the calendar.
    weeks = minutes.join(counts, ["league", "week_start"], "left").na.fill(0, ["injuries"])
    league = Window.partitionBy("league")
    weeks = weeks.withColumn("expected", F.when(F.col("minutes") > 0, F.try_divide(
        F.sum("injuries").over(league) * F.col("minutes").cast("double"), F.sum("minutes").over(league).cast("double"))))
    tails = F.when(F.col("expected").isNotNull(), _poisson_tails("injuries", F.coalesce("expected", F.lit(0.0))))
    weeks = weeks.withColumn("p_value", tails)
    known = Window.partitionBy(F.col("p_value").isNull())
    rank = F.row_number().over(known.orderBy("p_value"))
    # Benjamini-Hochberg: each p-value gets the least scaled one among those not below it.
    scaled = weeks.withColumn("scaled", F.col("p_value") * F.count("*").over(known) / rank)
    least = F.min("scaled").over(known.orderBy("p_value").rangeBetween(Window.currentRow, Window.unboundedFollowing))
    return scaled.withColumn("q_value", least).withColumn("high_risk", F.col("q_value") <= SIGNIFICANT).drop("scaled")


def high_risk_periods(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which a league has significantly more injuries per time played than it usually has."""
    appearances = split_appearances(read_table(spark, root, "appearances"))[0]
    leagues = read_table(spark, root, "teams").groupBy("team_id").agg(F.min("league").alias("league"))
    injuries = silver_injuries(read_table(spark, root, "injuries")).select("injury_id", "player_id", "date_start")
    last = asof_match(
        injuries, appearances, entity="player_id", probe_time="date_start", target_time="match_date",
        target_tiebreak="match_id", target_cols=["team_id", "match_date"],
    ).select(F.col("m_team_id").alias("team_id"), F.col("m_match_date").alias("match_date"))

    def placed(df: DataFrame) -> DataFrame:
        return join_small(df, leagues, "team_id").withColumn("league", F.coalesce("league", F.lit(UNKNOWN)))

    return risk_by_week(placed(appearances.select("team_id", "match_date", "minutes_played")), placed(last))
