"""Silver tables: validated, de-duplicated feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.functions.columns import strip_ws, utc_date
from loadline.operators.dedupe import latest_per_key

SILVER_APPEARANCE_COLUMNS = [
    "appearance_id", "player_id", "player_name", "match_id", "match_date", "minutes_played",
    "venue", "competition", "team_id", "started", "source_id", "ingestion_ts",
]

MINUTES_MIN, MINUTES_MAX = 0, 120


def minutes_out_of_range(col: str = "minutes_played"):
    m = F.col(col)
    return m.isNotNull() & ((m < MINUTES_MIN) | (m > MINUTES_MAX))


def split_appearances(appearances: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (silver, quarantine) for raw appearances.

    Rows with a NULL player or match date are quarantined. Among the rest, the
    newest ingestion (then the larger appearance id) wins per (player, match);
    a winner whose non-NULL minutes fall outside 0..120 is quarantined instead.
    Quarantine rows carry ``failed_rules``.
    """
    return split_current(current_appearances(appearances), appearances)


def _has_keys():
    return F.col("player_id").isNotNull() & F.col("match_date").isNotNull()


def current_appearances(appearances: DataFrame, needed: list[str] | None = None) -> DataFrame:
    """The newest row of each (player, match), whatever its minutes.

    With ``needed``, only rows for the quarantine keep the other columns; elsewhere these are NULL, which
    makes the rows smaller to sort, shuffle and store.
    """
    keys, order = ["player_id", "match_id"], ["ingestion_ts", "appearance_id"]
    rows = appearances.where(_has_keys())
    if needed is not None:
        spare = [c for c in rows.columns if c not in {*keys, *order, *needed}]
        rows = rows.withColumns({c: F.when(minutes_out_of_range(), F.col(c)) for c in spare})
    return latest_per_key(rows, keys, order, few_copies=True)


def split_current(winners: DataFrame, appearances: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`split_appearances` from the rows of :func:`current_appearances`, which may be stored."""
    silver = winners.where(~minutes_out_of_range()).select(*SILVER_APPEARANCE_COLUMNS)
    bad_keys = appearances.where(~_has_keys()).withColumn(
        "failed_rules",
        F.array_compact(
            F.array(
                F.when(F.col("player_id").isNull(), F.lit("player_id_not_null")),
                F.when(F.col("match_date").isNull(), F.lit("match_date_not_null")),
                F.when(minutes_out_of_range(), F.lit("minutes_in_range")),
            )
        ),
    )
    bad_minutes = winners.where(minutes_out_of_range()).withColumn(
        "failed_rules", F.array(F.lit("minutes_in_range"))
    )
    quarantine = bad_keys.unionByName(bad_minutes)
    return silver, quarantine


def silver_appearances(appearances: DataFrame) -> DataFrame:
    return split_appearances(appearances)[0]


SEVERITY_BY_DAYS = [("Minor", 1, 7), ("Moderate", 8, 21), ("Significant", 22, 60), ("Severe", 61, 300)]


def silver_injuries(injuries: DataFrame) -> DataFrame:
    """One standardised report per (player, report date), newest report winning.

    ``days_out`` is NULL if the injury ends before it starts, also within one day.
    """
    keyed = injuries.where(F.col("player_id").isNotNull() & F.col("date_start").isNotNull())
    keyed = keyed.withColumn("report_date", utc_date("date_start"))
    best = latest_per_key(keyed, ["player_id", "report_date"], ["reported_ts", "injury_id"])
    days_out = F.datediff(utc_date("date_end"), utc_date("date_start"))
    days_out = F.when(F.col("date_end") >= F.col("date_start"), days_out)
    sev = None
    for name, lo, hi in SEVERITY_BY_DAYS:
        cond = F.col("days_out").between(lo, hi)
        sev = F.when(cond, F.lit(name)) if sev is None else sev.when(cond, F.lit(name))
    return (
        best.withColumn("injury_type_std", F.lower(strip_ws("injury_type")))
        .withColumn("days_out", days_out.cast("int"))
        .withColumn("severity", sev)
        .select(
            "player_id", "report_date", "injury_id", "injury_type_std", "date_start", "date_end",
            "days_missed", "days_out", "severity", "source_id", "reported_ts",
        )
    )
