"""Contracts, quality checks and blocking gates.

A check is a named predicate with a threshold and a severity. All checks of
one table are folded into a single aggregate (one pass, partial aggregation),
and the few result rows decide whether a run may write. Each gate has two
faces: a function returning violations as a DataFrame, and a thin wrapper
that raises when that table is non-empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadline.operators.silver import MINUTES_MAX, MINUTES_MIN


class PipelineError(Exception):
    """Base class of the errors raised by the gates."""


class SchemaValidationError(PipelineError):
    def __init__(self, table: str, message: str, field: str | None = None,
                 value: object = None, rule: str | None = None):
        self.table, self.field, self.value, self.rule = table, field, value, rule
        super().__init__(f"{table}: {message}")


class DQCheckError(PipelineError):
    def __init__(self, check: str, table: str, pass_rate: float | None, threshold: float,
                 severity: str):
        self.check, self.table, self.pass_rate = check, table, pass_rate
        self.threshold, self.severity = threshold, severity
        super().__init__(
            f"{table}.{check} failed: pass rate {pass_rate} below {threshold} ({severity})"
        )


class DataLeakageError(PipelineError):
    def __init__(self, feature: str, player_id: object, anchor_ts: object, leaked_ts: object):
        self.feature, self.player_id = feature, player_id
        self.anchor_ts, self.leaked_ts = anchor_ts, leaked_ts
        super().__init__(
            f"{feature}: input at {leaked_ts} is not before anchor {anchor_ts} "
            f"for player {player_id}"
        )


SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM")


def effective_severity(severity: str | None) -> str:
    """Unknown severities are treated as HIGH."""
    return severity if severity in SEVERITIES else "HIGH"


def is_blocking(severity: str | None) -> bool:
    return effective_severity(severity) == "CRITICAL"


# ---------------------------------------------------------------- contracts

APPEARANCE_REQUIRED = ["player_id", "match_date", "minutes_played", "venue", "competition"]
INJURY_REQUIRED = ["player_id", "date_start", "injury_type", "days_missed"]


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Sequence[str], table: str) -> None:
    missing = missing_columns(df, required)
    if missing:
        raise SchemaValidationError(table, f"missing required columns {missing}",
                                    field=",".join(missing), rule="required_columns")


def appearance_violations(appearances: DataFrame) -> DataFrame:
    """One row per appearance whose non-NULL minutes fall outside 0..120 (copies repeat)."""
    require_columns(appearances, APPEARANCE_REQUIRED, "appearances")
    m = F.col("minutes_played")
    return appearances.where(m.isNotNull() & ((m < MINUTES_MIN) | (m > MINUTES_MAX))).select(
        "appearance_id",
        F.lit("minutes_played").alias("field"),
        m.cast("bigint").alias("value"),
        F.lit("minutes_played_range").alias("rule"),
    )


def injury_violations(injuries: DataFrame) -> DataFrame:
    """One row per injury report without a player."""
    require_columns(injuries, INJURY_REQUIRED, "injuries")
    return injuries.where(F.col("player_id").isNull()).select(
        "injury_id", F.lit("player_id").alias("field"), F.lit("not_null").alias("rule")
    )


def raise_if_any(violations: DataFrame, table: str) -> None:
    """Raise a schema error naming the first violation, if there is one."""
    first = violations.take(1)
    if first:
        row = first[0].asDict()
        raise SchemaValidationError(
            table, f"contract violated: {row}", field=row.get("field"),
            value=row.get("value"), rule=row.get("rule"),
        )


# ---------------------------------------------------------------- checks


@dataclass(frozen=True)
class Check:
    name: str
    column: str
    predicate: Column
    threshold: float
    severity: str


def gold_checks(table: str) -> list[Check]:
    """The feature job's checks per input table, in evaluation order."""
    if table == "appearances":
        return [
            Check("player_id_completeness", "player_id", F.col("player_id").isNotNull(),
                  0.999, "CRITICAL"),
            Check("minutes_played_range", "minutes_played",
                  F.col("minutes_played").between(MINUTES_MIN, MINUTES_MAX), 0.999, "HIGH"),
        ]
    if table == "injuries":
        return [
            Check("player_id_completeness", "player_id", F.col("player_id").isNotNull(),
                  0.999, "CRITICAL"),
            Check("days_missed_non_negative", "days_missed", F.col("days_missed") >= 0,
                  1.0, "HIGH"),
        ]
    raise ValueError(f"no checks defined for {table}")


def run_checks(df: DataFrame, table: str, checks: Sequence[Check], order_base: int = 0) -> DataFrame:
    """Pass rate of every applicable check in one aggregate.

    A check applies when its column is present. A NULL predicate fails. An
    empty table gives a NULL rate, which fails. ``pass_rate`` is rounded to 4
    places for display; ``passed`` compares the unrounded rate.
    """
    applicable = [ch for ch in checks if ch.column in df.columns]
    spark = df.sparkSession
    if not applicable:
        return spark.createDataFrame(
            [], "check string, table string, pass_rate double, threshold double, "
                "severity string, passed boolean, _ord int"
        )
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(ch.predicate).alias(f"_p{i}") for i, ch in enumerate(applicable)],
    )
    structs = [
        F.struct(
            F.lit(ch.name).alias("check"),
            F.lit(table).alias("table"),
            F.try_divide(F.col(f"_p{i}").cast("double"), F.col("_n").cast("double")).alias("_rate"),
            F.lit(float(ch.threshold)).alias("threshold"),
            F.lit(ch.severity).alias("severity"),
            F.lit(order_base + i).alias("_ord"),
        )
        for i, ch in enumerate(applicable)
    ]
    rows = agg.select(F.inline(F.array(*structs)))
    return rows.select(
        "check",
        "table",
        F.round("_rate", 4).alias("pass_rate"),
        "threshold",
        "severity",
        F.coalesce(F.col("_rate") >= F.col("threshold"), F.lit(False)).alias("passed"),
        "_ord",
    )


def gold_dq_results(appearances: DataFrame, injuries: DataFrame | None) -> DataFrame:
    """Quality results of the feature job: appearances' checks, then injuries'."""
    res = run_checks(appearances, "appearances", gold_checks("appearances"), 0)
    if injuries is not None:
        res = res.unionByName(run_checks(injuries, "injuries", gold_checks("injuries"), 100))
    return res


def gate(results: DataFrame) -> DataFrame:
    """Action per check: pass, warn or block; whether the run is blocked and by what.

    ``results`` carries an ``_ord`` column giving evaluation order. The table
    has one row per check, so the unpartitioned window below spans a handful
    of rows whatever the data size.
    """
    sev = F.when(F.col("severity").isin(*SEVERITIES), F.col("severity")).otherwise("HIGH")
    acted = results.withColumn(
        "action",
        F.when(F.col("passed"), F.lit("pass"))
        .when(sev == "CRITICAL", F.lit("block"))
        .otherwise(F.lit("warn")),
    )
    whole = Window.partitionBy(F.lit(0))
    first_block = F.min(F.when(F.col("action") == "block", F.struct("_ord", "check"))).over(whole)
    return acted.select(
        "check",
        "table",
        "severity",
        "action",
        F.max(F.col("action") == "block").over(whole).alias("blocked_run"),
        first_block["check"].alias("first_block"),
        "_ord",
    )


def enforce_gate(results: DataFrame) -> list[dict]:
    """Raise on the first failed CRITICAL check; return all results otherwise.

    The result table holds one row per check, so collecting it is bounded.
    """
    rows = sorted((r.asDict() for r in results.collect()), key=lambda r: r["_ord"])
    for r in rows:
        if not r["passed"] and is_blocking(r["severity"]):
            raise DQCheckError(r["check"], r["table"], r["pass_rate"], r["threshold"],
                               r["severity"])
    return rows
