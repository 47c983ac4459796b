"""The gold feature job: one row per appearance with trailing workload,
schedule congestion and (for training) a 7-day injury label.

Order of work: contract checks, quality gate, silver and quarantine, features,
feature-error screening, write, leakage table, audit row. Nothing is written when
the gate blocks, and no features when leakage aborts a run.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.context import workspace, write_table
from loadline.functions.columns import congestion_tier
from loadline.operators import quality as Q
from loadline.operators.silver import current_appearances, split_appearances, split_current
from loadline.operators.temporal import trailing_features
from loadline.sources.tables import read_table

WORKLOAD_DAYS = (7, 14, 30)
CONGESTION_DAYS = 30
DEFAULT_HORIZON_DAYS = 7
LABEL = "injured_next_7d"

FEATURE_COLUMNS = [
    "player_id", "anchor_ts", "match_id", "venue", "competition", "minutes_played",
    "workload_7d", "workload_14d", "workload_30d", "congestion_index", "congestion_tier",
]


#: Columns of appearances that :func:`gold_anchors` reads.
ANCHOR_SOURCES = ["player_id", "match_date", "match_id", "venue", "competition", "minutes_played"]


def gold_anchors(silver: DataFrame) -> DataFrame:
    """Anchors are silver appearances; the match time is the anchor instant."""
    return silver.select(
        "player_id",
        F.col("match_date").alias("anchor_ts"),
        "match_id",
        "venue",
        "competition",
        "minutes_played",
    )


def label_events(injuries: DataFrame) -> DataFrame:
    return injuries.where(F.col("player_id").isNotNull() & F.col("date_start").isNotNull()).select(
        "player_id", "date_start", "injury_id"
    )


def gold_features(
    silver: DataFrame,
    injuries: DataFrame | None,
    *,
    for_training: bool,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
    leaks: str | None = None,
    count_days: Sequence[int] = (),
) -> DataFrame:
    """Lazy feature plan over silver appearances (and injuries for the label).

    ``leaks`` names a further column of labelled rows: whether an injury starts exactly at the anchor.
    ``count_days`` adds the number of matches in the days before the anchor, as ``match_count_{N}d``.
    """
    anchors = gold_anchors(silver)
    with_label = for_training and injuries is not None
    feats = trailing_features(
        anchors,
        entity="player_id",
        time="anchor_ts",
        value="minutes_played",
        events=label_events(injuries) if with_label else None,
        event_time="date_start",
        workload_days=WORKLOAD_DAYS,
        congestion_days=CONGESTION_DAYS,
        horizon_days=horizon_days if with_label else None,
        label=LABEL,
        coincides=leaks,
        count_days=count_days,
    )
    feats = feats.withColumn("congestion_tier", congestion_tier("congestion_index"))
    cols = FEATURE_COLUMNS + ([LABEL] if with_label else [])
    return feats.select(*cols, *[f"match_count_{n}d" for n in count_days], *([leaks] if leaks else []))


def leakage_violations(anchors: DataFrame, injuries: DataFrame) -> DataFrame:
    """Injuries of the anchor's player starting exactly at the anchor instant.

    An equi-join on (player, instant): its keys include the time, so a player
    with many rows spreads over many keys.
    """
    inj = label_events(injuries).select(
        F.col("player_id").alias("_pid"), F.col("date_start").alias("leaked_ts"), "injury_id"
    )
    a = anchors.select("player_id", "match_id", "anchor_ts")
    return a.join(
        inj, (a["player_id"] == inj["_pid"]) & (a["anchor_ts"] == inj["leaked_ts"]), "inner"
    ).select(
        F.lit(LABEL).alias("feature"), "player_id", "match_id", "anchor_ts", "leaked_ts",
        "injury_id",
    )


#: Feeds mark an open end by the last instant that a timestamp can hold. No window can be counted from there.
FIRST_TIME, END_OF_TIME = "0001-02-01", "9999-12-01"


def countable(time: str) -> Column:
    """Whether windows of days can be counted from ``time``."""
    return (F.col(time) >= F.lit(FIRST_TIME).cast("timestamp")) & (F.col(time) < F.lit(END_OF_TIME).cast("timestamp"))


def uncountable_features(silver: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Rows whose time no window can be counted from: all features NULL, each with the reason in ``failures``."""
    anchors = gold_anchors(silver.where(~countable("match_date")))
    computed = [c for c in columns if c not in anchors.columns]
    reason = F.lit("match time out of range")
    return anchors.select(
        "*", *[F.lit(None).cast(columns[c]).alias(c) for c in computed],
        F.array(*[F.struct(F.lit(c).alias("feature"), reason.alias("reason")) for c in computed]).alias("failures"),
    )


def screen_features(features: DataFrame) -> DataFrame:
    """Set feature values that are not usable numbers to NULL and list them in ``failures``.

    Workloads and the congestion index must be finite and not negative; the tier of a
    failed index becomes 1.
    """
    bad = {
        name: F.col(name).isNotNull()
        & (F.isnan(name) | (F.abs(F.col(name)) == float("inf")) | (F.col(name) < 0))
        for name in ("workload_7d", "workload_14d", "workload_30d", "congestion_index")
    }
    failures = [
        F.when(failed, F.struct(F.lit(name).alias("feature"),
                                F.format_string("invalid value %s", F.col(name).cast("string")).alias("reason")))
        for name, failed in bad.items()
    ]
    screened = features.withColumns(
        {"failures": F.array_compact(F.array(*failures))}
        | {name: F.when(~failed, F.col(name)) for name, failed in bad.items()}
    )
    return screened.withColumn("congestion_tier", congestion_tier("congestion_index"))


def feature_error_rows(screened: DataFrame) -> DataFrame:
    """One row per failed feature of a row, from :func:`screen_features`."""
    return screened.select("player_id", "anchor_ts", "match_id", F.explode("failures").alias("e")).select(
        "e.feature", "player_id", "anchor_ts", "match_id", "e.reason"
    )


@dataclass
class GoldRun:
    features: DataFrame
    dq_results: DataFrame
    gate: DataFrame
    quarantine: DataFrame
    leakage: DataFrame | None
    errors: DataFrame
    summary: DataFrame | None = None
    paths: dict = field(default_factory=dict)


def run_gold(
    spark: SparkSession,
    root: str,
    *,
    for_training: bool = True,
    leakage_mode: str = "report",
    horizon_days: int = DEFAULT_HORIZON_DAYS,
    appearances: DataFrame | None = None,
    injuries: DataFrame | None = None,
    use_injuries: bool = True,
    out_dir: str | None = None,
    audit_dir: str | None = None,
    count_days: Sequence[int] = (),
) -> GoldRun:
    """Run the gated feature job over the dataset at ``root`` and write its tables.

    Each run writes to a folder of its own unless ``out_dir`` names one, so earlier
    results stay readable. A training run appends its audit row to ``audit_dir``.

    leakage_mode: 'raise' aborts a training run on any same-instant injury;
    'report' writes the violations table and carries on.

    count_days: as in :func:`gold_features`; NULL where no window can be counted from the match time.
    """
    if leakage_mode not in ("raise", "report"):
        raise ValueError("leakage_mode must be 'raise' or 'report'")
    apps = appearances if appearances is not None else read_table(spark, root, "appearances")
    inj = injuries
    if inj is None and use_injuries:
        inj = read_table(spark, root, "injuries")
    kind = "training" if for_training else "inference"
    base = out_dir or workspace(spark, root, "gold", kind, uuid.uuid4().hex)

    Q.require_columns(apps, Q.APPEARANCE_REQUIRED, "appearances")
    if inj is not None:
        Q.require_columns(inj, Q.INJURY_REQUIRED, "injuries")
    dq = gold_dq_results_cached(apps, inj)
    Q.enforce_gate(dq)
    gate_rows = Q.gate(dq)

    # Stored once, so that silver and quarantine don't each find the newest rows.
    current = write_table(current_appearances(apps, ANCHOR_SOURCES), f"{base}/current_appearances")
    silver, quarantine = split_current(current, apps)
    quarantine = write_table(quarantine, f"{base}/quarantine_appearances")

    leakage = None
    guarded = for_training and inj is not None
    if guarded and leakage_mode == "raise":
        first = leakage_violations(gold_anchors(silver), inj).take(1)
        if first:
            r = first[0]
            raise Q.DataLeakageError(r["feature"], r["player_id"], r["anchor_ts"], r["leaked_ts"])

    timed = inj if inj is None else inj.where(countable("date_start"))
    leaks = "_leaks" if guarded and horizon_days else None
    feats = gold_features(
        silver.where(countable("match_date")), timed, for_training=for_training, horizon_days=horizon_days, leaks=leaks,
        count_days=count_days,
    )
    computed = {c: t for c, t in feats.dtypes if c in {*FEATURE_COLUMNS, LABEL}}
    screened = screen_features(feats).unionByName(uncountable_features(silver, computed), allowMissingColumns=True)
    screened = write_table(screened, f"{base}/features")
    if guarded:
        # Only anchors that the feature pass marked, or that it left out, need to be joined with injuries.
        suspects = screened.where(F.coalesce(leaks, F.lit(True))) if leaks else screened
        leakage = write_table(leakage_violations(suspects, inj), f"{base}/leakage_violations")
    errors = write_table(feature_error_rows(screened), f"{base}/feature_errors")
    run = GoldRun(screened.drop("failures", "_leaks"), dq, gate_rows, quarantine, leakage, errors, paths={"base": base})
    if for_training:
        run.summary = run_summary_row(run, apps, inj)
        run.summary.write.mode("append").parquet(audit_dir or workspace(spark, root, "audit", "run_summary"))
    return run


def gold_dq_results_cached(apps: DataFrame, inj: DataFrame | None) -> DataFrame:
    """Quality results are a few rows; compute them once for gate and report."""
    res = Q.gold_dq_results(apps, inj)
    rows = res.collect()
    return apps.sparkSession.createDataFrame(rows, res.schema)


def run_summary_row(run: GoldRun, apps: DataFrame, inj: DataFrame | None) -> DataFrame:
    """The audit row of a gold run."""
    appearances_in = apps.count()
    injuries_in = inj.count() if inj is not None else 0
    rows_out = run.features.count()
    dq = run.dq_results.collect()
    passed = sum(1 for r in dq if r["passed"])
    failed = len(dq) - passed
    errors = run.errors.count()
    rate = round(errors / max(rows_out, 1), 4)
    return apps.sparkSession.createDataFrame(
        [(appearances_in, injuries_in, rows_out, passed, failed, errors, float(rate))],
        "appearances_in bigint, injuries_in bigint, rows_out bigint, checks_passed int, "
        "checks_failed int, errors bigint, error_rate double",
    )


# ------------------------------------------------------------------ queries


def gold_training(spark: SparkSession, root: str) -> DataFrame:
    """Training features with the 7-day label; leakage reported, not raised."""
    return run_gold(spark, root, for_training=True, leakage_mode="report").features


def gold_inference(spark: SparkSession, root: str) -> DataFrame:
    """Inference features: no label and no same-instant abort."""
    return run_gold(spark, root, for_training=False).features


def leakage_guard(spark: SparkSession, root: str) -> DataFrame:
    """Same-instant injuries at training anchors (report mode)."""
    apps = read_table(spark, root, "appearances")
    inj = read_table(spark, root, "injuries")
    silver, _ = split_appearances(apps)
    return leakage_violations(gold_anchors(silver), inj)


def dq_checks(spark: SparkSession, root: str) -> DataFrame:
    apps = read_table(spark, root, "appearances")
    inj = read_table(spark, root, "injuries")
    return Q.gold_dq_results(apps, inj).drop("_ord")


def dq_gate(spark: SparkSession, root: str) -> DataFrame:
    apps = read_table(spark, root, "appearances")
    inj = read_table(spark, root, "injuries")
    return Q.gate(Q.gold_dq_results(apps, inj)).drop("_ord")


def validate_appearances(spark: SparkSession, root: str, *, fail: bool = False) -> DataFrame:
    """Contract violations of raw appearances (empty when the contract holds).

    A missing column always raises a schema error; with ``fail`` any violation does.
    """
    found = Q.appearance_violations(read_table(spark, root, "appearances"))
    if fail:
        Q.raise_if_any(found, "appearances")
    return found


def validate_injuries(spark: SparkSession, root: str, *, fail: bool = False) -> DataFrame:
    """Contract violations of raw injury reports; errors as in :func:`validate_appearances`."""
    found = Q.injury_violations(read_table(spark, root, "injuries"))
    if fail:
        Q.raise_if_any(found, "injuries")
    return found


def feature_errors(spark: SparkSession, root: str) -> DataFrame:
    return run_gold(spark, root, for_training=True).errors


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """The audit row of one training run."""
    return run_gold(spark, root, for_training=True).summary


def feature_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` inference rows by player, anchor time and match."""
    feats = gold_inference(spark, root)
    top = feats.orderBy("player_id", "anchor_ts", "match_id").limit(n)
    from pyspark.sql import Window

    # ``top`` holds at most n rows, so numbering them in one partition is bounded.
    w = Window.partitionBy(F.lit(0)).orderBy("player_id", "anchor_ts", "match_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "player_id", "anchor_ts", "match_id", "workload_7d", "workload_30d",
        "congestion_index", "congestion_tier",
    )


def gold_features_plan(spark: SparkSession, root: str) -> DataFrame:
    """The feature plan alone (no gate, no writes): silver appearances to labelled features."""
    apps = read_table(spark, root, "appearances")
    inj = read_table(spark, root, "injuries")
    silver, _ = split_appearances(apps)
    return gold_features(silver, inj, for_training=True)
