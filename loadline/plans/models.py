"""Risk models and their evaluation over the gold feature table.

Scores here describe associations in historical data, not causes. The
classifier is a logistic regression fitted by Newton steps, each one pass
over the rows (see ``operators.logistic``); every fit, refit and score stays a
Spark job over the whole feature table, and only coefficient-sized numbers
reach the driver.
"""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.context import DAY_US, run_folder, workspace, write_table
from loadline.functions.columns import micros, season_label
from loadline.operators import evaluation as EV
from loadline.operators import logistic as LR
from loadline.operators import survival as SV
from loadline.operators.temporal import asof_match
from loadline.plans import gold
from loadline.plans.tables import match_weather
from loadline.operators.dedupe import current_fixtures
from loadline.sources.tables import read_table

LABEL = gold.LABEL
BASELINE_SCORE = "workload_30d"
HORIZON_DAYS = gold.DEFAULT_HORIZON_DAYS

# ------------------------------------------------------------------ curves


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve of the 30-day workload against the 7-day label, with its area."""
    return EV.roc_curve(gold.gold_training(spark, root), BASELINE_SCORE, LABEL)


def pr_auc(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall curve of the 30-day workload against the 7-day label, with its area."""
    return EV.pr_curve(gold.gold_training(spark, root), BASELINE_SCORE, LABEL)


# ------------------------------------------------------------------ survival


def survival_frame(training: DataFrame, injuries: DataFrame,
                   carry: list[str] | None = None) -> DataFrame:
    """Time in days from each anchor to the player's next injury, or to the end of observation.

    ``carry`` names training columns (covariates, scores) kept on each row.
    """
    carry = list(carry or [])
    inj = injuries.where(F.col("player_id").isNotNull() & F.col("date_start").isNotNull()).select(
        "player_id", "date_start", "injury_id"
    )
    ends = training.agg(F.max("anchor_ts").alias("a")).first()["a"]
    inj_end = inj.agg(F.max("date_start").alias("i")).first()["i"]
    end = max(v for v in (ends, inj_end) if v is not None) if (ends or inj_end) else None
    anchors = training.select("player_id", "match_id", "anchor_ts", *carry)
    j = asof_match(
        anchors, inj, entity="player_id", probe_time="anchor_ts", target_time="date_start", target_tiebreak="injury_id",
        target_cols=["date_start"], direction="forward", inclusive=False, keep_all=True,
    )
    loose = anchors.where(F.col("player_id").isNull() | F.col("anchor_ts").isNull())
    j = j.drop("k").unionByName(loose.withColumn("m_date_start", F.lit(None).cast("timestamp")))
    end_us = F.lit(None).cast("long") if end is None else micros(F.lit(end).cast("timestamp"))
    event = F.col("m_date_start").isNotNull()
    until = F.when(event, micros("m_date_start")).otherwise(end_us)
    return j.select(
        "player_id", "match_id", "anchor_ts",
        ((until - micros("anchor_ts")) / F.lit(float(DAY_US))).alias("time_days"),
        event.cast("int").alias("event"),
        *carry,
    )


def survival_labels(spark: SparkSession, root: str) -> DataFrame:
    return survival_frame(gold.gold_training(spark, root), read_table(spark, root, "injuries"))


COX_COVARIATES = ["workload_7d", "workload_30d", "minutes_played"]


def survival_model(spark: SparkSession, root: str) -> DataFrame:
    """Cox model of time to next injury on workload covariates (Breslow ties).

    One row per covariate; the Breslow cumulative baseline hazard per distinct
    event time is written beside the model as a table.
    """
    training = gold.gold_training(spark, root)
    rows = survival_frame(training, read_table(spark, root, "injuries"), carry=COX_COVARIATES)
    fit, hazard = SV.cox_fit(rows, "time_days", "event", COX_COVARIATES,
                             run_folder(spark, root, "models", "cox_rows"))
    write_table(hazard, run_folder(spark, root, "models", "cox_baseline_hazard"))
    return spark.createDataFrame(
        [(c, b, math.exp(b), fit["n_rows"], fit["n_events"])
         for c, b in zip(COX_COVARIATES, fit["coef"])],
        "covariate string, coef double, exp_coef double, n_rows bigint, n_events bigint",
    )


def concordance_index(spark: SparkSession, root: str) -> DataFrame:
    """Harrell's concordance of the 30-day workload with time to next injury."""
    training = gold.gold_training(spark, root)
    rows = survival_frame(training, read_table(spark, root, "injuries"), carry=[BASELINE_SCORE])
    return SV.concordance(rows, "time_days", "event", BASELINE_SCORE)


# ------------------------------------------------------------------ folds


def with_season(df: DataFrame) -> DataFrame:
    return df.withColumn("season", season_label("anchor_ts"))


def fold_roles(rows: DataFrame, horizon_days: int = HORIZON_DAYS) -> dict[tuple[int, str], Column]:
    """Which rows (from :func:`with_season`) belong to each (fold, role).

    The season list is the distinct seasons of the table: one value per year.
    """
    seasons = sorted(r[0] for r in rows.select("season").distinct().collect() if r[0] is not None)
    if not seasons:
        return {}
    reach = micros("anchor_ts") + F.lit(horizon_days * DAY_US)
    roles = {(0, "holdout"): F.col("season") == seasons[-1]}
    for k in range(1, len(seasons) - 1):
        # A train row's horizon ends before the next season starts.
        next_start = micros(F.lit(dt.date(int(seasons[k][:4]), 8, 1)).cast("timestamp"))
        roles[k, "train"] = (F.col("season") <= seasons[k - 1]) & (reach < next_start)
        roles[k, "validate"] = F.col("season") == seasons[k]
    return roles


def fold_assignments(training: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Expanding folds over seasons; the newest season is the hold-out (fold 0)."""
    rows = with_season(training)
    items = [
        F.when(belongs, F.struct(F.lit(fold).alias("fold"), F.lit(role).alias("role")))
        for (fold, role), belongs in fold_roles(rows, horizon_days).items()
    ]
    if not items:
        return rows.select("player_id", "match_id", F.lit(0).alias("fold"),
                           F.lit("holdout").alias("role"), "season").limit(0)
    assigned = rows.select(
        "player_id", "match_id", "season", F.explode(F.array_compact(F.array(*items))).alias("a")
    )
    return assigned.select("player_id", "match_id", F.col("a.fold").alias("fold"),
                           F.col("a.role").alias("role"), "season")


def temporal_folds(spark: SparkSession, root: str) -> DataFrame:
    return fold_assignments(gold.gold_training(spark, root))


# ------------------------------------------------------------------ classifier

NUMERIC_FEATURES = ["workload_7d", "workload_14d", "workload_30d", "congestion_index",
                    "congestion_tier", "minutes_played"]
CATEGORY_FEATURE = "competition"
MODEL_VERSION = "injury_classifier_v1"
FEATURE_VERSION = "player_workload_v1"


def holdout_split(training: DataFrame, horizon_days: int = HORIZON_DAYS) -> tuple[DataFrame, DataFrame, str]:
    """(train rows, hold-out rows, hold-out season): train rows never reach into the hold-out."""
    rows = with_season(training)
    holdout = training.agg(season_label(F.max("anchor_ts"))).first()[0]
    start = micros(F.lit(dt.datetime(int(holdout[:4]), 8, 1, tzinfo=dt.timezone.utc)).cast("timestamp"))
    # Instants tell the seasons apart, so passes over the rows need no season labels.
    hold = rows.where(micros("anchor_ts") >= start)
    train = rows.where(micros("anchor_ts") + F.lit(horizon_days * DAY_US) < start)
    return train, hold, holdout


def fit_classifier(train: DataFrame) -> tuple[LR.Design, list[float]]:
    design = LR.fit_design(train, NUMERIC_FEATURES, CATEGORY_FEATURE)
    return design, LR.fit_logistic(train, design, LABEL)


def save_model(spark: SparkSession, root: str, design: LR.Design, beta: list[float],
               version: str = MODEL_VERSION) -> str:
    """Write the model (design and coefficients) under its version; returns the path."""
    path = workspace(spark, root, "models", version)
    spark.createDataFrame(
        [(version, design.to_json(), json.dumps(beta), json.dumps(design.names()))],
        "model_version string, design string, coefficients string, names string",
    ).coalesce(1).write.mode("overwrite").json(path)
    return path


def score(df: DataFrame, design: LR.Design, beta: list[float]) -> DataFrame:
    return df.withColumn("score", LR.score_column(design, beta))


def risk_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit on seasons before the hold-out and score the hold-out season."""
    train, hold, _ = holdout_split(gold.gold_training(spark, root))
    design, beta = fit_classifier(train)
    save_model(spark, root, design, beta)
    return score(hold, design, beta).select(
        "player_id", "match_id", "anchor_ts", F.col(LABEL).cast("int").alias("label"), "score"
    )


def model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall area of the classifier on each validation season and the hold-out."""
    training = gold.gold_training(spark, root)
    rows_in = with_season(training)
    roles = fold_roles(rows_in)
    keyed = rows_in.where(F.col("player_id").isNotNull() & F.col("match_id").isNotNull())
    rows = []
    for k in [*sorted({fold for fold, _ in roles} - {0}), *([0] if roles else [])]:
        if k == 0:
            train, scored, _ = holdout_split(training)
            role = "holdout"
        else:
            train, scored = (keyed.where(roles[k, r]) for r in ("train", "validate"))
            role = "validate"
        design, beta = fit_classifier(train)
        s = score(scored, design, beta)
        stats = s.agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("pos")).first()
        area = EV.pr_area(s, "score", LABEL)
        n, pos = int(stats["n"]), int(stats["pos"] or 0)
        rows.append((k, role, n, pos, (pos / n) if n else None, area))
    return spark.createDataFrame(
        rows, "fold int, role string, rows bigint, positives bigint, positive_rate double, pr_auc double"
    )


# ------------------------------------------------------------------ bootstrap

BOOTSTRAP_REPLICATES = 200


def bootstrap_interval(spark: SparkSession, root: str) -> DataFrame:
    """2.5 and 97.5 percentiles of each hold-out score over the bootstrap refits.

    Rows are neither copied nor shuffled per refit: weights and scores of all refits are computed
    where a row lies.
    """
    train, hold, _ = holdout_split(gold.gold_training(spark, root))
    design, beta = fit_classifier(train)
    fits = LR.bootstrap_fits(train, design, LABEL, ["player_id", "match_id"], beta, BOOTSTRAP_REPLICATES)
    ranged = LR.score_range(score(hold, design, beta), design, fits, ("ci_95_low", 0.025), ("ci_95_high", 0.975))
    return ranged.select(
        "player_id", "match_id", "anchor_ts", F.col("score").alias("injury_risk_score"),
        "ci_95_low", "ci_95_high", F.lit(BOOTSTRAP_REPLICATES).alias("replicates"),
    )


# ------------------------------------------------------------------ out of distribution

OOD_FEATURES = ["workload_7d", "workload_30d", "minutes_played"]
OOD_TRAIN_END = dt.datetime(2023, 8, 1, tzinfo=dt.timezone.utc)
OOD_DISTANCE = 3.0


def ood_frame(features: DataFrame, train_end: dt.datetime = OOD_TRAIN_END) -> DataFrame:
    end = F.lit(train_end).cast("timestamp")
    train = features.where(F.col("anchor_ts") < end)
    scoring = features.where(~(F.col("anchor_ts") < end) | F.col("anchor_ts").isNull())
    st = train.agg(
        *[F.avg(c).alias(f"m_{c}") for c in OOD_FEATURES],
        *[F.stddev_samp(c).alias(f"s_{c}") for c in OOD_FEATURES],
    ).first()
    zs = []
    for c in OOD_FEATURES:
        m, s = st[f"m_{c}"], st[f"s_{c}"]
        if m is None or not s:
            zs.append(F.lit(None).cast("double"))
        else:
            zs.append((F.col(c).cast("double") - F.lit(m)) / F.lit(s))
    sq = F.lit(0.0)
    cnt = F.lit(0)
    for z in zs:
        sq = sq + F.coalesce(z * z, F.lit(0.0))
        cnt = cnt + z.isNotNull().cast("int")
    distance = F.when(cnt > 0, F.sqrt(sq / cnt))
    seen = train.where(F.col("player_id").isNotNull()).select(
        F.col("player_id").alias("_tp")
    ).distinct().withColumn("_known", F.lit(True))
    j = scoring.join(seen, scoring["player_id"] == seen["_tp"], "left")
    reason = F.when(F.col("_known").isNull(), F.lit("no_history")).when(
        F.col("distance") > OOD_DISTANCE, F.lit("far")
    )
    return j.withColumn("distance", distance).withColumn("reason", reason).select(
        "player_id", "match_id", "distance", "reason", F.col("reason").isNotNull().alias("ood_flag")
    )


def ood_flag(spark: SparkSession, root: str) -> DataFrame:
    return ood_frame(gold.gold_inference(spark, root))


# ------------------------------------------------------------------ envelope

SOURCES = ["appearances", "fixtures", "match_conditions", "weather"]
LABEL_COVERAGE_EST = 0.65
USE_RESTRICTION = "research_and_pipeline_design_only"


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per match: which optional sources are present."""
    fx = current_fixtures(read_table(spark, root, "fixtures")).select(
        F.col("match_id").alias("_m"), F.lit(True).alias("has_fixture")
    )
    mc = read_table(spark, root, "match_conditions").where(F.col("match_id").isNotNull()).select(
        F.col("match_id").alias("_m")
    ).distinct().withColumn("has_conditions", F.lit(True))
    wx = match_weather(spark, root).where(F.col("temp_max_c").isNotNull()).select(
        F.col("match_id").alias("_m")
    ).distinct().withColumn("has_weather", F.lit(True))
    return fx.join(mc, "_m", "full_outer").join(wx, "_m", "full_outer")


def score_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Each hold-out score with its interval, source coverage, OOD flag and versions."""
    scored = bootstrap_interval(spark, root)
    ood = ood_frame(gold.gold_inference(spark, root)).select(
        F.col("player_id").alias("_op"), F.col("match_id").alias("_om"), F.col("ood_flag")
    )
    cov = source_coverage(spark, root)
    j = scored.join(cov, scored["match_id"] == cov["_m"], "left").join(
        ood, (scored["player_id"] == ood["_op"]) & (scored["match_id"] == ood["_om"]), "left"
    )
    flags = {
        "fixtures": F.coalesce("has_fixture", F.lit(False)),
        "match_conditions": F.coalesce("has_conditions", F.lit(False)),
        "weather": F.coalesce("has_weather", F.lit(False)),
    }
    available = F.lit(1)
    for f in flags.values():
        available = available + f.cast("int")
    missing = F.array_sort(F.array_compact(F.array(*[F.when(~f, F.lit(n)) for n, f in flags.items()])))
    return j.select(
        "player_id", "match_id", "anchor_ts", "injury_risk_score", "ci_95_low", "ci_95_high",
        F.lit(f"bootstrap_n{BOOTSTRAP_REPLICATES}").alias("ci_method"),
        available.cast("int").alias("sources_available"),
        F.lit(len(SOURCES)).alias("sources_total"),
        missing.alias("missing_sources"),
        F.lit(LABEL_COVERAGE_EST).alias("label_coverage_est"),
        F.lit("association").alias("inference_type"),
        F.coalesce("ood_flag", F.lit(False)).alias("ood_flag"),
        F.lit(MODEL_VERSION).alias("model_version"),
        F.lit(FEATURE_VERSION).alias("feature_version"),
        F.lit(USE_RESTRICTION).alias("use_restriction"),
    )


BAND_EDGES = [("low", 0.35), ("moderate", 0.65)]


def score_bands(spark: SparkSession, root: str) -> DataFrame:
    env = score_envelope(spark, root)
    s = F.col("injury_risk_score")
    band = F.when(s < BAND_EDGES[0][1], F.lit("low")).when(s < BAND_EDGES[1][1], F.lit("moderate")) \
        .otherwise(F.lit("high"))
    return env.select(
        "player_id", "match_id", "injury_risk_score",
        (s * 100).cast("int").alias("pct"),
        band.alias("band"),
        F.when(F.col("sources_available") < F.col("sources_total"), F.lit("degraded"))
        .otherwise(F.lit("full")).alias("confidence"),
    )


# ------------------------------------------------------------------ attribution


def shapley_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per hold-out row, each feature's exact Shapley value of the log-odds (long format),
    plus the mean absolute value per feature as rows with NULL player and match."""
    train, hold, _ = holdout_split(gold.gold_training(spark, root))
    design, beta = fit_classifier(train)
    background = LR.design_means(train, design)
    contrib = LR.contribution_columns(design, beta, background)
    long = hold.select(
        "player_id", "match_id",
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("feature"), c.alias("shap")) for n, c in contrib.items()
        ])).alias("e"),
    ).select("player_id", "match_id", F.col("e.feature").alias("feature"),
             F.col("e.shap").alias("shap"))
    summary = long.groupBy("feature").agg(F.avg(F.abs("shap")).alias("shap")).select(
        F.lit(None).cast("bigint").alias("player_id"), F.lit(None).cast("bigint").alias("match_id"),
        "feature", "shap",
    )
    return long.withColumn("kind", F.lit("row")).unionByName(
        summary.withColumn("kind", F.lit("mean_abs"))
    )
