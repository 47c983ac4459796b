"""Feature jobs around the gold table: free anchors, as-of attribution,
incremental partitions, the versioned feature view and feature statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.context import DAY_US, workspace, write_table
from loadline.functions.columns import congestion_tier, micros, utc_date
from loadline.operators.dedupe import latest_per_key
from loadline.operators.joins import join_small
from loadline.operators.silver import silver_injuries as _silver_injuries
from loadline.operators.silver import MINUTES_MAX, MINUTES_MIN, current_appearances, split_appearances, split_current
from loadline.operators.snapshots import read_parts, replace_parts
from loadline.operators.stats import exact_quantile
from loadline.operators.temporal import asof_match, trailing_features
from loadline.plans import gold
from loadline.sources.tables import read_table

FIT_END = dt.datetime(2023, 8, 1, tzinfo=dt.timezone.utc)
UNKNOWN_POSITION = "UNK"


def _silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver appearances with the columns that features read; the others are NULL."""
    raw = read_table(spark, root, "appearances")
    return split_current(current_appearances(raw, gold.ANCHOR_SOURCES), raw)[0]


def features_at_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Workload and congestion of the injured player just before each injury start."""
    silver = _silver(spark, root)
    anchors = read_table(spark, root, "injuries").select(
        "injury_id", "player_id", F.col("date_start").alias("anchor_ts")
    )
    return trailing_features(
        silver, entity="player_id", time="match_date", value="minutes_played",
        anchors=anchors, anchor_time="anchor_ts", workload_days=(7, 30), congestion_days=30,
    )


def match_count_14d(spark: SparkSession, root: str) -> DataFrame:
    silver = _silver(spark, root).select(
        "player_id", "match_id", F.col("match_date").alias("anchor_ts")
    )
    out = trailing_features(
        silver, entity="player_id", time="anchor_ts", workload_days=(), congestion_days=None,
        count_days=(14,),
    )
    return out.select("player_id", "match_id", "anchor_ts", "match_count_14d")


def _attributions(spark: SparkSession, root: str, ks) -> DataFrame:
    inj = read_table(spark, root, "injuries").select("injury_id", "player_id", "date_start")
    matches = _silver(spark, root).select("player_id", "match_id", "match_date", "venue",
                                          "competition")
    return asof_match(
        inj, matches, entity="player_id", probe_time="date_start", target_time="match_date",
        target_tiebreak="match_id", target_cols=["match_id", "match_date", "venue", "competition"],
        ks=ks, direction="backward", inclusive=False,
    )


def last_match_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each injury's last match strictly before its start (NULLs when none)."""
    inj = read_table(spark, root, "injuries").where(
        F.col("player_id").isNotNull() & F.col("date_start").isNotNull()
    ).select("injury_id", "player_id", "date_start")
    hit = _attributions(spark, root, (1,)).select(
        F.col("injury_id").alias("_iid"), "m_match_id", "m_match_date", "m_venue", "m_competition"
    )
    j = inj.join(hit, inj["injury_id"] == hit["_iid"], "left")
    return j.select(
        "injury_id", "player_id", "date_start",
        F.col("m_match_id").alias("match_id"), F.col("m_match_date").alias("match_date"),
        F.col("m_venue").alias("venue"), F.col("m_competition").alias("competition"),
    )


def attribution_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """The 1st, 2nd and 3rd latest matches before each injury."""
    out = _attributions(spark, root, (1, 2, 3))
    return out.select(
        "injury_id", "k", F.col("m_match_id").alias("match_id"),
        F.col("m_match_date").alias("match_date"), F.col("m_venue").alias("venue"),
        F.col("m_competition").alias("competition"),
    )


def _positions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "players").select(
        F.col("player_id").alias("_pid"), F.col("position").alias("_pos")
    )


def with_position(df: DataFrame, players: DataFrame) -> DataFrame:
    j = join_small(df, players, df["player_id"] == players["_pid"])
    return j.withColumn("position", F.coalesce("_pos", F.lit(UNKNOWN_POSITION))).drop("_pid", "_pos")


def exposure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Exposure minutes and injuries per 1,000 hours played, by position."""
    pos = _positions(spark, root)
    # Summed per player first, so that the join sees one row of each.
    minutes = _silver(spark, root).groupBy("player_id").agg(F.sum("minutes_played").alias("minutes"))
    exp = with_position(minutes, pos).groupBy("position").agg(F.sum("minutes").alias("exposure_minutes"))
    reports = _silver_injuries(read_table(spark, root, "injuries")).groupBy("player_id").count()
    inj = with_position(reports, pos).groupBy("position").agg(F.sum("count").alias("injuries"))
    j = exp.join(inj, "position", "full_outer")
    minutes = F.coalesce(F.col("exposure_minutes"), F.lit(0)).cast("bigint")
    n = F.coalesce(F.col("injuries"), F.lit(0)).cast("bigint")
    return j.select(
        "position",
        minutes.alias("exposure_minutes"),
        n.alias("injuries"),
        F.when(minutes > 0, n.cast("double") * 1000.0 / (minutes.cast("double") / 60.0)).alias(
            "rate_per_1000h"
        ),
    )


def tier_label_rates(spark: SparkSession, root: str) -> DataFrame:
    """Injury-within-7-days rate by congestion tier: an association, not a cause."""
    g = gold.gold_training(spark, root)
    agg = g.groupBy("congestion_tier").agg(
        F.count(F.lit(1)).alias("anchors"),
        F.sum("injured_next_7d").cast("bigint").alias("positives"),
        F.sum("minutes_played").cast("bigint").alias("minutes"),
    )
    return agg.select(
        "congestion_tier", "anchors", "positives",
        (F.col("positives") / F.col("anchors")).alias("rate"),
        "minutes",
        F.when(F.col("minutes") > 0,
               F.col("positives") * 1000.0 / (F.col("minutes") / 60.0)).alias("rate_per_1000h"),
    )


HISTOGRAM_BINS = {"workload_7d": 30, "congestion_index": 25}


def feature_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Counts per label on shared equal-width bins; the maximum falls in the last bin."""
    g = gold.gold_training(spark, root)
    bounds = g.agg(
        *[F.min(f).alias(f"{f}_lo") for f in HISTOGRAM_BINS],
        *[F.max(f).alias(f"{f}_hi") for f in HISTOGRAM_BINS],
    ).first()
    parts = []
    for feat, bins in HISTOGRAM_BINS.items():
        lo, hi = bounds[f"{feat}_lo"], bounds[f"{feat}_hi"]
        if lo is None:
            continue
        width = (hi - lo) / bins
        x = F.col(feat)
        if width == 0:
            b = F.lit(1)
        else:
            b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins))
        parts.append(
            g.where(x.isNotNull())
            .groupBy(F.col("injured_next_7d").alias("label"), b.cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(
                F.lit(feat).alias("feature"), "label", "bin",
                (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).cast("double").alias("bin_lo"),
                (F.lit(lo) + F.col("bin") * F.lit(width)).cast("double").alias("bin_hi"),
                "n",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def impute_nulls(spark: SparkSession, root: str, fit_end: dt.datetime = FIT_END) -> DataFrame:
    """Fill a missing congestion index with its training-period median, flagging fills."""
    g = gold.gold_inference(spark, root)
    fit = g.where(F.col("anchor_ts") < F.lit(fit_end))
    fill = exact_quantile(fit, "congestion_index", 0.5)
    return g.select(
        "player_id", "match_id",
        F.coalesce(F.col("congestion_index"), F.lit(fill).cast("double")).alias(
            "congestion_index_filled"
        ),
        F.col("congestion_index").isNull().alias("congestion_index_imputed"),
    )


def workload_flag(spark: SparkSession, root: str, quantile: float = 0.9,
                  fit_end: dt.datetime = FIT_END) -> DataFrame:
    """Flag 7-day workloads above the position cohort's training-period quantile."""
    g = with_position(gold.gold_inference(spark, root), _positions(spark, root))
    thresholds = (
        g.where(F.col("anchor_ts") < F.lit(fit_end))
        .groupBy(F.col("position").alias("_tp"))
        .agg(F.percentile_approx("workload_7d", quantile, 100000).alias("threshold"))
    )
    j = join_small(g, thresholds, g["position"] == thresholds["_tp"])
    return j.select(
        "player_id", "match_id", "position", "workload_7d", F.col("threshold").cast("double"),
        (F.col("workload_7d") > F.col("threshold")).alias("workload_flag"),
    )


# -------------------------------------------------------------- incremental


def incremental_partition(
    silver: DataFrame, injuries: DataFrame, day: dt.date, *, horizon_days: int = gold.DEFAULT_HORIZON_DAYS
) -> DataFrame:
    """Gold training rows of anchors on UTC date ``day``, from the needed history only.

    History is limited to the look-back before the day and injuries to the
    horizon after it, so each partition reads a bounded slice of the tables.
    """
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    back = start - dt.timedelta(days=max(gold.WORKLOAD_DAYS + (gold.CONGESTION_DAYS,)))
    ahead = end + dt.timedelta(days=horizon_days)
    hist = silver.where((F.col("match_date") >= F.lit(back)) & (F.col("match_date") < F.lit(end)))
    anchors = gold.gold_anchors(
        silver.where((F.col("match_date") >= F.lit(start)) & (F.col("match_date") < F.lit(end)))
    )
    events = injuries.where(
        (F.col("date_start") > F.lit(start)) & (F.col("date_start") <= F.lit(ahead))
    )
    feats = trailing_features(
        gold.gold_anchors(hist), entity="player_id", time="anchor_ts", value="minutes_played",
        anchors=anchors, events=gold.label_events(events), event_time="date_start",
        workload_days=gold.WORKLOAD_DAYS, congestion_days=gold.CONGESTION_DAYS,
        horizon_days=horizon_days, label=gold.LABEL,
    )
    return feats.withColumn("congestion_tier", congestion_tier("congestion_index")).select(
        F.lit(day).cast("date").alias("partition_date"),
        "player_id", "anchor_ts", "match_id", "minutes_played", "workload_7d", "workload_14d",
        "workload_30d", "congestion_index", "congestion_tier", gold.LABEL,
    )


def default_partition_date(appearances: DataFrame) -> dt.date:
    """The latest match date with a valid appearance, used when no date is given."""
    minutes = F.col("minutes_played")
    valid = F.col("player_id").isNotNull() & (minutes.isNull() | minutes.between(MINUTES_MIN, MINUTES_MAX))
    return appearances.where(valid).agg(F.max(utc_date("match_date"))).first()[0]


def gold_incremental(spark: SparkSession, root: str, partition_date: dt.date | None = None) -> DataFrame:
    """Build one match-date partition of the gold table and return its rows.

    The appearances of the look-back before the day are read, and what was delivered later for
    the same matches: a correction may have moved a match to another day. Other partitions stay as
    they are, and a day without rows has none.
    """
    raw = read_table(spark, root, "appearances")
    day = partition_date or default_partition_date(raw)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    back = start - dt.timedelta(days=max(*gold.WORKLOAD_DAYS, gold.CONGESTION_DAYS))
    needed = (F.col("match_date") >= F.lit(back)) & (F.col("match_date") < F.lit(start + dt.timedelta(days=1)))
    matches = raw.where(needed & F.col("player_id").isNotNull()).groupBy("player_id", "match_id").agg(F.min("ingestion_ts").alias("first"))
    since = matches.agg(F.min("first")).first()[0]
    later = raw.where(F.col("ingestion_ts") >= F.lit(since)) if since else raw.limit(0)
    silver, _ = split_appearances(join_small(later, matches.drop("first"), ["player_id", "match_id"], "left_semi"))
    rows = incremental_partition(silver, read_table(spark, root, "injuries"), day)
    table = workspace(spark, root, "gold", "incremental")
    replace_parts(rows, table, F.col("partition_date").cast("string"), [day])
    return read_parts(spark, table, rows.schema, [day])


# -------------------------------------------------------------- feature view

VIEW_COLUMNS = [
    "player_id", "feature_version", "anchor_ts", "match_id", "workload_7d", "workload_14d",
    "workload_30d", "congestion_index", "congestion_tier",
]


def materialize_view(features: DataFrame, path: str, version: str,
                     computed_at: dt.datetime) -> DataFrame:
    """Write the full history of one version (replacing that version only) and
    return the latest row per player."""
    hist = features.select(
        *[c for c in features.columns],
        F.lit(version).alias("feature_version"),
        F.lit(computed_at).cast("timestamp").alias("computed_at"),
        utc_date("anchor_ts").alias("anchor_date"),
    )
    version_path = f"{path}/feature_version={version}"
    # Range partitioning by day keeps each day folder in few files and spreads a busy day.
    (
        hist.drop("feature_version")
        .repartitionByRange("anchor_date", "player_id")
        .write.mode("overwrite")
        .partitionBy("anchor_date")
        .parquet(version_path)
    )
    stored = features.sparkSession.read.parquet(path).where(F.col("feature_version") == version)
    return latest_per_key(stored, ["player_id"], ["anchor_ts", "match_id"])


def feature_materialize(spark: SparkSession, root: str, feature_version: str = "v1",
                        computed_at: dt.datetime | None = None) -> DataFrame:
    feats = gold.gold_inference(spark, root)
    when = computed_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    latest = materialize_view(feats, workspace(spark, root, "feature_store", "player_workload"),
                              feature_version, when)
    latest = write_table(latest, workspace(spark, root, "feature_store", "player_workload_latest",
                                           f"feature_version={feature_version}"))
    return latest.withColumn("feature_version", F.lit(feature_version)).select(*VIEW_COLUMNS)


def lookup_asof(spine: DataFrame, view: DataFrame, *, ttl_days: int = 90) -> DataFrame:
    """Latest view row per spine row with anchor in [t - ttl, t]; NULLs when none."""
    cols = ["anchor_ts", "workload_7d", "workload_30d", "congestion_index", "congestion_tier"]
    hit = asof_match(
        spine.select("injury_id", "player_id", "lookup_ts"),
        view.select("player_id", "match_id", *cols),
        entity="player_id", probe_time="lookup_ts", target_time="anchor_ts",
        target_tiebreak="match_id", target_cols=cols, direction="backward", inclusive=True,
    ).where(micros("m_anchor_ts") >= micros("lookup_ts") - F.lit(ttl_days * DAY_US))
    hit = hit.select(F.col("injury_id").alias("_iid"), *[F.col(f"m_{c}").alias(c) for c in cols])
    j = spine.join(hit, spine["injury_id"] == hit["_iid"], "left")
    return j.select(
        "injury_id", "player_id", "lookup_ts", F.col("anchor_ts").alias("feature_ts"),
        "workload_7d", "workload_30d", "congestion_index", "congestion_tier",
    )


def feature_lookup_asof(spark: SparkSession, root: str) -> DataFrame:
    view = gold.gold_inference(spark, root)
    spine = read_table(spark, root, "injuries").where(
        F.col("player_id").isNotNull() & F.col("date_start").isNotNull()
    ).select("injury_id", "player_id", F.col("date_start").alias("lookup_ts"))
    return lookup_asof(spine, view)
