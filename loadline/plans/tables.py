"""Bronze, silver and current-state tables, and the jobs that join them at
match grain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.context import run_folder, workspace, write_table
from loadline.functions.columns import strip_ws, utc_date
from loadline.operators import fuzzy as FZ
from loadline.operators import maintenance as M
from loadline.operators.dedupe import current_fixtures, latest_per_key
from loadline.operators.silver import split_appearances
from loadline.operators.silver import silver_injuries as _silver_injuries
from loadline.operators.snapshots import merge_newest
from loadline.operators.temporal import previous_row, running_position, trailing_features
from loadline.functions.columns import status_rank
from loadline.sources import pages as P
from loadline.sources.manifest import fetch_manifest as M_fetch_manifest
from loadline.sources.weather import weather_extract, weather_rows
from loadline.sources.tables import read_table

# Competition tiers; any other competition, or none, is tier 4.
COMPETITION_TIERS = {"CONTINENTAL": 1, "LEAGUE": 2, "CUP": 3}
OTHER_TIER = 4


def silver_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Write silver appearances and their quarantine; return the silver table."""
    silver, quarantine = split_appearances(read_table(spark, root, "appearances"))
    write_table(quarantine, run_folder(spark, root, "silver", "appearances_quarantine"))
    return write_table(silver, run_folder(spark, root, "silver", "appearances"))


def silver_injuries(spark: SparkSession, root: str) -> DataFrame:
    return write_table(
        _silver_injuries(read_table(spark, root, "injuries")),
        run_folder(spark, root, "silver", "injuries"),
    )


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append raw appearance batches to the bronze table; replayed batches add nothing."""
    rows = read_table(spark, root, "appearances").withColumn("ingest_date", utc_date("ingestion_ts"))
    path = workspace(spark, root, "bronze", "appearances")
    return M.append_new_batches(rows, path, spread_by=["appearance_id"]).select(
        *rows.columns
    )


def fixtures_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The standing table of current fixtures after applying the change feed to it."""
    changes = read_table(spark, root, "fixtures")
    table = workspace(spark, root, "tables", "fixtures_current")
    return merge_newest(changes, table, ["match_id"], ["updated_at", status_rank("status")])


def player_history(changes: DataFrame) -> DataFrame:
    """Dated team and position of each player."""
    return M.scd2_history(
        changes, entity="player_id", time="changed_at", attrs=["team_id", "position"],
        order=["changed_at", "ingestion_ts", "change_id"],
    )


def player_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    hist = player_history(read_table(spark, root, "player_changes"))
    return write_table(hist, run_folder(spark, root, "tables", "player_history"))


def anchor_table(spark: SparkSession, root: str) -> DataFrame:
    """Appearances with the kickoff of their current fixture as anchor time."""
    silver, _ = split_appearances(read_table(spark, root, "appearances"))
    fx = current_fixtures(read_table(spark, root, "fixtures")).where(
        F.col("kickoff_ts").isNotNull()
    ).select("match_id", "kickoff_ts", F.col("competition").alias("_comp"),
             F.col("season").alias("_season"))
    return silver.join(fx, "match_id", "inner").select(
        "player_id", "match_id", F.col("kickoff_ts").alias("anchor_ts"), "minutes_played",
        F.col("_comp").alias("competition"), F.col("_season").alias("season"),
    )


def team_season_load(spark: SparkSession, root: str) -> DataFrame:
    """Season-to-date matches and cup matches per team at each of its matches."""
    fx = current_fixtures(read_table(spark, root, "fixtures")).where(F.col("kickoff_ts").isNotNull())
    sides = fx.select(
        F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"),
        "match_id", "season", "kickoff_ts", "competition",
    )
    keyed = sides.withColumn("_ts_key", F.concat_ws("|", F.col("team_id").cast("string"),
                                                     F.coalesce("season", F.lit("\u0000"))))
    pos = running_position(
        keyed, entity="_ts_key", time="kickoff_ts", order=["kickoff_ts", "match_id"],
        counters={
            "season_matches": F.lit(True),
            "cup_matches": F.coalesce(F.col("competition") == "CUP", F.lit(False)),
        },
    )
    return pos.select(
        "team_id", "match_id", "season", "kickoff_ts",
        F.col("season_matches").cast("int"), F.col("cup_matches").cast("int"),
    )


def weather_response_extract(spark: SparkSession, root: str) -> DataFrame:
    return weather_extract(read_table(spark, root, "weather_raw"))


def match_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each current match with the stored weather of its stadium on its UTC day."""
    fx = current_fixtures(read_table(spark, root, "fixtures")).select(
        "match_id", "stadium", utc_date("kickoff_ts").alias("match_day")
    )
    wx = latest_per_key(
        weather_rows(read_table(spark, root, "weather_raw")), ["stadium", "date"],
        ["fetched_ts", "response_id"],
    ).select(
        F.col("stadium").alias("_st"), F.col("date").alias("_d"), "temp_max_c", "temp_min_c",
        "precipitation_mm", "wind_kph",
    )
    j = fx.join(wx, (fx["stadium"] == wx["_st"]) & (fx["match_day"] == wx["_d"]), "left")
    return j.select("match_id", "stadium", "match_day", "temp_max_c", "temp_min_c",
                    "precipitation_mm", "wind_kph")


SURFACE_CODES = [("natural", 0), ("hybrid", 1), ("artificial", 2)]


def surface_codes(conditions: DataFrame) -> DataFrame:
    """Surface code and one-hot columns of each row of match conditions; unknown text has no code."""
    norm = F.lower(strip_ws("surface_type"))
    code = None
    for prefix, value in SURFACE_CODES:
        cond = norm.startswith(prefix)
        code = F.when(cond, F.lit(value)) if code is None else code.when(cond, F.lit(value))
    out = conditions.select("condition_id", "match_id", code.cast("int").alias("surface_code"))
    for prefix, value in SURFACE_CODES:
        out = out.withColumn(
            f"is_{prefix}", F.coalesce((F.col("surface_code") == value).cast("int"), F.lit(0))
        )
    return out


def surface_encode(spark: SparkSession, root: str) -> DataFrame:
    return surface_codes(read_table(spark, root, "match_conditions"))


def injury_page_extract(spark: SparkSession, root: str) -> DataFrame:
    return P.injury_page_rows(read_table(spark, root, "injury_pages"))


def injury_dataset_build(spark: SparkSession, root: str) -> DataFrame:
    """Typed injury rows from stored pages, written as a CSV with header (overwrite)."""
    typed = P.type_injury_rows(P.injury_page_rows(read_table(spark, root, "injury_pages")))
    path = run_folder(spark, root, "datasets", "injuries_csv")
    typed.write.mode("overwrite").option("header", True).csv(path)
    return spark.read.schema(typed.schema).option("header", True).csv(path)


def competition_tier() -> Column:
    """Rank of the competition, compared exactly."""
    tier = F.lit(OTHER_TIER)
    for name, rank in COMPETITION_TIERS.items():
        tier = F.when(F.col("competition") == name, F.lit(rank)).otherwise(tier)
    return tier.cast("int")


def enrich_player_match(spark: SparkSession, root: str) -> DataFrame:
    """One row per player and match with kickoff, temperature, tier, rest days and
    the number of distinct injury dates in the following seven days."""
    apps = read_table(spark, root, "appearances").where(F.col("player_id").isNotNull())
    grain = latest_per_key(apps, ["player_id", "match_id"], ["ingestion_ts", "appearance_id"])
    fx = current_fixtures(read_table(spark, root, "fixtures")).select(
        F.col("match_id").alias("_fm"), "kickoff_ts"
    )
    temp = read_table(spark, root, "match_conditions").groupBy(
        F.col("match_id").alias("_cm")
    ).agg(F.avg("temperature_c").alias("temperature_c"))
    base = grain.select(
        "player_id", "match_id", "match_date", "minutes_played", competition_tier().alias("competition_tier")
    )
    with_prev = previous_row(base, entity="player_id", time="match_date", tiebreak="match_id",
                             cols=["match_date"])
    with_prev = with_prev.withColumn(
        "days_since_last_match",
        F.datediff(utc_date("match_date"), utc_date("prev_match_date")).cast("int"),
    ).drop("prev_match_date")
    inj = read_table(spark, root, "injuries").where(
        F.col("player_id").isNotNull() & F.col("date_start").isNotNull()
    ).select("player_id", "date_start").distinct()
    counted = trailing_features(
        with_prev.select("player_id", "match_id", "match_date"),
        entity="player_id", time="match_date",
        anchors=with_prev.select("player_id", "match_id", "match_date"),
        events=inj, event_time="date_start", workload_days=(), congestion_days=None,
        horizon_days=7, label="injuries_next_7d", label_kind="count",
    ).select(F.col("player_id").alias("_cp"), F.col("match_id").alias("_cmid"), "injuries_next_7d")
    out = (
        with_prev.join(fx, with_prev["match_id"] == fx["_fm"], "left")
        .join(temp, with_prev["match_id"] == temp["_cm"], "left")
        .join(counted, (with_prev["player_id"] == counted["_cp"])
              & (with_prev["match_id"] == counted["_cmid"]), "left")
    )
    return out.select(
        "player_id", "match_id", "match_date", "kickoff_ts", "minutes_played", "competition_tier",
        "temperature_c", "days_since_last_match",
        F.coalesce("injuries_next_7d", F.lit(0)).alias("injuries_next_7d"),
    )


def fetch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """URLs to fetch: a profile page per player and a daily weather response per injury date."""
    return M_fetch_manifest(read_table(spark, root, "players"), read_table(spark, root, "injuries"))


# Names within this many edits of a canonical name are candidates.
NAME_MATCH_DISTANCE = 2


def resolve_names(raw_names: DataFrame, players: DataFrame,
                  max_distance: int = NAME_MATCH_DISTANCE) -> DataFrame:
    """Map each distinct raw name to the player ids whose normalised names are nearest.

    Returns raw_name, resolved_id (the single nearest id, else NULL), distance
    (NULL beyond ``max_distance``) and candidates (nearest ids, ascending).
    """
    raw = raw_names.where(F.col("raw_name").isNotNull()).distinct().withColumn(
        "norm", FZ.normalised_name("raw_name")
    )
    canon = players.where(F.col("name").isNotNull()).select(
        "player_id", FZ.normalised_name("name").alias("ref")
    )
    near = FZ.near_names(raw.select("norm"), "norm", canon.select("ref"), "ref", max_distance)
    near = near.join(canon, "ref").select("norm", "player_id", "distance")
    best = near.groupBy("norm").agg(F.min("distance").alias("best"))
    top = near.join(best, "norm").where(F.col("distance") == F.col("best")).groupBy("norm").agg(
        F.min("best").alias("distance"),
        F.array_sort(F.collect_set("player_id")).alias("candidates"),
    )
    out = raw.join(top, "norm", "left")
    cands = F.coalesce(F.col("candidates"), F.array().cast("array<bigint>"))
    return out.select(
        "raw_name",
        F.when(F.size(cands) == 1, cands[0]).cast("bigint").alias("resolved_id"),
        F.col("distance").cast("int").alias("distance"),
        cands.alias("candidates"),
    )


def entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Resolve the player names of the appearance and injury feeds to player ids.

    Names that stay unresolved (no candidate or several) are written with
    their candidates as a side table for review.
    """
    names = read_table(spark, root, "appearances").select(F.col("player_name").alias("raw_name")) \
        .unionByName(read_table(spark, root, "injuries").select(F.col("player_name").alias("raw_name")))
    resolved = write_table(resolve_names(names, read_table(spark, root, "players")),
                           run_folder(spark, root, "identity", "resolved_names"))
    write_table(resolved.where(F.col("resolved_id").isNull()),
                run_folder(spark, root, "identity", "unresolved_names"))
    return resolved
