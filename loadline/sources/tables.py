"""Typed scans of the raw feed tables.

Each table is read with a declared schema, so a feed that changes a column
type fails at the scan instead of deep inside a job. NaN in measured values is
turned into NULL on read: NaN compares greater than every number in Spark and
would otherwise pass or fail range rules by accident.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadline.context import ensure_utc

_L, _S, _TS, _D, _DBL = "bigint", "string", "timestamp", "date", "double"

SCHEMAS: dict[str, str] = {
    "appearances": (
        "appearance_id bigint, player_id bigint, player_name string, match_id bigint, "
        "match_date timestamp, minutes_played bigint, venue string, competition string, "
        "team_id bigint, started boolean, source_id string, batch_id string, "
        "ingestion_ts timestamp"
    ),
    "injuries": (
        "injury_id bigint, player_id bigint, player_name string, season string, "
        "injury_type string, date_start timestamp, date_end timestamp, days_missed bigint, "
        "matches_missed bigint, last_match_venue string, competition string, "
        "source_id string, reported_ts timestamp"
    ),
    "players": (
        "player_id bigint, name string, dob date, position string, nationality string, "
        "height_cm smallint, weight_kg smallint, team_id bigint, updated_at timestamp"
    ),
    "player_changes": (
        "change_id bigint, player_id bigint, team_id bigint, position string, "
        "changed_at timestamp, ingestion_ts timestamp"
    ),
    "fixtures": (
        "match_id bigint, home_team_id bigint, away_team_id bigint, kickoff_ts timestamp, "
        "competition string, season string, stadium string, home_score tinyint, "
        "away_score tinyint, status string, updated_at timestamp"
    ),
    "match_conditions": (
        "condition_id bigint, match_id bigint, temperature_c double, humidity_pct double, "
        "precipitation_mm double, wind_kph double, surface_type string, "
        "pitch_hardness_proxy string, data_source string"
    ),
    "weather_raw": (
        "response_id bigint, stadium string, date date, fetched_ts timestamp, "
        "status_code int, body string"
    ),
    "injury_pages": (
        "page_id bigint, player_id bigint, url string, fetched_ts timestamp, html string"
    ),
    "app_log": "line_no bigint, line string",
    "runs": (
        "run_id bigint, dag string, run_date date, started_ts timestamp, status string, "
        "duration_min double, records_processed bigint, warnings int"
    ),
    "teams": (
        "team_id bigint, team_name string, short_code string, league string, "
        "country string, stadium string, active_from date"
    ),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table of the dataset folder ``root`` with its declared schema.

    A declared column that the stored table lacks is absent from the result, so that
    contract checks can name it; columns beyond the declared ones are left out.
    """
    ensure_utc(spark)
    path = table_path(root, name)
    if name not in SCHEMAS:
        return nan_to_null(spark.read.parquet(path))
    stored = {c.lower() for c in spark.read.parquet(path).columns}
    declared = T.StructType.fromDDL(SCHEMAS[name])
    present = T.StructType([f for f in declared.fields if f.name in stored])
    return nan_to_null(spark.read.schema(present).parquet(path))
