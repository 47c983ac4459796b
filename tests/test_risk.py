"""Injury risk by load, competition, surface and earlier injuries, on small hand-worked feeds."""

import datetime as dt

import pytest

from loadline.operators.silver import silver_injuries
from loadline.sources.tables import SCHEMAS
from tests.feeds import T, appearance, feed


def injury(key, player, day, kind="calf strain", **more):
    start = T + dt.timedelta(days=day)
    return {"injury_id": key, "player_id": player, "injury_type": kind, "date_start": start, "reported_ts": start} | more


@pytest.fixture
def feeds(spark, tmp_path):
    league = {"team_id": 1, "competition": "LEAGUE"}
    feed(spark, tmp_path, "appearances", [
        appearance(1, 1, 0, 60, team_id=1), appearance(2, 1, 3, 90, **league),
        appearance(3, 2, 3, None, team_id=2, competition="LEAGUE"), appearance(4, 2, 5, 120, team_id=1, competition=None),
        appearance(5, 3, 3, 90, **league), appearance(6, 4, 3, 90, **league | {"match_id": 105}),
    ])
    feed(spark, tmp_path, "injuries", [
        injury(1, 1, 1), injury(2, 1, 4), injury(3, 2, 3), injury(4, 2, 6), injury(6, 3, 4),
        injury(5, 1, 1, reported_ts=T + dt.timedelta(days=2)),  # reports injury 1 again
    ])
    feed(spark, tmp_path, "teams", [{"team_id": 1, "league": "North"}])
    feed(spark, tmp_path, "match_conditions", [
        {"condition_id": 1, "match_id": 101, "surface_type": "unknown"}, {"condition_id": 2, "match_id": 101, "surface_type": "Natural"},
        {"condition_id": 3, "match_id": 101, "surface_type": "hybrid"}, {"condition_id": 4, "match_id": 102, "surface_type": "HYBRID "},
        {"condition_id": 5, "match_id": 104, "surface_type": "natural"}, {"condition_id": 6, "match_id": 105, "surface_type": "natural"},
    ])
    return str(tmp_path)


def rows(df, key):
    return {tuple(r[k] for k in key): tuple(r[c] for c in df.columns if c not in key) for r in df.collect()}


def test_an_injury_that_ends_before_it_starts_has_no_length(spark):
    ends = {1: -1 / 24, 2: 1 / 24, 3: 9.0, 4: -2.0}
    schema = spark.createDataFrame([], SCHEMAS["injuries"]).schema
    reports = [injury(k, k, 0, date_end=T + dt.timedelta(days=d)) for k, d in ends.items()]
    found = silver_injuries(spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in reports], schema))
    assert rows(found.select("injury_id", "days_out", "severity"), ["injury_id"]) == {
        (1,): (None, None), (2,): (0, None), (3,): (9, "Moderate"), (4,): (None, None)}
