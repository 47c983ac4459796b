"""The gated feature job and its contract checks, on small feeds written by each test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from loadline.operators.quality import DataLeakageError, DQCheckError, SchemaValidationError
from loadline.plans import features, gold
from loadline.sources.tables import SCHEMAS
from tests.feeds import T, appearance, feed


@pytest.fixture
def feeds(spark, tmp_path):
    feed(spark, tmp_path, "appearances", [
        appearance(1, 1, 0, 60), appearance(2, 1, 3, 90), appearance(3, 1, 9, 30), appearance(4, 2, 9, 45),
        appearance(5, 1, 3, 80, match_id=102, ingestion_ts=T + dt.timedelta(days=5)), appearance(6, 2, 3, 130),
    ])
    feed(spark, tmp_path, "injuries", [
        {"injury_id": 1, "player_id": 1, "date_start": T + dt.timedelta(days=10), "days_missed": 4},
        {"injury_id": 2, "player_id": 2, "date_start": T + dt.timedelta(days=9), "days_missed": 4},
    ])
    return str(tmp_path)


def by_match(df):
    return {r["match_id"]: (r["workload_7d"], r["workload_14d"], r["congestion_index"], r["injured_next_7d"])
            for r in df.collect()}


EXPECTED = {101: (0.0, 0.0, None, 0), 102: (60.0, 60.0, None, 1), 103: (80.0, 140.0, 3.0, 1), 104: (0.0, 0.0, None, 0)}


def test_training_rows_and_summary(spark, feeds):
    first = gold.run_gold(spark, feeds)
    second = gold.gold_training(spark, feeds)
    assert by_match(first.features) == by_match(second) == EXPECTED
    assert first.summary.collect()[0].asDict() == {
        "appearances_in": 6, "injuries_in": 2, "rows_out": 4, "checks_passed": 3, "checks_failed": 1,
        "errors": 0, "error_rate": 0.0}
    assert [r["match_id"] for r in first.leakage.collect()] == [104]
    with pytest.raises(DataLeakageError):
        gold.run_gold(spark, feeds, leakage_mode="raise")


def test_only_quarantined_rows_keep_columns_that_no_feature_needs(spark, feeds):
    feed(spark, feeds, "appearances", [appearance(1, 1, 0, 60, team_id=7), appearance(2, 2, 3, 130, team_id=8)])
    run = gold.run_gold(spark, feeds)
    stored = spark.read.parquet(f"{run.paths['base']}/current_appearances")
    assert {r["appearance_id"]: r["team_id"] for r in stored.collect()} == {1: None, 2: 8}
    assert [(r["appearance_id"], r["team_id"]) for r in run.quarantine.collect()] == [(2, 8)]


def test_gate_blocks_before_any_write(spark, feeds, tmp_path):
    feed(spark, feeds, "appearances", [appearance(1, 1, 0), appearance(2, None, 1)])
    with pytest.raises(DQCheckError):
        gold.run_gold(spark, feeds, out_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(("table", "column", "jobs"), [
    ("appearances", "venue", (gold.validate_appearances, gold.gold_training, gold.gold_inference)),
    ("injuries", "injury_type", (gold.validate_injuries, gold.gold_training, gold.gold_inference)),
])
def test_a_missing_column_is_named(spark, feeds, tmp_path, table, column, jobs):
    path = f"{feeds}/{table}.parquet"
    rows = spark.createDataFrame(spark.read.parquet(path).collect(), SCHEMAS[table]).drop(column)
    rows.write.mode("overwrite").parquet(path)
    for job in jobs:
        with pytest.raises(SchemaValidationError, match=column):
            job(spark, feeds)


def test_violations_are_listed_or_raised(spark, feeds):
    assert [(r["appearance_id"], r["value"]) for r in gold.validate_appearances(spark, feeds).collect()] == [(6, 130)]
    with pytest.raises(SchemaValidationError):
        gold.validate_appearances(spark, feeds, fail=True)
    assert gold.validate_injuries(spark, feeds, fail=True).count() == 0


def test_days_one_by_one_equal_the_full_run(spark, feeds):
    found = {}
    for day in (0, 3, 9):
        found |= by_match(features.gold_incremental(spark, feeds, (T + dt.timedelta(days=day)).date()))
    assert found == EXPECTED
    feed(spark, feeds, "appearances", [appearance(1, 1, 0, 60), appearance(3, 1, 9, 300)])
    assert features.gold_incremental(spark, feeds, (T + dt.timedelta(days=9)).date()).count() == 0


def test_a_feature_that_fails_leaves_its_row(spark, feeds):
    path = f"{feeds}/appearances.parquet"
    rows = spark.createDataFrame(spark.read.parquet(path).collect(), SCHEMAS["appearances"])
    # An open end, written as the last instant there is.
    last = F.timestamp_micros(F.lit(2**63 - 1))
    rows.withColumn("match_date", F.when(F.col("appearance_id") == 4, last).otherwise(F.col("match_date"))).write.mode("overwrite").parquet(path)
    run = gold.run_gold(spark, feeds)
    found = {r.match_id: r for r in run.features.drop("anchor_ts").collect()}
    assert found.keys() == EXPECTED.keys() and found[103].workload_14d == 140.0
    assert found[104].workload_7d is None and found[104].injured_next_7d is None and found[104].minutes_played == 45
    errors = [tuple(r) for r in run.errors.select("player_id", "match_id", "feature", "reason").collect()]
    assert (2, 104, "workload_7d", "match time out of range") in errors and {e[1] for e in errors} == {104}
    assert run.summary.first().errors == len(errors) == 6


def test_a_match_that_moved_leaves_its_old_day(spark, feeds):
    moved = appearance(9, 1, 40, 70, match_id=102)
    feed(spark, feeds, "appearances", [appearance(1, 1, 0, 60), appearance(2, 1, 3, 90), appearance(3, 1, 9, 30), moved])
    whole = by_match(gold.gold_training(spark, feeds))
    found = {day: by_match(features.gold_incremental(spark, feeds, (T + dt.timedelta(days=day)).date())) for day in (0, 3, 9, 40)}
    assert found[3] == {} and whole[103][0] == 0.0
    assert found[0] | found[9] | found[40] == whole and list(found[40]) == [102]
