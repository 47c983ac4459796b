"""Point-in-time frames on small hand-built histories, including ties, times of day,
gaps crossing the window start and rows at or after the anchor."""

import datetime as dt
import random

import pytest

from loadline.functions.columns import congestion_tier
from loadline.operators.temporal import asof_match, previous_row, trailing_features

T = dt.datetime(2024, 10, 1)
HIST = "player_id bigint, match_date timestamp, minutes_played bigint"
ANCH = "anchor_id bigint, player_id bigint, at timestamp"
EVT = "player_id bigint, date_start timestamp"


def days(n, hours=0):
    return T + dt.timedelta(days=n, hours=hours)


def features(spark, hist_rows, anchor_rows=None, event_rows=None, **kw):
    hist = spark.createDataFrame(hist_rows, HIST)
    anchors = spark.createDataFrame(anchor_rows or [(1, 1, T)], ANCH)
    events = spark.createDataFrame(event_rows, EVT) if event_rows is not None else None
    out = trailing_features(
        hist, entity="player_id", time="match_date", value="minutes_played",
        anchors=anchors, anchor_time="at", events=events, event_time="date_start",
        horizon_days=kw.pop("horizon_days", 7 if events is not None else None), **kw,
    )
    return {r["anchor_id"]: r.asDict() for r in out.collect()}


BASE = [(1, days(-d), m) for d, m in ((2, 70), (6, 30), (9, 55), (13, 20), (21, 80), (28, 15), (40, 99))]


def test_events_exactly_at_an_anchor_are_marked_in_every_time_bucket(spark):
    at = [(i, 1, days(i * 5, 18)) for i in range(80)]
    events = [(1, t) for i, _, t in at if i % 3 == 0] + [(1, days(5)), (2, days(10, 18))]
    found = features(spark, BASE, at, events, coincides="hit", bucket_days=30)
    assert {i for i, r in found.items() if r["hit"]} == {i for i in range(80) if i % 3 == 0}


def test_sums_and_mean_gap_of_one_history(spark):
    r = features(spark, BASE)[1]
    assert (r["workload_7d"], r["workload_14d"], r["workload_30d"]) == (100.0, 175.0, 270.0)
    assert r["congestion_index"] == pytest.approx((7 + 8 + 4 + 3 + 4) / 5)


def test_frame_holds_its_start_but_not_the_anchor(spark):
    r = features(spark, [*BASE, (1, T, 33), (1, days(-14), 11)])[1]
    assert (r["workload_7d"], r["workload_14d"]) == (100.0, 186.0)


def test_other_players_history_does_not_count(spark):
    r = features(spark, [(8, days(-3), 64)])[1]
    assert r["workload_30d"] == 0.0 and r["congestion_index"] is None


def test_mean_gap_needs_two_matches_before_the_anchor(spark):
    assert features(spark, BASE, congestion_days=5)[1]["congestion_index"] is None
    rows = [(1, days(-d), 25) for d in (17, 11, 4, -2)]
    assert features(spark, rows)[1]["congestion_index"] == 6.5


def test_congestion_floors_each_gap_and_ignores_gap_across_window_start(spark):
    rows = [(1, days(-40), 90), (1, days(-29, 12), 90), (1, days(-20, 6), 90), (1, days(-2), 90)]
    # times T-28.5d, T-19.75d, T-2d are inside [T-30d, T): gaps 8.75 -> 8 and 17.75 -> 17;
    # the gap from T-40d reaches outside the window and does not count
    assert features(spark, rows)[1]["congestion_index"] == pytest.approx(12.5)


def test_tied_times_give_zero_gap(spark):
    rows = [(1, days(-4), 90), (1, days(-4), 30), (1, days(-1), 90)]
    r = features(spark, rows)[1]
    assert r["congestion_index"] == pytest.approx(1.5)
    assert r["workload_7d"] == 210.0


def test_null_minutes_skipped(spark):
    r = features(spark, [(1, days(-1), None), (1, days(-2), 60)])[1]
    assert r["workload_7d"] == 60.0 and r["congestion_index"] == 1.0


@pytest.mark.parametrize(
    ("player", "after", "horizon", "label"),
    [(1, 5, 7, 1), (1, 5, 4, 0), (1, 10, 10, 1), (1, 11, 10, 0), (1, -1, 10, 0), (1, 0, 10, 0), (6, 5, 7, 0)],
)
def test_label_looks_ahead_within_its_horizon(spark, player, after, horizon, label):
    found = features(spark, BASE, event_rows=[(player, days(after))], horizon_days=horizon)[1]
    assert found["injured_next_7d"] == label


def test_null_anchor_gets_null_features(spark):
    out = features(spark, BASE, anchor_rows=[(1, 1, T), (2, None, T), (3, 1, None)])
    assert out[2]["workload_7d"] is None and out[3]["workload_7d"] is None
    assert out[1]["workload_7d"] == 100.0


@pytest.mark.parametrize("bucket_days", [1, 30, 120, 10000])
def test_bucketing_does_not_change_results(spark, bucket_days):
    rows = [(1, days(-d, h), 10 + d) for d in range(0, 200, 3) for h in (0, 5)]
    anchors = [(i, 1, days(-d, 2)) for i, d in enumerate(range(0, 200, 7))]
    events = [(1, days(-d)) for d in range(0, 200, 11)]
    ref = features(spark, rows, anchors, events, bucket_days=100000)
    got = features(spark, rows, anchors, events, bucket_days=bucket_days)
    assert got == ref


def test_tier_boundaries(spark):
    vals = [None, 0.5, 2.9, 3.2, 3.9, 5.1, 5.5, 8.0, 30.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(congestion_tier("x")).collect()]
    assert got == [1, 4, 4, 3, 3, 2, 2, 1, 1]


def test_asof_backward_strict_and_k(spark):
    matches = spark.createDataFrame(
        [(1, 10, days(-5)), (1, 11, days(-3)), (1, 12, days(-3)), (1, 13, T), (2, 20, days(-1))],
        "player_id bigint, match_id bigint, match_date timestamp",
    )
    probes = spark.createDataFrame([(100, 1, T), (101, 1, days(-5)), (102, 3, T)],
                                   "injury_id bigint, player_id bigint, date_start timestamp")
    out = asof_match(probes, matches, entity="player_id", probe_time="date_start",
                     target_time="match_date", target_tiebreak="match_id",
                     target_cols=["match_id"], ks=(1, 2, 3), bucket_days=1)
    got = sorted((r["injury_id"], r["k"], r["m_match_id"]) for r in out.collect())
    assert got == [(100, 1, 12), (100, 2, 11), (100, 3, 10)]


def test_asof_forward(spark):
    inj = spark.createDataFrame([(1, 1, days(2)), (1, 2, days(5)), (1, 3, T)],
                                "player_id bigint, injury_id bigint, date_start timestamp")
    probes = spark.createDataFrame([(7, 1, T), (8, 1, days(6))],
                                   "match_id bigint, player_id bigint, anchor_ts timestamp")
    out = asof_match(probes, inj, entity="player_id", probe_time="anchor_ts",
                     target_time="date_start", target_tiebreak="injury_id",
                     target_cols=["injury_id"], direction="forward", bucket_days=1)
    assert [(r["match_id"], r["m_injury_id"]) for r in out.collect()] == [(7, 1)]


def test_previous_row(spark):
    df = spark.createDataFrame(
        [(1, 10, days(-5)), (1, 11, days(-5)), (1, 12, days(100)), (1, 13, None), (2, 20, T)],
        "player_id bigint, match_id bigint, match_date timestamp",
    )
    out = previous_row(df, entity="player_id", time="match_date", tiebreak="match_id",
                       cols=["match_id"], bucket_days=7)
    got = {r["match_id"]: r["prev_match_id"] for r in out.collect()}
    assert got == {10: None, 11: 10, 12: 11, 13: None, 20: None}


def test_features_equal_a_scan_of_the_whole_history(spark):
    """Times of day with many ties, for a busy player and a quiet one."""
    rng = random.Random(5)
    rows = [(p, days(0, rng.randrange(0, 24 * 90, 6)), rng.choice([None, 0, 45, 90]))
            for p, n in ((1, 300), (2, 12)) for _ in range(n)]
    anchors = [(i, rng.choice([1, 2]), days(0, rng.randrange(0, 24 * 95, 6))) for i in range(120)]
    events = [(rng.choice([1, 2]), days(0, rng.randrange(0, 24 * 100, 6))) for _ in range(15)]
    got = features(spark, rows, anchors, events, count_days=(14,), label_kind="count", bucket_days=31)
    for key, player, at in anchors:
        def window(n):
            return [(t, m) for p, t, m in rows if p == player and at - dt.timedelta(days=n) <= t < at]

        month = sorted(t for t, _ in window(30))
        gaps = [(b - a).days for a, b in zip(month, month[1:])]
        assert [got[key][f"workload_{n}d"] for n in (7, 14, 30)] == [
            float(sum(m or 0 for _, m in window(n))) for n in (7, 14, 30)]
        assert got[key]["congestion_index"] == (pytest.approx(sum(gaps) / len(gaps)) if gaps else None)
        assert got[key]["match_count_14d"] == len(window(14))
        assert got[key]["injured_next_7d"] == sum(
            p == player and at < t <= at + dt.timedelta(days=7) for p, t in events)


def test_trailing_features_sort_rows_once(spark):
    history = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 90)], "p long, t timestamp, m long")
    plan = trailing_features(history, entity="p", time="t", value="m")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Sort") == 1 and "Window" not in plan


def test_trailing_features_across_small_batches(spark):
    # Windows, gaps and labels that reach over the ends of batches, buckets and players.
    start = dt.datetime(2024, 3, 1)
    rows = [(p, start + dt.timedelta(hours=7 * i * (p + 1)), float(i % 90)) for p in range(3) for i in range(120)]
    rows.append((1, rows[130][1], float("nan")))
    injuries = [(p, t + dt.timedelta(hours=h)) for p, t, _ in rows[::17] for h in (0, 5)]
    history = spark.createDataFrame(rows, "p long, t timestamp, m double")
    events = spark.createDataFrame(injuries, "p long, e timestamp")
    day = dt.timedelta(days=1)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = trailing_features(
            history, entity="p", time="t", value="m", events=events, event_time="e", workload_days=(7,),
            count_days=(14,), horizon_days=7, label="ahead", label_kind="count", bucket_days=30,
        ).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert len(found) == len(rows)
    for r in found:
        past = [(t, m) for p, t, m in rows if p == r.p and t < r.t]
        week = sum(m for t, m in past if t >= r.t - 7 * day)
        assert r.workload_7d == week or (r.workload_7d != r.workload_7d and week != week)
        assert r.match_count_14d == sum(t >= r.t - 14 * day for t, _ in past)
        assert r.ahead == sum(p == r.p and r.t < e <= r.t + 7 * day for p, e in injuries)
        times = sorted(t for t, _ in past if t >= r.t - 30 * day)
        gaps = [(b - a).days for a, b in zip(times, times[1:])]
        assert r.congestion_index == (sum(gaps) / len(gaps) if gaps else None)


def test_nearest_rows_are_found_without_a_join_on_positions(spark):
    rows = spark.createDataFrame([(1, 10, days(-9)), (1, 11, days(-3)), (1, 12, days(-3)), (1, 13, T)], "p long, m long, t timestamp")
    nearest = asof_match(rows, rows, entity="p", probe_time="t", target_time="t", target_tiebreak="m", target_cols=["m"],
                         keep_all=True, bucket_days=1)
    previous = previous_row(rows, entity="p", time="t", tiebreak="m", cols=["m"], bucket_days=1)
    assert {r["m"]: r["m_m"] for r in nearest.collect()} == {10: None, 11: 10, 12: 10, 13: 12}
    assert {r["m"]: r["prev_m"] for r in previous.collect()} == {10: None, 11: 10, 12: 11, 13: 12}
    for found in (nearest, previous):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
