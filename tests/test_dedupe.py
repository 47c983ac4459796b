"""Newest rows per key."""

from loadline.operators.silver import current_appearances

SCHEMA = "appearance_id bigint, player_id bigint, match_id bigint, match_date timestamp, minutes_played bigint, ingestion_ts timestamp"


def test_newest_appearances_sort_no_input_before_the_shuffle(spark):
    rows = spark.createDataFrame([], SCHEMA).selectExpr("*", "'Home' AS venue")
    plan = current_appearances(rows)._jdf.queryExecution().executedPlan().toString()
    after, _, before = plan.partition("Exchange")
    assert "Sort [" in after and "Sort" not in before
