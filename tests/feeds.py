"""Small feed tables written by tests."""

import datetime as dt

from loadline.sources.tables import SCHEMAS

T = dt.datetime(2024, 3, 4, 15)


def feed(spark, root, name, rows):
    """Write dictionaries as a feed table; columns not given are NULL."""
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    data = [tuple(r.get(f) for f in schema.names) for r in rows]
    spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def appearance(key, player, day, minutes=90, **more):
    return {"appearance_id": key, "player_id": player, "match_id": 100 + key, "minutes_played": minutes,
            "match_date": T + dt.timedelta(days=day), "venue": "Away", "competition": "CUP",
            "ingestion_ts": T + dt.timedelta(days=day + 1)} | more
