import datetime as dt
import tempfile
from loadline.sources.tables import SCHEMAS
from loadline.streaming import injuries as SI
from tests.feeds import T

UTC = dt.timezone.utc


def ts(d, h=0):
    return dt.datetime(2022, 3, d, h, tzinfo=UTC)


def test_injury_stream_keeps_first_report_and_sets_late_aside(spark):
    # Made-up injury reports: one key reported twice, a tie on reported_ts, a late report.
    rows = [
        (1, 10, "A", "2021-22", "hamstring", ts(1, 15), None, 5, 1, "Away", "LEAGUE", "s1", ts(2, 9)),
        (2, 10, "A", "2021-22", "Hamstring ", ts(1, 20), None, 6, 1, "Away", "LEAGUE", "s2", ts(3, 9)),
        (4, 11, "B", "2021-22", "calf", ts(1, 0), None, 3, 0, "Away", "CUP", "s1", ts(2, 0)),
        (3, 11, "B", "2021-22", "calf", ts(1, 0), None, 3, 0, "Away", "CUP", "s2", ts(2, 0)),
        (5, 12, "C", "2021-22", "knee", ts(1, 0), None, 30, 4, "Away", "CUP", "s1", ts(5, 1)),
        (6, 12, "C", "2021-22", "knee", ts(1, 0), None, 30, 4, "Away", "CUP", "s1", ts(4, 23)),
        (7, None, "D", "2021-22", "knee", ts(1, 0), None, 30, 4, "Away", "CUP", "s1", ts(2, 0)),
    ]
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame(rows, SCHEMAS["injuries"])
    df.where("injury_id <= 3").write.parquet(f"{base}/landing/a")
    df.where("injury_id > 3").write.parquet(f"{base}/landing/b")
    src = spark.readStream.schema(SCHEMAS["injuries"]).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(f"{base}/landing")
    SI.start_injury_stream(src, f"{base}/silver", f"{base}/late", f"{base}/stage",
                           f"{base}/ckpt").awaitTermination()
    got = {(r["player_id"], r["report_date"]): r["injury_id"]
           for r in SI.stream_injuries_table(spark, f"{base}/silver").collect()}
    # Player 12: the report at 23:00 on day 4 is in time (72 hours after the end of day 1),
    # the one at 01:00 on day 5 is late.
    assert got == {(10, dt.date(2022, 3, 1)): 1, (11, dt.date(2022, 3, 1)): 3,
                   (12, dt.date(2022, 3, 1)): 6}
    late = [r["injury_id"] for r in spark.read.parquet(f"{base}/late").collect()]
    assert late == [5]
