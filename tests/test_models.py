import datetime as dt

from loadline.plans import models


def test_fold_roles_need_no_join(spark):
    times = [dt.datetime(*d) for d in ((2020, 9, 1), (2021, 7, 30), (2021, 9, 1), (2022, 9, 1), (2023, 9, 1))]
    rows = spark.createDataFrame([(i, i, t) for i, t in enumerate(times)], "player_id long, match_id long, anchor_ts timestamp")
    seasons = models.with_season(rows)
    found = {k: sorted(r.match_id for r in seasons.where(c).collect()) for k, c in models.fold_roles(seasons).items()}
    # Row 1 reaches into the season on which fold 1 is validated.
    assert found == {(0, "holdout"): [4], (1, "train"): [0], (1, "validate"): [2], (2, "train"): [0, 1, 2], (2, "validate"): [3]}
    assigned = {(r.fold, r.role, r.match_id) for r in models.fold_assignments(rows).collect()}
    assert assigned == {(*k, m) for k, ms in found.items() for m in ms}
