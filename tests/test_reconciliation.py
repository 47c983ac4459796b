"""Injuries as feeds and profile pages report them."""

import datetime as dt

import pytest

from loadline.plans import reconciliation
from tests.feeds import T, feed

PAGE = "<table class='items'><tbody>{}</tbody></table>"
ROW = "<tr><td>23/24</td><td>{}</td><td>{}</td><td>2024-05-01</td><td>{} days</td><td>1</td><td></td></tr>"


def test_sources_are_reconciled_and_coverage_estimated(spark, tmp_path):
    day = dt.timedelta(days=1)
    feed(spark, tmp_path, "injuries", [
        {"injury_id": 1, "player_id": 1, "date_start": T, "injury_type": " Knee", "days_missed": 9, "source_id": "b"},
        {"injury_id": 2, "player_id": 1, "date_start": T + day / 4, "injury_type": "knee", "days_missed": 0, "source_id": "a"},
        {"injury_id": 3, "player_id": 1, "date_start": T + 30 * day, "injury_type": "-", "days_missed": 4, "source_id": "a"},
        {"injury_id": 4, "player_id": 2, "date_start": T, "injury_type": "calf", "source_id": "a"},
        {"injury_id": 5, "player_id": 3, "date_start": T + 200 * day, "injury_type": None, "source_id": "a"},
        {"injury_id": 6, "player_id": None, "date_start": T, "source_id": "a"},
    ])
    page = PAGE.format(ROW.format("Knee", "2024-03-04", 12) + ROW.format("Hip", "2023-12-01", 3) + ROW.format("Hip", "-", 3))
    feed(spark, tmp_path, "injury_pages", [
        {"page_id": 1, "player_id": 1, "html": page}, {"page_id": 2, "player_id": 1, "html": page}, {"page_id": 3, "player_id": 3, "html": ""}])
    found = {(r.player_id, str(r.injury_date)): tuple(r)[2:] for r in reconciliation.injury_reconciliation(spark, str(tmp_path)).collect()}
    assert found == {
        (1, "2024-03-04"): (4, ["a", "b", "page"], ["knee"], 9, 12, True),
        (1, "2024-04-03"): (1, ["a"], [], 4, 4, False),
        (1, "2023-12-01"): (2, ["page"], ["hip"], 3, 3, False),
        (2, "2024-03-04"): (1, ["a"], ["calf"], None, None, False),
        (3, "2024-09-20"): (1, ["a"], [], None, None, False),
    }
    shares = {r.season: tuple(r)[1:] for r in reconciliation.label_coverage(spark, str(tmp_path)).collect()}
    assert shares == {
        "2023-24": (2, 2, 1, 3.5, pytest.approx(3 / 3.5)), "2024-25": (1, 0, 0, 1.0, 1.0), "all": (3, 2, 1, 5.0, pytest.approx(4 / 5))}
    feed(spark, tmp_path, "injury_pages", [])
    assert [tuple(r) for r in reconciliation.label_coverage(spark, str(tmp_path)).collect()] == [("all", 0, 0, 0, 0.0, None)]
