import os

import pytest

from loadline.plans import dashboard as D
from tests.oracle import assert_same, read_sql

SQL_DIR = os.path.join(os.path.dirname(D.__file__))

CASES = [
    ("gold_injuries", D.gold_injuries),
    ("injury_kpis", D.injury_kpis),
    ("season_type_counts", D.season_type_counts),
    ("top_injury_types", D.top_injury_types),
    ("player_burden", D.player_burden),
    ("top_players", D.top_players),
    ("season_month_pivot", D.season_month_pivot),
    ("category_shares", D.category_shares),
    ("severity_distribution", D.severity_distribution),
    ("position_counts", D.position_counts),
    ("age_trend_ols", D.age_trend_ols),
    ("filter_domains", D.filter_domains),
    ("dimension_filter", D.dimension_filter),
]


@pytest.mark.parametrize("name,fn", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_definition(spark, data_dir, name, fn, scale):
    root = os.path.join(data_dir, scale)
    sql = read_sql(os.path.join(SQL_DIR, f"{name}.sql"))
    assert_same(fn(spark, root), sql, root, tol=1e-7)


def test_listing_order(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = D.injury_listing(spark, root).collect()
    keys = [(r["season"], r["date_start"]) for r in rows]
    seasons = [k[0] for k in keys]
    non_null = [s for s in seasons if s is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert all(s is None for s in seasons[len(non_null):])
    for (s1, d1), (s2, d2) in zip(keys, keys[1:]):
        if s1 == s2 and d1 is not None and d2 is not None:
            assert d1 >= d2


def test_empty_filter_list_matches_nothing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    assert D.dimension_filter(spark, root, seasons=[]).count() == 0
