"""Hand-worked expectations on a five-match league (clean fixture, form, features, rolling)."""

from __future__ import annotations

import os

import pytest

from matchform.plans import features, fixtures, form, profile, rolling
from matchform.sources.readers import Feeds
from tests.league import write_league


@pytest.fixture(scope="module")
def league(spark, scratch):
    return write_league(spark, os.path.join(scratch, "league"))


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_clean_fixtures(spark, league):
    got = rows_by(fixtures.clean_fixtures_job(spark, league), "id")
    expected = {
        1: ("2023-03-16", "19:20:00", "VIC", 0, 0, 0),
        2: ("2023-03-25", "13:45:00", "VIC", 20, 1, 0),
        3: ("2023-04-08", "16:35:00", None, -15, 0, 1),
        4: ("2023-04-15", "19:25:00", "SA", -1, 0, 1),
        5: ("2023-04-22", "13:10:00", "QLD", None, None, None),
    }
    for i, (date, time, region, hdiff, hw, aw) in expected.items():
        r = got[i]
        assert (str(r["date"]), r["time"], r["region"], r["hdiff"], r["home_win"], r["away_win"]) \
            == (date, time, region, hdiff, hw, aw)


def test_team_form_counts_the_first_zero(spark, league):
    f = Feeds(spark, league)
    got = {(r["team"], r["round"]): (r["prev"]["goals"], r["cum"]["goals"])
           for r in form.team_form(f.player_match_stats(), f.team_aliases()).collect()}
    expected = {
        ("Adelaide", 7): (0, 0), ("Geelong", 1): (0, 0), ("Geelong", 2): (8, 4),
        ("Geelong", 5): (0, 8 / 3), ("Melbourne", 7): (0, 0), ("Richmond", 1): (0, 0),
        ("Richmond", 2): (8, 4), ("Richmond", 4): (10, 6), ("Richmond", 5): (9, 6.75),
        ("Western Bulldogs", 4): (0, 0),
    }
    assert set(got) == set(expected)
    for k, (prev, cum) in expected.items():
        assert got[k][0] == prev and got[k][1] == pytest.approx(cum), k


def test_unbiased_form_skips_the_first_zero(spark, league):
    f = Feeds(spark, league)
    got = {(r["team"], r["round"]): r["cum"]["goals"]
           for r in form.team_form(f.player_match_stats(), f.team_aliases(), unbiased=True).collect()}
    assert got[("Richmond", 1)] is None
    assert got[("Richmond", 4)] == pytest.approx(9.0)      # (8 + 10) / 2
    assert got[("Geelong", 5)] == pytest.approx(4.0)       # (8 + 0) / 2


def test_match_features_keep_away_rows(spark, league):
    out = features.match_features_job(spark, league).collect()
    got = {(r["round"], r["ateam"]): r for r in out}
    assert set(got) == {(1, "Geelong"), (2, "Richmond"), (4, "Western Bulldogs"), (5, "Richmond"),
                        (7, "Melbourne")}
    expect = {
        (1, "Geelong"): (1, "Richmond", 0, 0, 0, 0),
        (2, "Richmond"): (2, "Geelong", 8, 4, 8, 4),
        (4, "Western Bulldogs"): (3, "Richmond", 10, 6, 0, 0),
        (5, "Richmond"): (4, "Geelong", 0, 8 / 3, 9, 6.75),
    }
    for k, (fid, hteam, hg, hc, ag, ac) in expect.items():
        r = got[k]
        assert (r["id"], r["hteam"]) == (fid, hteam)
        assert r["ht_prev"]["goals"] == hg and r["ht_cum"]["goals"] == pytest.approx(hc)
        assert r["at_prev"]["goals"] == ag and r["at_cum"]["goals"] == pytest.approx(ac)
    orphan = got[(7, "Melbourne")]
    assert orphan["id"] is None and orphan["hteam"] is None and orphan["ht_prev"] is None
    assert orphan["at_prev"]["goals"] == 0 and orphan["at_cum"]["goals"] == 0


def test_rolling_goals_need_full_windows(spark, league):
    got = {(r["team"], r["id"]): (r["goals"], r["avg_goals"])
           for r in rolling.rolling_team_goals_job(spark, league).collect()}
    expected = {
        ("Geelong", 1): (8, None), ("Geelong", 2): (13, None), ("Geelong", 4): (12, 11.0),
        ("Geelong", 5): (None, None), ("Richmond", 1): (8, None), ("Richmond", 2): (10, None),
        ("Richmond", 3): (9, 9.0), ("Richmond", 4): (11, 10.0),
        ("Western Bulldogs", 3): (11, None), ("Western Bulldogs", 5): (None, None),
    }
    assert got == expected


def test_lagged_rolling_goals_exclude_the_current_match(spark, league):
    got = {(r["team"], r["id"]): r["prior_avg_goals"]
           for r in rolling.lagged_rolling_goals_job(spark, league).collect()}
    assert got[("Richmond", 4)] == pytest.approx(9.0)      # (8 + 10 + 9) / 3
    assert got[("Richmond", 3)] is None


def test_summary_and_histogram_of_known_values(spark):
    # Values 1, 2, 3, 4, 10, 20 and a missing one.
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 4.0, 10.0, 20.0, None)], "x double")
    s = profile.column_summary(df, ["x"]).first()
    assert (s["min"], s["q1"], s["median"], s["q3"], s["max"], s["missing"]) == (
        1.0, 2.25, 3.5, 8.5, 20.0, 1)
    assert s["mean"] == pytest.approx(20 / 3)
    import pyspark.sql.functions as F

    h = profile.histogram(df, F.col("x"), [0, 5, 10, 15, 20]).orderBy("bin").collect()
    assert [r["count"] for r in h] == [4, 1, 0, 1]
