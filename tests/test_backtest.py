"""The season-by-season backtest on invented matches whose outcome follows the goals of earlier matches."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchform.functions.metrics import METRIC_LEAVES
from matchform.plans import backtest


def league(spark, seasons, seed=1, per_season=200):
    """Matches with two telling metrics among 61 random ones; 2003 has home wins only."""
    rng = np.random.default_rng(seed)
    rows = []
    for year in seasons:
        for i in range(per_season):
            home, away = (dict(zip(METRIC_LEAVES, rng.normal(10, 3, 61).tolist())) for _ in range(2))
            edge = home["goals"] - away["goals"] - (home["turnovers"] - away["turnovers"]) / 2
            won = 1 if year == 2003 else int(rng.random() < 1 / (1 + np.exp(-edge / 2)))
            rows.append((len(rows), 1, year, i, "A", "B", won, None, home, home, away, away))
    schema = ("id long, comp_id long, year int, round int, hteam string, ateam string, home_win int, hdiff long, "
              "ht_prev map<string,double>, ht_cum map<string,double>, at_prev map<string,double>, at_cum map<string,double>")
    return spark.createDataFrame(rows, schema).repartition(5)


@pytest.fixture(scope="module")
def matches(spark):
    return league(spark, [2000, 2001, 2002, 2003, 2005]).cache()


def by_year(df):
    return {r["year"]: r for r in df.collect()}


def test_every_season_is_scored_well_from_earlier_ones(matches):
    got = by_year(backtest.win_model_backtest(matches))
    assert set(got) == {2001, 2002, 2003, 2005} and {r["n"] for r in got.values()} == {200}
    assert got[2003]["auc"] is None                              # home wins only
    for year in (2001, 2002, 2005):
        assert got[year]["auc"] > 0.75 and got[year]["accuracy"] > 0.65 and got[year]["log_loss"] < 0.65


def test_later_seasons_change_nothing(matches):
    all_seasons, early = by_year(backtest.win_model_backtest(matches)), by_year(backtest.win_model_backtest(matches.where("year < 2003")))
    for year in early:
        assert early[year][1:] == pytest.approx(all_seasons[year][1:])


def test_running_sums_equal_the_sums_over_earlier_rows(spark):
    rng = np.random.default_rng(0)
    x, y, years = rng.normal(size=(60, 4)), rng.integers(0, 2, 60), rng.integers(2000, 2004, 60)
    rows = spark.createDataFrame([(int(t), v.tolist(), float(w)) for t, v, w in zip(years, x, y)], "year int, x array<double>, y double")
    got = backtest.earlier_moments(backtest.season_moments(rows.repartition(7))).collect()
    assert {r["year"] for r in got} == {2001, 2002, 2003}
    z = np.c_[x, y, np.ones(60)]
    for r in got:
        before = z[years < r["year"]]
        assert r["sums"] == pytest.approx((before.T @ before)[r["line"]].tolist())


def test_area_under_curve_counts_ties_half(spark):
    rows = [(1, 0.9, 1.0), (1, 0.5, 1.0), (1, 0.5, 0.0), (1, 0.1, 0.0), (1, 0.1, 1.0), (2, 0.3, 0.0)]
    got = {r["year"]: r["auc"] for r in backtest.area_under_curve(spark.createDataFrame(rows, "year int, p double, y double")).collect()}
    pairs = [(p > q) + (p == q) / 2 for p in (0.9, 0.5, 0.1) for q in (0.5, 0.1)]
    assert got == {1: pytest.approx(np.mean(pairs)), 2: None}


def test_a_league_without_matches(matches):
    assert backtest.win_model_backtest(matches.where(F.lit(False))).count() == 0
