"""Model quality on held-out seasons, ratings against a direct least-squares solve."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from matchform.plans import ratings
from matchform.plans.fixtures import current_fixture, played
from matchform.sources.readers import Feeds


def test_ratings_solve_the_least_squares_problem(spark, data_root):
    feed = Feeds(spark, f"{data_root}/sf0.1").fixture_feed()
    got = ratings.team_ratings(feed).toPandas()
    matches = played(current_fixture(feed)).select(
        "comp_id", "year", "hteam", "ateam", (F.col("hscore") - F.col("ascore")).alias("m")).toPandas()
    for (comp, year), games in list(matches.groupby(["comp_id", "year"]))[:6]:
        teams = sorted(set(games.hteam) | set(games.ateam))
        x = np.zeros((len(games), len(teams) + 1))
        x[:, 0] = 1
        for i, (h, a) in enumerate(zip(games.hteam, games.ateam)):
            if h != a:
                x[i, teams.index(h) + 1] += 1
                x[i, teams.index(a) + 1] -= 1
        sol = np.linalg.lstsq(x, games.m.to_numpy(dtype=float), rcond=None)[0]
        mine = got[(got.comp_id == comp) & (got.year == year)].set_index("team")
        assert mine.home_advantage.iloc[0] == pytest.approx(sol[0], abs=1e-6)
        assert mine.loc[teams, "rating"].to_numpy() == pytest.approx(sol[1:], abs=1e-6)
        assert abs(mine.rating.sum()) < 1e-6
