"""Least-squares team ratings per competition season.

For a season, ratings r(team) and a common home advantage h minimise
sum over matches of (hscore - ascore - h - r(hteam) + r(ateam))^2, ratings
summing to zero within each group of teams linked by matches; h is 0 when
the matches cannot tell it apart from the ratings.

Spark reduces the matches to the normal equations' inputs: one row per
(season, home team, away team) pairing with its match count and margin
sum. That table is bounded by teams squared, not by matches, so a season
of any size reaches the solver as a small group; each season's small
linear system is solved with numpy inside ``applyInPandas``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.plans.fixtures import current_fixture, played
from matchform.sources.readers import Feeds

RATING_SCHEMA = ("comp_id long, year int, team string, rating double, "
                 "home_advantage double, matches long")


def pairings(feed: DataFrame) -> DataFrame:
    """Per season and (home, away) pairing: number of matches and sum of home margins."""
    m = played(current_fixture(feed))
    return m.groupBy("comp_id", "year", "hteam", "ateam").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("hscore") - F.col("ascore")).alias("margin"))


def _min_norm(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(a, b, rcond=None)[0]


def solve_season(pdf: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season from its pairing table (normal equations, minimum-norm solution)."""
    teams = sorted(set(pdf["hteam"]).union(pdf["ateam"]))
    idx = {t: i + 1 for i, t in enumerate(teams)}          # index 0 is the home advantage
    size = len(teams) + 1
    gram = np.zeros((size, size))
    rhs = np.zeros(size)
    matches = np.zeros(size, dtype=np.int64)
    for h, a, n, s in zip(pdf["hteam"], pdf["ateam"], pdf["n"], pdf["margin"]):
        x = {0: 1.0}
        if h != a:
            x[idx[h]] = 1.0
            x[idx[a]] = -1.0
        for i, ci in x.items():
            rhs[i] += ci * s
            for j, cj in x.items():
                gram[i, j] += ci * cj * n
        matches[idx[h]] += n
        if h != a:
            matches[idx[a]] += n
    teams_only = gram[1:, 1:]
    rank_all = np.linalg.matrix_rank(gram)
    rank_teams = np.linalg.matrix_rank(teams_only) if len(teams) else 0
    if rank_all > rank_teams:                               # h is determined by the matches
        sol = _min_norm(gram, rhs)
        home, ratings = float(sol[0]), sol[1:]
    else:
        home, ratings = 0.0, _min_norm(teams_only, rhs[1:]) if len(teams) else np.zeros(0)
    first = pdf.iloc[0]
    return pd.DataFrame({
        "comp_id": first["comp_id"], "year": first["year"], "team": teams,
        "rating": ratings.astype(float), "home_advantage": home,
        "matches": [int(matches[idx[t]]) for t in teams],
    })


def team_ratings(feed: DataFrame) -> DataFrame:
    return pairings(feed).groupBy("comp_id", "year").applyInPandas(solve_season, RATING_SCHEMA)


def team_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_ratings(Feeds(spark, data_dir).fixture_feed())
