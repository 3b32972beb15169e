"""Elo ratings of teams, and what they say about the rest of a season.

A rating depends on every earlier result of its competition, so the matches of
a competition are replayed in order, in one sorted pass that holds only the
current rating of each team. The chances of the final ladder positions come
from playing out the open matches many times over; the trials of a season are
spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators.selection import matching
from matchform.plans.fixtures import current_fixture, played, team_rows
from matchform.plans.standings import ladder_from_rows
from matchform.sources.readers import Feeds
from matchform.sources.storage import checkpointed

START = 1500.0
TRIALS = 200_000                # of each season: an error of 0.01 is then nine standard deviations away
TRIALS_AT_ONCE = 20_000


def home_win_chance(home: Column | np.ndarray | float, away: Column | np.ndarray | float):
    """The chance that Elo ratings give the home team."""
    return 1 / (1 + 10 ** ((away - home) / 400))


REPLAYED = ("id long, comp_id long, year int, round int, hteam string, ateam string, "
            "home_before double, away_before double, gain double")


def _replay(batches: Iterator[pd.DataFrame], k: float) -> Iterator[pd.DataFrame]:
    """Ratings before each match and the home team's gain (NaN if unplayed).

    Rows arrive sorted by competition, year and round. The changes of a round take effect after it.
    """
    comp = turn = None
    ratings: dict[str, float] = {}
    changes: list[tuple[str, float]] = []
    for batch in batches:
        found = []
        for c, y, r, home, away, result in zip(*(batch[x] for x in ("comp_id", "year", "round", "hteam", "ateam", "result"))):
            if (c, y, r) != turn:
                for team, change in changes:
                    ratings[team] = ratings.get(team, START) + change
                changes.clear()
                if c != comp:
                    ratings.clear()
                comp, turn = c, (c, y, r)
            h, a = ratings.get(home, START), ratings.get(away, START)
            gain = k * (result - home_win_chance(h, a))
            if gain == gain:
                changes += [(home, gain), (away, -gain)]
            found.append((h, a, gain))
        ratings_now = pd.DataFrame(found, columns=["home_before", "away_before", "gain"], index=batch.index)
        yield pd.concat([batch.drop(columns="result"), ratings_now], axis=1)


def rated_matches(current: DataFrame, k: float = 32.0) -> DataFrame:
    """Each current match with both teams' ratings before it and the points that the home team gained."""
    is_played = (F.col("complete") == 100) & F.col("hscore").isNotNull() & F.col("ascore").isNotNull()
    result = F.when(F.col("hscore") > F.col("ascore"), 1.0).when(F.col("hscore") == F.col("ascore"), 0.5).otherwise(0.0)
    matches = current.select("id", "comp_id", "year", "round", "hteam", "ateam", F.when(is_played, result).alias("result"))
    in_order = matches.repartition("comp_id").sortWithinPartitions("comp_id", "year", "round", "id")
    return in_order.mapInPandas(lambda batches: _replay(batches, k), REPLAYED).withColumn("gain", F.nanvl("gain", F.lit(None)))


def team_elo_ratings(feed: DataFrame, k: float = 32.0) -> DataFrame:
    """Two rows per current match: each team's rating before and after it (null after an unplayed one).

    Teams start at 1500 and keep their rating across seasons. All matches of a round start from the
    ratings at its beginning, and a team's changes of one round add up.
    """
    def side(name: str, team: str, before: str, gain: Column) -> Column:
        return F.struct(F.col(team).alias("team"), F.lit(name).alias("side"), F.col(before).alias("rating_before"),
                        (F.col(before) + gain).alias("rating_after"))

    sides = F.array(side("home", "hteam", "home_before", F.col("gain")), side("away", "ateam", "away_before", -F.col("gain")))
    return rated_matches(current_fixture(feed), k).select("id", "comp_id", "year", "round", F.inline(sides))


# ---------------------------------------------------------------- ladder positions


def _position_counts(season: pd.Series, trials: int) -> np.ndarray:
    """How often each team (rows) ended at each position (columns) in ``trials`` ends of the season."""
    teams, games = season["teams"], season["games"]
    n = len(teams)
    # Equal wins are settled by percentage, then by name: an order that no open match changes.
    settled = sorted(range(n), key=lambda i: (teams[i]["percentage"] is None, -(teams[i]["percentage"] or 0), teams[i]["team"]))
    at = {teams[i]["team"]: rank for rank, i in enumerate(settled)}
    half_wins = np.repeat(np.array([[teams[i]["half_wins"]] for i in settled], dtype=np.int64), trials, axis=1)
    rng = np.random.default_rng([abs(int(season["comp_id"])), int(season["year"]), int(season["block"])])
    for game in games:
        home = rng.random(trials) < game["chance"]
        half_wins[at[game["hteam"]]] += 2 * home
        half_wins[at[game["ateam"]]] += 2 * ~home
    order = np.argsort(np.arange(n)[:, None] - half_wins * n, axis=0)        # team ranks by final position
    counts = np.stack([np.bincount(row, minlength=n) for row in order], axis=1)
    return counts[[at[t["team"]] for t in teams]]


def _play_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, season in batch.iterrows():
            counts = _position_counts(season, TRIALS_AT_ONCE)
            n = len(counts)
            yield pd.DataFrame({
                "comp_id": season["comp_id"], "year": season["year"], "team": np.repeat([t["team"] for t in season["teams"]], n),
                "position": np.tile(np.arange(1, n + 1), n), "times": counts.ravel()})


def ladder_position_odds(feed: DataFrame) -> DataFrame:
    """The chance of every final ladder position for every team of the seasons still being played.

    A season counts while a home-and-away match is open. Its matches are independent, with the
    home team's chance taken from both Elo ratings. Positions go by wins, draws counting half,
    then by present percentage, then by name. Chances add up to 1 per team and per position.
    """
    current = checkpointed(current_fixture(feed))
    regular = current.where("is_final = 0")
    season = ["comp_id", "year"]
    running = regular.where("complete = 0").select(*season).distinct()
    games = rated_matches(current).join(regular.where("complete = 0").select("id"), "id", "left_semi").groupBy(*season).agg(
        F.array_sort(F.collect_list(F.struct("id", "hteam", "ateam", home_win_chance(F.col("home_before"), F.col("away_before")).alias("chance")))).alias("games"))
    teams = matching(regular, running, season).select(*season, F.explode(F.array("hteam", "ateam")).alias("team")).distinct()
    ladder = ladder_from_rows(team_rows(played(matching(regular, running, season))))
    teams = teams.join(ladder, [*season, "team"], "left").groupBy(*season).agg(F.array_sort(F.collect_list(F.struct(
        "team", F.coalesce(2 * F.col("wins") + F.col("draws"), F.lit(0)).alias("half_wins"), "percentage"))).alias("teams"))
    blocks = F.sequence(F.lit(0), F.lit(TRIALS // TRIALS_AT_ONCE - 1))
    trials = games.join(teams, season).withColumn("block", F.explode(blocks)).repartition(*season, "block")
    counts = trials.mapInPandas(_play_out, "comp_id long, year int, team string, position int, times long")
    return counts.groupBy(*season, "team", "position").agg((F.sum("times") / TRIALS).alias("chance"))


# ---------------------------------------------------------------- jobs


def team_elo_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_elo_ratings(Feeds(spark, data_dir).fixture_feed())


def ladder_position_odds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ladder_position_odds(Feeds(spark, data_dir).fixture_feed())
