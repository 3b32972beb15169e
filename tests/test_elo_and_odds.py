"""Elo ratings by hand, and ladder odds against every possible end of a small season."""

from __future__ import annotations

import itertools

import pytest

from matchform.plans import elo
from matchform.sources import schemas


def feed(spark, matches):
    """A feed of invented matches: (id, year, round, home, away, home score, away score), unplayed without scores."""
    rows = []
    for i, year, rnd, home, away, hs, as_ in matches:
        row = dict.fromkeys(schemas.FIXTURE_COLUMNS) | {
            "id": i, "comp_id": 1, "year": year, "round": rnd, "hteam": home, "ateam": away, "hscore": hs, "ascore": as_,
            "complete": 0 if hs is None else 100, "is_final": 0, "is_grand_final": 0}
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, schemas.FIXTURE_FEED)


def test_ratings_follow_the_rounds_and_carry_over_to_the_next_season(spark):
    got = {(r["id"], r["side"]): (r["rating_before"], r["rating_after"]) for r in elo.team_elo_ratings(feed(spark, [
        (1, 2020, 1, "A", "B", 90, 60),           # equal ratings: the winner gains half of 32
        (2, 2020, 1, "C", "A", 70, 70),           # the second match of A in the round, a draw
        (3, 2020, 2, "A", "B", None, None),       # not played yet
        (4, 2021, 1, "B", "A", 50, 80),
    ])).collect()}
    assert got[1, "home"] == (1500, 1516) and got[1, "away"] == (1500, 1484)
    assert got[2, "home"] == (1500, 1500) and got[2, "away"] == (1500, 1500)
    assert got[3, "home"] == (1516, None) and got[3, "away"] == (1484, None)
    change = 32 * (0 - 1 / (1 + 10 ** ((1516 - 1484) / 400)))
    assert got[4, "home"] == (1484, pytest.approx(1484 + change))
    assert got[4, "away"] == (1516, pytest.approx(1516 - change))


def test_two_matches_of_a_round_add_up(spark):
    got = {(r["id"], r["side"]): r["rating_before"] for r in elo.team_elo_ratings(feed(spark, [
        (1, 2020, 1, "A", "B", 90, 60), (2, 2020, 1, "A", "C", 90, 60), (3, 2020, 2, "A", "D", 1, 2)])).collect()}
    assert got[2, "home"] == 1500 and got[3, "home"] == 1532 and got[3, "away"] == 1500


def test_odds_agree_with_every_possible_end_of_the_season(spark):
    matches = [(1, 2020, 1, "A", "B", 90, 60), (2, 2020, 1, "C", "D", 70, 70), (3, 2020, 2, "A", "C", 80, 50),
               (4, 2020, 3, "B", "A", None, None), (5, 2020, 3, "D", "C", None, None), (6, 2020, 4, "A", "D", None, None),
               (7, 2020, 4, "B", "E", None, None), (8, 2019, 1, "A", "B", 50, 60)]       # the season of 2019 is over
    out = elo.ladder_position_odds(feed(spark, matches)).collect()
    got = {(r["team"], r["position"]): r["chance"] for r in out}
    assert {r["year"] for r in out} == {2020} and len(got) == 25

    ratings = {(r["id"], r["side"]): r["rating_before"] for r in elo.team_elo_ratings(feed(spark, matches)).collect()}
    percentage = {"A": 170 / 110, "B": 60 / 90, "C": 120 / 150, "D": 1.0, "E": -1.0}     # E has none: last
    expected = dict.fromkeys(got, 0.0)
    open_matches = [m for m in matches if m[5] is None]
    for home_wins in itertools.product([True, False], repeat=4):
        wins, chance = {"A": 2.0, "B": 0.0, "C": 0.5, "D": 0.5, "E": 0.0}, 1.0
        for (i, _, _, home, away, *_), won in zip(open_matches, home_wins):
            p = 1 / (1 + 10 ** ((ratings[i, "away"] - ratings[i, "home"]) / 400))
            chance *= p if won else 1 - p
            wins[home if won else away] += 1
        for position, team in enumerate(sorted(wins, key=lambda t: (-wins[t], -percentage[t], t)), 1):
            expected[team, position] += chance
    assert max(abs(got[k] - expected[k]) for k in got) < 0.01
    for who in "ABCDE":
        assert sum(got[who, p] for p in range(1, 6)) == pytest.approx(1)
    for p in range(1, 6):
        assert sum(got[who, p] for who in "ABCDE") == pytest.approx(1)


def test_no_open_match_gives_no_odds(spark):
    assert elo.ladder_position_odds(feed(spark, [(1, 2020, 1, "A", "B", 90, 60)])).count() == 0
