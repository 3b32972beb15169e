"""Player impact against a direct solution; line-ups, match context and player checks by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from matchform.functions.metrics import METRICS
from matchform.plans import context, impact, lineups, player_checks
from matchform.sources import schemas


def players(spark, rows):
    """Player rows of an invented league from dicts of their fields; ``player_id`` and ``round`` are short forms."""
    out = []
    for given in rows:
        row = {f.name: None for f in schemas.PLAYER_MATCH_STATS.fields} | {
            "comp_id": 1, "year": 2020, "providerId": "M", "teamStatus": "home", "team": {"name": "A"}}
        row |= {k: v for k, v in given.items() if k not in ("player_id", "round")}
        row["player"] = {"playerId": given.get("player_id")}
        row["round"] = {"name": None, "roundNumber": given.get("round", 1)}
        out.append(row)
    return spark.createDataFrame(out, schemas.PLAYER_MATCH_STATS)


def results(spark, rows):
    """Results from (provider id, round, home, away, home points, away points, weather, temperature)."""
    return spark.createDataFrame([(p, 1, 2020, r, "Park", h, a, hp, ap, None, w, t, dt.datetime(2020, 1, 1))
                                  for p, r, h, a, hp, ap, w, t in rows], schemas.RESULTS_FEED)


def test_impact_is_the_ridge_solution(spark):
    rng = np.random.default_rng(3)
    names = [f"p{i}" for i in range(14)]
    rows, scores, x, y = [], [], [], []
    for m in range(40):
        fielded = rng.choice(14, 8, replace=False)
        line = np.zeros(14)
        for k, i in enumerate(fielded):
            line[i] += 1 if k < 4 else -1
            rows.append({"providerId": f"M{m}", "player_id": names[i], "teamStatus": "home" if k < 4 else "away"})
        if m == 0:                                                  # listed on both sides
            line[fielded[0]] -= 1
            rows.append({"providerId": "M0", "player_id": names[fielded[0]], "teamStatus": "away"})
        scores.append((f"M{m}", 1, "A", "B", int(rng.integers(40, 120)), int(rng.integers(40, 120)), None, None))
        x.append(line)
        y.append(scores[-1][4] - scores[-1][5])
    scores += [("M40", 1, "A", "B", 500, 0, None, None), ("M41", 1, "A", "B", None, 3, None, None)]
    rows += [{"providerId": "M40", "player_id": "p1"}, {"providerId": "M41", "player_id": "p1"},      # one side only; no score
             {"providerId": "M1", "player_id": None}, {"providerId": "M1", "player_id": "p2", "teamStatus": None}]
    out = impact.player_impact_ratings(players(spark, rows + rows[:5]), results(spark, scores + scores[:3]), penalty=2.0).collect()

    full = np.c_[np.array(x), np.ones(40)]
    exact = np.linalg.solve(full.T @ full + 2.0 * np.diag([1.0] * 14 + [0.0]), full.T @ np.array(y, dtype=float))
    got = {r["player_id"]: r for r in out}
    assert set(got) == set(names)
    for i, name in enumerate(names):
        assert got[name]["rating"] == pytest.approx(exact[i], abs=1e-3)
        assert got[name]["home_advantage"] == pytest.approx(exact[14], abs=1e-3)
        assert got[name]["matches"] == sum(1 for m, line in enumerate(x) if line[i]) + (m0_both(rows, name))


def m0_both(rows, name):
    """1 for the player on both sides of the first match, whose line adds up to 0 there."""
    return int(len({r["teamStatus"] for r in rows if r["providerId"] == "M0" and r["player_id"] == name}) == 2)


def test_lineups_use_each_players_own_past(spark):
    raw = players(spark, [
        {"player_id": "x", "round": 1, "goals": 2, "kicks": None}, {"player_id": "y", "round": 1, "goals": 4, "kicks": 9},
        {"player_id": "x", "round": 2, "goals": 6, "team": {"name": "B"}}, {"player_id": "y", "round": 2, "goals": None},
        {"player_id": "x", "round": 3, "goals": 9, "goalAccuracy": float("nan")},
        {"player_id": "y", "round": 3, "goals": 9}, {"player_id": "z", "round": 3, "goals": 9},
        {"player_id": "z", "round": 3, "goals": 8},                                        # a second, differing row
        {"player_id": "x", "round": 1, "year": 2021, "goals": 1},
        {"player_id": None, "round": 3, "goals": 5}, {"player_id": "w", "round": 3, "teamStatus": None}])
    aliases = spark.createDataFrame([(1, 1, "B", "Bears", "club")], schemas.TEAM_ALIASES)
    got = {(r["year"], r["round"], r["team"]): r for r in lineups.lineup_form(raw.union(raw.limit(3)), aliases).collect()}
    assert set(got) == {(2020, 1, "A"), (2020, 2, "A"), (2020, 2, "Bears"), (2020, 3, "A"), (2021, 1, "A")}
    first = got[2020, 1, "A"]
    assert (first["players"], first["newcomers"]) == (2, 2) and set(first["lineup"]) == {m.leaf for m in METRICS}
    assert set(first["lineup"].values()) == {None}
    assert got[2020, 2, "Bears"]["lineup"]["goals"] == 2                                   # x took its record along
    third = got[2020, 3, "A"]
    assert (third["players"], third["newcomers"]) == (3, 1)
    assert third["lineup"]["goals"] == 4                                                   # x: (2 + 6) / 2, y: 4, z has none
    assert third["lineup"]["kicks"] == 9                                                   # only y has an earlier value
    assert got[2021, 1, "A"]["lineup"]["goals"] == pytest.approx(17 / 3)
    assert got[2021, 1, "A"]["lineup"]["goalAccuracy"] is None                             # NaN counts as missing


def test_rest_days_and_weather(spark):
    rows = []
    for i, rnd, when, home, away in [(1, 1, "2020-03-01 12:00:00", "A", "B"), (2, 2, "2020-03-08 12:00:00", "B", "C"),
                                     (3, 2, "2020-03-08 18:00:00", "A", "B"), (4, 3, "TBC", "A", "C"), (5, 4, "2020-03-10", "C", "A")]:
        row = dict.fromkeys(schemas.FIXTURE_COLUMNS) | {"id": i, "comp_id": 1, "year": 2020, "round": rnd, "localtime": when,
                                                        "hteam": home, "ateam": away}
        rows.append(tuple(row.values()))
    aliases = spark.createDataFrame([(1, 1, "Bees", "B", "club")], schemas.TEAM_ALIASES)
    weather = results(spark, [("P2", 1, "A", "Bees", 1, 2, "RAIN", 9.0), ("P1", 1, "A", "B", 1, 2, "  Sunny ", None),
                              ("P3", 2, "A", "Bees", 1, 2, "  ", 20.5)])
    got = {r["id"]: r[7:] for r in context.match_context(spark.createDataFrame(rows, schemas.FIXTURE_FEED), weather, aliases).collect()}
    assert got[1] == (None, None, "sunny", None)               # the first of two results, by provider id
    assert got[2] == (7, None, None, None)
    assert got[3] == (7, 7, None, 20.5)                        # the other match of the same day doesn't count
    assert got[4] == (None, None, None, None)                  # no date
    assert got[5] == (2, 2, None, None)


def test_every_reason_is_found_and_stored_once(spark):
    team = lambda name: {"team": {"name": name}}
    sound = {"player_id": "ok", "disposals": 5, "kicks": 2, "handballs": 3, "home": team("A"), "away": team("B")}
    rows = [sound, sound,                                                                  # an exact repeat is no conflict
            {"player_id": None}, {"player_id": "s", "teamStatus": "bench"}, {"player_id": "t", "teamStatus": None},
            {"player_id": "u", "home": team("B")}, {"player_id": "v", "teamStatus": "away", "home": team("B"), "away": team("A")},
            {"player_id": "c", "goals": 1}, {"player_id": "c", "goals": 2}, {"player_id": "c", "goals": 2},
            {"player_id": "d", "disposals": 6, "kicks": 2, "handballs": 3}, {"player_id": "e", "disposals": 6, "kicks": None, "handballs": 3},
            {"player_id": "n", "goalAccuracy": float("nan")}, {"player_id": "n", "goalAccuracy": float("nan")}]
    failing = player_checks.failing_player_rows(players(spark, rows)).cache()
    assert failing.count() == 7                                 # both differing rows of c, once each
    got = {(r["player_id"], r["reason"]): r["rows"] for r in player_checks.invalid_player_rows(failing).collect()}
    assert got == {(None, "missing_player"): 1, ("s", "missing_side"): 1, ("t", "missing_side"): 1, ("u", "wrong_team"): 1,
                   ("c", "conflicting_rows"): 2, ("d", "disposals_mismatch"): 1}
