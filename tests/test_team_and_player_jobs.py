"""Hand-worked goals of the small league in the team, player and upcoming-match jobs."""

from __future__ import annotations

import os

import pytest

from matchform.plans import features, form, players
from matchform.sources.readers import Feeds
from tests.league import write_league


@pytest.fixture(scope="module")
def league(spark, scratch):
    return write_league(spark, os.path.join(scratch, "league_for_jobs"))


def goals(df, column, *keys):
    return {tuple(r[k] for k in keys): r[column] and r[column]["goals"] for r in df.collect()}


def test_clean_player_rows_are_distinct_and_carry_canonical_names(spark, league):
    f = Feeds(spark, league)
    raw = f.player_match_stats()
    rows = players.clean_player_stats(raw.unionByName(raw), f.team_aliases()).collect()
    assert len(rows) == 20
    assert {r["team"] for r in rows} == {"Richmond", "Geelong", "Western Bulldogs", "Adelaide", "Melbourne"}
    assert {r["full_name"] for r in rows} == {"Pat P0", "Pat P1"}
    assert sorted(r["metrics"]["goals"] for r in rows if r["team"] == "Adelaide") == [1, 2]


def test_recent_form_needs_three_earlier_matches(spark, league):
    got = goals(form.team_recent_form_job(spark, league), "last3", "team", "round")
    assert len(got) == 10
    assert {k: v for k, v in got.items() if v is not None} == {("Richmond", 5): 9.0}     # (8 + 10 + 9) / 3


def test_season_averages_skip_unknown_totals(spark, league):
    got = goals(form.team_season_averages_job(spark, league), "season", "team", "matches")
    assert got == {("Richmond", 4): 9.5, ("Geelong", 3): 10.0, ("Western Bulldogs", 1): 11.0,
                   ("Adelaide", 1): 3.0, ("Melbourne", 1): 2.0}


def test_player_means_of_home_teams(spark, league):
    got = goals(players.team_player_means_job(spark, league), "means", "team", "round")
    assert got == {("Richmond", 1): 4.0, ("Geelong", 2): None, ("Richmond", 4): 4.5, ("Geelong", 5): 6.0,
                   ("Adelaide", 7): 1.5}


def test_match_averages_sum_goals_and_average_marks(spark, league):
    out = features.match_player_averages_job(spark, league)
    assert goals(out, "ht_stats", "ateam", "round", "id") == {
        ("Geelong", 1, 1): 8, ("Richmond", 2, 2): None, ("Western Bulldogs", 4, 3): 9,
        ("Richmond", 5, 4): 12, ("Melbourne", 7, None): None}
    assert goals(out, "at_stats", "round") == {(1,): 8, (2,): 10, (4,): 11, (5,): 11, (7,): 2}
    assert {(r["at_stats"]["behinds"], r["at_stats"]["marks"]) for r in out.collect()} == {(2.0, 1.0)}


def test_upcoming_match_carries_the_form_of_both_teams(spark, league):
    [row] = form.upcoming_match_features_job(spark, league).collect()
    assert (row["id"], row["hteam"], row["ateam"]) == (5, "Western Bulldogs", "Geelong")
    assert (row["ht_prev"]["goals"], row["ht_cum"]["goals"]) == (11, 5.5)                # (0 + 11) / 2
    assert (row["at_prev"]["goals"], row["at_cum"]["goals"]) == (12, 5.0)                # (0 + 8 + 0 + 12) / 4
