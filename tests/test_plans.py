"""Physical plan checks: Spark-native operators, pruning and the intended exchanges."""

from __future__ import annotations

import pytest

from matchform.plans import features, fixtures, form, players, standings
from matchform.sources.readers import Feeds

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def feeds(spark, sf001):
    return Feeds(spark, sf001)


def test_main_jobs_run_without_python(spark, feeds):
    f = feeds
    jobs = [
        fixtures.clean_fixtures(fixtures.current_fixture(f.fixture_feed()), f.venues()),
        players.team_match_totals(f.player_match_stats(), f.team_aliases()),
        form.team_form(f.player_match_stats(), f.team_aliases()),
        features.match_features(f.fixture_feed(), f.venues(), f.player_match_stats(), f.team_aliases()),
        standings.season_ladder(f.fixture_feed()),
    ]
    for df in jobs:
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), text[:400]


def test_current_version_limits_before_the_shuffle(feeds):
    text = plan_text(fixtures.current_fixture(feeds.fixture_feed()))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_team_totals_prune_and_broadcast_the_alias_lookup(feeds):
    df = players.team_match_totals(feeds.player_match_stats(), feeds.team_aliases())
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(teamStatus)]" in scan


def test_team_form_sorts_once_for_all_window_columns(feeds):
    df = form.team_form(feeds.player_match_stats(), feeds.team_aliases())
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert text.count("Window [") == 1


def test_season_filter_reaches_the_scan(spark, feeds):
    df = standings.season_ladder(feeds.fixture_feed().where("year = 2024"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2024)" in text


def test_side_tables_are_computed_once_for_both_halves(feeds):
    df = features.match_features(feeds.fixture_feed(), feeds.venues(), feeds.player_match_stats(),
                                 feeds.team_aliases())
    assert "player_match_stats" not in plan_text(df)      # read from the materialised side table


def test_top_goal_kickers_limit_each_task_before_the_shuffle(feeds):
    text = plan_text(players.leading_goal_kickers(feeds.player_match_stats()))
    assert "WindowGroupLimit" in text and "Partial" in text
