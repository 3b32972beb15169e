"""Details of the feature and player tables that reference statements don't settle."""

from __future__ import annotations

import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from matchform.functions.metrics import METRICS
from matchform.plans import features, players, profile, rolling
from matchform.sources import schemas
from matchform.sources.readers import Feeds
from matchform.sources.storage import table_path
from tests.league import write_league


@pytest.fixture(scope="module")
def league(spark, scratch):
    return write_league(spark, os.path.join(scratch, "league_for_details"))


def test_the_summary_covers_every_numeric_column(spark, league):
    out = {r["column"]: r for r in profile.feature_summary_job(spark, league).collect()}
    assert len(out) == 255
    assert {"comp_id", "year", "round", "id", "hdiff", "ht_prev.goals", "at_cum.kickinsPlayon"} <= set(out)
    rows = features.match_features_job(spark, league).collect()
    for column, of in (("ht_prev.goals", "ht_prev"), ("at_cum.goals", "at_cum")):
        values = [r[of]["goals"] for r in rows if r[of] is not None and r[of]["goals"] is not None]
        assert out[column]["mean"] == pytest.approx(sum(values) / len(values))
        assert (out[column]["min"], out[column]["max"], out[column]["missing"]) == (min(values), max(values), len(rows) - len(values))


def test_metric_names_with_numbers():
    names = {m.leaf: m.snake for m in METRICS}
    assert len(set(names.values())) == 61
    assert [names[x] for x in ("inside50s", "marksInside50", "tacklesInside50", "rebound50s", "f50GroundBallGets")] == [
        "inside_50s", "marks_inside_50", "tackles_inside_50", "rebound_50s", "f50_ground_ball_gets"]
    assert [names[x] for x in ("centreClearances", "kickinsPlayon", "timeOnGroundPercentage")] == [
        "centre_clearances", "kickins_playon", "time_on_ground_percentage"]


def test_a_team_that_meets_itself_is_at_home_first(spark):
    rows = [dict.fromkeys(schemas.FIXTURE_COLUMNS) | {"id": i, "comp_id": 1, "year": 2020, "localtime": f"2020-01-0{i}", "hteam": "A",
                                                      "ateam": "A", "hgoals": 10 * i, "agoals": i} for i in (1, 2)]
    feed = spark.createDataFrame([tuple(r.values()) for r in rows], schemas.FIXTURE_FEED)
    got = {(r["id"], r["side"]): r["avg_goals"] for r in rolling.rolling_team_goals(feed).collect()}
    assert got == {(1, "home"): None, (1, "away"): None, (2, "home"): pytest.approx(31 / 3), (2, "away"): pytest.approx(23 / 3)}


def test_player_values_stay_as_delivered(spark, league):
    f = Feeds(spark, league)
    raw = f.player_match_stats().withColumn("metresGained", F.lit(-0.0)).withColumn("goalAccuracy", F.lit(float("nan")))
    out = players.clean_player_stats(raw.union(raw), f.team_aliases())
    assert out.count() == raw.count()
    first = out.first()["metrics"]
    assert math.copysign(1, first["metresGained"]) == -1 and math.isnan(first["goalAccuracy"])


def test_only_needed_player_fields_leave_the_scan(spark, league):
    f = Feeds(spark, league)
    plan = players.clean_player_stats(f.player_match_stats(), f.team_aliases())._jdf.queryExecution().optimizedPlan().toString()
    carried = plan[plan.index("Aggregate ["):].splitlines()[0]
    assert "photoURL" not in carried and "utcStartTime" not in carried


def test_a_season_gone_from_the_feeds_leaves_no_exported_rows(spark, scratch, league):
    folder = os.path.join(scratch, "shrinking_league")
    f = Feeds(spark, league)
    tables = {"fixture_feed": f.fixture_feed(), "player_match_stats": f.player_match_stats(), "team_aliases": f.team_aliases(), "venues": f.venues()}

    def build(years):
        for name, df in tables.items():
            if "year" in df.columns:
                df = df.drop("year").crossJoin(spark.createDataFrame([(y,) for y in years], "year int")).select(*df.columns)
            df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        features.season_feature_build(spark, folder, 2020, 2022)
        stored = table_path(spark, folder, "build/match_features_csv").removeprefix("file:")
        lines = {y: sum(len(open(p).readlines()) - 1 for p in glob.glob(f"{stored}/season={y}/*.csv") if os.path.getsize(p)) for y in range(2020, 2023)}
        return {y for y, n in lines.items() if n > 0}

    assert build([2021, 2022]) == {2021, 2022}
    assert build([2022]) == {2022}
