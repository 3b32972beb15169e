"""Rolling goal averages per team from the raw (current) fixture.

Each match gives a home and an away team row with that side's goals and
the match date (first ten characters of the kick-off text). Rows of a team
season are ordered by date (missing last), then match id, then side (home first).
Averages are null unless the whole frame exists and holds no missing goals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.operators import windows as W
from matchform.plans.fixtures import CURRENT_FIXTURE_SQL, current_fixture, team_rows
from matchform.sources.readers import Feeds

OUT = ("comp_id", "year", "team", "id", "date", "side", "goals")


def team_goal_rows(feed: DataFrame) -> DataFrame:
    rows = team_rows(current_fixture(feed))
    return rows.select("comp_id", "year", "team", "id", C.match_date("localtime").alias("date"),
                       "side", F.col("goals_for").alias("goals"))


def _order():
    return [F.col("date").asc_nulls_last(), F.col("id"), F.col("side").desc()]


def rolling_team_goals(feed: DataFrame, span: int = 3) -> DataFrame:
    """Mean goals over the current match and the two before it (includes the current match)."""
    w = W.spec(["comp_id", "year", "team"], _order())
    return team_goal_rows(feed).select(
        *OUT, W.full_frame_mean("goals", w, -(span - 1), 0).alias("avg_goals"))


def rolling_home_goals(feed: DataFrame, span: int = 3) -> DataFrame:
    """As ``rolling_team_goals`` but separately over a team's home and its away matches."""
    w = W.spec(["comp_id", "year", "team", "side"], _order())
    return team_goal_rows(feed).select(
        *OUT, W.full_frame_mean("goals", w, -(span - 1), 0).alias("avg_goals"))


def lagged_rolling_goals(feed: DataFrame, span: int = 3) -> DataFrame:
    """Mean goals over the three previous matches, never the current one: a pre-match feature."""
    w = W.spec(["comp_id", "year", "team"], _order())
    return team_goal_rows(feed).select(
        *OUT, W.full_frame_mean("goals", w, -span, -1).alias("prior_avg_goals"))


def rolling_team_goals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_team_goals(Feeds(spark, data_dir).fixture_feed())


def rolling_home_goals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_home_goals(Feeds(spark, data_dir).fixture_feed())


def lagged_rolling_goals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lagged_rolling_goals(Feeds(spark, data_dir).fixture_feed())


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the feeds, stating what the jobs
# above return; the tests compare each job with its statement.

TEAM_GOAL_ROWS_SQL = f"""
WITH c AS ({CURRENT_FIXTURE_SQL}),
r AS (SELECT comp_id, year, hteam AS team, id, localtime, 'home' AS side, hgoals AS goals FROM c
      UNION ALL
      SELECT comp_id, year, ateam, id, localtime, 'away', agoals FROM c)
SELECT comp_id, year, team, id,
  CASE WHEN regexp_full_match(substr(localtime, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
       THEN try_cast(substr(localtime, 1, 10) AS DATE) END AS date, side, goals
FROM r
"""


def _rolling_sql(partition: str, frame: str, width: int, name: str) -> str:
    w = f"(PARTITION BY {partition} ORDER BY date ASC NULLS LAST, id, side DESC ROWS BETWEEN {frame})"
    return f"""
SELECT comp_id, year, team, id, date, side, goals,
  CASE WHEN count(goals) OVER {w} = {width} THEN avg(goals) OVER {w} END AS {name}
FROM ({TEAM_GOAL_ROWS_SQL})
"""


ROLLING_TEAM_GOALS_SQL = _rolling_sql("comp_id, year, team", "2 PRECEDING AND CURRENT ROW", 3,
                                      "avg_goals")
ROLLING_HOME_GOALS_SQL = _rolling_sql("comp_id, year, team, side", "2 PRECEDING AND CURRENT ROW",
                                      3, "avg_goals")
LAGGED_ROLLING_GOALS_SQL = _rolling_sql("comp_id, year, team", "3 PRECEDING AND 1 PRECEDING", 3,
                                        "prior_avg_goals")
