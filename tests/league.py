"""A small league, written as feed files, for hand-worked expectations.

Grounds and teams carry real names; players, matches, scores and statistics are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from matchform.functions.metrics import METRICS
from matchform.sources import schemas

VENUES = [("M.C.G.", "VIC", 100000, 1853), ("Kardinia Park", "VIC", 40000, 1941),
          ("Adelaide Oval", "SA", 53000, 1871), ("Gabba", "QLD", 42000, 1895)]

ALIASES = [(1, 10, "Geelong Cats", "Geelong", "club"), (1, 11, "Kuwarna", "Adelaide", "heritage"),
           (1, 12, "Narrm", "Melbourne", "heritage"), (1, 13, "Footscray", "Western Bulldogs", "former")]

# (id, round, localtime, venue, hteam, ateam, hscore, ascore, hgoals, agoals)
FIXTURES = [
    (1, 1, "2023-03-16 19:20:00", "M.C.G.", "Richmond", "Geelong", 58, 58, 8, 8),
    (2, 2, "2023-03-25 13:45:00", "Kardinia Park", "Geelong", "Richmond", 90, 70, 13, 10),
    (3, 4, "2023-04-08 16:35:00", "Unknown Park", "Richmond", "Western Bulldogs", 60, 75, 9, 11),
    (4, 5, "2023-04-15 19:25:00", "Adelaide Oval", "Geelong", "Richmond", 80, 81, 12, 11),
    (5, 6, "2023-04-22 13:10:00", "Gabba", "Western Bulldogs", "Geelong", None, None, None, None),
]

# (round, team as delivered, side, goals of the two players)
PLAYERS = [
    (1, "Richmond", "home", (3, 5)), (1, "Geelong Cats", "away", (4, 4)),
    (2, "Geelong Cats", "home", (6, None)), (2, "Richmond", "away", (7, 3)),
    (4, "Richmond", "home", (4, 5)), (4, "Footscray", "away", (6, 5)),
    (5, "Geelong Cats", "home", (7, 5)), (5, "Richmond", "away", (9, 2)),
    (7, "Kuwarna", "home", (2, 1)), (7, "Narrm", "away", (1, 1)),
]


def fixture_rows():
    out = []
    for fid, rnd, lt, venue, h, a, hs, as_, hg, ag in FIXTURES:
        played = hs is not None
        hb = None if hs is None else hs - 6 * hg
        ab = None if as_ is None else as_ - 6 * ag
        out.append((fid, 1, 2023, rnd, f"Round {rnd}", lt, "+10:00", venue, h, a, 100 + fid,
                    200 + fid, hg, hb, hs, ag, ab, as_, 100 if played else 0, 0, 0,
                    dt.datetime(2023, 5, 1, 12, 0, 0)))
    return out


def player_rows():
    out = []
    for rnd, team, side, goals in PLAYERS:
        for k, g in enumerate(goals):
            row = {f.name: None for f in schemas.PLAYER_MATCH_STATS.fields}
            row.update(providerId=f"M{rnd}", comp_id=1, year=2023, teamStatus=side,
                       round={"name": f"Round {rnd}", "roundNumber": rnd},
                       team={"name": team}, teamId=team,
                       player={"playerId": f"{team}-{k}", "givenName": "Pat", "surname": f"P{k}",
                               "jumperNumber": k, "captain": False, "photoURL": None,
                               "position": "MID"})
            flat = {m.leaf: (float(1) if m.kind == "double" else 1) for m in METRICS
                    if m.parent is None}
            row.update(flat)
            row["goals"] = g
            for parent in ("clearances", "extendedStats"):
                row[parent] = {m.leaf: (1.0 if m.kind == "double" else 1) for m in METRICS
                               if m.parent == parent}
            out.append(row)
    return out


def write_league(spark: SparkSession, folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    tables = {
        "fixture_feed": spark.createDataFrame(fixture_rows(), schemas.FIXTURE_FEED),
        "player_match_stats": spark.createDataFrame(player_rows(), schemas.PLAYER_MATCH_STATS),
        "team_aliases": spark.createDataFrame(ALIASES, schemas.TEAM_ALIASES),
        "venues": spark.createDataFrame(VENUES, schemas.VENUES),
        "results_feed": spark.createDataFrame([], schemas.RESULTS_FEED),
    }
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
