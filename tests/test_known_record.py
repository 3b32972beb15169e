"""Records at kick-off and ground familiarity on an invented season whose results arrive late and change."""

from __future__ import annotations

import datetime as dt

from matchform.plans import grounds, known_record
from matchform.sources import schemas


def feed(spark, *versions):
    """Versions from (id, round, kick-off day in March, home, away, scores or None, delivery as (day, hour))."""
    rows = []
    for i, rnd, day, home, away, scores, (delivered, hour), *more in versions:
        row = dict.fromkeys(schemas.FIXTURE_COLUMNS) | {
            "id": i, "comp_id": 1, "year": 2020, "round": rnd, "hteam": home, "ateam": away, "is_final": 0,
            "localtime": day and f"2020-03-{day:02} 12:00:00", "complete": 100 if scores else 0,
            "hscore": scores and scores[0], "ascore": scores and scores[1], "updated": dt.datetime(2020, 3, delivered, hour)}
        rows.append(tuple((row | (more[0] if more else {})).values()))
    return spark.createDataFrame(rows, schemas.FIXTURE_FEED)


def test_only_what_was_delivered_before_kickoff_counts(spark):
    table = feed(
        spark, (1, 1, 1, "A", "B", None, (1, 0)), (1, 1, 1, "A", "B", (90, 80), (2, 0)), (1, 1, 1, "A", "B", (70, 80), (9, 0)),    # corrected later
        (2, 2, 8, "A", "C", (50, 50), (8, 12)),                   # delivered at the very kick-off of match 3
        (3, 2, 8, "B", "A", None, (1, 0)), (4, 3, 15, "A", "B", None, (1, 0)), (5, 3, None, "A", "B", None, (1, 0)),
        (6, 4, 20, "A", "B", (1, 0), (3, 0)))                     # claims a result before its own kick-off
    got = {(r["id"], r["team"]): r[7:] for r in known_record.record_at_kickoff(table.union(table.limit(3))).collect()}
    assert got[1, "A"] == (0, 0, 0, 0, 0, 0)
    assert got[3, "A"] == (2, 2, 0, 0, 91, 80)                    # match 1 as first delivered, and the early claim of match 6
    assert got[4, "A"] == (3, 1, 1, 1, 121, 130)                  # now with the correction and match 2
    assert got[4, "B"] == (2, 1, 0, 1, 80, 71)
    assert got[5, "A"] == (None,) * 6
    assert got[6, "A"] == (2, 0, 1, 1, 120, 130)                  # without itself


def test_visits_and_travel(spark):
    at = lambda venue: {"venue": venue}
    table = feed(
        spark, (1, 1, 1, "A", "B", (1, 0), (2, 0), at("North Park")), (2, 2, 2, "A", "B", (1, 0), (3, 0), at(" NORTH park ")),
        (3, 2, 2, "B", "C", (1, 0), (3, 0), at("O’Hara Oval")), (4, 3, 3, "B", "A", None, (3, 0), at("o'hara oval")),
        (5, 4, 4, "A", "A", (1, 1), (5, 0), at("North Park")), (6, 5, 5, "A", "B", None, (5, 0), at("North Park")),
        (7, 5, 5, "C", "A", None, (5, 0), at(None)))
    venues = spark.createDataFrame([("North Park", "N", 1, 1900), ("O'Hara Oval", "S", 1, 1900)], schemas.VENUES)
    got = {r["id"]: r[6:] for r in grounds.ground_familiarity(table, venues).collect()}
    assert got[1] == ("north park", "N", 0, 0, False, True)
    assert got[2] == ("north park", "N", 1, 1, False, True)
    assert got[4] == ("o'hara oval", "S", 1, 0, False, True)
    assert got[6] == ("north park", "N", 3, 2, False, True)       # the match of A against itself counts once
    assert got[7] == (None, None, None, None, None, None)
