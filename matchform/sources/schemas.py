"""Declared schemas of the delivered feeds.

Reading with a declared schema means no inference pass over the files, a
stable column order, and a clear failure when a feed changes type. Older
seasons that lack a struct (``clearances`` before 2004, ``extendedStats``
before 2012) still read: the missing field comes back null.
"""

from __future__ import annotations

from pyspark.sql import types as T

from matchform.functions.metrics import METRICS

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


FIXTURE_FEED = T.StructType([
    _f("id", L), _f("comp_id", L), _f("year", I), _f("round", I), _f("roundname", S),
    _f("localtime", S), _f("tz", S), _f("venue", S), _f("hteam", S), _f("ateam", S),
    _f("hteamid", L), _f("ateamid", L), _f("hgoals", L), _f("hbehinds", L), _f("hscore", L),
    _f("agoals", L), _f("abehinds", L), _f("ascore", L), _f("complete", I),
    _f("is_final", I), _f("is_grand_final", I), _f("updated", T.TimestampNTZType()),
])

FIXTURE_COLUMNS = tuple(f.name for f in FIXTURE_FEED.fields)


def _metric_type(kind: str) -> T.DataType:
    return L if kind == "long" else D


def _struct_of(parent: str) -> T.StructType:
    return T.StructType([_f(m.leaf, _metric_type(m.kind)) for m in METRICS if m.parent == parent])


_TEAM = T.StructType([_f("team", T.StructType([
    _f("name", S), _f("club", T.StructType([_f("name", S)])),
]))])

PLAYER_FIELDS = T.StructType([
    _f("playerId", S), _f("givenName", S), _f("surname", S), _f("jumperNumber", I),
    _f("captain", B), _f("photoURL", S), _f("position", S),
])

# The seven fields the provider always leaves empty.
EMPTY_PLAYER_COLUMNS = (
    "gamesPlayed", "superGoals", "ranking", "lastUpdated",
    "goalEfficiency", "shotEfficiency", "interchangeCounts",
)

PLAYER_MATCH_STATS = T.StructType(
    [
        _f("providerId", S), _f("utcStartTime", S), _f("status", S), _f("comp_id", L),
        _f("year", I), _f("compSeason", T.StructType([_f("shortName", S)])),
        _f("round", T.StructType([_f("name", S), _f("roundNumber", I)])),
        _f("venue", T.StructType([_f("name", S)])),
        _f("home", _TEAM), _f("away", _TEAM), _f("teamId", S),
        _f("team", T.StructType([_f("name", S)])), _f("teamStatus", S),
        _f("player", PLAYER_FIELDS),
    ]
    + [_f(m.leaf, _metric_type(m.kind)) for m in METRICS if m.parent is None]
    + [_f("clearances", _struct_of("clearances")), _f("extendedStats", _struct_of("extendedStats"))]
    + [
        _f("gamesPlayed", L), _f("superGoals", L), _f("ranking", S), _f("lastUpdated", S),
        _f("goalEfficiency", D), _f("shotEfficiency", D), _f("interchangeCounts", S),
    ]
)

RESULTS_FEED = T.StructType([
    _f("providerId", S), _f("comp_id", L), _f("year", I), _f("round", I), _f("venue_name", S),
    _f("home_team", S), _f("away_team", S), _f("home_points", L), _f("away_points", L),
    _f("attendance", L), _f("weather", S), _f("temperature", D),
    _f("recorded_at", T.TimestampNTZType()),
])

TEAM_ALIASES = T.StructType([
    _f("comp_id", L), _f("team_id", L), _f("alias", S), _f("team", S), _f("kind", S),
])

VENUES = T.StructType([_f("venue", S), _f("region", S), _f("capacity", L), _f("opened", I)])

METRICS_MAP = T.MapType(S, D, True)
