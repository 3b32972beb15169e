"""Player-statistics jobs: flattening, cleaning, and roll-ups of players to teams.

The statistics feed is the largest table (one row per player per match).
Every job here scans it once with column pruning, removes exact repeats
with a hash aggregate that shuffles only the needed values plus a row
digest, joins the alias table for team names, and aggregates with partial (map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.functions.metrics import BASIC_LEAVES, BY_LEAF, METRICS, MIXED_SUMMED, Metric
from matchform.operators.dedup import content_digest, distinct_rows, one_per_digest
from matchform.sources.readers import Feeds
from matchform.sources.storage import store_and_reload, table_path

TEAM_KEYS = ("comp_id", "year", "round", "team", "side")

# Top-level fields holding metric values: the flat metrics and the two metric structs.
METRIC_FIELDS = tuple(m.leaf for m in METRICS if m.parent is None) + ("clearances", "extendedStats")


# ---------------------------------------------------------------- flattening


def metrics_map(raw_values: bool = True) -> Column:
    """The 61 metrics of a delivered row as one ``map<string,double>`` keyed by leaf name.

    With ``raw_values`` the values are unchanged (NaN stays NaN); a null
    enclosing struct gives null values.
    """
    values = [m.column() if raw_values else C.nan_to_null(m.column()) for m in METRICS]
    return F.map_from_arrays(F.lit(list(BY_LEAF)), F.array(*[v.cast("double") for v in values]))


FLAT_COLUMNS = (
    "provider_id", "utc_start_time", "status", "comp_id", "year", "comp_season", "round_name",
    "round", "venue", "hteam", "ateam", "home_team_name", "away_team_name", "team_id", "team",
    "side", "player_id", "given_name", "surname", "jumper_number", "captain", "photo_url",
    "position", "metrics",
)


def flat_fields() -> dict[str, Column]:
    """Every delivered field except the metrics, under snake_case names."""
    return {
        "provider_id": F.col("providerId"),
        "utc_start_time": F.col("utcStartTime"),
        "status": F.col("status"),
        "comp_id": F.col("comp_id"),
        "year": F.col("year"),
        "comp_season": F.col("compSeason.shortName"),
        "round_name": F.col("round.name"),
        "round": F.col("round.roundNumber"),
        "venue": F.col("venue.name"),
        "hteam": F.col("home.team.club.name"),
        "ateam": F.col("away.team.club.name"),
        "home_team_name": F.col("home.team.name"),
        "away_team_name": F.col("away.team.name"),
        "team_id": F.col("teamId"),
        "team": F.col("team.name"),
        "side": F.col("teamStatus"),
        "player_id": F.col("player.playerId"),
        "given_name": F.col("player.givenName"),
        "surname": F.col("player.surname"),
        "jumper_number": F.col("player.jumperNumber"),
        "captain": F.col("player.captain"),
        "photo_url": F.col("player.photoURL"),
        "position": F.col("player.position"),
    }


def flatten_player_stats(raw: DataFrame) -> DataFrame:
    """The nested delivery as 23 flat columns plus the ``metrics`` map; values unchanged."""
    return raw.select(*[c.alias(n) for n, c in flat_fields().items()], metrics_map().alias("metrics"))


# ---------------------------------------------------------------- team names


@dataclass(frozen=True)
class AliasLookup:
    """``(comp_id, alias) -> team`` as a join side."""

    table: DataFrame

    @classmethod
    def of(cls, team_aliases: DataFrame) -> "AliasLookup":
        t = team_aliases.select(
            F.col("comp_id").alias("_a_comp"), F.col("alias").alias("_a_alias"),
            F.col("team").alias("_a_team"),
        ).dropDuplicates(["_a_comp", "_a_alias"])
        return cls(t)

    def canonical(self, df: DataFrame, column: str, comp_col: str = "comp_id") -> DataFrame:
        """Replaces ``column`` by its team when it equals (exactly) an alias of the row's competition."""
        t = self.table
        joined = df.join(t, (df[comp_col] == t["_a_comp"]) & (df[column] == t["_a_alias"]), "left")
        return joined.withColumn(column, F.coalesce(F.col("_a_team"), F.col(column))).drop(
            "_a_comp", "_a_alias", "_a_team")

    def mapped(self, df: DataFrame, column: str, comp_col: str = "comp_id") -> DataFrame:
        """Adds ``team`` (canonical) and ``mapped`` (an alias row exists) for ``column``."""
        t = self.table
        joined = df.join(t, (df[comp_col] == t["_a_comp"]) & (df[column] == t["_a_alias"]), "left")
        return joined.withColumn("mapped", F.col("_a_team").isNotNull()).withColumn(
            "team", F.coalesce(F.col("_a_team"), F.col(column))).drop("_a_comp", "_a_alias", "_a_team")


# ---------------------------------------------------------------- cleaning


def clean_player_stats(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct player rows, flattened, with canonical team names, full name and metrics map.

    Repeats are told by a digest of all fields, so values stay exactly as delivered and the fields that
    the result lacks never leave the scan.
    """
    lookup = AliasLookup.of(aliases)
    df = one_per_digest(raw.select(
        content_digest(raw, raw.columns).alias("_digest"),
        F.col("providerId").alias("provider_id"), "comp_id", "year",
        F.col("round.roundNumber").alias("round"),
        F.col("home.team.club.name").alias("hteam"), F.col("away.team.club.name").alias("ateam"),
        F.col("team.name").alias("team"), F.col("teamStatus").alias("side"),
        F.col("player.playerId").alias("player_id"),
        C.full_name("player.givenName", "player.surname").alias("full_name"),
        F.col("player.position").alias("position"), F.col("player.captain").alias("captain"),
        F.array(*[m.column().cast("double") for m in METRICS]).alias("metrics"),
    ), "year", "provider_id").withColumn("metrics", F.map_from_arrays(F.lit(list(BY_LEAF)), "metrics"))
    for c in ("hteam", "ateam", "team"):
        df = lookup.canonical(df, c)
    return df.select("provider_id", "comp_id", "year", "round", "hteam", "ateam", "team", "side",
                     "player_id", "full_name", "position", "captain", "metrics")


def metric_value(metric: Metric, value: Column) -> Column:
    """The metric's value in its own type, with NaN turned into null."""
    return C.nan_to_null(value) if metric.kind == "double" else value.cast("long")


def player_rows(raw: DataFrame, aliases: DataFrame, leaves: Collection[str] = tuple(BY_LEAF)) -> DataFrame:
    """Distinct player rows with a side, keyed for team roll-ups, metrics as flat columns.

    Columns: ``comp_id, year, round, team`` (canonical), ``side``, then one
    column for each of the metrics ``leaves``, with NaN turned into null. The
    other fields only tell repeats apart and are not carried through joins.
    """
    rows = distinct_rows(raw.where(F.col("teamStatus").isNotNull()), {
        "comp_id": "comp_id", "year": "year", "round": "round.roundNumber",
        "team": "team.name", "side": "teamStatus",
        **{m.leaf: m.path for m in METRICS if m.leaf in leaves},
    }, together=TEAM_KEYS)
    rows = AliasLookup.of(aliases).canonical(rows, "team")
    return rows.select(*TEAM_KEYS, *[metric_value(m, F.col(m.leaf)).alias(m.leaf) for m in METRICS if m.leaf in leaves])


# ---------------------------------------------------------------- roll-ups

# A roll-up profile maps an output name to (metric leaf, "sum" | "mean").
Profile = Mapping[str, tuple[str, str]]

TOTALS: Profile = {m.leaf: (m.leaf, "mean" if m.averaged else "sum") for m in METRICS}
MIXED: Profile = {m.leaf: (m.leaf, "sum" if m.leaf in MIXED_SUMMED else "mean") for m in METRICS}
MEANS: Profile = {m.leaf: (m.leaf, "mean") for m in METRICS}
BASIC: Profile = {
    ("avg_time_on_ground" if leaf == "timeOnGroundPercentage" else BY_LEAF[leaf].totals_name):
        (leaf, "mean" if leaf == "timeOnGroundPercentage" else "sum")
    for leaf in BASIC_LEAVES
}


def roll_up(rows: DataFrame, profile: Profile, keys: Sequence[str] = TEAM_KEYS) -> DataFrame:
    """One row per group with strict sums and means: null when any input is null."""
    aggs = [
        (C.strict_sum(leaf) if how == "sum" else C.strict_mean(leaf)).alias(name)
        for name, (leaf, how) in profile.items()
    ]
    return rows.groupBy(*keys).agg(*aggs)


def team_totals(raw: DataFrame, aliases: DataFrame, profile: Profile = TOTALS) -> DataFrame:
    """Team roll-up per (comp_id, year, round, team, side) with flat metric columns."""
    return roll_up(player_rows(raw, aliases, {leaf for leaf, _ in profile.values()}), profile)


def team_totals_from_flat(flat: DataFrame, aliases: DataFrame, profile: Profile = TOTALS,
                          as_map: bool = False) -> DataFrame:
    """Team roll-up from already distinct flattened rows (the landed player table)."""
    rows = flat.where(F.col("side").isNotNull())
    rows = AliasLookup.of(aliases).canonical(rows, "team")
    # Maps usually hold the metrics in order; looking each one up by name takes far longer.
    found, leaves = F.col("metrics"), F.lit(list(BY_LEAF))
    values = F.when(F.map_keys(found) == leaves, F.map_values(found)).otherwise(
        F.transform(leaves, lambda leaf: found[leaf]))
    rows = rows.select(*TEAM_KEYS, values.alias("_values")).select(
        *TEAM_KEYS, *[metric_value(m, F.col("_values")[i]).alias(m.leaf) for i, m in enumerate(METRICS)])
    totals = roll_up(rows, profile)
    return as_metric_map(totals, list(profile), "totals", TEAM_KEYS) if as_map else totals


def as_metric_map(df: DataFrame, names: Sequence[str], map_name: str, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys, C.to_map({n: F.col(n) for n in names}).alias(map_name))


def team_match_totals(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    totals = team_totals(raw, aliases, TOTALS)
    return as_metric_map(totals, list(TOTALS), "totals", TEAM_KEYS)


def team_player_means(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per-player means of all 61 metrics for each home team and match."""
    rows = player_rows(raw, aliases).where(F.col("side") == "home")
    keys = ("comp_id", "year", "round", "team")
    return as_metric_map(roll_up(rows, MEANS, keys), list(MEANS), "means", keys)


# ---------------------------------------------------------------- per-player jobs


def player_identity_rows(raw: DataFrame, keep: Mapping[str, str], together: Sequence[str] = ()) -> DataFrame:
    """Distinct player rows with a non-null player id, projected to ``keep``."""
    known = raw.where(F.col("player.playerId").isNotNull())
    return distinct_rows(known, {"player_id": "player.playerId", **keep}, together)


def player_season_totals(raw: DataFrame) -> DataFrame:
    rows = player_identity_rows(raw, {
        "comp_id": "comp_id", "year": "year", "provider_id": "providerId",
        "goals": "goals", "behinds": "behinds", "disposals": "disposals", "marks": "marks",
        "tackles": "tackles", "dreamTeamPoints": "dreamTeamPoints",
        "timeOnGroundPercentage": "timeOnGroundPercentage",
    })
    return rows.groupBy("comp_id", "year", "player_id").agg(
        F.count_distinct("provider_id").alias("games"),
        F.sum("goals").alias("goals"), F.sum("behinds").alias("behinds"),
        F.sum("disposals").alias("disposals"), F.sum("marks").alias("marks"),
        F.sum("tackles").alias("tackles"), F.sum("dreamTeamPoints").alias("dream_team_points"),
        F.avg(C.nan_to_null("timeOnGroundPercentage")).alias("mean_time_on_ground"),
    )


def player_career_summary(raw: DataFrame) -> DataFrame:
    rows = player_identity_rows(raw, {
        "comp_id": "comp_id", "year": "year", "provider_id": "providerId", "goals": "goals",
    })
    return rows.groupBy("player_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_distinct("year").alias("seasons"),
        F.count_distinct("comp_id", "provider_id").alias("games"),
        F.sum("goals").alias("goals"),
        F.count_distinct("comp_id").alias("competitions"),
    )


def leading_goal_kickers(raw: DataFrame, top: int = 10) -> DataFrame:
    """Each season's top goal kickers by rank (1 + players with more goals), ties kept."""
    from pyspark.sql import Window

    rows = player_identity_rows(raw, {"comp_id": "comp_id", "year": "year", "goals": "goals"})
    per_player = rows.groupBy("comp_id", "year", "player_id").agg(
        F.coalesce(F.sum("goals"), F.lit(0)).alias("goals"))
    w = Window.partitionBy("comp_id", "year").orderBy(F.col("goals").desc())
    return per_player.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top).select(
        "comp_id", "year", "player_id", "goals", F.col("rank").cast("int").alias("rank"))


def position_profile(raw: DataFrame) -> DataFrame:
    rows = distinct_rows(raw, {
        "year": "year", "position": "player.position", "player_id": "player.playerId",
        "goals": "goals", "disposals": "disposals", "tackles": "tackles", "hitouts": "hitouts",
    }).where(F.col("position").isNotNull())
    return rows.groupBy("year", "position").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("player_id").alias("players"),
        F.avg("goals").alias("mean_goals"), F.avg("disposals").alias("mean_disposals"),
        F.avg("tackles").alias("mean_tackles"), F.avg("hitouts").alias("mean_hitouts"),
    )


# ---------------------------------------------------------------- jobs


def clean_player_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean player table of the whole feed, stored partitioned by year."""
    feeds = Feeds(spark, data_dir)
    clean = clean_player_stats(feeds.player_match_stats(), feeds.team_aliases())
    return store_and_reload(clean, table_path(spark, data_dir, "clean_player_stats"), dealt=True)


def team_match_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return team_match_totals(feeds.player_match_stats(), feeds.team_aliases())


def team_player_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return team_player_means(feeds.player_match_stats(), feeds.team_aliases())


def player_season_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_season_totals(Feeds(spark, data_dir).player_match_stats())


def player_career_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_career_summary(Feeds(spark, data_dir).player_match_stats())


def leading_goal_kickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return leading_goal_kickers(Feeds(spark, data_dir).player_match_stats())


def position_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return position_profile(Feeds(spark, data_dir).player_match_stats())


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the feeds, stating what the jobs
# above return; the tests compare each job with its statement.

DISTINCT_PLAYER_ROWS_SQL = "SELECT DISTINCT * FROM player_match_stats"

PLAYER_ID_ROWS_SQL = f"""
SELECT *, struct_extract(player, 'playerId') AS player_id FROM ({DISTINCT_PLAYER_ROWS_SQL})
WHERE struct_extract(player, 'playerId') IS NOT NULL
"""

PLAYER_SEASON_TOTALS_SQL = f"""
SELECT comp_id, year, player_id, count(DISTINCT providerId) AS games,
  CAST(sum(goals) AS BIGINT) AS goals, CAST(sum(behinds) AS BIGINT) AS behinds,
  CAST(sum(disposals) AS BIGINT) AS disposals, CAST(sum(marks) AS BIGINT) AS marks,
  CAST(sum(tackles) AS BIGINT) AS tackles, CAST(sum(dreamTeamPoints) AS BIGINT) AS dream_team_points,
  avg(CASE WHEN isnan(timeOnGroundPercentage) THEN NULL ELSE timeOnGroundPercentage END)
    AS mean_time_on_ground
FROM ({PLAYER_ID_ROWS_SQL}) GROUP BY comp_id, year, player_id
"""

PLAYER_CAREER_SUMMARY_SQL = f"""
SELECT player_id, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS seasons,
  count(DISTINCT (comp_id, providerId)) AS games, CAST(sum(goals) AS BIGINT) AS goals,
  count(DISTINCT comp_id) AS competitions
FROM ({PLAYER_ID_ROWS_SQL}) GROUP BY player_id
"""

LEADING_GOAL_KICKERS_SQL = f"""
WITH g AS (
  SELECT comp_id, year, player_id, CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals
  FROM ({PLAYER_ID_ROWS_SQL}) GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY comp_id, year ORDER BY goals DESC) AS INTEGER) AS rank
      FROM g)
SELECT comp_id, year, player_id, goals, rank FROM r WHERE rank <= 10
"""

POSITION_PROFILE_SQL = f"""
SELECT year, struct_extract(player, 'position') AS position, count(*) AS rows,
  count(DISTINCT struct_extract(player, 'playerId')) AS players,
  avg(goals) AS mean_goals, avg(disposals) AS mean_disposals, avg(tackles) AS mean_tackles,
  avg(hitouts) AS mean_hitouts
FROM ({DISTINCT_PLAYER_ROWS_SQL}) WHERE struct_extract(player, 'position') IS NOT NULL
GROUP BY ALL
"""


def _metric_sql(m) -> str:
    """DuckDB text of one delivered metric, NaN as null."""
    text = f"struct_extract({m.parent}, '{m.leaf}')" if m.parent else m.leaf
    return f"CASE WHEN isnan({text}) THEN NULL ELSE {text} END" if m.kind == "double" else text


def team_groups_sql(profile: Profile, home_only: bool = False) -> str:
    """Strict team roll-up of distinct player rows with canonical team names."""
    aggs = []
    for name, (leaf, how) in profile.items():
        m = BY_LEAF[leaf]
        strict = f"count(m_{leaf}) = count(*)"
        value = f"avg(m_{leaf})" if how == "mean" else (
            f"CAST(sum(m_{leaf}) AS BIGINT)" if m.kind == "long" else f"sum(m_{leaf})")
        aggs.append(f"CASE WHEN {strict} THEN {value} END AS {name}")
    leaves = sorted({leaf for leaf, _ in profile.values()})
    cols = ", ".join(f"{_metric_sql(BY_LEAF[leaf])} AS m_{leaf}" for leaf in leaves)
    side = "= 'home'" if home_only else "IS NOT NULL"
    return f"""
WITH r AS (
  SELECT p.comp_id, p.year, struct_extract(p."round", 'roundNumber') AS round,
    coalesce(a.team, struct_extract(p.team, 'name')) AS team, p.teamStatus AS side, {cols}
  FROM ({DISTINCT_PLAYER_ROWS_SQL}) p
  LEFT JOIN team_aliases a ON a.comp_id = p.comp_id AND a.alias = struct_extract(p.team, 'name')
  WHERE p.teamStatus {side})
SELECT comp_id, year, round, team, side, {", ".join(aggs)}
FROM r GROUP BY comp_id, year, round, team, side
"""


BASIC_GROUPS_SQL = team_groups_sql(BASIC)
