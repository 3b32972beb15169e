"""Form jobs: what each team (or player) brought into each match.

Form is derived in the order aggregate, lag, zero-fill, cumulative mean:
a team's totals of its previous match (a bye is skipped over) and the mean
of those lagged, zero-filled totals over the season so far. Nothing from
the current match, later matches or other seasons enters a row, so the
tables are safe as pre-match predictors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.functions.metrics import METRIC_LEAVES
from matchform.operators import windows as W
from matchform.operators.selection import matching
from matchform.plans import players as P
from matchform.plans.fixtures import CLEAN_FIXTURE_COLUMNS, clean_fixtures, current_fixture
from matchform.sources.readers import Feeds
from matchform.sources.storage import store_and_reload, table_path

TEAM_SEASON = ("comp_id", "year", "team")
FORM_COLUMNS = (*P.TEAM_KEYS, "prev", "cum")


def team_window():
    """Within a team's season: by round, then side ('away' before 'home')."""
    return W.spec(TEAM_SEASON, ["round", "side"])


def team_form_flat(totals: DataFrame, unbiased: bool = False,
                   values: Sequence[str] = METRIC_LEAVES) -> DataFrame:
    """Team keys plus ``prev_<m>`` and ``cum_<m>`` columns for every metric."""
    return totals.select(*P.TEAM_KEYS, *W.form_columns(values, team_window(), unbiased))


def form_arrays(flat: DataFrame, values: Sequence[str] = METRIC_LEAVES) -> DataFrame:
    """Team keys plus ``prev`` and ``cum`` as ``array<double>`` in metric order.

    Arrays keep the rows compact and the plans narrow while the form table
    is shuffled into joins; maps are built once, at the output.
    """
    return flat.select(
        *P.TEAM_KEYS,
        F.array(*[F.col("prev_" + v).cast("double") for v in values]).alias("prev"),
        F.array(*[F.col("cum_" + v).cast("double") for v in values]).alias("cum"),
    )


def metric_map(values, keys: Sequence[str] = METRIC_LEAVES):
    """``map<string,double>`` from an array in metric order; a null array gives a null map."""
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), values)


def metric_array(map_col, keys: Sequence[str] = METRIC_LEAVES):
    """The values of a metric map as an array in metric order."""
    return F.array(*[F.element_at(map_col, F.lit(k)) for k in keys])


def form_maps(flat: DataFrame, values: Sequence[str] = METRIC_LEAVES) -> DataFrame:
    arrays = form_arrays(flat, values)
    return arrays.select(*P.TEAM_KEYS, metric_map(F.col("prev"), values).alias("prev"),
                         metric_map(F.col("cum"), values).alias("cum"))


def team_form(raw: DataFrame, aliases: DataFrame, unbiased: bool = False) -> DataFrame:
    return form_maps(team_form_flat(P.team_totals(raw, aliases), unbiased))


def team_recent_form(raw: DataFrame, aliases: DataFrame, span: int = 3) -> DataFrame:
    """Mean of each total over the team's ``span`` previous rows of the season, when all exist."""
    totals = P.team_totals(raw, aliases)
    w = team_window()
    return totals.select(*P.TEAM_KEYS, C.to_map({
        v: W.full_frame_mean(v, w, -span, -1) for v in METRIC_LEAVES}).alias("last3"))


def team_season_averages(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    totals = P.team_totals(raw, aliases)
    agg = totals.groupBy(*TEAM_SEASON).agg(
        F.count(F.lit(1)).alias("matches"), *[F.avg(v).alias(v) for v in METRIC_LEAVES])
    return agg.select(*TEAM_SEASON, "matches",
                      C.to_map({v: F.col(v) for v in METRIC_LEAVES}).alias("season"))


def player_match_sums(raw: DataFrame, values: Sequence[str]) -> DataFrame:
    """Per (comp_id, year, round, player_id): strict sums of ``values`` over distinct rows."""
    rows = P.player_identity_rows(raw, {
        "comp_id": "comp_id", "year": "year", "round": "round.roundNumber", **{v: v for v in values}})
    return rows.groupBy("comp_id", "year", "round", "player_id").agg(
        *[C.strict_sum(v).alias(v) for v in values])


def player_form(raw: DataFrame) -> DataFrame:
    sums = player_match_sums(raw, ["goals", "disposals"])
    w = W.spec(["comp_id", "year", "player_id"], ["round"])
    k = F.row_number().over(w)
    return sums.select(
        "comp_id", "year", "round", "player_id",
        W.previous_filled("goals", w).alias("goals"),
        W.previous_filled("disposals", w).alias("disposals"),
        (W.prior_sum("goals", w) / k).alias("cum_goals"),
        (W.prior_sum("disposals", w) / k).alias("cum_disposals"),
    )


def player_rolling_disposals(raw: DataFrame) -> DataFrame:
    sums = player_match_sums(raw, ["disposals"])
    w = W.spec(["comp_id", "year", "player_id"], ["round"])
    return sums.select("comp_id", "year", "round", "player_id", "disposals",
                       W.full_frame_mean("disposals", w, -2, 0).alias("avg_disposals"))


def upcoming_form(totals: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Form entering each upcoming match for each side, as if appended after the team's rows.

    An as-of lookup without pairing rows: team rows and upcoming match
    sides are unioned per team season and ordered by round, match sides
    first within a round, and each match side takes the running state of the
    last team row before it. One shuffle, no per-team fan-out.
    """
    w = team_window()
    k = F.row_number().over(w)
    frame = w.rowsBetween(Window.unboundedPreceding, 0)
    state = totals.select(
        *TEAM_SEASON, "round", F.lit(1).alias("_kind"), F.col("side").alias("_order"),
        F.struct(
            *[F.coalesce(F.col(v), F.lit(0)).cast("double").alias("p_" + v) for v in METRIC_LEAVES],
            *[(F.sum(F.coalesce(F.col(v), F.lit(0))).over(frame) / (k + 1)).alias("c_" + v)
              for v in METRIC_LEAVES],
        ).alias("_state"),
        F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("role"),
    )
    sides = upcoming.select(
        "comp_id", "year", "round", "id",
        F.inline(F.array(
            F.struct(F.col("hteam").alias("team"), F.lit("ht").alias("role")),
            F.struct(F.col("ateam").alias("team"), F.lit("at").alias("role")),
        )),
    ).select(*TEAM_SEASON, "round", F.lit(0).alias("_kind"), F.lit("").alias("_order"),
             F.lit(None).cast(state.schema["_state"].dataType).alias("_state"), "id", "role")
    both = state.unionByName(sides)
    asof = W.spec(TEAM_SEASON, ["round", "_kind", "_order"]).rowsBetween(
        Window.unboundedPreceding, 0)
    looked = both.withColumn("_last", F.last("_state", ignorenulls=True).over(asof)).where(
        F.col("_kind") == 0)
    zero = F.lit(0.0)
    return looked.select(
        "id", "role",
        C.to_map({v: F.coalesce(F.col("_last.p_" + v), zero) for v in METRIC_LEAVES}).alias("prev"),
        C.to_map({v: F.coalesce(F.col("_last.c_" + v), zero) for v in METRIC_LEAVES}).alias("cum"),
    )


def upcoming_match_features(feed: DataFrame, venues: DataFrame, raw: DataFrame,
                            aliases: DataFrame) -> DataFrame:
    current = current_fixture(feed)
    clean = clean_fixtures(current.where(F.col("complete") == 0), venues)
    in_play = matching(raw, clean, ["comp_id", "year"])      # other seasons never reach the roll-up
    form = upcoming_form(P.team_totals(in_play, aliases), clean)
    ht = form.where(F.col("role") == "ht").select(
        "id", F.col("prev").alias("ht_prev"), F.col("cum").alias("ht_cum"))
    at = form.where(F.col("role") == "at").select(
        "id", F.col("prev").alias("at_prev"), F.col("cum").alias("at_cum"))
    return clean.join(ht, "id", "left").join(at, "id", "left").select(
        *CLEAN_FIXTURE_COLUMNS, "ht_prev", "ht_cum", "at_prev", "at_cum")


# ---------------------------------------------------------------- jobs


def team_form_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team form of the whole feed, stored partitioned by year."""
    feeds = Feeds(spark, data_dir)
    form = team_form(feeds.player_match_stats(), feeds.team_aliases())
    return store_and_reload(form, table_path(spark, data_dir, "team_form"))


def unbiased_team_form_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return team_form(feeds.player_match_stats(), feeds.team_aliases(), unbiased=True)


def team_recent_form_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return team_recent_form(feeds.player_match_stats(), feeds.team_aliases())


def team_season_averages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return team_season_averages(feeds.player_match_stats(), feeds.team_aliases())


def player_form_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_form(Feeds(spark, data_dir).player_match_stats())


def player_rolling_disposals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_rolling_disposals(Feeds(spark, data_dir).player_match_stats())


def upcoming_match_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return upcoming_match_features(f.fixture_feed(), f.venues(), f.player_match_stats(),
                                   f.team_aliases())



# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the feeds, stating what the jobs
# above return; the tests compare each job with its statement.


def _player_sums_sql(values) -> str:
    sums = ", ".join(f"CASE WHEN count({v}) = count(*) THEN CAST(sum({v}) AS BIGINT) END AS {v}"
                     for v in values)
    return f"""
SELECT comp_id, year, struct_extract("round", 'roundNumber') AS round, player_id, {sums}
FROM ({P.PLAYER_ID_ROWS_SQL}) GROUP BY ALL
"""


PLAYER_FORM_SQL = f"""
SELECT comp_id, year, round, player_id,
  CAST(coalesce(lag(goals) OVER w, 0) AS BIGINT) AS goals,
  CAST(coalesce(lag(disposals) OVER w, 0) AS BIGINT) AS disposals,
  coalesce(sum(coalesce(goals, 0)) OVER wp, 0)::DOUBLE / row_number() OVER w AS cum_goals,
  coalesce(sum(coalesce(disposals, 0)) OVER wp, 0)::DOUBLE / row_number() OVER w AS cum_disposals
FROM ({_player_sums_sql(["goals", "disposals"])})
WINDOW w AS (PARTITION BY comp_id, year, player_id ORDER BY round),
       wp AS (PARTITION BY comp_id, year, player_id ORDER BY round
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

PLAYER_ROLLING_DISPOSALS_SQL = f"""
SELECT comp_id, year, round, player_id, disposals,
  CASE WHEN count(disposals) OVER w = 3 THEN avg(disposals) OVER w END AS avg_disposals
FROM ({_player_sums_sql(["disposals"])})
WINDOW w AS (PARTITION BY comp_id, year, player_id ORDER BY round
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
