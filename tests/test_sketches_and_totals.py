"""Approximate summaries within their stated error, and strict team totals by brute force."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from matchform.functions.metrics import METRICS
from matchform.plans import players, profile, quality
from matchform.sources.readers import Feeds


def test_approx_quartiles_within_rank_error(spark, sf001):
    raw = Feeds(spark, sf001).player_match_stats()
    got = {r["metric"]: r for r in profile.approx_metric_quartiles(raw).collect()}
    distinct = raw.dropDuplicates()
    for m in METRICS[:12] + METRICS[-6:]:
        v = distinct.select(m.column().cast("double").alias("v")).toPandas()["v"]
        v = np.sort(v[~v.isna() & ~np.isnan(v.astype(float))].to_numpy(dtype=float))
        r = got[m.snake]
        assert r["n"] == len(v)
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            assert hi > lo, (m.leaf, q)                    # an actual value
            target = p * len(v)
            assert lo - 0.01 * len(v) <= target <= hi + 0.01 * len(v), (m.leaf, p)


def test_approx_distinct_players_within_five_percent(spark, data_root):
    raw = Feeds(spark, f"{data_root}/sf0.1").player_match_stats()
    got = profile.approx_distinct_players(raw).toPandas()
    exact = raw.groupBy("comp_id", "year").agg(
        F.count_distinct("player.playerId").alias("exact")).toPandas()
    both = got.merge(exact, on=["comp_id", "year"])
    rel = (both.players - both.exact).abs() / both.exact
    assert (rel <= 0.10).all() and (rel <= 0.05).mean() >= 0.95


def test_team_totals_match_brute_force_on_odd_rows(spark, odd):
    f = Feeds(spark, odd)
    raw = f.player_match_stats()
    got = players.team_totals(raw, f.team_aliases()).toPandas()
    pdf = raw.dropDuplicates().where(F.col("teamStatus").isNotNull()).select(
        "comp_id", "year", F.col("round.roundNumber").alias("round"),
        F.col("team.name").alias("team"), F.col("teamStatus").alias("side"),
        *[m.column().cast("double").alias(m.leaf) for m in METRICS]).toPandas()
    alias = f.team_aliases().toPandas()
    lookup = {(c, a): t for c, a, t in zip(alias.comp_id, alias.alias, alias.team)}
    pdf["team"] = [lookup.get((c, t), t) for c, t in zip(pdf.comp_id, pdf.team)]
    keys = ["comp_id", "year", "round", "team", "side"]
    groups = pdf.groupby(keys, dropna=False)
    exp = {}
    for key, g in groups:
        vals = {}
        for m in METRICS:
            col = g[m.leaf].astype(float)
            if col.isna().any():
                vals[m.leaf] = None
            else:
                vals[m.leaf] = col.mean() if m.averaged else col.sum()
        exp[tuple(None if (isinstance(k, float) and math.isnan(k)) else k for k in key)] = vals
    assert len(got) == len(exp)
    for rec in got.to_dict("records"):
        key = tuple(None if pd.isna(rec[k]) else rec[k] for k in keys)
        for m in METRICS:
            e, v = exp[key][m.leaf], rec[m.leaf]
            if e is None:
                assert v is None or pd.isna(v), (key, m.leaf)
            else:
                assert math.isclose(float(v), e, rel_tol=1e-9, abs_tol=1e-9), (key, m.leaf)


def test_missing_value_report_covers_every_leaf(spark, odd):
    raw = Feeds(spark, odd).player_match_stats()
    out = {r["column"]: r for r in quality.missing_value_report(raw).collect()}
    assert len(out) == len(quality.leaf_paths(raw.schema))
    n = raw.count()
    assert out["gamesPlayed"]["all_missing"] and out["gamesPlayed"]["rows"] == n
    nan_or_null = raw.where(F.col("goalAccuracy").isNull() | F.isnan("goalAccuracy")).count()
    assert out["goalAccuracy"]["missing"] == nan_or_null
    null_struct = raw.where(F.col("extendedStats").isNull()
                            | F.col("extendedStats.kickins").isNull()).count()
    assert out["extendedStats.kickins"]["missing"] == null_struct
