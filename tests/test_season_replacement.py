"""Seasons that end up without rows are emptied, in batch and in streaming jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from matchform.plans import quality
from matchform.sources import schemas
from matchform.sources.storage import replace_seasons
from matchform.streaming.fixtures import add_versions, match_tables


def test_a_season_gone_from_the_rows_is_emptied(spark, scratch):
    path = os.path.join(scratch, "seasons")
    rows = lambda *years: spark.createDataFrame([(y, y * 10) for y in years], "year int, x int")
    years = lambda: sorted(r["year"] for r in spark.read.schema("x int, year int").parquet(path).collect())
    replace_seasons(rows(2001, 2002, 2003), path, None, None)
    replace_seasons(rows(2001), path, 2001, 2002)
    assert years() == [2001, 2003]
    replace_seasons(rows(2002), path, None, None)
    assert years() == [2002]


@pytest.mark.parametrize("new_year", [2011, 2012])
def test_a_match_that_changes_season_is_stored_once(spark, scratch, new_year):
    path = os.path.join(scratch, f"merged_{new_year}")
    empty = dict.fromkeys(schemas.FIXTURE_COLUMNS)
    version = lambda year, day: spark.createDataFrame(
        [tuple((empty | {"id": 1, "year": year, "updated": dt.datetime(2012, 1, day)}).values())], schemas.FIXTURE_FEED)
    tables = match_tables(spark, path)
    add_versions(version(2010, 1), tables)
    add_versions(version(new_year, 2), tables)
    add_versions(version(2010, 1), tables)                   # a late repeat changes nothing
    stored = tables.read("fixtures")
    assert [(r["id"], r["year"]) for r in stored.collect()] == [(1, new_year)]


def test_agreement_is_unknown_when_any_score_is_missing(spark, odd):
    from matchform.sources.readers import Feeds
    f = Feeds(spark, odd)
    out = quality.results_fixture_reconciliation(f.results_feed(), f.fixture_feed(), f.team_aliases())
    scores = ["home_points", "away_points", "hscore", "ascore"]
    missing = F.greatest(*[F.col(c).isNull() for c in scores])
    assert out.where(missing & F.col("agree").isNotNull()).count() == 0
    assert out.where(~missing & F.col("agree").isNull()).count() == 0
