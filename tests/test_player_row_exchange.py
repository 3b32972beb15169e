"""Wide player rows cross the network once, and arrive where the next step needs them."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from matchform.operators.dedup import content_digest, distinct_rows, one_per_digest
from matchform.plans import player_checks
from matchform.plans import players as P
from matchform.sources.readers import Feeds
from matchform.streaming.common import recompute_seasons
from tests.league import write_league


@pytest.fixture(scope="module")
def league(spark, scratch):
    return Feeds(spark, write_league(spark, os.path.join(scratch, "exchange_league")))


def _tasks(df, *keys):
    """The largest number of tasks that hold rows of one group."""
    return df.groupBy(*keys).agg(F.count_distinct("task").alias("n")).agg(F.max("n")).first()[0]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_distinct_rows_of_a_group_share_a_task(spark):
    rows = spark.range(4000).selectExpr("id % 40 as team", "id % 1000 as value", "id % 500 as other").repartition(7)
    found = distinct_rows(rows, ["team", "value"], together=["team"]).withColumn("task", F.spark_partition_id())
    assert found.count() == 1000
    assert _tasks(found, "team") == 1


def test_wide_rows_are_not_compared_value_by_value(spark):
    rows = spark.createDataFrame([(1, None, 5), (1, 5, None), (1, 5, None), (1, 5, 5)], "team int, value int, other int")
    found = distinct_rows(rows, ["team", "value"], together=["team"])
    assert sorted(map(str, (r["value"] for r in found.collect()))) == ["5", "5", "None"]
    keys = re.findall(r"Aggregate\(keys=\[(.*?)\]", found._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("value" in k for k in keys)


def test_a_digest_tells_where_values_are_missing(spark):
    rows = spark.createDataFrame(
        [(0, None, None), (None, 0, None), (0, 0, None), (None, None, None), (None, None, (0, None)), (None, None, (None, 0)),
         (None, None, (None, None)), (0, None, (0, None))], "a int, b int, s struct<x int, y int>")
    assert rows.select(content_digest(rows, rows.columns)).distinct().count() == 7      # a null struct equals one of nulls


def test_a_digest_builds_no_null_flags_for_plain_columns(spark):
    rows = spark.createDataFrame([(1, "x")], "a int, b string")
    assert "isnull(" not in _plan(rows.select(content_digest(rows, rows.columns)))


def test_one_row_per_digest_is_dealt_by_season_and_match(spark):
    rows = spark.range(4000).selectExpr("id % 5 as year", "id % 100 as game", "id % 1000 as _digest", "array(id % 1000) as x").repartition(7)
    found = one_per_digest(rows, "year", "game").withColumn("task", F.spark_partition_id())
    assert sorted(r["x"][0] for r in found.collect()) == list(range(1000))
    assert _tasks(found, "year", "game") == 1
    assert "_part" not in found.columns


def test_conflicting_player_rows_are_found_without_a_join(spark, league):
    assert "Join" not in _plan(player_checks.failing_player_rows(league.player_match_stats()))


def test_totals_do_not_depend_on_the_order_of_a_metrics_map(spark, league):
    flat = P.flatten_player_stats(league.player_match_stats())
    turned = flat.withColumn("metrics", F.map_from_entries(F.reverse(F.map_entries("metrics"))))
    totals = lambda rows: sorted(map(str, P.team_totals_from_flat(rows, league.team_aliases()).collect()))
    assert totals(turned) == totals(flat)


def test_seasons_of_a_batch_are_found_in_one_pass(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    source = spark.createDataFrame([(2020, 1, "a"), (2020, 2, "b"), (2021, 1, "c"), (None, 1, "d")], "year int, comp_id long, x string")
    arrived = source.where("x in ('a', 'd')").select("year", "comp_id").mapInPandas(counted, "year int, comp_id long")
    target = os.path.join(scratch, "touched_seasons")
    recompute_seasons(source, arrived, lambda rows: rows, target)
    assert sorted(r["x"] for r in spark.read.parquet(target).collect()) == ["a", "d"]
    assert seen.value == 2
