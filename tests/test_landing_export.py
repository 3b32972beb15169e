"""Season landing, season reads, the CSV export round trip and the season build."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from matchform.plans import features
from matchform.sources.readers import Feeds


def _as_text(df):
    return df.select(F.to_json(F.struct(*df.columns)).alias("row"))


def test_csv_export_reads_back_to_the_feature_rows(spark, sf001, scratch):
    f = Feeds(spark, sf001)
    feats = features.match_features(f.fixture_feed(), f.venues(), f.player_match_stats(),
                                    f.team_aliases())
    path = os.path.join(scratch, "features_csv")
    features.export_csv(feats, path)
    parts = glob.glob(os.path.join(path, "part-*.csv"))
    assert parts
    with open(parts[0]) as fh:
        header = fh.readline().strip().split(",")
    assert header == features.csv_header_columns()
    back = features.read_exported_csv(spark, path, feats)
    a, b = _as_text(back), _as_text(feats)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    text = "".join(open(p).read() for p in parts)
    assert ",NA," in text or text.rstrip().endswith(",NA")


def test_season_build_matches_whole_feed_features(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    f = Feeds(spark, data_dir)
    built = features.season_feature_build(spark, data_dir, 2014, 2015)
    whole = features.match_features(f.fixture_feed(), f.venues(), f.player_match_stats(),
                                    f.team_aliases()).where(F.col("year").between(2014, 2015))
    assert built.count() == whole.count() > 0
    assert_same_features(built, whole)
    again = features.season_feature_build(spark, data_dir, 2014, 2015)
    assert again.count() == whole.count()


def assert_same_features(a, b, tol=1e-9):
    """Same rows by key; fixture columns equal, map values equal up to summation order."""
    keys = ["comp_id", "year", "round", "ateam"]
    j = a.alias("a").join(b.alias("b"), keys, "full")
    assert j.where(F.col("a.at_prev").isNull() | F.col("b.at_prev").isNull()).count() == 0
    for c in features.CLEAN_FIXTURE_COLUMNS:
        if c not in keys:
            assert j.where(~F.col("a." + c).eqNullSafe(F.col("b." + c))).count() == 0, c
    for m in features.FEATURE_MAPS:
        diff = j.select(F.explode(F.map_entries(F.col("a." + m))).alias("e"),
                        F.col("b." + m).alias("other")).select(
            F.abs(F.col("e.value") - F.col("other")[F.col("e.key")]).alias("d"))
        worst = diff.agg(F.max("d")).first()[0]
        assert worst is None or worst < tol, (m, worst)
