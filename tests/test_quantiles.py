"""Exact distributed quantiles against numpy's linear interpolation."""

from __future__ import annotations

import numpy as np
import pytest

from matchform.operators.quantiles import exact_quantiles
from matchform.plans import profile


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=3000)
    b = rng.integers(0, 7, size=2000).astype(float)          # heavy ties
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [("c", 4.0)]
    long = spark.createDataFrame(rows, "key string, v double")
    got = exact_quantiles(long, [0.25, 0.5, 0.75])
    for key, vals in (("a", a), ("b", b), ("c", np.array([4.0]))):
        n, qs = got[key]
        assert n == len(vals)
        assert qs == pytest.approx(list(np.percentile(vals, [25, 50, 75])), abs=1e-12)


def test_feature_summary_counts_missing_and_all_missing_columns(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (2, None, 3.0), (3, None, None)],
                               "x int, y double, z double")
    out = {r["column"]: r for r in profile.column_summary(df).collect()}
    assert out["x"]["median"] == 2.0 and out["x"]["missing"] == 0
    assert out["y"]["min"] is None and out["y"]["q1"] is None and out["y"]["missing"] == 3
    assert out["z"]["median"] == 3.0 and out["z"]["missing"] == 2
