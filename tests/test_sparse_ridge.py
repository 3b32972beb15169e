"""The sparse ridge regression, on a matrix cut into many blocks, against a direct solution."""

from __future__ import annotations

import numpy as np
import pytest

from matchform.operators import ridge


def test_blocks_get_one_value_for_each_of_their_columns(spark, monkeypatch):
    multiplied = ridge._multiplied

    def checked(entries, vector):
        assert len(vector) == entries["j"].nunique()
        return multiplied(entries, vector)

    monkeypatch.setattr(ridge, "_multiplied", checked)
    monkeypatch.setattr(ridge, "BLOCK_ENTRIES", 40)
    rng = np.random.default_rng(5)
    entries, targets, exact = [], [], {}
    for group in (1, 2):
        x, y = np.zeros((30, 9)), rng.normal(3, 10, 30)
        for row in range(30):
            for column in rng.choice(9, 5):                 # entries of one row and column add up
                x[row, column] += 1
                entries.append((group, [None, 1, 2][row % 3], f"r{row}", f"c{column}", 1.0))
            targets.append((group, f"r{row}", float(y[row])))
        full = np.c_[x, np.ones(30)]
        weights = np.linalg.solve(full.T @ full + np.diag([1.0] * 9 + [0.0]), full.T @ y)
        exact |= {(group, f"c{i}"): (weights[i], weights[9]) for i in range(9)}
    found = ridge.sparse_ridge(
        spark.createDataFrame(entries, "group long, part int, row string, column string, value double"),
        spark.createDataFrame(targets, "group long, row string, y double"), penalty=1.0).collect()
    assert {(r["group"], r["column"]) for r in found} == set(exact) and len(found) == len(exact)
    for r in found:
        assert (r["weight"], r["intercept"]) == pytest.approx(exact[r["group"], r["column"]], abs=1e-3)
