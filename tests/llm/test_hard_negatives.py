"""Hard negatives against scoring every pair, and the bounds of one-bit codes."""

from __future__ import annotations

import numpy as np
import pytest

from matchform.llm import hard_negatives as H
from matchform.llm.bit_codes import BitCoder


@pytest.mark.parametrize("width", [3, 64, 100])
def test_bounds_always_hold(width):
    rng = np.random.default_rng(width)
    vectors = np.concatenate([rng.normal(3, 50, (500, width)), np.zeros((2, width)), np.full((2, width), 3.0)])
    coder = BitCoder(vectors.mean(axis=0))
    codes = coder.encode(vectors)
    for query in [*vectors[:20], np.zeros(width), np.eye(width)[0]]:
        low, high = coder.bounds(query, codes)
        assert ((low <= vectors @ query) & (vectors @ query <= high)).all()


def test_bounds_rule_out_what_lies_far_apart():
    rng = np.random.default_rng(0)
    near, far = np.full((50, 64), 10.0) + rng.normal(0, 1, (50, 64)), -np.full((50, 64), 10.0) + rng.normal(0, 1, (50, 64))
    coder = BitCoder(np.zeros(64))
    low, high = coder.bounds(near[0], coder.encode(np.concatenate([near, far])))
    assert high[50:].max() < low[:50].min()


def every_pair(rows, anchors):
    rows = [r for r in dict.fromkeys(rows) if r[0] is not None and r[1] and r[2] is not None
            and all(x is not None and np.isfinite(x) for x in r[1])]
    whole = {i: np.floor(np.array(v) * 256).astype(np.int64) for i, v, _ in rows}
    out = set()
    for a, _, label in rows:
        if a not in anchors:
            continue
        scored = sorted((-int(whole[a] @ whole[i]), i, other) for i, _, other in rows if i != a)
        for minus_p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and -80 * minus_p <= -100 * s[0] <= -100 * minus_p][:5]
            out |= {(a, positive, n, i, -minus_p, -s) for n, (s, i, _) in enumerate(fitting, 1)}
    return out


def test_negatives_equal_those_of_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(5)
    rows = [(i, tuple(rng.normal(0.2, 0.5, 6).tolist()), int(rng.integers(0, 3))) for i in range(150)]
    rows += [(i, rows[3][1], i % 3) for i in range(200, 240)]                                   # ties
    rows += [rows[0], (300, None, 1), (301, (), 1), (302, (1.0,) * 5 + (None,), 1), (303, (float("nan"),) * 6, 1),
             (304, rows[0][1], None), (305, (0.0,) * 6, 1), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*r, "x", 7) for r in rows], "vec_id long, embedding array<double>, label int, block string, id int")
    anchors = {*range(0, 150, 10), 203, 301, 304, 305}
    got = H.hard_negatives(table, table.where(table.vec_id.isin(anchors)))
    assert set(map(tuple, got.collect())) == every_pair(rows, anchors)
    assert H.hard_negatives(table.limit(0), table).count() == 0
