"""Searching a part of the posting lists finds nearly all of the nearest vectors."""

from __future__ import annotations

import numpy as np

from matchform.llm.neighbours import ListChooser


def test_a_fraction_of_the_lists_gives_high_recall():
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 1, (40, 32))[rng.integers(0, 40, 12_000)] + rng.normal(0, 0.7, (12_000, 32))
    chooser = ListChooser(vectors, np.linalg.norm(vectors, axis=1).max(), 60)
    row, at = chooser.homes(vectors)
    stored = np.zeros((len(vectors), 60), dtype=bool)
    stored[row, at] = True
    queries = vectors[::60]
    row, at = chooser.probes(queries)
    searched = np.zeros((len(queries), 60), dtype=bool)
    searched[row, at] = True
    nearest = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    found = [(stored[i] & searched[q]).any() for q, ids in enumerate(nearest) for i in ids]
    assert searched.mean() < 0.5
    assert np.mean(found) >= 0.9
