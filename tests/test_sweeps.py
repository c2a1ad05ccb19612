"""Sweeps over K: saved one by one, resumable, and the agreement of two fits."""

from math import comb

import numpy as np
import pytest

from conftest import sf_dir
from skewkit.operators import spherical
from skewkit.plans import clusters

GRID = [2, 3, 5, 40]


def test_stability_laws(spark):
    d, ks = sf_dir("sf0.001"), [2, 5, 30]
    a = {r.k: r for r in clusters.cluster_stability(spark, d, ks, (0, 1)).collect()}
    b = {r.k: r for r in clusters.cluster_stability(spark, d, ks, (1, 0)).collect()}
    same = clusters.cluster_stability(spark, d, ks, (4, 4)).collect()
    assert set(a) == set(ks) and {r.agreement for r in same} == {1.0}
    for k in ks:
        assert (a[k].pairs_a, a[k].pairs_b, a[k].pairs_both) == (b[k].pairs_b, b[k].pairs_a, b[k].pairs_both)
        assert a[k].agreement == pytest.approx(b[k].agreement) and a[k].agreement < 1


def test_agreement_equals_counting_pairs_and_ignores_names(spark):
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 4, 80), rng.integers(0, 3, 80)
    b[:50] = a[:50] % 3

    def found(a, b):
        cells, n = np.unique([a, b], axis=1, return_counts=True)
        rows = [(7, int(x), int(y), int(m)) for x, y, m in zip(*cells, n)]
        return spherical.label_agreement(spark.createDataFrame(rows, "model int, a long, b long, n long")).first()

    got = found(a, b)
    same_a, same_b = (np.triu(x[:, None] == x, 1) for x in (a, b))
    assert (got.n, got.pairs_a, got.pairs_b, got.pairs_both) == (80, same_a.sum(), same_b.sum(), (same_a & same_b).sum())
    chance = got.pairs_a * got.pairs_b / comb(80, 2)
    assert got.agreement == pytest.approx((got.pairs_both - chance) / ((got.pairs_a + got.pairs_b) / 2 - chance))
    assert found(3 - a, (b + 1) % 3) == got
    assert found(np.zeros(1, int), np.zeros(1, int)).agreement == 1.0
