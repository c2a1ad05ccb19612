"""Nearest centres: the grouped search equals brute force with far fewer distances."""

import numpy as np
import pytest

from skewkit.operators import nearest


@pytest.mark.parametrize("metric", [nearest.COSINE, nearest.SQEUCLIDEAN])
@pytest.mark.parametrize("k", [7, 3_000])
def test_search_equals_brute_force(metric, k):
    rng = np.random.default_rng(0)
    groups = rng.standard_normal((60, 16)) * 4
    X, C = (groups[rng.integers(0, 60, n)] + rng.standard_normal((n, 16)) * 0.3 for n in (900, k))
    C[5], C[6] = C[2], C[3]  # equal centres: the first one wins
    X[0] = C[2]
    if metric == nearest.COSINE:
        X, C = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (X, C))
        every = 1 - np.einsum("ij,kj->ik", X, C)
    else:
        every = ((X[:, None, :] - C[None]) ** 2).sum(axis=2)
    labels, distances, compared = nearest.search(X, nearest.prepared(C), metric)
    assert (labels == every.argmin(axis=1)).all() and labels[0] == 2
    assert np.allclose(distances, every.min(axis=1), atol=1e-12)
    assert compared <= every.size / (10 if k > 512 else 1)
    # Rows are labelled alike in any batch.
    one = nearest.search(X[17:18], nearest.prepared(C), metric)
    assert one[0][0] == labels[17] and one[1][0] == distances[17]


@pytest.mark.parametrize("metric", [nearest.COSINE, nearest.SQEUCLIDEAN])
def test_few_vectors_need_double_precision(metric):
    X, C = (np.random.default_rng(n).standard_normal((n, 32)) for n in (500, 2_000))
    if metric == nearest.COSINE:
        X, C = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (X, C))
    labels, _, compared = nearest.search(X, nearest.prepared(C), metric)
    assert (labels == ((X[:, None, :] - C[None]) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert compared < 0.05 * len(X) * len(C)
