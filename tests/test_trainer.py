"""Training in rounds: falling loss, reports, resuming, untouched rows and shuffled batches."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from skewkit.operators import ranking


def rows(table):
    return {(r.side, r.id): (np.array(r.vec, np.float32), r.bias) for r in table.collect()}


@pytest.mark.parametrize("n", [1, 2, 7, 1_000])
def test_shuffled_is_a_permutation(spark, n):
    df = spark.range(n).select(*[ranking.shuffled(F.col("id"), F.lit(n), F.lit(key)).alias(f"k{key}") for key in (1, 2)])
    a, b = zip(*df.collect())
    assert sorted(a) == sorted(b) == list(range(n))
    if n == 1_000:
        # Neighbours part, and each key has an order of its own.
        assert a != b and np.mean(np.abs(np.diff(a)) == 1) < 0.02
