"""Recommendations, neighbours and dictionaries against reference SQL and brute force.

All vectors and keys here are made up for the tests.
"""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from conftest import sf_dir
from skewkit.operators import  spherical
from skewkit.plans import clusters


def table(spark, rows, first="id"):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], f"{first} long, vec array<double>")


def test_labels_from_saved_centres(spark, tmp_out):
    d, k = sf_dir("sf0.001"), 5
    fitted = clusters.spherical_fit_given_start(spark, d, k=k).withColumn("k", F.lit(k))
    spherical.save_centres(fitted, f"{tmp_out}/centres")
    got = clusters.label_with_saved_centres(spark, d, f"{tmp_out}/centres", k)
    assert dict(map(tuple, got.groupBy("cluster").count().collect())) == {r.cluster: r.n for r in fitted.collect()}
    with pytest.raises(FileNotFoundError):
        clusters.label_with_saved_centres(spark, d, f"{tmp_out}/centres", k + 1)
