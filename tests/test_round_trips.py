"""Files one job writes are read back exactly by the job that consumes them."""

import numpy as np


def test_saving_centres_again_replaces_them(spark, tmp_out):
    import numpy as np

    from skewkit.operators import spherical as sph

    for k, x in ((2, 1.0), (3, 1.0), (2, 5.0)):
        sph.save_centres(sph.centres_frame(spark, k, np.full((k, 2), x), [1] * k), f"{tmp_out}/c")
    assert sorted((r.k, r.centroid[0]) for r in sph.load_centres(spark, f"{tmp_out}/c").collect()) == [(2, 5.0)] * 2 + [(3, 1.0)] * 3


def test_stopped_save_leaves_the_earlier_checkpoint(spark, tmp_out):
    from skewkit.operators import embed

    embed.save_checkpoint(spark, tmp_out, 1, {"t": spark.range(3)})
    broken = spark.range(5).selectExpr("raise_error('stopped') AS id")
    try:
        embed.save_checkpoint(spark, tmp_out, 1, {"t": broken})
    except Exception as e:
        assert "stopped" in str(e)
    step, folder = embed.latest_checkpoint(spark, tmp_out)
    assert step == 1 and embed.load_checkpoint(spark, folder, "t").count() == 3
    embed.save_checkpoint(spark, tmp_out, 1, {"t": spark.range(7)})
    assert embed.load_checkpoint(spark, embed.latest_checkpoint(spark, tmp_out)[1], "t").count() == 7


def test_vectors_of_other_widths_are_quarantined(spark, tmp_out):
    import pytest

    from skewkit.plans import clusters

    # Made-up vector lines of two widths in one clean-looking shard table.
    rows = [("f", 1, "a\t1\t1\t2"), ("f", 2, "b\t1\t1\t2\t3")]
    spark.createDataFrame(rows, "file string, line_no bigint, line string").write.parquet(f"{tmp_out}/vector_lines.parquet")
    with pytest.raises(ValueError):
        clusters.usable_vectors(spark, tmp_out, tmp_out, strict=True, width=3)
    clean = clusters.usable_vectors(spark, tmp_out, tmp_out, width=3)
    assert clean.count() == 1 and spark.read.parquet(f"{tmp_out}/quarantine").count() == 1
