"""Worked examples, brute-force models and properties for operators without reference SQL."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from skewkit.operators import embed, nearest, ranking, sketches, skew, spherical
from skewkit.sources import pairs, vectors


# -- skew join -------------------------------------------------------------------------------


def _kv(spark, rows, value="v"):
    return spark.createDataFrame(rows, f"k string, {value} string")


def test_skew_join_worked_example(spark):
    left = _kv(spark, [("a", "1"), ("a", "2"), ("a", "3"), ("b", "4"), ("b", "5"), ("c", "6"), (None, "7")])
    right = _kv(spark, [("a", "x"), ("a", "y"), ("b", "z"), ("d", "w"), (None, "n")], "w")
    hot = skew.find_hot_set(left, "k", threshold=2)
    assert hot.count == 1 and hot.rows == [("a",)]
    assert skew.salt_hot_keys(left, hot, 3).count() == 7
    assert skew.replicate_hot_keys(right, hot, 3).count() == 9
    joined, _ = skew.skew_join(left, right, "k", threshold=2, salts=3)
    assert joined.count() == 8
    null_safe, _ = skew.skew_join(left, right, "k", threshold=2, salts=3, null_safe=True)
    assert null_safe.count() == 9


@settings(max_examples=8, deadline=None)
@given(
    keys=st.lists(st.sampled_from(["a", "b", "c", None]), min_size=1, max_size=40),
    rkeys=st.lists(st.sampled_from(["a", "b", "d", None]), min_size=1, max_size=10),
    threshold=st.integers(0, 10),
    salts=st.integers(1, 6),
    null_safe=st.booleans(),
)
def test_skew_join_equals_plain_join(spark, keys, rkeys, threshold, salts, null_safe):
    left = _kv(spark, [(k, str(i)) for i, k in enumerate(keys)])
    right = _kv(spark, [(k, str(i)) for i, k in enumerate(rkeys)], "w")
    got, _ = skew.skew_join(left, right, "k", threshold, salts, null_safe)
    want = skew.plain_join(left, right, "k", null_safe)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_salts_spread_identical_copies_of_a_hot_row(spark):
    # One hot key whose rows are all identical copies.
    df = spark.createDataFrame([("hot", "same")] * 400 + [("cold", "x")], "k string, v string")
    hot = skew.find_hot_set(df, "k", threshold=100)
    salted = skew.salt_hot_keys(df, hot, 16)
    spread = salted.where(F.col("k") == "hot").select("salt").distinct().count()
    assert spread >= 12
    assert salted.where(F.col("k") == "cold").select("salt").first()[0] == 0


def test_skew_join_plan_runs_without_python(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = _kv(spark, [("a", str(i)) for i in range(50)] + [("b", "x")])
        right = _kv(spark, [("a", "y"), ("b", "z")], "w")
        joined, _ = skew.skew_join(left, right, "k", threshold=10, salts=4)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Python" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


# -- sketches and ranking ----------------------------------------------------------------------


@settings(max_examples=6, deadline=None)
@given(counts=st.lists(st.integers(1, 60), min_size=1, max_size=25), t=st.integers(0, 80), e=st.sampled_from([0.01, 0.05, 0.2]))
def test_approx_hot_keys_bounds(spark, counts, t, e):
    rows = [(f"s{i}",) for i, c in enumerate(counts) for _ in range(c)] + [(None,)]
    df = spark.createDataFrame(rows, "k string").repartition(3)
    got = {r["key"]: r["n_est"] for r in sketches.approx_hot_keys(df, "k", t, e).collect()}
    exact = {f"s{i}": c for i, c in enumerate(counts)}
    N = sum(counts)
    for s, n in exact.items():
        if n > t:
            assert s in got
        if n <= t - e * N:
            assert s not in got
    for s, est in got.items():
        assert exact[s] - e * N <= est <= exact[s]


def test_positions_are_dense_per_group(spark):
    rows = [("g1" if i % 3 else "g2", i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, o int")
    got = ranking.positions(df, ["g"], [F.col("o")], num_partitions=7).toPandas()
    for g, part in got.groupby("g"):
        part = part.sort_values("o")
        assert list(part["pos"]) == list(range(len(part)))


# -- text shards and parsing -----------------------------------------------------------------


def test_pair_parsing_reasons(spark):
    # Made-up malformed pair lines.
    cases = {"4\t": "empty_field", "\t17": "empty_field", "\t": "empty_field", "1\tx": "not_digits", "1": "field_count",
             "1\t2\t3": "field_count", "": "field_count", " 1\t2": "not_digits", "1\t2\r": "not_digits", "1.0\t2": "not_digits",
             "-1\t2": "not_digits", "99999999999999999999\t1": "not_digits", "12\t34": None}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r["line"]: r["reason"] for r in pairs.parse_pair_lines(df).collect()}
    assert got == cases
    dflt = {r["line"]: (r["left_id"], r["right_id"]) for r in pairs.parse_pair_lines(df, default_id=1).collect() if r["reason"] is None}
    assert dflt["4\t"] == (4, 1) and dflt["\t17"] == (1, 17) and dflt["\t"] == (1, 1)


def test_vector_reasons(spark):
    # Made-up vector lines, one per defect.
    cases = {"a\t1\t0.5\t1e-3": None, "a\t1\tnan\t1": "bad_number", "a\t1\tinf\t1": "bad_number", "a\t1\t1\t": "bad_number",
             "a\tx\t1\t1": "bad_count", "a\t1": "field_count", "": "field_count", "a\t1\t0\t0": "zero_vector", "a\t1\t1": "width",
             "a\t1\t1\t2\r": "bad_number", "a\t1\t 1\t2": "bad_number"}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r["line"]: r["reason"] for r in vectors.flag_vector_lines(df, width=2).collect()}
    assert got == cases


# -- clustering ------------------------------------------------------------------------------


def test_spherical_worked_example(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([4.0, 3.0],), ([-2.0, 0.0],), ([0.0, -5.0],)], "vec array<double>")
    units = vectors.with_unit(df)
    start = np.array([[-1.0, 0.0], [1.0, 0.0]])
    labels = [r["cluster"] for r in spherical.cosine_assign(spark, units, start, ["vec"]).orderBy(F.col("vec")[1].desc()).collect()]
    assert sorted(labels) == [0, 0, 1, 1]
    upd = spherical.centroid_update(spark, units, start)
    assert np.allclose(upd.centres, [[-0.707107, -0.707107], [0.707107, 0.707107]], atol=1e-6)
    fit = spherical.spherical_fit(spark, units, start=start)
    assert fit.iterations == 2 and abs(fit.error - 0.605887) < 1e-6
    empty = spherical.spherical_fit(spark, units, start=np.array([[-1.0, 0.0], [-1.0, 0.0], [1.0, 0.0]]))
    assert empty.k_found == 2


def test_spherical_error_never_rises(spark):
    rng = np.random.default_rng(3)
    X = rng.standard_normal((300, 5)) + np.repeat(rng.standard_normal((4, 5)) * 3, 75, axis=0)
    units = vectors.with_unit(spark.createDataFrame([(x.tolist(),) for x in X], "vec array<double>"))
    fit = spherical.spherical_fit(spark, units, k=6, seed=1)
    assert all(b <= a + 1e-9 for a, b in zip(fit.history, fit.history[1:]))
    assert np.allclose(np.linalg.norm(fit.centres, axis=1), 1.0)


def test_nearest_kernel_matches_brute_force():
    rng = np.random.default_rng(0)
    X, C = rng.standard_normal((50, 4)), rng.standard_normal((7, 4))
    C[5] = C[2]
    lab, d = nearest.nearest(X, C[[0, 1, 2, 3, 4, 6]], np.array([0, 1, 2, 3, 4, 6]), nearest.SQEUCLIDEAN)
    full = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
    assert (lab == full.argmin(1)).all() and np.allclose(d, full.min(1))


def test_centroid_table_round_trip_is_bit_exact(spark, tmp_out):
    C = np.random.default_rng(1).standard_normal((3, 4))
    spherical.save_centres(spherical.centres_frame(spark, 3, C, [1, 2, 3]), f"{tmp_out}/c")
    back = spherical.load_centres(spark, f"{tmp_out}/c", 3).orderBy("cluster").collect()
    assert np.array_equal(np.array([r["centroid"] for r in back]), C)


# -- embeddings and training -------------------------------------------------------------------


def test_init_embeddings_formula(spark):
    ids = spark.createDataFrame([(5,)], "id bigint")
    row = embed.init_side(ids, "left", width=4, seed=0).first()
    for j in range(4):
        u = int(hashlib.md5(f"0:left:5:{j}".encode()).hexdigest()[:13], 16) / 2**52
        assert row["vec"][j] == pytest.approx(np.float32(0.1 * u - 0.05))
    assert row["bias"] is None


def test_checkpoint_restores_latest_complete(spark, tmp_out):
    t0 = spark.createDataFrame([("left", 1, [0.5], None)], embed.TABLE_SCHEMA)
    embed.save_checkpoint(spark, tmp_out, 0, {"table": t0})
    # A save stopped before its manifest: data written, checkpoint incomplete.
    t0.write.parquet(f"{tmp_out}/step={1:012d}/table")
    step, folder = embed.latest_checkpoint(spark, tmp_out)
    assert step == 0
    assert embed.load_checkpoint(spark, folder, "table").collect() == t0.collect()


def test_norm_summary_constant_norms(spark):
    norms = spark.createDataFrame([("left", i, 2.0) for i in range(5)], "side string, id bigint, norm double")
    rows = embed.norm_summary(norms).collect()
    assert len(rows) == 20 and sum(r["rows"] for r in rows) == 5
    assert [r["rows"] for r in rows if r["bin"] == 0] == [5]


def test_norm_quantiles_rank_error(spark):
    vals = np.random.default_rng(5).random(2000)
    norms = spark.createDataFrame([("right", i, float(v)) for i, v in enumerate(vals)], "side string, id bigint, norm double")
    for r in embed.norm_quantiles(norms).collect():
        rank = (vals <= r["value"]).sum()
        assert abs(rank - r["q"] * len(vals)) <= 0.001 * len(vals) + 1
        assert r["value"] in set(vals)


@settings(max_examples=6, deadline=None)
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None])), min_size=1, max_size=40),
    rrows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None])), min_size=1, max_size=8),
    threshold=st.integers(0, 8),
    salts=st.integers(1, 5),
    null_safe=st.booleans(),
)
def test_skew_join_composite_keys(spark, rows, rrows, threshold, salts, null_safe):
    left = spark.createDataFrame([(a, b, str(i)) for i, (a, b) in enumerate(rows)], "k1 string, k2 int, v string")
    right = spark.createDataFrame([(a, b, str(i)) for i, (a, b) in enumerate(rrows)], "k1 string, k2 int, w string")
    got, _ = skew.skew_join(left, right, ["k1", "k2"], threshold, salts, null_safe)
    want = skew.plain_join(left, right, ["k1", "k2"], null_safe)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
