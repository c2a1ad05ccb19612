"""Spherical (cosine) k-means on unit vectors.

The data is persisted once; every Lloyd iteration is one pass that broadcasts the current
centres and returns per-cluster sums, counts and distances, reduced in the shuffle. Only the
K x d centres reach the driver, which runs the loop: mean, rescale to unit length, drop empty
clusters, test convergence by cluster id.

Semantics: a vector joins the centre minimising ``1 - x.c`` (ties to the lowest id); an empty
cluster is dropped; a cluster whose mean is all zero keeps its previous centre; the fit stops
after the first update in which every surviving centre moved by at most ``tol`` in cosine
distance, or after ``max_iter`` updates. Surviving centres are renumbered 0.. in id order at the
end, and the member counts are taken at the final centres.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewkit.operators import nearest, sweeps
from skewkit.session import job_dir, path_exists

DEFAULT_MAX_ITER = 100
DEFAULT_TOL = 1e-7
# The K grid of the sweeps: 2, 5, 10, 50-500 by 50, 600-900 by 100, 1,000-10,000 by 500.
K_GRID = (
    [2, 5, 10]
    + list(range(50, 501, 50))
    + list(range(600, 901, 100))
    + list(range(1000, 10001, 500))
)


def first_rows_centres(df: DataFrame, k: int, vec_col: str, order=("file", "line_no")) -> np.ndarray:
    """The vectors of the first ``k`` rows in ``order`` as a K x d matrix (a top-k, not a sort)."""
    rows = df.orderBy(*order).select(vec_col).limit(k).collect()
    if not rows:
        raise ValueError("no rows to take centres from")
    return np.array([r[0] for r in rows], dtype=np.float64)


def random_unit_start(k: int, d: int, seed: int) -> np.ndarray:
    """``k`` standard normal vectors of width ``d`` scaled to unit length."""
    g = np.random.default_rng(seed).standard_normal((k, d))
    return g / np.linalg.norm(g, axis=1, keepdims=True)


def spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Give small inputs at least one partition per core, so the kernel runs in parallel."""
    n = spark.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df


def cosine_assign(spark: SparkSession, units: DataFrame, centres: np.ndarray, keep: list[str], vec_col: str = "unit") -> DataFrame:
    """``keep`` columns with ``cluster`` (nearest centre id) and ``dist`` (``1 - x.c``)."""
    return nearest.assign(spark, units, centres, vec_col, keep, nearest.COSINE)


@dataclass
class UpdateResult:
    ids: np.ndarray  # surviving cluster ids, ascending
    n: np.ndarray  # members at the previous centres
    centres: np.ndarray  # new unit centres, one row per surviving id
    error: float  # sum of distances at the previous centres


def centroid_update(spark: SparkSession, units: DataFrame, centres: np.ndarray, ids: np.ndarray | None = None, vec_col: str = "unit") -> UpdateResult:
    """One Lloyd step: assign to ``centres``, average each cluster, rescale to unit length."""
    ids = np.arange(centres.shape[0]) if ids is None else np.asarray(ids)
    got = nearest.totals_for(spark, units, {0: centres}, vec_col)
    pos, n, sums, dists = got.get(0, (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros((0, 0)), np.zeros(0)))
    if pos.size == 0:
        return UpdateResult(ids[:0], n, centres[:0], 0.0)
    means = sums / n[:, None]
    norms = np.linalg.norm(means, axis=1)
    new = centres[pos].copy()
    ok = norms > 0
    new[ok] = means[ok] / norms[ok, None]
    return UpdateResult(ids[pos], n, new, float(dists.sum()))


@dataclass
class FitResult:
    k: int
    centres: np.ndarray  # surviving centres, renumbered 0.. in id order
    n: np.ndarray  # members at the final centres
    iterations: int
    error: float  # sum of 1 - x.c at the final centres
    seconds: float = 0.0
    history: list[float] = field(default_factory=list)  # error before each update

    @property
    def k_found(self) -> int:
        return int(self.centres.shape[0])

    def frame(self, spark: SparkSession, with_k: bool = False) -> DataFrame:
        rows = [
            ((self.k,) if with_k else ()) + (i, [float(x) for x in c], int(m), self.iterations)
            for i, (c, m) in enumerate(zip(self.centres, self.n))
        ]
        fields = ([T.StructField("k", T.IntegerType(), False)] if with_k else []) + [
            T.StructField("cluster", T.IntegerType(), False),
            T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False),
            T.StructField("n", T.LongType(), False),
            T.StructField("iterations", T.IntegerType(), False),
        ]
        return spark.createDataFrame(rows, T.StructType(fields))


def spherical_fit(
    spark: SparkSession,
    units: DataFrame,
    k: int | None = None,
    start: np.ndarray | None = None,
    seed: int = 0,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
    vec_col: str = "unit",
    persist: bool = True,
) -> FitResult:
    """Fit spherical k-means from ``start`` or from ``k`` seeded random unit vectors."""
    t0 = time.time()
    data = units.select(vec_col)
    if persist:
        data = spread(data, spark).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if start is None:
            if k is None:
                raise ValueError("give k or start centres")
            width = len(data.first()[0])
            start = random_unit_start(k, width, seed)
        C = np.asarray(start, dtype=np.float64)
        ids = np.arange(C.shape[0])
        history: list[float] = []
        iterations = 0
        while iterations < max_iter:
            upd = centroid_update(spark, data, C, ids, vec_col)
            history.append(upd.error)
            iterations += 1
            old = C[np.searchsorted(ids, upd.ids)]
            moved = 1.0 - np.einsum("ij,ij->i", upd.centres, old)
            C, ids = upd.centres, upd.ids
            if C.shape[0] == 0 or np.all(moved <= tol):
                break
        _, n, _, dists = _final_counts(spark, data, C, vec_col)
        return FitResult(
            k=int(start.shape[0]),
            centres=C,
            n=n,
            iterations=iterations,
            error=float(dists.sum()),
            seconds=time.time() - t0,
            history=history,
        )
    finally:
        if persist:
            data.unpersist()


def _final_counts(spark, data, C, vec_col):
    got = nearest.totals_for(spark, data, {0: C}, vec_col)
    pos, n, sums, dists = got.get(0, (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros((0, 0)), np.zeros(0)))
    full_n = np.zeros(C.shape[0], dtype=np.int64)
    full_n[pos] = n
    return pos, full_n, sums, dists


def cosine_error(spark: SparkSession, units: DataFrame, centres: np.ndarray, vec_col: str = "unit") -> DataFrame:
    """One row ``n, error``: the vector count and the sum of ``1 - x.c`` to the nearest centre."""
    labelled = cosine_assign(spark, units, centres, [], vec_col)
    return labelled.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("dist"), F.lit(0.0)).alias("error"))


# Bytes of centres broadcast together in one wave of a sweep.
SWEEP_WAVE_BYTES = 128 * 1024 * 1024


def _waves(grid, width: int) -> list[list[int]]:
    """Split the grid into waves whose centre matrices fit ``SWEEP_WAVE_BYTES`` together."""
    waves, cur, size = [], [], 0
    for k in grid:
        b = k * width * 8
        if cur and size + b > SWEEP_WAVE_BYTES:
            waves.append(cur)
            cur, size = [], 0
        cur.append(k)
        size += b
    if cur:
        waves.append(cur)
    return waves


def _update(tol: float):
    """Means scaled to unit length; empty clusters are dropped, and a zero mean keeps its old centre."""

    def update(C: np.ndarray, ids: np.ndarray, n: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, bool]:
        means = sums / n[:, None]
        norms = np.linalg.norm(means, axis=1)
        new = C[ids].copy()
        ok = norms > 0
        new[ok] = means[ok] / norms[ok, None]
        return new, bool(np.all(1.0 - np.einsum("ij,ij->i", new, C[ids]) <= tol))

    return update


def _result(m: sweeps.Fitted) -> FitResult:
    return FitResult(k=m.k, centres=m.centres, n=m.n, iterations=m.iterations, error=m.cost, seconds=m.seconds, history=m.history)


def fit_many(
    spark: SparkSession,
    data: DataFrame,
    starts: dict[int, np.ndarray],
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
    vec_col: str = "unit",
) -> dict[int, FitResult]:
    """Fit one spherical model per start matrix, all updated in the same data passes.

    Each model follows exactly the steps of :func:`spherical_fit`.
    """
    passes = sweeps.fit_in_passes(spark, data, starts, _update(tol), nearest.COSINE, max_iter, vec_col)
    return {m.k: _result(m) for done in passes for m in done}


def sweep(
    spark: SparkSession,
    units: DataFrame,
    grid=K_GRID,
    seed: int = 0,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
    out_path: str | None = None,
    vec_col: str = "unit",
) -> list[FitResult]:
    """Fit each K of ``grid`` on one persisted copy of the vectors; save each K's centres.

    The grid is fitted in waves of models whose centres fit one broadcast together; a wave
    shares its data passes. Every K is saved under ``out_path`` as soon as it is fitted, and K that an
    earlier run saved there are read back instead of fitted. ``seconds`` is the K's share of the passes.
    """
    found = saved_fits(spark, out_path) if out_path else {}
    missing = [k for k in grid if k not in found]
    if missing:
        data = spread(units.select(vec_col), spark).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            width = len(data.first()[0])
            for wave in _waves(missing, width):
                starts = {k: random_unit_start(k, width, seed + k) for k in wave}
                for done in sweeps.fit_in_passes(spark, data, starts, _update(tol), nearest.COSINE, max_iter, vec_col):
                    results = [_result(m) for m in done]
                    found |= {r.k: r for r in results}
                    if out_path:
                        save_fits(spark, results, out_path)
        finally:
            data.unpersist()
    return [found[k] for k in grid]


def _summaries(out_path: str) -> str:
    return f"{out_path.rstrip('/')}.fitted"


def save_fits(spark: SparkSession, results: list[FitResult], out_path: str) -> None:
    """Save centres under ``out_path`` by K, and then a row for each K, which marks it as complete."""
    columns = {
        "k": np.repeat([r.k for r in results], [r.k_found for r in results]).astype(np.int32),
        "cluster": np.concatenate([np.arange(r.k_found, dtype=np.int32) for r in results]),
        "centroid": pa.array([c for r in results for c in r.centres], pa.list_(pa.float64())),
        "n": np.concatenate([r.n for r in results]).astype(np.int64),
    }
    save_centres(spark.createDataFrame(pa.table(columns)).coalesce(1), out_path)
    sweep_frame(spark, results).coalesce(1).write.mode("append").parquet(_summaries(out_path))


def saved_fits(spark: SparkSession, out_path: str) -> dict[int, FitResult]:
    """The fits that are complete under ``out_path``, by K."""
    if not path_exists(spark, _summaries(out_path)):
        return {}
    rows = spark.read.parquet(_summaries(out_path)).collect()
    found = {r.k: FitResult(r.k, np.zeros((0, 0)), np.zeros(0, np.int64), r.iterations, r.error, r.seconds) for r in rows}
    centres: dict[int, list] = {}
    for c in load_centres(spark, out_path).orderBy("k", "cluster").toLocalIterator():
        centres.setdefault(c.k, []).append(c)
    for k, fit in found.items():
        if k in centres:
            fit.centres = np.array([c.centroid for c in centres[k]])
            fit.n = np.array([c.n for c in centres[k]], np.int64)
    return found


def label_agreement(cells: DataFrame) -> DataFrame:
    """Agreement of two labellings per model, from ``cells (model, a, b, n)``: how many rows have both labels.

    ``n, pairs_a, pairs_b, pairs_both, agreement``: the rows, the pairs of rows that share a label in the
    first, the second and both labellings, and the adjusted Rand index, which is 1 for equal
    labellings and about 0 for unrelated ones. The names of the labels do not matter.
    """
    pairs = F.expr("sum(n * (n - 1) div 2)")
    both = cells.groupBy("model").agg(F.sum("n").alias("n"), pairs.alias("pairs_both"))
    for side in "ab":
        sizes = cells.groupBy("model", side).agg(F.sum("n").alias("n"))
        both = both.join(sizes.groupBy("model").agg(pairs.alias(f"pairs_{side}")), "model")
    a, b, all_pairs = (F.expr(x).cast("double") for x in ("pairs_a", "pairs_b", "n * (n - 1) div 2"))
    chance = F.when(all_pairs > 0, a * b / all_pairs)
    rest = (a + b) / 2 - chance
    index = F.when(rest != 0, (F.col("pairs_both") - chance) / rest)
    return both.select("model", "n", "pairs_a", "pairs_b", "pairs_both", F.coalesce(index, F.lit(1.0)).alias("agreement"))


def stability(spark: SparkSession, units: DataFrame, grid=K_GRID, seeds: tuple[int, int] = (0, 1), vec_col: str = "unit") -> DataFrame:
    """For each K, how far the labels of two fits from different starts agree: ``k`` and :func:`label_agreement`."""
    data = spread(units.select(vec_col), spark).persist(StorageLevel.MEMORY_AND_DISK)
    path = job_dir(spark, "stability")
    try:
        head = data.first()
        if head is None:
            raise ValueError("no vectors to cluster")
        for i, wave in enumerate(_waves(grid, 2 * len(head[0]))):
            # Both fits of every K of the wave share the same passes.
            starts = {2 * k + s: random_unit_start(k, len(head[0]), seeds[s]) for k in wave for s in (0, 1)}
            fits = fit_many(spark, data, starts, vec_col=vec_col)
            both = {k: (fits[2 * k].centres, fits[2 * k + 1].centres) for k in wave}
            nearest.joint_labels(spark, data, both, vec_col).write.parquet(f"{path}/wave={i}")
    finally:
        data.unpersist()
    return label_agreement(spark.read.parquet(path)).withColumnRenamed("model", "k")


def sweep_frame(spark: SparkSession, results: list[FitResult]) -> DataFrame:
    rows = [(r.k, r.k_found, r.iterations, r.error, r.seconds) for r in results]
    schema = T.StructType(
        [
            T.StructField("k", T.IntegerType(), False),
            T.StructField("k_found", T.IntegerType(), False),
            T.StructField("iterations", T.IntegerType(), False),
            T.StructField("error", T.DoubleType(), False),
            T.StructField("seconds", T.DoubleType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


CENTRE_SCHEMA = T.StructType(
    [
        T.StructField("k", T.IntegerType(), False),
        T.StructField("cluster", T.IntegerType(), False),
        T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("n", T.LongType(), False),
    ]
)


def centres_frame(spark: SparkSession, k: int, centres: np.ndarray, n) -> DataFrame:
    rows = [(int(k), i, [float(x) for x in c], int(m)) for i, (c, m) in enumerate(zip(centres, n))]
    return spark.createDataFrame(rows, CENTRE_SCHEMA)


def save_centres(centres: DataFrame, path: str) -> None:
    """Save centres ``(k, cluster, centroid, n)`` in a Parquet table partitioned by ``k``.

    The saved K replace their earlier centres; other K stay.

    Doubles are stored as binary Parquet doubles, so a reload is bit-identical; nothing is
    ever evaluated from file content.
    """
    centres.select("k", "cluster", "centroid", "n").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("k").parquet(path)


def load_centres(spark: SparkSession, path: str, k: int | None = None) -> DataFrame:
    """Read centres back (optionally one K, pruned by partition)."""
    df = spark.read.schema(CENTRE_SCHEMA).parquet(path)
    if k is not None:
        df = df.where(F.col("k") == F.lit(k))
    return df.select("k", "cluster", "centroid", "n")
