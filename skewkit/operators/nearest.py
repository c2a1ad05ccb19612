"""Nearest-centre search over Arrow batches.

Labelling N vectors against K centres is, in SQL terms, a broadcast nested-loop join followed by
an argmin; at K = 10,000 that would materialise N x K rows. Instead the centre matrix is
broadcast once (its size is checked) and each task multiplies bounded row blocks of its Arrow
batches with it in NumPy, emitting either a label per row or per-cluster partial sums. Only the
K x d centres ever reach the driver.

Many centres are searched in groups around pivots. A vector is at least as far from every centre of
a group as it is from the pivot, less the group's radius, so groups that cannot hold a nearer centre
than the best so far are skipped for that vector.

Most vectors have one centre that is clearly the nearest. A product in single precision finds it, with
a bound on its rounding errors; only the other vectors are searched in double precision.

The matrix product only picks candidates: distances within rounding errors of the best are computed
again, one pair at a time, so labels and distances do not depend on batches or on the grouping. Ties
go to the lowest centre id, and identical centres are collapsed to their first occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COSINE = "cosine"
SQEUCLIDEAN = "sqeuclidean"

# Largest centre matrix this kernel broadcasts (bytes). 10,000 centres of width 400 take 32 MB.
MAX_CENTRE_BYTES = 512 * 1024 * 1024
# Upper bound on the elements of one temporary block (rows x centres).
_BLOCK_ELEMS = 4_000_000
# The same in single precision; a block stays in a processor's cache.
_SCREEN_ELEMS = 1_000_000
# Rounding error of single precision, relative to a number.
_SINGLE = 2.0**-24
# Centres are searched in groups from this many on.
_GROUPED_FROM = 512
# Relative to the squared lengths, far above the rounding error of a matrix product.
_MARGIN = 1e-9


def _check_centres(centres: np.ndarray) -> np.ndarray:
    c = np.ascontiguousarray(centres, dtype=np.float64)
    if c.ndim != 2 or c.shape[0] < 1 or c.shape[1] < 1:
        raise ValueError("centres must be a non-empty K x d matrix")
    if c.nbytes > MAX_CENTRE_BYTES:
        raise ValueError(f"centre matrix of {c.nbytes} bytes exceeds the broadcast bound")
    return c


def _distinct_first(centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct centres in order of first occurrence, and their original ids.

    Rows are compared as raw bytes (one opaque value per row), which is much faster than a
    row-wise lexicographic sort of a large matrix.
    """
    c = np.ascontiguousarray(centres)
    rows = c.view(np.dtype((np.void, c.dtype.itemsize * c.shape[1]))).ravel()
    _, first = np.unique(rows, return_index=True)
    first = np.sort(first)
    return c[first], first


@dataclass
class Centres:
    """Distinct centres with their ids, ordered by group; ``starts`` has where each group begins."""

    values: np.ndarray
    ids: np.ndarray
    pivots: np.ndarray
    radii: np.ndarray
    starts: np.ndarray


def prepared(centres: np.ndarray, ids: np.ndarray | None = None, grouped: bool = True) -> Centres:
    """Centres ready for :func:`search`; grouped by a few rounds of k-means if there are many.

    Groups take a while to find; centres that are searched in one pass only do as well without.
    """
    values, first = _distinct_first(_check_centres(centres)) if ids is None else (centres, ids)
    k = len(values)
    if k < _GROUPED_FROM or not grouped:
        return Centres(values, first, values[:1], np.full(1, np.inf), np.array([0, k]))
    pivots = values[:: int(k**0.5)].copy()
    for _ in range(4):
        group = np.argmin((pivots**2).sum(axis=1) - 2 * values @ pivots.T, axis=1)
        sizes = np.bincount(group, minlength=len(pivots))
        sums = np.zeros_like(pivots)
        np.add.at(sums, group, values)
        pivots = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], pivots)
    order = np.argsort(group, kind="stable")
    radii = np.zeros(len(pivots))
    np.maximum.at(radii, group, np.linalg.norm(values - pivots[group], axis=1))
    return Centres(values[order], first[order], pivots, radii, np.concatenate([[0], np.cumsum(sizes)]))


def _exact(X: np.ndarray, centres: np.ndarray, metric: str) -> np.ndarray:
    """The distance of each row of ``X`` to the same row of ``centres``."""
    if metric == COSINE:
        return 1.0 - np.einsum("ij,ij->i", X, centres)
    difference = X - centres
    return np.einsum("ij,ij->i", difference, difference)


def _search_block(X: np.ndarray, C: Centres, metric: str) -> tuple[np.ndarray, np.ndarray, int]:
    lengths, sizes = (X**2).sum(axis=1), (C.values**2).sum(axis=1)
    slack = _MARGIN * (lengths + sizes.max())
    best = np.full(len(X), np.inf)  # squared distance to the nearest centre so far
    rows, places, near, compared = [], [], [], 0
    away = np.sqrt(np.maximum(lengths[:, None] + (C.pivots**2).sum(axis=1) - 2 * X @ C.pivots.T, 0))
    home = away.argmin(axis=1)
    for own in (True, False):  # the group of the nearest pivot first: it gives a close bound
        for g, (a, b) in enumerate(zip(C.starts, C.starts[1:])):
            reach = home == g if own else (home != g) & (away[:, g] - C.radii[g] <= np.sqrt(best + slack))
            at = np.flatnonzero(reach)
            if a == b or not len(at):
                continue
            found = lengths[at, None] + sizes[a:b] - 2 * X[at] @ C.values[a:b].T
            compared += found.size
            best[at] = np.minimum(best[at], found.min(axis=1))
            r, c = np.nonzero(found <= (best[at] + slack[at])[:, None])
            rows.append(at[r])
            places.append(a + c)
            near.append(found[r, c])
    rows, places, near = np.concatenate(rows), np.concatenate(places), np.concatenate(near)
    kept = near <= best[rows] + slack[rows]
    rows, places = rows[kept], places[kept]
    exact = _exact(X[rows], C.values[places], metric)
    order = np.lexsort((C.ids[places], exact, rows))
    first = order[np.searchsorted(rows[order], np.arange(len(X)))]
    return C.ids[places[first]], exact[first], compared


def _clearly_nearest(X: np.ndarray, C: Centres) -> np.ndarray:
    """The place in ``C`` of the centre nearest to each row of ``X``, or -1 where rounding errors leave it open."""
    middle = C.values.mean(axis=0)
    near, d = C.values - middle, X.shape[1]
    sizes = (near**2).sum(axis=1)
    # With a column of ones beside the vectors, one product gives |c|^2 - 2 x.c.
    product = np.vstack([-2 * near.T, sizes]).astype(np.float32)
    at_once, places = max(1, _SCREEN_ELEMS // len(sizes)), np.full(len(X), -1)
    for i in range(0, len(X), at_once):
        part = X[i : i + at_once] - middle
        lengths = (part**2).sum(axis=1)
        found = np.hstack([part, np.ones((len(part), 1))]).astype(np.float32) @ product
        rows, first = np.arange(len(part)), found.argmin(axis=1)
        best = found[rows, first].astype(np.float64)
        found[rows, first] = np.inf
        error = (d + 8) * _SINGLE * (2 * np.sqrt(lengths * sizes.max()) + sizes.max())
        slack = 2 * _MARGIN * ((X[i : i + at_once] ** 2).sum(axis=1) + (C.values**2).sum(axis=1).max())
        clear = found.min(axis=1) - best > 2 * error + slack
        places[i : i + at_once] = np.where(clear, first, -1)
    return places


def search(X: np.ndarray, C: Centres, metric: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids of the nearest centres of the rows of ``X``, their distances, and how many were computed in double precision."""
    if metric not in (COSINE, SQEUCLIDEAN):
        raise ValueError(f"unknown metric {metric!r}")
    with np.errstate(over="ignore", invalid="ignore"):
        places = _clearly_nearest(X, C)
    labels, distances, compared = C.ids[places], _exact(X, C.values[places], metric), 0
    open_ = np.flatnonzero(places < 0)
    at_once = max(1, _BLOCK_ELEMS // len(C.values))
    for i in range(0, len(open_), at_once):
        at = open_[i : i + at_once]
        labels[at], distances[at], n = _search_block(X[at], C, metric)
        compared += n
    return labels, distances, compared


def nearest(X: np.ndarray, C: np.ndarray, ids: np.ndarray, metric: str) -> tuple[np.ndarray, np.ndarray]:
    """Label rows of ``X`` with the id of their nearest row of ``C``; return (ids, distances)."""
    return search(X, prepared(C, ids), metric)[:2]


def _matrix(col: pa.Array, d: int) -> np.ndarray:
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    if flat.size != len(col) * d:
        raise ValueError("vectors do not all have the width of the centres")
    return flat.reshape(len(col), d)


def assign(
    spark: SparkSession,
    vectors: DataFrame,
    centres: np.ndarray,
    vec_col: str,
    keep: list[str],
    metric: str = COSINE,
    cluster_col: str = "cluster",
    dist_col: str = "dist",
) -> DataFrame:
    """``keep`` columns of each row with its nearest centre id and the distance to it.

    The cosine distance is ``1 - x.c`` (vectors and centres of unit length); the Euclidean one
    is the squared distance summed in double.
    """
    d = np.shape(centres)[1]
    bc = spark.sparkContext.broadcast(prepared(centres))
    keep_fields = [vectors.schema[c] for c in keep]
    schema = T.StructType(
        keep_fields
        + [T.StructField(cluster_col, T.IntegerType(), False), T.StructField(dist_col, T.DoubleType(), False)]
    )

    def run(batches):
        for b in batches:
            lab, dist, _ = search(_matrix(b.column(vec_col), d), bc.value, metric)
            cols = [b.column(c) for c in keep] + [pa.array(lab.astype(np.int32)), pa.array(dist)]
            yield pa.RecordBatch.from_arrays(cols, schema=pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields]))

    return vectors.select(*keep, vec_col).mapInArrow(run, schema)


_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("model", T.IntegerType(), False),
        T.StructField("cluster", T.IntegerType(), False),
        T.StructField("n", T.LongType(), False),
        T.StructField("dist", T.DoubleType(), False),
        T.StructField("s", T.ArrayType(T.DoubleType(), False), False),
    ]
)
_PARTIAL_ARROW = pa.schema(
    [
        pa.field("model", pa.int32(), False),
        pa.field("cluster", pa.int32(), False),
        pa.field("n", pa.int64(), False),
        pa.field("dist", pa.float64(), False),
        pa.field("s", pa.list_(pa.field("element", pa.float64(), False)), False),
    ]
)


def multi_partial_sums(
    spark: SparkSession,
    vectors: DataFrame,
    models: dict[int, np.ndarray],
    vec_col: str,
    metric: str = COSINE,
) -> DataFrame:
    """Per-task partial sums of the vectors nearest each centre, for several centre sets in
    one pass over the data.

    ``models`` maps a model id to its K x d centres. Each task labels its batches against
    every model and emits one row per (model, non-empty cluster): ``model, cluster, n, dist,
    s`` with the member count, summed distance and component sums, so one pass gives both a
    Lloyd update and the cost at the current centres for every model.
    """
    total = sum(C.nbytes for C in models.values())
    if total > MAX_CENTRE_BYTES:
        raise ValueError(f"centre matrices of {total} bytes exceed the broadcast bound")
    d = next(iter(models.values())).shape[1]
    bc = spark.sparkContext.broadcast({m: (prepared(C), C.shape[0]) for m, C in models.items()})

    def run(batches):
        models_ = bc.value
        acc = {m: (np.zeros((k, d)), np.zeros(k, dtype=np.int64), np.zeros(k)) for m, (_, k) in models_.items()}
        for b in batches:
            X = _matrix(b.column(vec_col), d)
            for m, (C, k) in models_.items():
                lab, dist, _ = search(X, C, metric)
                sums, counts, dists = acc[m]
                np.add.at(sums, lab, X)
                counts += np.bincount(lab, minlength=k)
                dists += np.bincount(lab, weights=dist, minlength=k)
        for m, (sums, counts, dists) in acc.items():
            nz = np.nonzero(counts)[0]
            if not nz.size:
                continue
            s_arr = pa.FixedSizeListArray.from_arrays(pa.array(sums[nz].ravel()), d).cast(_PARTIAL_ARROW.field("s").type)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(nz.size, m, dtype=np.int32)),
                    pa.array(nz.astype(np.int32)),
                    pa.array(counts[nz]),
                    pa.array(dists[nz]),
                    s_arr,
                ],
                schema=_PARTIAL_ARROW,
            )

    return vectors.select(vec_col).mapInArrow(run, _PARTIAL_SCHEMA)


def joint_labels(spark: SparkSession, vectors: DataFrame, models: dict[int, tuple[np.ndarray, np.ndarray]], vec_col: str, metric: str = COSINE) -> DataFrame:
    """``model, a, b, n``: how many vectors have label ``a`` with the first and ``b`` with the second
    centres of each model, for all models in one pass."""
    if sum(C.nbytes for both in models.values() for C in both) > MAX_CENTRE_BYTES:
        raise ValueError("centre matrices exceed the broadcast bound")
    d = next(iter(models.values()))[0].shape[1]
    bc = spark.sparkContext.broadcast({m: [prepared(C) for C in both] for m, both in models.items()})

    def run(batches):
        for batch in batches:
            X = _matrix(batch.column(vec_col), d)
            for m, both in bc.value.items():
                labels = np.stack([search(X, C, metric)[0] for C in both])
                cells, n = np.unique(labels, axis=1, return_counts=True)
                yield pa.RecordBatch.from_pydict({"model": pa.array(np.full(len(n), m), pa.int32()), "a": cells[0], "b": cells[1], "n": n})

    found = vectors.select(vec_col).mapInArrow(run, "model int, a long, b long, n long")
    return found.groupBy("model", "a", "b").agg(F.sum("n").alias("n"))


# Partial sums are reduced on the Spark driver without a shuffle when at most this many values
# (tasks x centres x (width + 2)) can arrive; larger ones are reduced in the cluster first.
DIRECT_REDUCE_VALUES = 4_000_000


def collect_multi_totals(partials: DataFrame, bound: int | None = None) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per model: ``(ids, counts, sums, dists)`` of its non-empty clusters, ordered by id.

    ``bound`` is an upper bound on the values the partial rows hold (tasks x centres x (d + 2)).
    Below ``DIRECT_REDUCE_VALUES`` they are summed on the Spark driver; otherwise they are
    reduced per (model, cluster) by MLlib's ``Summarizer``, a partially aggregated vector sum,
    so only one row per cluster reaches the driver.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    if bound is not None and bound <= DIRECT_REDUCE_VALUES:
        rows = partials.toPandas()
        if rows.empty:
            return {}
        key = rows["model"].astype(np.int64) * (1 << 32) + rows["cluster"].astype(np.int64)
        uniq, inv = np.unique(key.to_numpy(), return_inverse=True)
        S = np.zeros((uniq.size, len(rows["s"].iloc[0])))
        np.add.at(S, inv, np.vstack(rows["s"].to_numpy()))
        pdf = pd.DataFrame(
            {
                "model": (uniq >> 32).astype(np.int64),
                "cluster": (uniq & 0xFFFFFFFF).astype(np.int64),
                "n": np.bincount(inv, weights=rows["n"].to_numpy(np.float64)).round().astype(np.int64),
                "dist": np.bincount(inv, weights=rows["dist"].to_numpy(np.float64)),
                "s": list(S),
            }
        )
    else:
        totals = partials.groupBy("model", "cluster").agg(
            F.sum("n").alias("n"),
            F.sum("dist").alias("dist"),
            vector_to_array(Summarizer.sum(array_to_vector("s"))).alias("s"),
        )
        pdf = totals.toPandas()
    out = {}
    for m, part in pdf.groupby("model"):
        part = part.sort_values("cluster")
        sums = np.vstack([np.asarray(v, dtype=np.float64) for v in part["s"]])
        out[int(m)] = (part["cluster"].to_numpy(np.int64), part["n"].to_numpy(np.int64), sums, part["dist"].to_numpy(np.float64))
    return out


def partial_bound(vectors: DataFrame, models: dict[int, np.ndarray]) -> int:
    """Upper bound on the values :func:`multi_partial_sums` emits for ``vectors``."""
    tasks = vectors.rdd.getNumPartitions()
    return tasks * sum(C.shape[0] * (C.shape[1] + 2) for C in models.values())


def totals_for(spark: SparkSession, vectors: DataFrame, models: dict[int, np.ndarray], vec_col: str, metric: str = COSINE):
    """One pass of :func:`multi_partial_sums` reduced by :func:`collect_multi_totals`."""
    bound = partial_bound(vectors, models)
    return collect_multi_totals(multi_partial_sums(spark, vectors, models, vec_col, metric), bound)


def _arrow_type(t: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(t)


