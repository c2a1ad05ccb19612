"""Frequency sketches: hot keys in one pass with a bounded error.

A Misra-Gries summary with k counters estimates every key's count within ``N / (k + 1)`` from
below, and summaries merge by adding counters and subtracting the (k+1)-th largest (Agarwal et
al., "Mergeable Summaries", 2012). Each task counts its own keys exactly with Arrow's
``value_counts`` and prunes to k counters; the per-task summaries are added in one shuffle and
pruned once more. Only k + 1 counters ever reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _prune(values: np.ndarray, k: int) -> float:
    """The (k+1)-th largest value, or 0 when there are at most k."""
    if values.size <= k:
        return 0.0
    return float(np.partition(values, values.size - k - 1)[values.size - k - 1])


def misra_gries(df: DataFrame, key: str, k: int) -> tuple[DataFrame, DataFrame]:
    """Per-task pruned summaries ``(key, c, is_total)``; a row with ``is_total`` carries the
    task's number of non-null keys."""
    schema = T.StructType(
        [T.StructField("key", T.StringType(), True), T.StructField("c", T.LongType(), False), T.StructField("is_total", T.BooleanType(), False)]
    )

    def run(batches):
        parts, total = [], 0
        for b in batches:
            col = b.column(0)
            col = col.filter(pc.is_valid(col))
            total += len(col)
            if len(col):
                vc = pc.value_counts(col)
                parts.append(pa.table({"key": vc.field("values"), "c": vc.field("counts")}))
        if parts:
            merged = pa.concat_tables(parts).group_by("key").aggregate([("c", "sum")])
            keys = merged.column("key").combine_chunks().cast(pa.string())
            vals = merged.column("c_sum").to_numpy()
        else:
            keys, vals = pa.array([], pa.string()), np.zeros(0, dtype=np.int64)
        thr = _prune(vals.astype(np.float64), k)
        keep = vals > thr
        out_keys = pa.concat_arrays([keys.filter(pa.array(keep)), pa.array([None], pa.string())])
        out_c = np.concatenate([vals[keep] - int(thr), [total]]).astype(np.int64)
        flags = np.concatenate([np.zeros(int(keep.sum()), dtype=bool), [True]])
        yield pa.RecordBatch.from_arrays([out_keys, pa.array(out_c, pa.int64()), pa.array(flags)], names=["key", "c", "is_total"])

    partial = df.select(F.col(key).cast("string")).mapInArrow(run, schema)
    return partial, schema


def approx_hot_keys(df: DataFrame, key: str, threshold: int, error: float = 1e-4) -> DataFrame:
    """``key, n_est`` for every key whose estimate exceeds ``threshold - error * N``.

    Guarantees, with N the number of non-null keys: every key with more than ``threshold``
    rows is reported; no key with at most ``threshold - error * N`` rows is; every estimate
    lies in ``[n - error * N, n]``.

    A key left out of the summary has at most ``N / (k + 1)`` rows, so the counter budget is
    ``k = max(1/error, N/threshold)``: the first term bounds the error, the second keeps every
    key above the threshold in the summary. N comes from one count of the key column.
    """
    N0 = df.where(F.col(key).isNotNull()).count()
    k = max(1, math.ceil(1.0 / error), math.ceil(N0 / max(threshold, 1)))
    partial, _ = misra_gries(df, key, k)
    merged = partial.groupBy("key", "is_total").agg(F.sum("c").alias("c")).persist()
    N = merged.where("is_total").agg(F.sum("c")).first()[0] or 0
    counters = merged.where(~F.col("is_total")).select("key", "c")
    top = counters.orderBy(F.col("c").desc()).limit(k + 1).select("c").collect()
    thr = top[k]["c"] if len(top) > k else 0
    cut = threshold - error * N
    return counters.select(F.col("key"), (F.col("c") - F.lit(thr)).alias("n_est")).where(F.col("n_est") > F.lit(cut))
