"""Embedding tables: one row per id, ``(side, id, vec, bias)``.

``side`` is ``left`` (input vectors, one per address id, no bias) or ``right`` (output vectors
and biases, one per site id). Tables are ordinary DataFrames, so they scale past what a single
machine could hold, and every statistic here is an aggregation over them.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skewkit.functions.hashing import portable_uniforms
from skewkit.functions.vectors import l2_norm

DEFAULT_WIDTH = 400
INIT_RANGE = 0.05
# Starting vectors are handed on in batches of so many rows.
INIT_ROWS = 1_024
LEFT, RIGHT = "left", "right"


def init_side(ids: DataFrame, side: str, width: int = DEFAULT_WIDTH, seed: int = 0, id_col: str = "id") -> DataFrame:
    """Rows ``side, id, vec, bias`` uniform in [-0.05, 0.05) from a hash of
    ``seed:side:id:component``; biases 0 on the right and null on the left."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), INIT_ROWS):
                ids_ = batch.column("id").slice(at, INIT_ROWS)
                drawn = [portable_uniforms(f"{seed}:{side}:{i}:", 0, width) for i in ids_.to_pylist()]
                values = (2 * INIT_RANGE * np.concatenate(drawn) - INIT_RANGE).astype(np.float32)
                ends = np.arange(len(ids_) + 1, dtype=np.int32) * width
                yield pa.RecordBatch.from_pydict({"id": ids_, "vec": pa.ListArray.from_arrays(ends, values)})

    # A dictionary is a small file with much work to each row, so its rows are dealt to all cores.
    tasks = 2 * ids.sparkSession.sparkContext.defaultParallelism
    base = ids.select(F.col(id_col).cast("bigint").alias("id")).repartition(tasks, "id")
    bias = F.lit(0.0).cast("float") if side == RIGHT else F.lit(None).cast("float")
    return base.mapInArrow(vectors, "id long, vec array<float>").select(F.lit(side).alias("side"), "id", "vec", bias.alias("bias"))


def init_embeddings(left_ids: DataFrame, right_ids: DataFrame, width: int = DEFAULT_WIDTH, seed: int = 0, id_col: str = "id") -> DataFrame:
    """Both starting tables, stacked: ``side, id, vec (float), bias (float)``."""
    return init_side(left_ids, LEFT, width, seed, id_col).unionByName(init_side(right_ids, RIGHT, width, seed, id_col))


def embedding_norms(table: DataFrame) -> DataFrame:
    """``side, id, norm`` (square root of the summed squares, in double)."""
    return table.select("side", "id", l2_norm("vec").alias("norm"))


def norm_summary(norms: DataFrame, bins: int = 20) -> DataFrame:
    """Per side: every bin 0..bins-1 with its bounds, row count and the side's mean norm.

    ``bin = floor(bins * (norm - lo) / (hi - lo))`` with the largest norm in the last bin;
    when every norm is equal they all fall in bin 0. Empty bins are listed with 0 rows.
    """
    stats = norms.groupBy("side").agg(F.min("norm").alias("lo"), F.max("norm").alias("hi"), F.avg("norm").alias("mean"))
    span = F.col("hi") - F.col("lo")
    raw_bin = F.floor(F.lit(float(bins)) * (F.col("norm") - F.col("lo")) / span)
    b = F.when(span == 0, F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1))).cast("int")
    counts = norms.join(F.broadcast(stats), "side").groupBy("side", b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = stats.select("side", "lo", "hi", "mean", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return grid.join(counts, ["side", "bin"], "left").select(
        "side",
        F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * w).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "mean",
    )


QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def norm_quantiles(norms: DataFrame, qs=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """``side, q, value``: approximate quantiles (Greenwald-Khanna summaries merged across
    tasks) with rank error at most ``n / accuracy``; each value is one of the norms."""
    agg = norms.groupBy("side").agg(F.percentile_approx("norm", list(qs), accuracy).alias("vals"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select("side", F.arrays_zip(qarr.alias("q"), F.col("vals").alias("value")).alias("z")).select(
        "side", F.explode("z").alias("z")
    ).select("side", F.col("z.q").alias("q"), F.col("z.value").cast("double").alias("value"))


# -- checkpoints ----------------------------------------------------------------------------

MANIFEST = "_manifest.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def save_checkpoint(spark: SparkSession, root: str, step: int, tables: dict[str, DataFrame], extra: dict | None = None) -> str:
    """Write ``tables`` under a new folder ``root/step=<step>.<save>`` and then the manifest.

    The manifest is written last, in one small file created in a single call, so a checkpoint
    is complete exactly when its manifest exists; a save stopped midway is ignored on restore.
    Saving a step again leaves its earlier save alone; the later one is restored. If ``table`` holds
    changed rows only, ``extra["earlier"]`` lists the folders they are to be merged with.
    """
    base = f"{root.rstrip('/')}/step={step:012d}.{time.time_ns():020d}"
    for name, df in tables.items():
        # Components hardly ever repeat, so a dictionary of them would only take time.
        df.write.mode("overwrite").option("parquet.enable.dictionary", "false").parquet(f"{base}/{name}")
    fs, _, jvm = _fs(spark, base)
    manifest = {"step": step, "tables": sorted(tables), "written_at": time.time(), **(extra or {})}
    tmp = jvm.org.apache.hadoop.fs.Path(f"{base}/_{MANIFEST}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(json.dumps(manifest).encode()))
    out.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{base}/{MANIFEST}")):
        raise OSError(f"the manifest of {base} could not be put in place")
    return base


def latest_checkpoint(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """``(step, folder)`` of the newest complete checkpoint under ``root``, or None."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return None
    best = None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("step=")):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(f"{st.getPath().toString()}/{MANIFEST}")):
            continue
        step, _, save = name.split("=", 1)[1].partition(".")
        best = max(best or (-1, "", ""), (int(step), save, st.getPath().toString()))
    return best and (best[0], best[2])


def load_checkpoint(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}")


def checkpoint_parts(spark: SparkSession, folder: str) -> list[str]:
    """The folders that make up the embedding tables of a checkpoint: a whole one, then changed rows."""
    fs, _, jvm = _fs(spark, folder)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{folder}/{MANIFEST}"))
    try:
        manifest = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return [*manifest.get("earlier", []), f"{folder}/table"]


def part_name(part: str) -> str:
    """The last two folders of a part's path, which no other save has."""
    return "/".join(part.rstrip("/").split("/")[-2:])


def merged_parts(spark: SparkSession, parts: list[str]) -> DataFrame:
    """``side, id, vec, bias`` of a whole table with the rows of later parts in place of its own.

    A row that no later part holds is read as it was written, bit for bit.
    """
    if len(parts) == 1:
        return spark.read.parquet(parts[0])
    # All parts are read in one scan; the folder of a file tells its part.
    places = F.create_map(*[F.lit(x) for i, part in enumerate(parts) for x in (part_name(part), i)])
    folder = F.substring_index(F.substring_index("_metadata.file_path", "/", -3), "/", 2)
    rows = spark.read.parquet(*parts).withColumn("part", places[folder])
    # Only ids are grouped; the vectors of rows that a later part replaces are dropped where they are read.
    newest = rows.groupBy("side", "id").agg(F.max("part").alias("part"))
    return rows.join(newest, ["side", "id", "part"], "left_semi").drop("part")


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """The embedding tables of a checkpoint, changed rows merged in."""
    return merged_parts(spark, checkpoint_parts(spark, folder))


def delete_checkpoints(spark: SparkSession, folders: list[str]) -> None:
    """Delete checkpoints that the caller saved earlier in the same run and no longer needs."""
    for folder in folders:
        fs, path, _ = _fs(spark, folder)
        fs.delete(path, True)


TABLE_SCHEMA = T.StructType(
    [
        T.StructField("side", T.StringType(), False),
        T.StructField("id", T.LongType(), False),
        T.StructField("vec", T.ArrayType(T.FloatType(), False), False),
        T.StructField("bias", T.FloatType(), True),
    ]
)
