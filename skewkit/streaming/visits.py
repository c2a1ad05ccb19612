"""Structured Streaming jobs over the visit log.

The log is read with the file stream source in arrival order. Every job keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off without losing or repeating rows:

* Running counts use Spark's stateful aggregation in update mode; each micro-batch writes the
  changed counts into a keyed table (:class:`KeyedTable`) under its batch id, so a replayed
  batch rewrites its own folder instead of counting twice; readers merge the batches.
* Windowed counts are emitted once per window by an append-mode aggregation with a watermark.
* Appends go through the exactly-once file sink, or through per-batch folders named by batch id.
* Redelivered rows are dropped with ``dropDuplicatesWithinWatermark``; copies of a row share
  their event time, so the state holds only the keys inside the watermark delay.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.operators import embed

log = logging.getLogger(__name__)

DEFAULT_THRESHOLD = 100_000


def read_visits_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The visit log at ``source`` (a Parquet file, folder or glob) as a stream."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


class KeyedTable:
    """A table keyed by ``keys``, written by micro-batches and merged when read.

    Each micro-batch appends only its changed rows, into a folder named by its batch id
    (``batch=<id>``); replaying a batch after a restart overwrites that folder, so nothing is
    counted twice. Readers merge the batches: :meth:`latest` keeps each key's row from its
    newest batch (upserted absolute values), :meth:`totals` adds each key's rows (additive
    deltas). Writing costs the size of the changes, not of the table.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), keys

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Record ``changed`` (absolute values) as the keys' current rows from this batch on."""
        self._write(changed, batch_id)

    def add(self, delta: DataFrame, batch_id: int) -> None:
        """Record ``delta`` to be added key by key to the earlier batches' values."""
        self._write(delta, batch_id)

    def _read(self) -> DataFrame | None:
        fs, p, _ = embed._fs(self.spark, self.path)
        if not fs.exists(p) or not any(st.getPath().getName().startswith("batch=") for st in fs.listStatus(p)):
            return None
        return self.spark.read.parquet(self.path)

    def latest(self) -> DataFrame | None:
        """One row per key: its values from the newest batch that changed it."""
        rows = self._read()
        if rows is None:
            return None
        values = [c for c in rows.columns if c not in self.keys and c != "batch"]
        newest = F.max_by(F.struct(*values), F.col("batch")).alias("__v")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, *[F.col(f"__v.{v}").alias(v) for v in values])

    def totals(self, value_cols: list[str]) -> DataFrame | None:
        """One row per key: its values summed over all batches."""
        rows = self._read()
        if rows is None:
            return None
        return rows.groupBy(*self.keys).agg(*[F.sum(v).alias(v) for v in value_cols])


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


def running_counts(
    spark: SparkSession,
    stream: DataFrame,
    keys: list[str],
    out: str,
    count_col: str = "n",
    after_batch=None,
) -> KeyedTable:
    """Count rows per key while the stream runs; upsert changed counts into a keyed table.

    ``after_batch(table, batch_id)`` runs after each micro-batch's upsert, to publish views of
    the current table.
    """
    table = KeyedTable(spark, f"{out}/table", keys)
    counts = stream.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_col)
    )

    def sink(df: DataFrame, batch_id: int) -> None:
        table.upsert(df, batch_id)
        if after_batch is not None:
            after_batch(table, batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(sink), f"{out}/checkpoint")
    return table


def hot_sites(spark: SparkSession, source: str, out: str, threshold: int = DEFAULT_THRESHOLD, files_per_trigger=None) -> DataFrame:
    """Sites with more than ``threshold`` rows so far: site, n.

    After every micro-batch the current hot set is published to ``out/hot`` (rewritten whole;
    it holds at most rows / threshold sites), so readers see it advance with the stream.
    """

    def publish(table: KeyedTable, batch_id: int) -> None:
        current = table.latest()
        current.where(F.col("n") > F.lit(threshold)).select("site", "n").write.mode("overwrite").parquet(f"{out}/hot")

    stream = read_visits_stream(spark, source, files_per_trigger).select("site")
    table = running_counts(spark, stream, ["site"], out, after_batch=publish)
    current = table.latest()
    if current is None:
        return spark.createDataFrame([], "site string, n bigint")
    return current.where(F.col("n") > F.lit(threshold)).select("site", "n")


def pair_counts(spark: SparkSession, source: str, out: str, files_per_trigger=None) -> DataFrame:
    """The keyed table of (ip, site) visit counts: ip, site, num."""
    stream = read_visits_stream(spark, source, files_per_trigger).select("ip", "site")
    table = running_counts(spark, stream, ["ip", "site"], out, "num")
    current = table.latest()
    return current if current is not None else spark.createDataFrame([], "ip string, site string, num bigint")


def hourly_site_visits(
    spark: SparkSession,
    source: str,
    out: str,
    allowed_lateness: str = "2 hours",
    files_per_trigger=None,
) -> tuple[DataFrame, int]:
    """Visits per site and UTC hour of ``seen_at``, counting only rows that arrive at most
    ``allowed_lateness`` after their window ends; returns (site, window_start, visits) and the
    number of rows dropped as late.

    Two queries read the stream:

    * Final windows: rows are grouped by (site, window, closing time) with a watermark of three
      hours on the closing time, in append mode, so Spark emits each window exactly once, when
      it can no longer change, to ``out/final``. In arrival order ``received_at`` never
      decreases, so the watermark never drops a row the lateness rule keeps.
    * Current counts: each micro-batch adds its window counts and its late-row count to keyed
      tables (versions per batch id), which hold every window seen so far, final or not.
    """
    # UTC hour from epoch seconds, whatever the session time zone.
    start = F.timestamp_seconds(F.floor(F.col("seen_at").cast("long") / F.lit(3600)) * F.lit(3600))
    close = start + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {allowed_lateness}")

    def shaped():
        rows = read_visits_stream(spark, source, files_per_trigger).where(F.col("site").isNotNull())
        return rows.select("site", start.alias("window_start"), close.alias("close_at"), "received_at").withColumn(
            "late", F.col("received_at") > F.col("close_at")
        )

    final = (
        shaped()
        .where(~F.col("late"))
        .withWatermark("close_at", "3 hours")
        .groupBy("site", "window_start", "close_at")
        .agg(F.count(F.lit(1)).alias("visits"))
        .select("site", "window_start", "visits")
    )
    append_stream(final, f"{out}/final")

    windows = KeyedTable(spark, f"{out}/table", ["site", "window_start"])
    late = KeyedTable(spark, f"{out}/late", ["kind"])

    def sink(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        counts = df.where(~F.col("late")).groupBy("site", "window_start").agg(F.count(F.lit(1)).alias("visits"))
        windows.add(counts, batch_id)
        dropped = df.where(F.col("late")).agg(F.count(F.lit(1)).alias("n")).select(F.lit("late").alias("kind"), "n")
        late.add(dropped, batch_id)
        df.unpersist()

    _run(shaped().writeStream.foreachBatch(sink), f"{out}/checkpoint")
    late_now = late.totals(["n"])
    first = late_now.first() if late_now is not None else None
    dropped_total = int(first["n"]) if first is not None and first["n"] is not None else 0
    log.info("hourly_site_visits: %d rows dropped as too late", dropped_total)
    current = windows.totals(["visits"])
    if current is None:
        current = spark.createDataFrame([], "site string, window_start timestamp, visits bigint")
    return current.select("site", "window_start", F.col("visits").cast("bigint")), dropped_total


def append_stream(df: DataFrame, out: str, fmt: str = "parquet") -> None:
    """Append a stream to a file sink (exactly once through the sink's own log)."""
    _run(df.writeStream.format(fmt).option("path", f"{out}/table").outputMode("append"), f"{out}/checkpoint")


def enrich_visits(spark: SparkSession, source: str, catalog: DataFrame, out: str, files_per_trigger=None) -> DataFrame:
    """Visits joined to the catalog on site as they arrive, appended to a table."""
    stream = read_visits_stream(spark, source, files_per_trigger).select("site", "visit_id", "ip", "seen_at")
    cat = catalog.select("site", "category", "lang", "listed_at")
    joined = stream.join(cat, "site", "inner").select("site", "visit_id", "ip", "seen_at", "category", "lang", "listed_at")
    append_stream(joined, out)
    return spark.read.parquet(f"{out}/table")


def dedup_visits(spark: SparkSession, source: str, out: str, delay: str = "1 hour", files_per_trigger=None) -> DataFrame:
    """First delivery of every visit id, appended to a table."""
    stream = read_visits_stream(spark, source, files_per_trigger)
    first = stream.withWatermark("received_at", delay).dropDuplicatesWithinWatermark(["visit_id"])
    append_stream(first, out)
    return spark.read.parquet(f"{out}/table")


def pairs_to_shards(
    spark: SparkSession,
    source: str,
    left_dict: DataFrame,
    right_dict: DataFrame,
    out: str,
    files_per_trigger=None,
) -> DataFrame:
    """Encode arriving visits with fixed dictionaries; append (visit_id, left_id, right_id)
    and ``left<TAB>right`` text shards per micro-batch.

    Each batch writes into folders named by its batch id (overwritten on replay), so a restart
    neither loses nor repeats pairs.
    """
    stream = read_visits_stream(spark, source, files_per_trigger).select("visit_id", "ip", "site")
    ld = left_dict.select(F.col("key").alias("ip"), F.col("id").alias("left_id"))
    rd = right_dict.select(F.col("key").alias("site"), F.col("id").alias("right_id"))
    enc = stream.join(ld, "ip").join(rd, "site").select("visit_id", "left_id", "right_id")

    def sink(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        df.write.mode("overwrite").parquet(f"{out}/pairs/batch={batch_id}")
        df.select(F.concat_ws("\t", F.col("left_id").cast("string"), F.col("right_id").cast("string")).alias("value")).write.mode(
            "overwrite"
        ).option("lineSep", "\n").text(f"{out}/shards/batch={batch_id}")
        df.unpersist()

    _run(enc.writeStream.foreachBatch(sink), f"{out}/checkpoint")
    try:
        return spark.read.parquet(f"{out}/pairs").select("visit_id", "left_id", "right_id")
    except Exception:
        return spark.createDataFrame([], "visit_id bigint, left_id bigint, right_id bigint")
