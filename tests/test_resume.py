"""Stopping and resuming gives the same result as one uninterrupted run."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from compare import assert_same
from conftest import sf_dir
from skewkit.plans import streams as stream_jobs
from skewkit.plans.tables import read_table
from skewkit.streaming import visits as sv


def _split_by_arrival(spark, src, parts):
    """The visit log cut into ``parts`` pieces by arrival time (a small table, one window)."""
    visits = read_table(spark, src, "visits")
    ordered = visits.withColumn("part", F.ntile(parts).over(Window.orderBy("received_at", "visit_id")))
    return [ordered.where(F.col("part") == i + 1).drop("part") for i in range(parts)]


def test_streams_resume_after_restart(spark, tmp_out):
    d = sf_dir("sf0.001")
    pieces = _split_by_arrival(spark, d, 3)
    source = f"{tmp_out}/arrivals"
    out_counts, out_dedup, out_hourly = f"{tmp_out}/counts", f"{tmp_out}/dedup", f"{tmp_out}/hourly"
    catalog = read_table(spark, d, "site_catalog")
    ipd = read_table(spark, d, "ip_dictionary").select(F.col("ip").alias("key"), F.col("ip_id").alias("id"))
    sited = read_table(spark, d, "site_dictionary").select(F.col("site").alias("key"), F.col("site_id").alias("id"))
    for i, piece in enumerate(pieces):
        piece.write.mode("append").parquet(source)
        # Each run stops at the end of what has arrived; the next run resumes from its checkpoint.
        counts = sv.pair_counts(spark, source, out_counts, files_per_trigger=1)
        dedup = sv.dedup_visits(spark, source, out_dedup, files_per_trigger=1)
        hourly, _ = sv.hourly_site_visits(spark, source, out_hourly, files_per_trigger=1)
        enriched = sv.enrich_visits(spark, source, catalog, f"{tmp_out}/enriched", files_per_trigger=1)
        encoded = sv.pairs_to_shards(spark, source, ipd, sited, f"{tmp_out}/pairs", files_per_trigger=1)
    assert_same(enriched, d, stream_jobs.STREAM_VISIT_ENRICHMENT_SQL)
    assert_same(encoded, d, stream_jobs.STREAM_PAIRS_TO_SHARDS_SQL)
    assert_same(counts, d, stream_jobs.STREAM_PAIR_COUNTS_SQL)
    assert_same(dedup.select("visit_id", "ip", "site", "seen_at", "received_at", "bytes", "agent"), d, stream_jobs.STREAM_REPLAY_DEDUP_SQL)
    assert_same(hourly, d, stream_jobs.STREAM_HOURLY_SITE_VISITS_SQL)


def test_hot_set_is_published_after_each_batch(spark, tmp_out):
    from skewkit.plans import visits as visit_jobs

    d = sf_dir("sf0.001")
    source = f"{tmp_out}/arrivals"
    for piece in _split_by_arrival(spark, d, 2):
        piece.write.mode("append").parquet(source)
        sv.hot_sites(spark, source, f"{tmp_out}/hot", threshold=20, files_per_trigger=1)
    published = sorted(map(tuple, spark.read.parquet(f"{tmp_out}/hot/hot").collect()))
    assert published == sorted(map(tuple, visit_jobs.hot_sites(spark, d, 20).collect()))
