"""Streaming jobs over a data folder's visit log; each runs the stream to its current end
(``availableNow``) and returns the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.plans.tables import read_table
from skewkit.session import job_dir
from skewkit.streaming import visits as sv


def _source(data_dir: str) -> str:
    # A glob, so the stream source accepts the table whether it is one file or a folder.
    return f"{data_dir.rstrip('/')}/visits.parquet*"


def stream_hot_sites(spark: SparkSession, data_dir: str, out: str | None = None, threshold: int = sv.DEFAULT_THRESHOLD) -> DataFrame:
    """site, n for sites above ``threshold`` visit rows, kept current as the log streams."""
    return sv.hot_sites(spark, _source(data_dir), out or job_dir(spark, "stream_hot_sites"), threshold)


def stream_pair_counts_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """ip, site, num: the keyed table of pair counts, upserted per micro-batch."""
    return sv.pair_counts(spark, _source(data_dir), out or job_dir(spark, "stream_pair_counts"))


def stream_visit_enrichment(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Visits joined to the catalog as they arrive, appended to a table."""
    catalog = read_table(spark, data_dir, "site_catalog")
    return sv.enrich_visits(spark, _source(data_dir), catalog, out or job_dir(spark, "stream_enrichment"))


def stream_hourly_site_visits(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """site, window_start, visits per event-time hour, rows more than two hours late dropped."""
    table, _ = sv.hourly_site_visits(spark, _source(data_dir), out or job_dir(spark, "stream_hourly"))
    return table


def stream_pairs_to_shards(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """visit_id, left_id, right_id of arriving visits encoded with the given dictionaries."""
    ipd = read_table(spark, data_dir, "ip_dictionary").select(F.col("ip").alias("key"), F.col("ip_id").alias("id"))
    sited = read_table(spark, data_dir, "site_dictionary").select(F.col("site").alias("key"), F.col("site_id").alias("id"))
    return sv.pairs_to_shards(spark, _source(data_dir), ipd, sited, out or job_dir(spark, "stream_pairs"))


def stream_replay_dedup(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row per visit id, all seven columns, first delivery kept."""
    return sv.dedup_visits(spark, _source(data_dir), out or job_dir(spark, "stream_dedup")).select(
        "visit_id", "ip", "site", "seen_at", "received_at", "bytes", "agent"
    )


# Reference SQL (DuckDB): the final tables of the streams equal these batch answers.

STREAM_HOT_SITES_SQL = """
SELECT site, count(*) AS n FROM visits WHERE site IS NOT NULL GROUP BY site HAVING count(*) > 100000
"""

STREAM_PAIR_COUNTS_SQL = """
SELECT ip, site, count(*) AS num FROM visits WHERE ip IS NOT NULL AND site IS NOT NULL GROUP BY ip, site
"""

STREAM_VISIT_ENRICHMENT_SQL = """
SELECT v.site, v.visit_id, v.ip, v.seen_at, c.category, c.lang, c.listed_at
FROM visits v JOIN site_catalog c ON v.site = c.site
"""

STREAM_HOURLY_SITE_VISITS_SQL = """
SELECT site, date_trunc('hour', seen_at) AS window_start, count(*) AS visits
FROM visits
WHERE site IS NOT NULL AND received_at <= date_trunc('hour', seen_at) + INTERVAL 3 HOUR
GROUP BY site, date_trunc('hour', seen_at)
"""

STREAM_PAIRS_TO_SHARDS_SQL = """
SELECT v.visit_id, i.ip_id AS left_id, s.site_id AS right_id
FROM visits v JOIN ip_dictionary i ON v.ip = i.ip JOIN site_dictionary s ON v.site = s.site
"""

STREAM_REPLAY_DEDUP_SQL = """
SELECT DISTINCT visit_id, ip, site, seen_at, received_at, bytes, agent FROM visits
"""
