"""Jobs over the visit log and the site catalog: hot sites and the skew-resistant join."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.operators import skew
from skewkit.functions.parsing import cleaned
from skewkit.plans.tables import read_table

log = logging.getLogger(__name__)

JOIN_COLUMNS = ["site", "visit_id", "ip", "seen_at", "category", "lang", "listed_at"]


def visits_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visits")


def hot_sites(spark: SparkSession, data_dir: str, threshold: int = skew.DEFAULT_THRESHOLD) -> DataFrame:
    """Sites with strictly more than ``threshold`` visit rows (replays counted): site, n."""
    visits = read_table(spark, data_dir, "visits")
    return skew.hot_keys(visits, "site", threshold)


def salted_visits(
    spark: SparkSession,
    data_dir: str,
    threshold: int = skew.DEFAULT_THRESHOLD,
    salts: int = skew.DEFAULT_SALTS,
    seed: int = 0,
) -> DataFrame:
    """Every visit row with a salt: random in [0, salts) for hot sites, 0 otherwise."""
    visits = read_table(spark, data_dir, "visits").select("visit_id", "site")
    hot = skew.find_hot_set(visits, "site", threshold)
    log.info("salted_visits: %d hot sites", hot.count)
    return skew.salt_hot_keys(visits, hot, salts, seed).select("visit_id", "site", "salt")


def replicated_catalog(
    spark: SparkSession,
    data_dir: str,
    threshold: int = skew.DEFAULT_THRESHOLD,
    salts: int = skew.DEFAULT_SALTS,
) -> DataFrame:
    """Catalog rows of hot sites once per salt, other rows once with salt 0."""
    visits = read_table(spark, data_dir, "visits").select("site")
    catalog = read_table(spark, data_dir, "site_catalog").select("site", "category", "lang", "listed_at")
    hot = skew.find_hot_set(visits, "site", threshold)
    return skew.replicate_hot_keys(catalog, hot, salts).select(
        "site", "category", "lang", "listed_at", "salt"
    )


def visits_catalog_join(
    spark: SparkSession,
    data_dir: str,
    threshold: int = skew.DEFAULT_THRESHOLD,
    salts: int = skew.DEFAULT_SALTS,
    null_safe: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Every (visit, catalog listing) pair with equal site, through the salted join.

    Only the columns the output needs are read, so the scans prune the wide ``agent`` and
    ``descr`` columns.
    """
    visits = read_table(spark, data_dir, "visits").select("site", "visit_id", "ip", "seen_at")
    catalog = read_table(spark, data_dir, "site_catalog").select("site", "category", "lang", "listed_at")
    joined, hot = skew.skew_join(visits, catalog, "site", threshold, salts, null_safe, seed)
    log.info("visits_catalog_join: found %d hot sites", hot.count)
    return joined.select(*JOIN_COLUMNS)


def site_category_visits(
    spark: SparkSession,
    data_dir: str,
    method: str = "preaggregate",
    threshold: int = skew.DEFAULT_THRESHOLD,
    salts: int = skew.DEFAULT_SALTS,
) -> DataFrame:
    """Joined visit rows per catalog category (null is a category of its own).

    ``preaggregate`` counts visits per site and listings per (site, category) before joining,
    so a hot site is one row before any shuffle and the join moves one row per site.
    ``skew_join`` counts over the salted row-level join; both give the same answer.
    """
    if method == "skew_join":
        rows = visits_catalog_join(spark, data_dir, threshold, salts)
        return rows.groupBy("category").agg(F.count(F.lit(1)).alias("visits"))
    if method != "preaggregate":
        raise ValueError(f"unknown method {method!r}")
    visits = read_table(spark, data_dir, "visits").select("site").where(F.col("site").isNotNull())
    per_site = visits.groupBy("site").agg(F.count(F.lit(1)).alias("nv"))
    catalog = read_table(spark, data_dir, "site_catalog").select("site", "category")
    listings = catalog.groupBy("site", "category").agg(F.count(F.lit(1)).alias("nc"))
    return (
        per_site.join(listings, "site")
        .groupBy("category")
        .agg(F.sum(F.col("nv") * F.col("nc")).cast("bigint").alias("visits"))
    )


def visits_catalog_join_null_safe(
    spark: SparkSession,
    data_dir: str,
    threshold: int = skew.DEFAULT_THRESHOLD,
    salts: int = skew.DEFAULT_SALTS,
) -> DataFrame:
    """The salted visits x catalog join where null sites on both sides match each other.

    Null is then a key like any other, so it is counted (and salted) if it is hot.
    """
    return visits_catalog_join(spark, data_dir, threshold, salts, null_safe=True)


def visit_facts(
    spark: SparkSession, data_dir: str, threshold: int = skew.DEFAULT_THRESHOLD, salts: int = 64
) -> DataFrame:
    """One clean row for each visit, as the base for reports:
    visit_id, ip, host, seen_at, bytes, category, lang, listed_at.

    Redelivered copies are dropped. ``host`` is the site without outer spaces and capitals, and the
    last three columns are from the catalog listing of that host that was valid when the visit
    happened: the latest before it. Visits without a host or a listing stay.
    """
    visits = read_table(spark, data_dir, "visits").dropDuplicates(["visit_id"])
    visits = visits.select("visit_id", "ip", cleaned("site").alias("host"), "seen_at", "bytes")
    listings = read_table(spark, data_dir, "site_catalog").select(cleaned("site").alias("host"), "listed_at", cleaned("category").alias("category"), "lang")
    # Of several listings made at one time, the first by category and language counts, nulls last.
    first = F.min(F.struct(F.col("category").isNull().alias("a"), "category", F.col("lang").isNull().alias("b"), "lang")).alias("first")
    once = listings.where("host is not null").groupBy("host", "listed_at").agg(first)
    by_host = once.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("listed_at", "first.category", "first.lang"))).alias("listings"))
    # Visits without a host would all meet on the null key of the join.
    joined, _ = skew.skew_join(visits.where("host is not null"), by_host, "host", threshold, salts, how="left")
    joined = joined.unionByName(visits.where("host is null"), allowMissingColumns=True)
    valid = F.try_element_at(F.filter("listings", lambda x: x["listed_at"] <= F.col("seen_at")), F.lit(-1))
    return joined.withColumn("listing", valid).select("visit_id", "ip", "host", "seen_at", "bytes", "listing.category", "listing.lang", "listing.listed_at")


def approx_hot_sites(
    spark: SparkSession,
    data_dir: str,
    threshold: int = skew.DEFAULT_THRESHOLD,
    error: float = 1e-4,
) -> DataFrame:
    """Hot sites from a one-pass Misra-Gries sketch: site, n_est (see ``sketches``)."""
    from skewkit.operators import sketches

    visits = read_table(spark, data_dir, "visits").select("site")
    return sketches.approx_hot_keys(visits, "site", threshold, error).select(
        F.col("key").alias("site"), F.col("n_est").cast("bigint")
    )


# Reference SQL (DuckDB, tables as views under their own names) stating what the jobs above
# return; the tests compare the jobs with it.

HOT_SITES_SQL = """
SELECT site, count(*) AS n FROM visits WHERE site IS NOT NULL GROUP BY site HAVING count(*) > 100000
"""

VISITS_CATALOG_JOIN_SQL = """
SELECT v.site, v.visit_id, v.ip, v.seen_at, c.category, c.lang, c.listed_at
FROM visits v JOIN site_catalog c ON v.site = c.site
"""

VISITS_CATALOG_JOIN_NULL_SAFE_SQL = """
SELECT v.site, v.visit_id, v.ip, v.seen_at, c.category, c.lang, c.listed_at
FROM visits v JOIN site_catalog c ON v.site IS NOT DISTINCT FROM c.site
"""

SITE_CATEGORY_VISITS_SQL = """
SELECT c.category, count(*) AS visits FROM visits v JOIN site_catalog c ON v.site = c.site GROUP BY c.category
"""

REPLICATED_CATALOG_SQL = """
WITH hot AS (SELECT site FROM visits WHERE site IS NOT NULL GROUP BY site HAVING count(*) > 100000)
SELECT c.site, c.category, c.lang, c.listed_at,
       unnest(CASE WHEN h.site IS NOT NULL THEN range(0, 1000) ELSE [0] END)::INTEGER AS salt
FROM site_catalog c LEFT JOIN hot h ON c.site = h.site
"""

_CLEANED = "nullif(translate(trim({0}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"

VISIT_FACTS_SQL = f"""
WITH facts AS (SELECT DISTINCT visit_id, ip, {_CLEANED.format('site')} AS host, seen_at, bytes FROM visits),
listings AS (SELECT {_CLEANED.format('site')} AS host, listed_at, {_CLEANED.format('category')} AS category, lang FROM site_catalog)
SELECT f.visit_id, f.ip, f.host, f.seen_at, f.bytes, l.category, l.lang, l.listed_at
FROM facts f LEFT JOIN listings l ON f.host = l.host AND l.listed_at <= f.seen_at
QUALIFY row_number() OVER (PARTITION BY f.visit_id ORDER BY l.listed_at DESC NULLS LAST, l.category NULLS LAST, l.lang NULLS LAST) = 1
"""
