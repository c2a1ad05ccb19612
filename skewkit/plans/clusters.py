"""Jobs over exported site vectors: profiling, validation, spherical and Euclidean clustering,
and the reports built from cluster labels.

Fixed-start jobs take their K centres from the first K usable lines in (file, line_no) order,
found with a top-k rather than a sort, so that their whole trajectory is reproducible.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from skewkit.operators import kmeans as km
from skewkit.functions.parsing import cleaned
from skewkit.operators import nearest
from skewkit.operators import ranking
from skewkit.operators import skew
from skewkit.operators import spherical as sph
from skewkit.operators.neighbours import neighbours_in_clusters
from skewkit.operators.retrieval import top_products
from skewkit.plans.tables import read_table
from skewkit.session import job_dir
from skewkit.sources import vectors as sv
from skewkit.sources.shards import write_tsv

log = logging.getLogger(__name__)

REPORT_K = 20


def _lines(spark: SparkSession, data_dir: str, files: str | list[str] | None = None) -> DataFrame:
    lines = read_table(spark, data_dir, "vector_lines")
    if files is not None:
        names = [files] if isinstance(files, str) else list(files)
        lines = lines.where(F.col("file").isin(names))
    return lines


def _units(spark, data_dir) -> DataFrame:
    return sv.unit_vectors(_lines(spark, data_dir))


def _first_unit_centres(units: DataFrame, k: int) -> np.ndarray:
    return sph.first_rows_centres(units, k, "unit")


# -- profiling and validation ---------------------------------------------------------------


def vector_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, min_width, max_width, ragged over lines with three or more fields."""
    return sv.vector_profile(_lines(spark, data_dir))


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """file, line_no, norm, unit for every clean line (null unit for a zero vector)."""
    return sv.l2_normalize(_lines(spark, data_dir))


def duplicate_vector_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys exported on two or more clean lines, with their number of distinct vectors."""
    return sv.duplicate_vector_keys(_lines(spark, data_dir))


def validate_vector_shards(spark: SparkSession, data_dir: str, out: str | None = None, width: int = sv.DEFAULT_WIDTH) -> DataFrame:
    """Write clean vectors and a quarantine of flagged lines; return the quarantine."""
    out = out or job_dir(spark, "validate_vector_shards")
    clean, bad = sv.validate_vector_lines(_lines(spark, data_dir), width)
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def usable_vectors(
    spark: SparkSession,
    data_dir: str,
    out: str,
    files: str | list[str] | None = None,
    strict: bool = False,
    width: int = sv.DEFAULT_WIDTH,
) -> DataFrame:
    """Every clean vector line of the matched shard files, repeats included.

    Other lines go to ``out/quarantine`` with their file, line number and reason, or fail the
    job before anything is written with ``strict``.
    """
    flagged = sv.flag_vector_lines(_lines(spark, data_dir, files), width, reject_zero=False)
    bad = flagged.where(F.col("reason").isNotNull()).select("file", "line_no", "reason")
    if strict and (first := bad.head()):
        raise ValueError(f"malformed vector line {first['line_no']} in {first['file']}: {first['reason']}")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return flagged.where(F.col("reason").isNull()).select("file", "line_no", "key", "num", "vec")


# -- spherical ------------------------------------------------------------------------------


def cosine_assign(spark: SparkSession, data_dir: str, k: int = REPORT_K) -> DataFrame:
    """file, line_no, cluster, dist against the first-K-lines centres."""
    units = _units(spark, data_dir)
    C = _first_unit_centres(units, k)
    return sph.cosine_assign(spark, units, C, ["file", "line_no"])


def cosine_error(spark: SparkSession, data_dir: str, k: int = REPORT_K) -> DataFrame:
    """n, error: the sum of cosine distances to the nearest first-K-lines centre."""
    units = _units(spark, data_dir)
    C = _first_unit_centres(units, k)
    return sph.cosine_error(spark, units, C)


def centroid_update(spark: SparkSession, data_dir: str, k: int = REPORT_K) -> DataFrame:
    """One Lloyd step from the first-K-lines centres: cluster, n, centroid."""
    units = _units(spark, data_dir)
    C = _first_unit_centres(units, k)
    upd = sph.centroid_update(spark, units, C)
    rows = [(int(i), int(m), [float(x) for x in c]) for i, m, c in zip(upd.ids, upd.n, upd.centres)]
    schema = T.StructType(
        [
            T.StructField("cluster", T.IntegerType(), False),
            T.StructField("n", T.LongType(), False),
            T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def spherical_fit(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 0) -> DataFrame:
    """Spherical k-means from K seeded random unit starts: cluster, centroid, n, iterations."""
    res = sph.spherical_fit(spark, _units(spark, data_dir), k=k, seed=seed)
    return res.frame(spark)


def spherical_fit_given_start(spark: SparkSession, data_dir: str, k: int = REPORT_K) -> DataFrame:
    """Spherical k-means from the first-K-lines centres: cluster, centroid, n, iterations."""
    units = _units(spark, data_dir)
    res = sph.spherical_fit(spark, units, start=_first_unit_centres(units, k))
    return res.frame(spark)


def spherical_sweep(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    out: str | None = None,
    files: str | list[str] | None = None,
    grid=sph.K_GRID,
    strict: bool = False,
) -> DataFrame:
    """Fit the K grid on unit vectors; k, k_found, iterations, error, seconds.

    Each K's centres are saved under ``out`` as soon as they are fitted; a rerun with the same ``out``
    fits only the missing K.
    """
    out = out or job_dir(spark, "spherical_sweep")
    vecs = sv.with_unit(usable_vectors(spark, data_dir, out, files, strict)).where(F.col("norm") > 0)
    results = sph.sweep(spark, vecs, grid, seed, out_path=f"{out}/centres")
    return sph.sweep_frame(spark, results)


def cluster_stability(spark: SparkSession, data_dir: str, ks=sph.K_GRID, seeds: tuple[int, int] = (0, 1)) -> DataFrame:
    """How far two differently seeded spherical fits agree for each K, to choose K:
    k, n, pairs_a, pairs_b, pairs_both, agreement."""
    return sph.stability(spark, _units(spark, data_dir), ks, seeds)


def centroid_table_io(spark: SparkSession, data_dir: str, out: str | None = None, ks=(2, 5, 10)) -> DataFrame:
    """Save first-K-lines unit centres for each K partitioned by K, then read them back."""
    out = out or job_dir(spark, "centroid_table_io")
    units = _units(spark, data_dir)
    first = units.orderBy("file", "line_no").select("unit", "num").limit(max(ks)).collect()
    for k in ks:
        C = np.array([r["unit"] for r in first[:k]])
        n = [r["num"] for r in first[:k]]
        sph.save_centres(sph.centres_frame(spark, k, C, n), out)
    return sph.load_centres(spark, out)


# -- reports from cluster labels --------------------------------------------------------------


def report_rows(spark: SparkSession, data_dir: str, k: int = REPORT_K) -> DataFrame:
    """file, line_no, site, num, cluster for every clean non-zero vector line."""
    units = _units(spark, data_dir)
    C = _first_unit_centres(units, k)
    labelled = sph.cosine_assign(spark, units, C, ["file", "line_no", "key", "num"])
    return labelled.select("file", "line_no", F.col("key").alias("site"), "num", "cluster")


def cluster_report(spark: SparkSession, data_dir: str, out: str | None = None, k: int = REPORT_K) -> DataFrame:
    """Label each site vector with its nearest centre; write ``site, num, cluster`` TSV shards."""
    out = out or job_dir(spark, "cluster_report")
    report_rows(spark, data_dir, k).write.mode("overwrite").parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    write_tsv(table.select("site", "num", "cluster"), f"{out}/shards")
    return table


def cluster_sizes(spark: SparkSession, data_dir: str, k: int = REPORT_K) -> DataFrame:
    """cluster, members, total_num."""
    return report_rows(spark, data_dir, k).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("members"), F.sum("num").cast("bigint").alias("total_num")
    )


def cluster_exemplars(spark: SparkSession, data_dir: str, k: int = REPORT_K, top: int = 5) -> DataFrame:
    """The ``top`` members closest to each centre: cluster, rank, file, line_no, site, cosine.

    ``row_number() <= top`` lets Spark cut each cluster to ``top`` rows inside every task
    before the shuffle, so a huge cluster never gathers in one task.
    """
    units = _units(spark, data_dir)
    C = _first_unit_centres(units, k)
    labelled = nearest.assign(spark, units, C, "unit", ["file", "line_no", "key"], nearest.COSINE, dist_col="dist")
    scored = labelled.withColumn("cosine", F.lit(1.0) - F.col("dist"))
    w = Window.partitionBy("cluster").orderBy(F.col("cosine").desc(), "file", "line_no")
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("cluster", F.col("rank").cast("int"), "file", "line_no", F.col("key").alias("site"), "cosine")
    )


def site_neighbours(spark: SparkSession, data_dir: str, k: int = REPORT_K, n: int = 10) -> DataFrame:
    """The ``n`` nearest other sites of each site within its cluster: cluster, site, rank, neighbour, cosine.

    Clusters are those of the cluster report with ``k`` centres. A site with vectors in two clusters is
    ranked in each.
    """
    units = _units(spark, data_dir)
    labelled = sph.cosine_assign(spark, units.withColumn("point", F.col("unit")), _first_unit_centres(units, k), ["key", "point"])
    return neighbours_in_clusters(labelled.withColumnRenamed("point", "unit"), n).withColumnRenamed("key", "site")


def categorise_sites(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each vector line's site with its listed category and the one its neighbours suggest:
    file, line_no, site, listed, predicted, votes.

    The ``n`` lines nearest by cosine vote, among the lines of other sites that have a listed category.
    A prediction fills a gap in the catalog, or casts doubt on a listing.
    """
    category = cleaned("category")
    listed = read_table(spark, data_dir, "site_catalog").select("site", category.alias("category"), (-F.unix_micros("listed_at")).alias("age"))
    listed = listed.where("category is not null").groupBy("site").agg(F.min(F.struct("age", "category")).alias("latest")).select("site", F.col("latest.category").alias("listed"))
    lines = _units(spark, data_dir).select("file", "line_no", F.col("key").alias("site"), F.col("unit").alias("vec")).join(listed, "site", "left")
    # Ids in the order of lines, which decides ties; written once, as two sides of the search use them.
    path = job_dir(spark, "categorise_sites")
    ranking.positions(lines, [], [F.col("file"), F.col("line_no")], "id").write.parquet(path)
    lines = spark.read.parquet(path)
    voters = lines.where("listed is not null")
    own = lines.select("site", F.col("id").alias("query")).join(voters.select("site", F.col("id").alias("item")), "site")
    nearest_lines = top_products(lines.select("id", "vec"), voters.select("id", "vec"), n, own, digits=9)
    votes = nearest_lines.join(voters.select(F.col("id").alias("item"), F.col("listed").alias("vote")), "item").groupBy("query", "vote").count()
    most = votes.groupBy("query").agg(F.min(F.struct((-F.col("count")).alias("less"), "vote")).alias("most"))
    return lines.join(most.select(F.col("query").alias("id"), "most"), "id", "left").select(
        "file", "line_no", "site", "listed", F.col("most.vote").alias("predicted"), F.coalesce(-F.col("most.less"), F.lit(0)).alias("votes")
    )


def label_with_saved_centres(spark: SparkSession, data_dir: str, centres: str, k: int) -> DataFrame:
    """Label every clean, non-zero vector line with the ``k`` centres saved under ``centres``:
    file, line_no, site, cluster, dist."""
    rows = sph.load_centres(spark, centres, k).orderBy("cluster").collect()
    if not rows:
        raise FileNotFoundError(f"no centres for k={k} under {centres}")
    ids = F.array(*[F.lit(r["cluster"]) for r in rows])
    labelled = sph.cosine_assign(spark, _units(spark, data_dir), np.array([r["centroid"] for r in rows]), ["file", "line_no", "key"])
    return labelled.select(
        "file", "line_no", F.col("key").alias("site"), F.element_at(ids, F.col("cluster") + 1).alias("cluster"), F.round("dist", 9).alias("dist")
    )


def cluster_site_categories(spark: SparkSession, data_dir: str, k: int = REPORT_K) -> DataFrame:
    """Joined report x catalog rows per (cluster, category), and the distinct sites among them.

    Both sides are counted per site before the join, so repeated rows multiply as counts.
    """
    report = report_rows(spark, data_dir, k).groupBy("site", "cluster").agg(F.count(F.lit(1)).alias("nr"))
    catalog = read_table(spark, data_dir, "site_catalog").select("site", "category")
    listings = catalog.groupBy("site", "category").agg(F.count(F.lit(1)).alias("nc"))
    return (
        report.join(listings, "site")
        .groupBy("cluster", "category")
        .agg(F.sum(F.col("nr") * F.col("nc")).cast("bigint").alias("rows"), F.count_distinct("site").alias("sites"))
    )


def ip_cluster_profile(
    spark: SparkSession,
    data_dir: str,
    k: int = REPORT_K,
    threshold: int = skew.DEFAULT_THRESHOLD,
    salts: int = 64,
) -> DataFrame:
    """Visits per (ip, cluster): visit log joined to the cluster report on site.

    Visits are first counted per (ip, site); the hot sites of that table (many distinct
    addresses) are then salted in the join to the per-(site, cluster) report counts.
    """
    visits = read_table(spark, data_dir, "visits").select("ip", "site").where(F.col("ip").isNotNull() & F.col("site").isNotNull())
    per_pair = visits.groupBy("ip", "site").agg(F.count(F.lit(1)).alias("nv"))
    report = report_rows(spark, data_dir, k).groupBy("site", "cluster").agg(F.count(F.lit(1)).alias("nr"))
    joined, _ = skew.skew_join(per_pair, report, "site", threshold, salts)
    return joined.groupBy("ip", "cluster").agg(F.sum(F.col("nv") * F.col("nr")).cast("bigint").alias("visits"))


# -- Euclidean ------------------------------------------------------------------------------


def _clean(spark, data_dir) -> DataFrame:
    return sv.clean_vectors(_lines(spark, data_dir), allow_zero=True)


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = REPORT_K) -> DataFrame:
    """file, line_no, cluster, sq_dist against the first-K-lines (unscaled) centres."""
    vecs = _clean(spark, data_dir)
    C = sph.first_rows_centres(vecs, k, "vec")
    return km.assign(spark, vecs, C, ["file", "line_no"])


def kmeans_wssse(spark: SparkSession, data_dir: str, k: int = REPORT_K) -> DataFrame:
    """n, wssse against the first-K-lines centres."""
    vecs = _clean(spark, data_dir)
    C = sph.first_rows_centres(vecs, k, "vec")
    return km.wssse(spark, vecs, C)


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 0) -> DataFrame:
    """MLlib k-means on the clean vectors: cluster, centre, n (nearest members, ties lowest)."""
    vecs = _clean(spark, data_dir).select("vec").cache()
    try:
        C = km.centres_of(km.fit(vecs, k, seed))
        n, _ = km.counts_and_cost(spark, vecs, C)
    finally:
        vecs.unpersist()
    members = [(c, m) for c, m in zip(C, n) if m > 0]  # a centre without members labels nothing
    rows = [(i, [float(x) for x in c], int(m)) for i, (c, m) in enumerate(members)]
    schema = T.StructType(
        [
            T.StructField("cluster", T.IntegerType(), False),
            T.StructField("centre", T.ArrayType(T.DoubleType(), False), False),
            T.StructField("n", T.LongType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def kmeans_model_io(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    seed: int = 0,
    out: str | None = None,
    files: str | list[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fit, save under ``out/<k>/model``, reload, and label every line with both models."""
    out = out or job_dir(spark, "kmeans_model_io")
    vecs = usable_vectors(spark, data_dir, out, files, strict).cache()
    try:
        model = km.fit(vecs, k, seed)
        path = f"{out}/{k}/model"
        model.write().overwrite().save(path)
        loaded = KMeansModel.load(path)
        if not np.array_equal(km.centres_of(model), km.centres_of(loaded)):
            raise AssertionError("reloaded centres differ from the saved ones")
        saved = km.predict(model, vecs, ["file", "line_no"], out="cluster_saved")
        again = km.predict(loaded, vecs, ["file", "line_no"], out="cluster_loaded")
        result = saved.join(again, ["file", "line_no"])
        result.write.mode("overwrite").parquet(f"{out}/labels")
    finally:
        vecs.unpersist()
    return spark.read.parquet(f"{out}/labels")


def kmeans_sweep(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    out: str | None = None,
    files: str | list[str] | None = None,
    grid=sph.K_GRID,
    strict: bool = False,
) -> DataFrame:
    """Euclidean k-means for each K of the grid (k-means|| seeding, shared Lloyd passes);
    k, k_found, cost, seconds.

    Each K's centres are saved under ``out`` as soon as they are fitted; a rerun with the same ``out``
    fits only the missing K. The number of vectors is written to ``out/vectors``.
    """
    out = out or job_dir(spark, "kmeans_sweep")
    vecs = usable_vectors(spark, data_dir, out, files, strict)
    rows, n = km.sweep(spark, vecs, grid, seed, out_path=f"{out}/centres")
    spark.createDataFrame([(n,)], "vectors long").write.mode("overwrite").parquet(f"{out}/vectors")
    return km.sweep_frame(spark, rows)


# Reference SQL (DuckDB, tables as views under their own names). ``clean`` holds the lines
# with three or more fields, digits second and exactly 32 finite decimal components; the
# fixed-start centres are the first 20 non-zero clean lines in (file, line_no) order.

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

CLEAN_VECTORS_CTE = f"""
split_lines AS (SELECT file, line_no, line, string_split(line, chr(9)) AS f FROM vector_lines),
parsed AS (
  SELECT file, line_no, line, f, f[1] AS key, f[2] AS aux, list_slice(f, 3, len(f)) AS comps
  FROM split_lines WHERE len(f) >= 3
),
clean AS (
  SELECT file, line_no, key, TRY_CAST(aux AS BIGINT) AS num,
         list_transform(comps, lambda x: TRY_CAST(x AS DOUBLE)) AS vec
  FROM parsed
  WHERE regexp_full_match(aux, '[0-9]+')
    AND len(list_filter(comps, lambda x: NOT (regexp_full_match(x, '{_DECIMAL}')
                                         AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)))) = 0
    AND len(comps) = 32
),
normed AS (SELECT *, sqrt(list_sum(list_transform(vec, lambda x: x * x))) AS norm FROM clean),
units AS (
  SELECT file, line_no, key, num, list_transform(vec, lambda x: x / norm) AS unit FROM normed WHERE norm > 0
),
ucentres AS (
  SELECT row_number() OVER (ORDER BY file, line_no) - 1 AS c, unit AS centre
  FROM units ORDER BY file, line_no LIMIT 20
),
cos_pairs AS (
  SELECT u.file, u.line_no, u.key, u.num, c.c, 1 - list_inner_product(u.unit, c.centre) AS dist
  FROM units u, ucentres c
),
labelled AS (
  SELECT file, line_no, key, num, CAST(c AS INTEGER) AS cluster, dist
  FROM (SELECT *, row_number() OVER (PARTITION BY file, line_no ORDER BY dist, c) AS r FROM cos_pairs)
  WHERE r = 1
)"""

VECTOR_PROFILE_SQL = """
WITH w AS (SELECT len(string_split(line, chr(9))) - 2 AS w FROM vector_lines)
SELECT count(*) AS n, CAST(min(w) AS INTEGER) AS min_width, CAST(max(w) AS INTEGER) AS max_width,
       coalesce(min(w) <> max(w), false) AS ragged
FROM w WHERE w >= 1
"""

L2_NORMALIZE_SQL = f"""
WITH {CLEAN_VECTORS_CTE}
SELECT file, line_no, norm, CASE WHEN norm > 0 THEN list_transform(vec, lambda x: x / norm) END AS unit FROM normed
"""

DUPLICATE_VECTOR_KEYS_SQL = f"""
WITH {CLEAN_VECTORS_CTE}
SELECT key, count(*) AS lines, count(DISTINCT vec) AS distinct_vectors FROM clean GROUP BY key HAVING count(*) >= 2
"""

VALIDATE_VECTOR_SHARDS_SQL = f"""
WITH split_lines AS (SELECT file, line_no, line, string_split(line, chr(9)) AS f FROM vector_lines),
r AS (
  SELECT file, line_no, line,
    CASE
      WHEN len(f) < 3 THEN 'field_count'
      WHEN NOT regexp_full_match(f[2], '[0-9]+') THEN 'bad_count'
      WHEN len(list_filter(list_slice(f, 3, len(f)), lambda x: NOT (regexp_full_match(x, '{_DECIMAL}')
            AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)))) > 0 THEN 'bad_number'
      WHEN len(f) - 2 <> 32 THEN 'width'
      WHEN len(list_filter(list_slice(f, 3, len(f)), lambda x: TRY_CAST(x AS DOUBLE) <> 0)) = 0 THEN 'zero_vector'
    END AS reason
  FROM split_lines
)
SELECT file, line_no, line, reason FROM r WHERE reason IS NOT NULL
"""

COSINE_ASSIGN_SQL = f"""
WITH {CLEAN_VECTORS_CTE}
SELECT file, line_no, cluster, dist FROM labelled
"""

COSINE_ERROR_SQL = f"""
WITH {CLEAN_VECTORS_CTE}
SELECT count(*) AS n, coalesce(sum(dist), 0) AS error FROM labelled
"""

CENTROID_UPDATE_SQL = f"""
WITH {CLEAN_VECTORS_CTE},
members AS (SELECT l.cluster, u.unit FROM labelled l JOIN units u USING (file, line_no)),
expanded AS (SELECT cluster, generate_subscripts(unit, 1) AS j, unnest(unit) AS x FROM members),
means AS (SELECT cluster, j, avg(x) AS m FROM expanded GROUP BY cluster, j),
norms AS (SELECT cluster, sqrt(sum(m * m)) AS norm FROM means GROUP BY cluster),
sizes AS (SELECT cluster, count(*) AS n FROM members GROUP BY cluster)
SELECT s.cluster, s.n,
       CASE WHEN nm.norm > 0 THEN list(me.m / nm.norm ORDER BY me.j) ELSE any_value(c.centre) END AS centroid
FROM sizes s JOIN means me USING (cluster) JOIN norms nm USING (cluster) JOIN ucentres c ON c.c = s.cluster
GROUP BY s.cluster, s.n, nm.norm
"""

CLUSTER_REPORT_SQL = f"""
WITH {CLEAN_VECTORS_CTE}
SELECT file, line_no, key AS site, num, cluster FROM labelled
"""

CLUSTER_SIZES_SQL = f"""
WITH {CLEAN_VECTORS_CTE}
SELECT cluster, count(*) AS members, sum(num) AS total_num FROM labelled GROUP BY cluster
"""

CLUSTER_EXEMPLARS_SQL = f"""
WITH {CLEAN_VECTORS_CTE},
ranked AS (
  SELECT cluster, file, line_no, key AS site, 1 - dist AS cosine,
         row_number() OVER (PARTITION BY cluster ORDER BY 1 - dist DESC, file, line_no) AS rank
  FROM labelled
)
SELECT cluster, CAST(rank AS INTEGER) AS rank, file, line_no, site, cosine FROM ranked WHERE rank <= 5
"""

SITE_NEIGHBOURS_SQL = f"""
WITH {CLEAN_VECTORS_CTE},
lines AS (SELECT l.cluster, l.key, u.unit FROM labelled l JOIN units u USING (file, line_no)),
cosines AS (
  SELECT a.cluster, a.key AS site, b.key AS neighbour, round(max(list_inner_product(a.unit, b.unit)), 9) AS cosine
  FROM lines a JOIN lines b ON a.cluster = b.cluster AND a.key <> b.key GROUP BY a.cluster, a.key, b.key
)
SELECT cluster, site, CAST(row_number() OVER (PARTITION BY cluster, site ORDER BY cosine DESC, neighbour) AS INTEGER) AS rank, neighbour, cosine
FROM cosines QUALIFY rank <= 10
"""

CATEGORISE_SITES_SQL = f"""
WITH {CLEAN_VECTORS_CTE},
named AS (
  SELECT site, listed_at, nullif(translate(trim(category, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS category FROM site_catalog
),
listed AS (
  SELECT site, category AS listed FROM named WHERE category IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site ORDER BY listed_at DESC, category) = 1
),
lines AS (SELECT u.file, u.line_no, u.key AS site, u.unit, l.listed FROM units u LEFT JOIN listed l ON u.key = l.site),
voters AS (
  SELECT a.file, a.line_no, b.listed
  FROM lines a JOIN lines b ON a.site <> b.site AND b.listed IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.file, a.line_no ORDER BY round(list_inner_product(a.unit, b.unit), 9) DESC, b.file, b.line_no) <= 10
),
votes AS (SELECT file, line_no, listed AS predicted, count(*) AS votes FROM voters GROUP BY ALL),
most AS (SELECT * FROM votes QUALIFY row_number() OVER (PARTITION BY file, line_no ORDER BY votes DESC, predicted) = 1)
SELECT file, line_no, site, listed, predicted, coalesce(votes, 0) AS votes FROM lines LEFT JOIN most USING (file, line_no)
"""

CLUSTER_SITE_CATEGORIES_SQL = f"""
WITH {CLEAN_VECTORS_CTE}
SELECT l.cluster, c.category, count(*) AS rows, count(DISTINCT l.key) AS sites
FROM labelled l JOIN site_catalog c ON l.key = c.site GROUP BY l.cluster, c.category
"""

IP_CLUSTER_PROFILE_SQL = f"""
WITH {CLEAN_VECTORS_CTE}
SELECT v.ip, l.cluster, count(*) AS visits
FROM visits v JOIN labelled l ON v.site = l.key WHERE v.ip IS NOT NULL GROUP BY v.ip, l.cluster
"""

_EUCLID_CTE = f"""
{CLEAN_VECTORS_CTE},
ecentres AS (
  SELECT row_number() OVER (ORDER BY file, line_no) - 1 AS c, vec AS centre FROM clean ORDER BY file, line_no LIMIT 20
),
e_pairs AS (
  SELECT v.file, v.line_no, c.c,
         list_sum(list_transform(list_zip(v.vec, c.centre), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS sq_dist
  FROM clean v, ecentres c
),
elabelled AS (
  SELECT file, line_no, CAST(c AS INTEGER) AS cluster, sq_dist
  FROM (SELECT *, row_number() OVER (PARTITION BY file, line_no ORDER BY sq_dist, c) AS r FROM e_pairs) WHERE r = 1
)"""

KMEANS_ASSIGN_SQL = f"""
WITH {_EUCLID_CTE}
SELECT file, line_no, cluster, sq_dist FROM elabelled
"""

KMEANS_WSSSE_SQL = f"""
WITH {_EUCLID_CTE}
SELECT count(*) AS n, coalesce(sum(sq_dist), 0) AS wssse FROM elabelled
"""
