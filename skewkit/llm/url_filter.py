"""URL filtering: allow and block rules, and boosted trees for URLs that no rule covers.

A rule names a host, with all its subdomains, and the beginning of a path; the longest fitting
rule decides. The URLs that rules decide are the labelled examples from which gradient-boosted
trees learn lexical features: lengths, path depth, share of digits, character entropy, numbers of
parameters and subdomains, and how often URLs with the same host suffix or first path segment are
blocked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host and path prefix, and the verdict.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
MAX_LABELLED = 50_000
SMOOTHING = 10.0  # labelled URLs' worth of the overall share in a suffix's share
FEATURES = ["url_length", "host_length", "path_length", "depth", "digits", "entropy", "parameters", "subdomains", "suffix_blocked", "segment_blocked"]


def host_of(url: Column) -> Column:
    """Host with A-Z lower-cased, empty without ``://``; a port or user name stays part of it."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    longest_first = sorted(rules, key=lambda r: (-len(r), r))

    def fits(rule: str) -> Column:
        name, _, rest = rule.partition("/")
        return ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + rest))

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in longest_first], F.lit(None).cast("string"))


def _lexical(df: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    letters = F.array_distinct(F.split(url, ""))
    counts = F.transform(letters, lambda c: F.length(url) - F.length(F.replace(url, c, F.lit(""))))
    plogp = F.aggregate(F.filter(counts, lambda n: n > 0), F.lit(0.0), lambda s, n: s + n * F.log2(n.cast("double")))
    return df.withColumns({
        "url_length": length.cast("double"), "host_length": F.length("host").cast("double"), "path_length": F.length("path").cast("double"),
        "depth": (F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))).cast("double"),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(length, F.lit(1)),
        "entropy": F.when(length > 0, F.log2(F.greatest(length, F.lit(1)).cast("double")) - plogp / F.greatest(length, F.lit(1))).otherwise(0.0),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "subdomains": (F.length("host") - F.length(F.replace("host", F.lit("."), F.lit("")))).cast("double"),
        "suffix": F.substring_index("host", ".", -1), "segment": F.regexp_extract("path", "^/([^/]*)", 1),
    })


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``pages`` with host, path, rule and verdict (``allow`` or ``block``).

    The trees learn from at most ``max_labelled`` rule-decided URLs, chosen by a hash; suffix and
    segment shares count all of them. If the rules decide no URL, or all alike, the others get
    that one verdict (``allow`` without any). A null URL has an empty host and path and is judged
    by the trees like any other. Columns of the four names are replaced.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(F.struct(*own).alias("page"), F.col("url")).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocked = [r for r, v in rules.items() if v == "block"]
    known = F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocked).cast("double"))
    rows = _lexical(ruled.withColumn("label", known))
    n, n_blocked = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    by_rule = F.when(F.col("label") == 1, "block").when(F.col("label") == 0, "allow")
    out = ["page.*", "host", "path", "rule"]
    if n_blocked in (0, n):
        return rows.select(*out, F.coalesce(by_rule, F.lit("block" if n and n_blocked else "allow")).alias("verdict"))
    share = n_blocked / n
    for column in ("suffix", "segment"):
        seen = (F.sum("label") + SMOOTHING * share) / (F.count("label") + SMOOTHING)
        stats = rows.where("label is not null").groupBy(column).agg(seen.alias(f"{column}_blocked"))
        rows = rows.join(stats, column, "left").fillna(share, [f"{column}_blocked"])
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    labelled = rows.where("label is not null").select("features", "label", F.xxhash64("url").alias("h")).orderBy("h").limit(max_labelled)
    model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1, maxBins=32).fit(labelled.select("features", "label"))
    judged = model.transform(rows)
    by_trees = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select(*out, F.coalesce(by_rule, by_trees).alias("verdict"))


def corpus_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"))
