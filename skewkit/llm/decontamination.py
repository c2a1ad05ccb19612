"""Benchmark passages in a corpus, found through a positional inverted index.

The index holds a posting (document, position) for every corpus word that some benchmark text
uses, written to the shared folder in one pass over the documents. A benchmark text is searched
as phrases of ten consecutive words. For each phrase the posting lists of its rarest words are
intersected first, shifted by the words' places in the phrase, which leaves few alignments of
phrase and document; only these are checked for the other words. With ``slop`` the words may lie
that many places off, which finds passages with words moved, added or left out.

All steps are joins and grouped counts. A hot passage costs work in proportion to its occurrences.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skewkit.session import job_dir

PHRASE_WORDS = 10
#: Tables of benchmark words up to this many rows are broadcast, larger ones are shuffled.
BROADCAST_ROWS = 1_000_000
#: Documents with an alignment are told apart by this many hash buckets, which bounds a broadcast.
DOCUMENT_BUCKETS = 1 << 18
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _small(df: DataFrame, rows: int) -> DataFrame:
    """``df``, to be broadcast if ``rows``, a bound on its rows, is small enough."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def word_pieces(text: Column) -> Column:
    """The text's words (runs of a-z, 0-9 and non-ASCII, A-Z lower-cased), with an empty string
    before a leading and after a trailing separator."""
    ascii_only = F.octet_length(text) == F.length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.split(F.coalesce(folded, F.lit("")), BETWEEN_WORDS)


def benchmark_phrases(items: DataFrame, words: int = PHRASE_WORDS) -> DataFrame:
    """``(item_id, phrase)``: every run of ``words`` words of an item, or all words of a shorter one."""
    all_words = items.select("item_id", F.array_remove(word_pieces(F.col("text")), "").alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - (words - 1)))
    return all_words.select("item_id", "w", F.explode(starts).alias("s")).select("item_id", F.slice("w", F.col("s"), words).alias("phrase")).distinct()


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``(doc_id, row, n_words, pos, term_id)`` of the corpus for ``terms (term, term_id)``.

    ``row`` tells apart the texts of rows that repeat a doc_id.

    Each document's last piece is kept in any case, with a null term_id if it is no term, so that
    the index also knows every document and its number of words.
    """
    path = job_dir(docs.sparkSession, "postings")
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), word_pieces(F.col("text")).alias("w"))
    pieces = texts.select("doc_id", "row", "w", F.posexplode("w").alias("pos", "term"))
    last = F.size("w") - 1
    n_words = F.size("w") - (F.element_at("w", 1) == "").cast("int") - ((last > 0) & (F.element_at("w", -1) == "")).cast("int")
    found = pieces.join(_small(terms, terms.count()), "term", "left").where(F.col("term_id").isNotNull() | (F.col("pos") == last))
    found.select("doc_id", "row", n_words.alias("n_words"), "pos", "term_id").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Occurrences ``(doc_id, phrase_id, start, n)`` of ``phrases (phrase_id, off, n, term_id)``.

    A phrase is found within one row's text. ``phrases`` has a row for each of a phrase's n words. With ``slop`` 0 all words must stand in
    order without gaps; otherwise each may be up to ``slop`` places from where the phrase's rarest
    word puts it.
    """
    path = job_dir(index.sparkSession, "alignments")
    postings = index.where("term_id is not null").select("doc_id", "row", "pos", "term_id")
    counts = postings.groupBy("term_id").agg(F.count("*").alias("freq"))
    by_rarity = Window.partitionBy("phrase_id").orderBy("freq", "off")
    ranked = phrases.join(counts, "term_id", "left").fillna(0, ["freq"]).withColumn("rank", F.row_number().over(by_rarity))
    ranked.write.parquet(f"{path}/ranked")
    ranked, n_ranked = index.sparkSession.read.parquet(f"{path}/ranked"), phrases.count()
    lists = 2 if slop == 0 else 1
    rarest = ranked.where(F.col("rank") <= lists).select("phrase_id", "off", "n", "term_id")
    aligned = (
        postings.join(_small(rarest, n_ranked), "term_id")
        .groupBy("doc_id", "row", "phrase_id", "n", (F.col("pos") - F.col("off")).alias("start"))
        .agg(F.count("*").alias("met")).where(F.col("met") == F.least(F.lit(lists), "n")).drop("met")
    )
    aligned.write.parquet(f"{path}/aligned")
    aligned = index.sparkSession.read.parquet(f"{path}/aligned")
    others = ranked.where(F.col("rank") > lists).select("phrase_id", "off", "term_id")
    wanted = aligned.join(_small(others, n_ranked), "phrase_id")
    places = F.explode(F.sequence(F.lit(-slop), F.lit(slop))) if slop else F.lit(0)
    wanted = wanted.select("*", places.alias("shift")).withColumn("pos", F.expr("start + off + shift"))
    # Only documents with an alignment send their postings through the shuffle.
    bucket = F.pmod(F.xxhash64("row"), F.lit(DOCUMENT_BUCKETS)).alias("bucket")
    in_question = postings.withColumn("bucket", bucket).join(F.broadcast(aligned.select(bucket).distinct()), "bucket", "left_semi").drop("bucket", "doc_id")
    checked = (
        wanted.join(in_question, ["row", "pos", "term_id"]).groupBy("doc_id", "row", "phrase_id", "n", "start")
        .agg(F.count_distinct("off").alias("met") if slop else F.count("*").alias("met"))
        .where(F.col("met") == F.col("n") - lists).drop("met")
    )
    short = aligned.where(F.col("n") <= lists)
    return checked.unionByName(short).select("doc_id", "phrase_id", "start", "n")


def contamination(docs: DataFrame, items: DataFrame, words: int = PHRASE_WORDS, slop: int = 0) -> DataFrame:
    """Per doc_id: n_words, n_hit (words inside found phrases) and item_ids (sorted as strings).

    Null and empty texts have no words and are never hit; items without words are not searched.
    Rows that repeat a doc_id count as one document, copies of equal text once. An item with a
    null id counts in n_hit but is not listed.
    Documents with a null id form one row, which is never hit.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "phrases")
    by_item = benchmark_phrases(items, words)
    by_item.select("phrase").distinct().withColumn("phrase_id", F.monotonically_increasing_id()).write.parquet(f"{path}/phrases")
    found = spark.read.parquet(f"{path}/phrases")
    in_phrase = found.select("phrase_id", F.size("phrase").alias("n"), F.posexplode("phrase").alias("off", "term"))
    in_phrase.select("term").distinct().withColumn("term_id", F.monotonically_increasing_id()).write.parquet(f"{path}/terms")
    terms = spark.read.parquet(f"{path}/terms")
    index = build_index(docs, terms)
    find_phrases(index, in_phrase.join(terms, "term").drop("term"), slop).write.parquet(f"{path}/found")
    hits = spark.read.parquet(f"{path}/found")
    # Words covered by overlapping phrases count once: each adds what reaches beyond all before it.
    before = Window.partitionBy("doc_id").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.max(F.expr("start + n")).over(before), F.lit(0))
    covered = (
        hits.select("doc_id", "start", "n").distinct().withColumn("reach", reach)
        .groupBy("doc_id").agg(F.sum(F.expr("greatest(0, start + n - greatest(start, reach))")).alias("n_hit"))
    )
    listed = (
        hits.select("doc_id", "phrase_id").distinct().join(found, "phrase_id").join(by_item, "phrase")
        .select("doc_id", F.col("item_id").cast("string").alias("item_id")).distinct()
        .groupBy("doc_id").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
    )
    per_doc = index.groupBy("doc_id").agg(F.max("n_words").cast("long").alias("n_words"))
    out = per_doc.join(covered, "doc_id", "left").join(listed, "doc_id", "left")
    return out.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def corpus_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it repeats benchmark texts, and which."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
