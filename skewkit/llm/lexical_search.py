"""Ranked lexical search: the best documents for each item of a query set, with integer scores.

Term partitioning, pipelined (Moffat, Webber, Zobel and Baeza-Yates 2007): the query terms are
split among a few owners, the rarest terms first. A bundle for each item and segment of documents
carries a sparse accumulator, ``document -> score so far``, from owner to owner. At each stage a
cogroup brings the bundles of a segment together with the owner's postings for that segment, the
contributions are added, and the bundles move on. The last stage makes the final selection.

An owner holds about ``GROWTH`` times the postings of all owners before it, so what the bundles
carry stays a small part of the index. Between stages the item's ``top``-th best score so far is a
lower bound of the score it takes to be selected, and the terms still to come have a largest
possible contribution. Documents that cannot reach the bound any more are let go; this never
changes the result.

A segment is a run of at most ``SEGMENT_DOCS`` documents, so no group grows with the corpus or with
the frequency of a term. Items pass through the Spark driver in blocks of ``BLOCK_TERMS`` terms.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from skewkit.session import job_dir

TOP = 10
STAGES = 4
GROWTH = 4
SEGMENT_DOCS = 4_096
#: Terms of the items that are ranked in one pass over the documents.
BLOCK_TERMS = 500_000
LENGTHS = -1  # in place of a term: the segment's document lengths

_TERM_BYTES = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)}
_FOLD = bytes(b if b in _TERM_BYTES else b + 32 if chr(b).isupper() and b < 0x80 else 32 for b in range(256))

#: What :func:`rank_documents` returns for the tables ``documents`` and ``benchmark``.
RANKED_DOCUMENTS_SQL = r"""
WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents
), item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark
), lengths AS (SELECT doc_id, count(*) AS n FROM doc_terms GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM lengths),
postings AS (SELECT doc_id, term, count(*) AS tf FROM doc_terms GROUP BY doc_id, term),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // total))))::BIGINT AS score
    FROM item_terms JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def text_terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other code points from U+0080, A-Z lower-cased."""
    return text.translate(_FOLD).split() if text else []


@dataclass
class Block:
    """Items ranked together: their ids, and how often each holds each of the block's terms."""

    ids: list = field(default_factory=list)
    terms: dict[bytes, int] = field(default_factory=dict)
    counts: list[dict[int, int]] = field(default_factory=list)

    def add(self, item_id, terms: list[bytes]) -> None:
        self.ids.append(item_id)
        self.counts.append({self.terms.setdefault(t, len(self.terms)): n for t, n in Counter(terms).items()})


def _blocks(items: DataFrame, item_id: str):
    """The items with terms, streamed to the Spark driver and packed into blocks."""
    block, size = Block(), 0
    for found, text in items.select(item_id, F.col("text").cast("binary")).toLocalIterator(prefetchPartitions=True):
        if terms := text_terms(text and bytes(text)):
            block.add(found, terms)
            size += len(block.counts[-1])
        if size >= BLOCK_TERMS:
            yield block
            block, size = Block(), 0
    if block.ids:
        yield block


def _index(docs: DataFrame, doc_id: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Postings of the vocabulary by segment, and under the term ``LENGTHS`` ids and lengths."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        known, segment = shared.value, TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, batch.num_rows, SEGMENT_DOCS):
                ids, texts = batch.slice(first, SEGMENT_DOCS).columns
                lengths, found = [], []
                for text in texts:
                    terms = text_terms(text.as_py())
                    lengths.append(len(terms))
                    found.append(np.array([t for t in map(known.get, terms) if t is not None], np.int64))
                at = np.repeat(np.arange(len(found)), [len(f) for f in found])
                keys, tf = np.unique(np.concatenate(found) * SEGMENT_DOCS + at, return_counts=True)
                term, at = np.divmod(keys, SEGMENT_DOCS)
                names, starts = np.unique(term, return_index=True)
                ends = [0, len(lengths), *(starts[1:] + len(lengths)), len(lengths) + len(term)][: len(names) + 2]
                lists = lambda own, rest: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([own, rest]), pa.int32()))
                none = pa.nulls(len(names), pa.list_(ids.type))
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array(np.full(len(names) + 1, segment), pa.int64()),
                    "term": pa.array([LENGTHS, *names], pa.int32()),
                    "docs": lists(np.arange(len(lengths)), at),
                    "counts": lists(lengths, tf),
                    "ids": pa.concat_arrays([pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), none]),
                })
                segment += 1

    ints = T.ArrayType(T.IntegerType())
    schema = T.StructType([
        T.StructField("segment", T.LongType()), T.StructField("term", T.IntegerType()), T.StructField("docs", ints),
        T.StructField("counts", ints), T.StructField("ids", T.ArrayType(docs.schema[doc_id].dataType)),
    ])
    return docs.select(F.col(doc_id), F.col("text").cast("binary")).mapInArrow(run, schema)


def _owners(df: dict[int, int]) -> list[set[int]]:
    """Terms by owner, the rarest first; each owner has ``GROWTH`` times the postings of those before."""
    owners: list[set[int]] = [set() for _ in range(STAGES)]
    total, so_far = sum(df.values()), 0
    for term in sorted(df, key=lambda t: (df[t], t)):
        so_far += df[term]
        stage = next(s for s in range(STAGES) if so_far * GROWTH ** (STAGES - 1 - s) <= total or s == STAGES - 1)
        owners[stage].add(term)
    return [o for o in owners if o]


@dataclass
class Stage:
    """What one owner needs to know: its share of every item, and which documents can be let go."""

    shares: list[list[tuple[int, int]]]  # by item: (term, weight times its occurrences in the item)
    rest: np.ndarray  # by item: the most that later owners can add
    bound: np.ndarray  # by item: a score that `top` documents have reached already
    docs: int
    total: int
    top: int
    last: bool


def _add_contributions(stage: Stage, bundles: pa.Table, postings: pa.Table) -> list[tuple]:
    """``(item, places, scores)`` of one segment after this owner's contributions."""
    lists = {t: (np.asarray(d.values), np.asarray(c.values, np.int64)) for t, d, c in zip(postings["term"].to_pylist(), postings["docs"], postings["counts"])}
    lengths = lists.pop(LENGTHS)[1]
    m = 25 + 75 * lengths * stage.docs // max(stage.total, 1)
    part = {t: (d, 1_000_000_000 * tf // (1000 * tf + 8 * m[d])) for t, (d, tf) in lists.items()}
    carried = {i: (np.asarray(d.values), np.asarray(s.values)) for i, d, s in zip(bundles["item"].to_pylist(), bundles["docs"], bundles["scores"])}
    out = []
    for item, share in enumerate(stage.shares):
        mine = [(w, *part[t]) for t, w in share if t in part]
        if not mine and item not in carried:
            continue
        score = np.zeros(len(lengths), np.int64)
        for w, at, impact in mine:
            score[at] += w * impact
        if item in carried:
            at, before = carried[item]
            score[at] += before
        at = np.flatnonzero((score > 0) & (score + stage.rest[item] >= stage.bound[item]))
        if len(at):
            out.append((item, at, score[at]))
    return out


def _run_stage(stage: Stage, bundles: DataFrame, postings: DataFrame, id_type: T.DataType) -> DataFrame:
    shared = bundles.sparkSession.sparkContext.broadcast(stage)

    def carry(left: pa.Table, right: pa.Table) -> pa.Table:
        found = _add_contributions(shared.value, left, right)
        segment = right["segment"][0].as_py()
        return pa.table({
            "segment": pa.array([segment] * len(found), pa.int64()), "item": pa.array([i for i, _, _ in found], pa.int32()),
            "docs": pa.array([a for _, a, _ in found], pa.list_(pa.int32())), "scores": pa.array([s for _, _, s in found], pa.list_(pa.int64())),
        })

    def select(left: pa.Table, right: pa.Table) -> pa.Table:
        stage = shared.value
        ids = next(i for i in right["ids"] if i.is_valid).values
        names = ids.to_pylist()
        place = np.empty(len(names), np.int64)
        place[sorted(range(len(names)), key=lambda i: (names[i] is None, names[i]))] = np.arange(len(names))
        items, docs, scores = [], [], []
        for item, at, score in _add_contributions(stage, left, right):
            best = np.lexsort((place[at], -score))[: stage.top]
            items += [item] * len(best)
            docs.append(at[best])
            scores.append(score[best])
        picked = np.concatenate(docs) if docs else np.zeros(0, np.int64)
        return pa.table({"item": pa.array(items, pa.int32()), "doc": ids.take(pa.array(picked)), "score": pa.array(np.concatenate(scores) if scores else picked, pa.int64())})

    schema = BUNDLE if not stage.last else T.StructType([T.StructField("item", T.IntegerType()), T.StructField("doc", id_type), T.StructField("score", T.LongType())])
    return bundles.groupBy("segment").cogroup(postings.groupBy("segment")).applyInArrow(select if stage.last else carry, schema)


BUNDLE = T.StructType([
    T.StructField("segment", T.LongType()), T.StructField("item", T.IntegerType()),
    T.StructField("docs", T.ArrayType(T.IntegerType())), T.StructField("scores", T.ArrayType(T.LongType())),
])


def _reached(bundles: DataFrame, items: int, top: int) -> np.ndarray:
    """By item: the ``top``-th best score of any document so far, 0 if there are fewer."""
    best = bundles.select("item", F.explode(F.slice(F.sort_array("scores", asc=False), 1, top)).alias("score"))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))
    found = best.withColumn("place", place).where(F.col("place") <= top).groupBy("item").agg(F.count("*").alias("n"), F.min("score").alias("score"))
    out = np.zeros(items, np.int64)
    for item, n, score in found.where(F.col("n") == top).collect():
        out[item] = score
    return out


def _rank_block(docs: DataFrame, doc_id: str, block: Block, top: int) -> DataFrame:
    """``(item, doc, score, rank)`` for the items of one block."""
    spark, path = docs.sparkSession, job_dir(docs.sparkSession, "ranked")
    _index(docs, doc_id, block.terms).write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    lengths = index.where(F.col("term") == LENGTHS).select(F.explode("counts").alias("n"))
    n_docs, total = lengths.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    terms = index.where(F.col("term") != LENGTHS).groupBy("term").agg(F.sum(F.size("docs")).alias("df"), F.max(F.array_max("counts")).alias("tf"))
    weight = F.floor(F.lit(1000) * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).cast("long")
    known = {t: (df, w, w * (1_000_000_000 * tf // (1000 * tf + 200))) for t, df, tf, w in terms.withColumn("w", weight).collect() if w > 0}
    owners = _owners({t: df for t, (df, _, _) in known.items()})
    most = [np.array([sum(n * known[t][2] for t, n in c.items() if t in own) for c in block.counts], np.int64) for own in owners]
    bundles, bound = spark.createDataFrame([], BUNDLE), np.zeros(len(block.ids), np.int64)
    id_type = docs.schema[doc_id].dataType
    for s, own in enumerate(owners):
        last = s == len(owners) - 1
        shares = [[(t, n * known[t][1]) for t, n in c.items() if t in own] for c in block.counts]
        stage = Stage(shares, sum(most[s + 1 :], np.zeros(len(block.ids), np.int64)), bound, n_docs, total, top, last)
        owned = spark.createDataFrame([(t,) for t in [LENGTHS, *own]], "term int")
        postings = index.join(F.broadcast(owned), "term").select("segment", "term", "docs", "counts", "ids")
        _run_stage(stage, bundles, postings, id_type).write.parquet(f"{path}/{s}")
        bundles = spark.read.parquet(f"{path}/{s}")
        if not last:
            bound = _reached(bundles, len(block.ids), top)
    if not owners:
        return None
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc")))
    return bundles.withColumn("rank", place).where(F.col("rank") <= top)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, doc_id: str = "doc_id", item_id: str = "item_id") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` best documents for each row of ``items``.

    Both tables have a column ``text``; other columns are not read. A term's weight is
    ``w = floor(1000 ln((2 N + 2) / (2 df + 1)))``, and its share of a document's score is ``w``
    times ``10^9 tf div (1000 tf + 8 m)``, where ``m = 25 + 75 n N div L`` grows with the
    document's length. Only scores above 0 are listed; equal scores go by ascending id, a null id
    last. Null and empty texts have no terms: such items have no rows. Repeated rows are ranked each
    on their own, as documents and as items.
    """
    spark = docs.sparkSession
    schema = T.StructType([T.StructField("item", T.IntegerType()), T.StructField(item_id, items.schema[item_id].dataType)])
    out = None
    for block in _blocks(items, item_id):
        found = _rank_block(docs, doc_id, block, top)
        if found is not None:
            names = spark.createDataFrame(list(enumerate(block.ids)), schema)
            found = found.join(F.broadcast(names), "item").select(item_id, F.col("rank").cast("int").alias("rank"), F.col("doc").alias(doc_id), "score")
            out = found if out is None else out.unionByName(found)
    if out is None:
        kinds = [(item_id, schema[1].dataType), ("rank", T.IntegerType()), (doc_id, docs.schema[doc_id].dataType), ("score", T.LongType())]
        return spark.createDataFrame([], T.StructType([T.StructField(n, k) for n, k in kinds]))
    return out


def benchmark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
