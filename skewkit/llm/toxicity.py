"""Toxic passages by maximum-scoring segment search.

Every word gets a log-odds score between texts labelled toxic and clean, smoothed by a Dirichlet
prior that is proportional to the word's frequency in the whole corpus (Monroe, Colaresi and
Quinn 2008). The score used is the lower confidence bound of the log-odds less a constant cost
per word, so that ordinary text drifts downwards. A linear-time scan (Ruzzo and Tompa 1999) then
finds all maximal scoring segments of a text. A segment's score is judged by the extreme-value
law of such maxima (Karlin and Altschul 1990): in a text of m words, a segment of score S is
expected ``E = K m exp(-lambda S)`` times by chance, where lambda follows from the corpus's word
frequencies and K from clean texts. Segments with E below 0.05 are toxic passages. A text's
evidence is ``-ln E`` of its best segment plus ``-ln(E / 0.05)`` of every further passage, which a
logistic curve turns into a probability.

Words are counted in two hash tables of fixed size, so counts, model and memory stay bounded for
any vocabulary. A word takes the lower of its two scores, so sharing one bucket with a toxic word
does no harm. Word frequencies cover every document; labelled texts may be bounded by
``max_labelled``.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORD = re.compile(r"\w+")
BUCKET_BITS = 18
PRIOR_WORDS = 2_000.0  # weight of the corpus-wide prior, in words
WORD_COST = 0.5
BOUND = 2.0  # standard errors taken off a log-odds, as very many words are tested
SIGNIFICANT = 0.05  # largest expected count by chance of a toxic passage
MEMO_WORDS = 200_000
#: Texts at or above this probability are rejected.
THRESHOLD = 0.3

PASSAGES = "array<struct<start:int,end:int,score:double,e_value:double>>"


class BucketMemo(dict):
    """A word's buckets in the two tables, hashed once per word; emptied when grown too large."""

    def __init__(self, bits: int):
        super().__init__()
        self.bits = bits

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) >> (64 - 2 * self.bits)
        return code

    def of(self, text: str | None) -> np.ndarray:
        """Buckets of all words of a text: one row per table."""
        words = WORD.findall(text.lower()) if text else []
        codes = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return np.stack([codes & ((1 << self.bits) - 1), (codes >> self.bits) + (1 << self.bits)])


@dataclass
class ToxicityModel:
    """Word scores by bucket, the extreme-value parameters and the logistic curve."""

    scores: np.ndarray
    lam: float
    k: float
    slope: float
    intercept: float
    bits: int = BUCKET_BITS

    def word_scores(self, buckets: np.ndarray) -> np.ndarray:
        return self.scores[buckets].min(axis=0)

    def evidence(self, segment_scores, words: int) -> float:
        logs = sorted((self.lam * s - math.log(self.k * max(words, 1)) for s in segment_scores), reverse=True)
        return sum((x + math.log(SIGNIFICANT) for x in logs[1:] if x > -math.log(SIGNIFICANT)), max([0.0, *logs[:1]]))

    def probability(self, evidence: np.ndarray | float) -> np.ndarray | float:
        return 1.0 / (1.0 + np.exp(-(self.intercept + self.slope * np.log1p(evidence))))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, end, score)`` of a sequence, in linear time.

    A candidate is joined with the earlier ones back to the nearest that starts from a lower
    running sum, if that raises the sum at its end. Only runs of positive scores are visited.
    """
    positive = scores > 0
    if not positive.any():
        return []
    total = np.concatenate(([0.0], np.cumsum(scores, dtype=np.float64)))
    edge = np.flatnonzero(np.diff(np.concatenate(([False], positive, [False])).astype(np.int8)))
    kept: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, end, index of the lower one
    for first, end in zip(edge[::2].tolist(), edge[1::2].tolist()):
        low, high = total[first], total[end]
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][0] >= low:
                j = kept[j][4]
            if j < 0 or kept[j][1] >= high:
                kept.append((low, high, first, end, j))
                break
            low, first = kept[j][0], kept[j][2]
            del kept[j:]
    return [(first, end, float(high - low)) for low, high, first, end, _ in kept]


def _count_words(bits: int):
    """Sparse counts by bucket: occurrences in all texts, and toxic and clean texts with the word."""

    def run(batches):
        memo = BucketMemo(bits)
        counts = np.zeros((3, 2 << bits), np.int64)
        for batch in batches:
            labels = batch.column("toxic").to_pylist()
            for text, toxic in zip(batch.column("text").to_pylist(), labels):
                b = memo.of(text)
                np.add.at(counts[0], b.ravel(), 1)
                if toxic is not None:
                    counts[1 if toxic else 2, np.unique(b)] += 1
        used = np.flatnonzero(counts[0])
        for i in range(0, len(used), 50_000):
            u = used[i : i + 50_000]
            yield pa.RecordBatch.from_pydict(
                {"bucket": pa.array(u, pa.int32()), "n": counts[0, u], "toxic": counts[1, u], "clean": counts[2, u]}
            )

    return run


def _labelled_sample(labels: DataFrame, max_labelled: int) -> DataFrame:
    """At most ``max_labelled`` labelled ids, chosen by a hash of the id; safe to broadcast."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    one = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic regression on one feature."""
    w = np.zeros(2)
    design = np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(design @ w, -30, 30)))
        hess = (design * (p * (1 - p))[:, None]).T @ design + np.diag([1e-2, 1e-2])
        step = np.linalg.solve(hess, design.T @ (y - p) - 1e-2 * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return max(0.0, float(w[0])), float(w[1])


def _decay(scores: np.ndarray, weights: np.ndarray) -> float:
    """The positive lambda at which ``sum(weights * exp(lambda * scores))`` is 1."""
    if weights.sum() == 0 or scores[weights > 0].max(initial=-1.0) <= 0:
        return 1.0
    p, s = weights[weights > 0] / weights.sum(), scores[weights > 0]
    low, high = 0.0, 1.0
    while (p * np.exp(high * s)).sum() < 1 and high < 64:
        low, high = high, high * 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if (p * np.exp(mid * s)).sum() < 1 else (low, mid)
    return max(high, 1e-3)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 40_000, bits: int = BUCKET_BITS
) -> ToxicityModel:
    """Fit word scores and calibration.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1; null is no label).
    Word frequencies come from all of ``docs``; of the labelled texts, at most ``max_labelled``
    are used, a quarter of them for calibration. Without toxic examples no word scores above zero and every text gets the same low
    probability.
    """
    sample = _labelled_sample(labels, max_labelled)
    to_calibrate = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(4)) == 0
    texts = docs.select("doc_id", "text")
    rows = (
        texts.join(F.broadcast(sample.where(~to_calibrate)), "doc_id", "left").select("text", F.col("toxic").cast("int").alias("toxic"))
        .mapInArrow(_count_words(bits), "bucket int, n long, toxic long, clean long")
        .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .toPandas()
    )
    n, toxic, clean = np.zeros((3, 2 << bits))
    at = rows["bucket"].to_numpy(np.int64)
    n[at], toxic[at], clean[at] = (rows[c].to_numpy(np.float64) for c in ("n", "toxic", "clean"))
    prior = PRIOR_WORDS * (n + 0.01) / (n.sum() + 0.01 * len(n))
    a, b = toxic + prior, clean + prior
    odds = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    scores = odds - BOUND * np.sqrt(1 / a + 1 / b) - WORD_COST
    scores = np.maximum(scores, -4 * WORD_COST) if toxic.sum() else np.full(len(n), -WORD_COST)
    lam = _decay(scores, n)
    model = ToxicityModel(scores, lam, 1.0, 0.0, 0.0, bits)
    # K and the curve come from labelled texts that the word scores have not seen.
    seen = texts.join(F.broadcast(sample.where(to_calibrate)), "doc_id", "inner").select("text", F.col("toxic").cast("int").alias("toxic"))
    got = seen.mapInArrow(_segment_scores(model), "toxic int, words int, scores array<double>").toPandas()
    if not len(got):
        return ToxicityModel(scores, lam, 1.0, 0.0, math.log(0.01), bits)
    y, m = got["toxic"].to_numpy(np.float64), np.maximum(got["words"].to_numpy(np.float64), 1)
    best = np.array([max(s, default=0.0) if len(s) else 0.0 for s in got["scores"]])
    ordinary = y == 0
    if ordinary.any():
        model.k = float(np.clip(ordinary.sum() / (m * np.exp(-lam * best))[ordinary].sum(), 1e-6, 1.0))
    x = np.log1p([model.evidence(s, w) for s, w in zip(got["scores"], m)])
    model.slope, model.intercept = _logistic(x, y)
    return model


def _segment_scores(model: ToxicityModel):
    def run(batches):
        memo = BucketMemo(model.bits)
        for batch in batches:
            found = [memo.of(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "toxic": batch.column("toxic"),
                    "words": pa.array([b.shape[1] for b in found], pa.int32()),
                    "scores": pa.array([[s for _, _, s in maximal_segments(model.word_scores(b))] for b in found], pa.list_(pa.float64())),
                }
            )

    return run


def _passages(model: ToxicityModel, text: str, segments: list[tuple[int, int, float]], words: int) -> list[dict]:
    """The significant segments as spans of code points."""
    e_values = [model.k * words * math.exp(-model.lam * s) for _, _, s in segments]
    hits = [(a, b, s, e) for (a, b, s), e in zip(segments, e_values) if e < SIGNIFICANT]
    if not hits:
        return []
    at = [m.span() for m in WORD.finditer(text.lower())]
    # Lower-casing can lengthen a text (one letter becoming two); spans then shift by as much.
    return [
        {"start": min(at[a][0], len(text)), "end": min(at[b - 1][1], len(text)), "score": s, "e_value": e}
        for a, b, s, e in hits
    ]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages`` (spans in code points).

    Columns of these names in the input are replaced; all others are kept, in any number and of
    any type. A null or empty text has no passages and gets the lowest probability. Runs in one
    pass without a shuffle.
    """
    kept = docs.drop("toxicity", "toxic_passages")
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches):
        model = ToxicityModel(**shared.value)
        memo = BucketMemo(model.bits)
        for batch in batches:
            scores, passages = [], []
            for text in batch.column("text").to_pylist():
                b = memo.of(text)
                segments = maximal_segments(model.word_scores(b))
                scores.append(float(model.probability(model.evidence((s for _, _, s in segments), b.shape[1]))))
                passages.append(_passages(model, text, segments, b.shape[1]) if segments else [])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("e_value", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array(passages, kind)],
                names=[*batch.schema.names, "toxicity", "toxic_passages"],
            )

    made = StructType.fromDDL(f"toxicity double, toxic_passages {PASSAGES}")
    return kept.mapInArrow(run, StructType([*kept.schema.fields, *made.fields]))


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of them.

    Returns doc_id, held_out, score, predicted (1 from a probability of 0.3), n_passages.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), F.size("toxic_passages").alias("n_passages"),
    )
