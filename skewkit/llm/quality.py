"""Text quality from pairwise preferences.

A labelled pair says only that one text is better than another. The Bradley-Terry model gives every
text a score such that the better one of a pair wins with probability ``1 / (1 + exp(-(s_a - s_b)))``.
Scores are linear in features of the text's shape, so the model is a logistic regression on feature
differences of preference pairs.

Scores have no natural zero. The limit below which a text is of low quality is a quantile of the
scores of all documents, at the level that separates the labelled texts best. Scores are then mapped
to 0 to 1, with the limit at ``THRESHOLD``.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.functions.vectors import dot
from skewkit.session import job_dir

#: Texts below this score are of low quality.
THRESHOLD = 0.3
#: Labelled texts that the model learns from at most, and preference pairs made of them.
MAX_LABELLED = 40_000
PAIRS = 100_000
RIDGE = 1e-3
#: Quantiles of all scores among which the limit is chosen.
QUANTILES = 1_000
#: Words added to every count of words, so that a single mark says little about a very short text.
SMOOTHING = 8

_MARKS = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
SHAPE = ("letters", "capitals", "digits", "beyond_ascii", "white_space", "controls", "word_length", "words", "repeats", "distinct", "commonest", "line_words", "distinct_lines", "unmarked_ends")
FEATURES = [*SHAPE, *(f"mark_{chr(b)}" for b in _MARKS)]


def text_features(text: bytes | None) -> np.ndarray:
    """Shares of kinds of characters and words in a whole UTF-8 text, square roots of small shares.

    A null or empty text has zeros only.
    """
    out = np.zeros(len(FEATURES), np.float32)
    if not text or not (words := text.split()):
        return out
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    capitals, letters = seen[0x41:0x5B].sum(), seen[0x41:0x5B].sum() + seen[0x61:0x7B].sum()
    beyond, white = seen[0xC0:].sum(), seen[9:14].sum() + seen[0x20]
    n, chars = len(words), seen.sum() - seen[0x80:0xC0].sum()
    folded = text.lower().split()
    names: dict[bytes, int] = {}
    codes = np.fromiter((names.setdefault(w, len(names)) for w in folded), np.int64, n)
    counts = np.bincount(codes)
    lines = [line for line in text.split(b"\n") if line]
    ends = sum(line.rstrip()[-1:] not in b".!?:;" for line in lines)
    out[: len(SHAPE)] = [
        letters / chars, (capitals / max(letters, 1)) ** 0.5, (seen[0x30:0x3A].sum() / chars) ** 0.5, (beyond / chars) ** 0.5,
        white / chars, ((seen[:32].sum() - seen[9:14].sum()) / chars) ** 0.5, log(chars / n), log(n + 1) / 10,
        ((codes[1:] == codes[:-1]).sum() / (n + SMOOTHING)) ** 0.5, log(len(counts) + SMOOTHING) / log(n + SMOOTHING), (counts.max() / (n + SMOOTHING)) ** 0.5,
        log(1 + n / len(lines)) / 10, len(set(lines)) / len(lines), ends / len(lines),
    ]
    out[len(SHAPE) :] = (seen[_MARKS] / (n + SMOOTHING)) ** 0.5
    return out


@dataclass
class QualityModel:
    """Weights of the features, and the scores that stand for the limit and for one unit above it."""

    weights: np.ndarray
    limit: float = 0.0
    unit: float = 1.0

    def raw(self, features: str = "features") -> Column:
        """The Bradley-Terry score of a column of :func:`quality_features`."""
        return dot(features, F.array(*[F.lit(float(w)) for w in self.weights]))

    def score(self, features: str = "features") -> Column:
        """Quality from 0 to 1; ``THRESHOLD`` is the limit of low quality."""
        return 1 / (1 + F.exp(-(self.raw(features) - self.limit) / self.unit - log(THRESHOLD / (1 - THRESHOLD))))


def quality_features(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, features)`` of every row of ``docs``, in one pass over the whole texts."""

    def run(batches):
        for batch in batches:
            found = np.concatenate([text_features(t.as_py()) for t in batch.column(1)] or [np.zeros(0, np.float32)])
            starts = np.arange(0, len(found) + 1, len(FEATURES), np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(starts, found)], names=["id", "features"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, F.col("text").cast("binary")).mapInArrow(run, f"id {kind}, features array<float>").withColumnRenamed("id", doc_id)


def preference_weights(features: np.ndarray, good: np.ndarray, seed: int = 0) -> np.ndarray:
    """Bradley-Terry weights from pairs of a good and a bad text, by Newton's method.

    Every text of the rarer kind is in as many pairs as any other of its kind. Without both kinds
    there are no pairs, and all weights are 0.
    """
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    weights = np.zeros(features.shape[1])
    if not len(better) or not len(worse):
        return weights
    scale = features.std(axis=0)
    scale[scale < 1e-6] = np.inf
    rng, pairs = np.random.default_rng(seed), min(PAIRS, len(better) * len(worse))
    won = features[np.resize(rng.permutation(better), pairs)]
    lost = features[rng.permutation(np.resize(worse, pairs))]
    difference = (won - lost) / scale
    for _ in range(50):
        p = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        curve = (difference * (p * (1 - p))[:, None]).T @ difference / pairs + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(curve, difference.T @ p / pairs - RIDGE * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights / scale


def _best_limit(candidates: np.ndarray, scores: np.ndarray, good: np.ndarray) -> float:
    """The candidate that separates the labelled texts with fewest errors, the middle one if several do."""
    kept_bad = (~good).sum() - np.searchsorted(np.sort(scores[~good]), candidates)
    cut_good = np.searchsorted(np.sort(scores[good]), candidates)
    best = np.flatnonzero(kept_bad + cut_good == (kept_bad + cut_good).min())
    return float(candidates[best[len(best) // 2]])


def fit_quality(features: DataFrame, labels: DataFrame, doc_id: str = "doc_id", max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn weights from ``labels (doc_id, quality)`` and the limit from the scores of all ``features``.

    At most ``max_labelled`` labelled texts are used, chosen by a hash of their id. Null ids and null
    labels are no labels, and of several labels of one id the best counts. Without both good and bad
    texts all documents get the same score, ``THRESHOLD``, and none is of low quality.
    """
    known = labels.where(F.col(doc_id).isNotNull() & F.col("quality").isNotNull()).groupBy(doc_id).agg(F.max("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64(doc_id), doc_id).limit(max_labelled)
    rows = features.join(F.broadcast(sample), doc_id).select("features", "quality").orderBy(F.xxhash64("features")).toPandas()
    if not len(rows):
        return QualityModel(np.zeros(len(FEATURES)))
    found, good = np.stack(rows["features"]).astype(np.float64), rows["quality"].to_numpy() == 1
    model = QualityModel(preference_weights(found, good))
    if not model.weights.any():
        return model
    levels = [(i + 0.5) / QUANTILES for i in range(QUANTILES)]
    candidates, unit = features.select(model.raw().alias("raw")).agg(F.percentile_approx("raw", levels, 10 * QUANTILES), F.stddev_pop("raw")).first()
    model.limit = _best_limit(np.array(candidates), found @ model.weights, good)
    model.unit = unit or 1.0
    return model


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, quality)`` of every row of ``docs``, learnt from ``labels``.

    Null and empty texts are scored as texts without words. Repeated rows have equal scores, null ids
    stay null, and columns other than the id and ``text`` are not read.
    """
    spark, path = docs.sparkSession, job_dir(docs.sparkSession, "quality")
    quality_features(docs, doc_id).write.parquet(path)
    features = spark.read.parquet(path)
    return features.select(doc_id, fit_quality(features, labels, doc_id).score().alias("quality"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four fifths of them.

    Returns doc_id, held_out, score, predicted (1 from ``THRESHOLD``).
    """
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs, labels.where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"))
