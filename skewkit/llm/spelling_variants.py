"""Spelling variants: words one edit apart, each led back to the frequent word it is a form of.

Near words are found with blocked Gram matrices. A word is a vector of letter counts; for a block
of words, one NumPy product of the count matrix with itself gives all squared distances. One edit
changes one count (a letter inserted or deleted) or two (a letter replaced), so pairs with a
squared distance of at most two, of equal or adjacent length, are kept and their edit is verified.

Blocks are chosen so that no near pair is lost and few others meet. Cut the shorter word into three
parts: an edit touches one of them, and the letters before and after that part are equal in both
words. Every word therefore stands in the blocks of its own length and of the length below, once
for each part, under the letters outside it. Blocks grow with the words that differ in one part
only, not with the vocabulary. A block above ``BLOCK_WORDS`` is split into tiles that together
compare all its pairs, each tile in a task of its own.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewkit.operators import skew
from skewkit.session import job_dir

PARTS = 3
BLOCK_WORDS = 2_048
#: Blocks are joined up to this many words, so that one product serves many small blocks.
PRODUCT_WORDS = 256
#: Letters compared at once when edits are verified.
VERIFIED_LETTERS = 4_000_000
COUNTS_HELD = 300_000
#: A form is at least this many times as frequent as the word itself.
FORM_RATIO = 10

_LETTERS = {*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)}
_FOLD = bytes(32 if b not in _LETTERS else b + 32 if b < 0x5B else b for b in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """Runs of A-Z, a-z and U+00C0 to U+00FF in Latin-1, one byte for each letter, A-Z lower-cased."""
    return text.encode("latin-1", "replace").translate(_FOLD).split() if text else []


def word_counts(docs: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)``: words of at least ``min_letters`` letters that occur ``min_count`` times or more.

    All texts are read whole; null and empty texts have no words. Only the column ``text`` is read.
    """

    def run(batches):
        def counted():
            return pa.RecordBatch.from_pydict({"word": [w.decode("latin-1") for w in held], "n": pa.array(held.values(), pa.int64())})

        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(w for w in letter_runs(text.as_py()) if len(w) >= min_letters)
                if len(held) > COUNTS_HELD:
                    yield counted()
                    held.clear()
        yield counted()

    found = docs.select("text").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _placed(words: DataFrame) -> DataFrame:
    """Every word under each length and part, with ``block``, a hash of the letters outside the part."""
    spread = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")).where("size > 0")
    spread = spread.select("*", F.explode(F.array(*map(F.lit, range(PARTS)))).alias("part"))
    block = F.expr(f"xxhash64(size, part, left(word, size * part div {PARTS}), right(word, size - size * (part + 1) div {PARTS}))")
    return spread.withColumn("block", block)


def _tiled(placed: DataFrame) -> DataFrame:
    """``placed`` with its tile ``(low, high)``; a large block's words go to one tile for each of its parts."""
    weight = F.sum(F.greatest(F.lit(1.0), F.length("word") / 64))
    large = placed.groupBy("block").agg(F.ceil(weight / BLOCK_WORDS).alias("cuts")).where("cuts > 1")
    if large.isEmpty():
        return placed.select("*", F.lit(0).alias("cut"), F.lit(0).alias("low"), F.lit(0).alias("high"))
    cut, _ = skew.skew_join(placed, large, "block", BLOCK_WORDS, salts=64, how="left")
    cut = cut.withColumn("cuts", F.coalesce("cuts", F.lit(1))).withColumn("cut", F.expr("pmod(xxhash64(word), cuts)"))
    met = cut.select("*", F.explode(F.expr("sequence(0L, cuts - 1)")).alias("other"))
    return met.select(*placed.columns, "cut", F.least("cut", "other").alias("low"), F.greatest("cut", "other").alias("high"))


def _verified(letters: np.ndarray, length: np.ndarray, size: np.ndarray, part: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether ``b`` is one edit away from ``a``, which is no longer, and the edit lies in their part."""
    x, y = letters[a], letters[b]
    differ = x != y
    first = differ.argmax(axis=1)
    replaced = differ.sum(axis=1) == 1
    beyond = np.arange(letters.shape[1] - 1) >= first[:, None]
    inserted = ~((x[:, :-1] != y[:, 1:]) & beyond).any(axis=1)
    begins, ends = size[a] * part[a] // PARTS, size[a] * (part[a] + 1) // PARTS
    here = (first >= begins) & ((first < ends) | (part[a] == PARTS - 1))
    return here & np.where(length[a] == length[b], replaced, inserted)


def _near_in_block(rows: pa.Table) -> pa.RecordBatch | None:
    """Near words within whole blocks: for each word their number, and the most frequent of them."""
    words = np.array(rows["word"].to_pylist(), dtype=str)
    n, size, part, cut, low, high = (rows[c].to_numpy() for c in ("n", "size", "part", "cut", "low", "high"))
    group = np.cumsum(_starts(rows))
    letters = words.view(np.uint32).reshape(len(words), -1)
    row, column = np.nonzero(letters)
    length = np.bincount(row, minlength=len(words))
    counts = np.bincount(row * 32 + letters[row, column] % 32, minlength=32 * len(words)).reshape(-1, 32).astype(np.float64)
    norm = (counts * counts).sum(axis=1)
    own, longer = np.flatnonzero(length == size), length > size
    distance = norm[own, None] + norm - 2 * (counts[own] @ counts.T)
    ahead = longer | (np.arange(len(words)) > own[:, None])
    a, b = np.nonzero((distance <= 2) & (group[own, None] == group) & ahead)
    a = own[a]
    across = (low[a] == high[a]) | (cut[a] != cut[b])
    a, b = a[across], b[across]
    at_once = max(1, VERIFIED_LETTERS // letters.shape[1])
    good = [_verified(letters, length, size, part, a[i : i + at_once], b[i : i + at_once]) for i in range(0, len(a), at_once)]
    if not good or not (good := np.concatenate(good)).any():
        return None
    a, b = np.concatenate([a[good], b[good]]), np.concatenate([b[good], a[good]])
    order = np.lexsort((words, -n))
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, a, place[b])
    has = np.flatnonzero(best < len(words))
    form = order[best[has]]
    return pa.RecordBatch.from_pydict({"word": words[has].tolist(), "n_near": np.bincount(a)[has], "form": words[form].tolist(), "form_n": n[form]})


def _starts(rows: pa.Table) -> np.ndarray:
    """True where a row begins a new block or tile."""
    keys = np.stack([rows[c].to_numpy().astype(np.int64) for c in ("block", "size", "part", "low", "high")])
    return np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])


def _near_in_sorted_rows(batches):
    """Cuts the sorted rows into runs of whole blocks; only the last, unfinished one is held back."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rows = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        first = 0
        starts = np.flatnonzero(_starts(rows))
        while len(later := starts[starts >= first + PRODUCT_WORDS]):
            # Blocks up to the last start within the product's size, or one larger block.
            within = starts[(starts > first) & (starts <= first + PRODUCT_WORDS)]
            end = within[-1] if len(within) else later[0]
            if found := _near_in_block(rows.slice(first, end - first)):
                yield found
            first = end
        rest = rows.slice(first)
    if rest is not None and len(rest) and (found := _near_in_block(rest)):
        yield found


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, form, form_n)`` of every word of ``words (word, n)`` that has near words.

    ``n_near`` counts the words exactly one inserted, deleted or replaced letter away; ``form`` is the
    most frequent of them, the smallest if several are, and ``form_n`` its count. Words must be
    distinct.
    """
    tiles = ["block", "size", "part", "low", "high"]
    rows = _tiled(_placed(words)).repartition("block", "low", "high").sortWithinPartitions(*tiles)
    found = rows.mapInArrow(_near_in_sorted_rows, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")
    )


def _roots(forms: DataFrame, path: str) -> DataFrame:
    """``(word, root)``: ``forms (word, form)`` followed to the last; each step doubles the way."""
    spark, step = forms.sparkSession, 0
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{path}/0")
    while True:
        found = spark.read.parquet(f"{path}/{step}")
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if found.join(onward, "root", "left_semi").isEmpty():
            return found
        step += 1
        found.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")).write.parquet(f"{path}/{step}")


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every row of ``words (word, n)``.

    ``form`` is the most frequent near word if it occurs at least ``ratio`` times as often as the word
    itself, else null; ``root`` is where following the forms ends, the word itself if it has none.
    Rows with a null or empty word are left out, and counts of a repeated word are added up.
    """
    spark, path = words.sparkSession, job_dir(words.sparkSession, "spelling")
    words.where("word <> ''").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{path}/words")
    given = spark.read.parquet(f"{path}/words")
    kept = F.col("form_n") >= ratio * F.col("n")
    joined = given.join(near_words(given), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(kept, F.col("form")).alias("form"), F.when(kept, F.col("form_n")).alias("form_n"),
    )
    joined.write.parquet(f"{path}/near")
    near = spark.read.parquet(f"{path}/near")
    roots = _roots(near.where("form is not null"), f"{path}/roots")
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
