"""Ranked search, spelling variants and quality scores against brute force and held-out labels.

All texts and labels here are made up for the tests.
"""

import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest

from skewkit.llm import lexical_search, quality, spelling_variants

ODD_TEXTS = [None, "", " \n", "!!", "a", "ÀÉ éà ß", "É" * 3000, "word " * 4000, "x" * 20_000, "日本 語", "A_b-c.9"]
SYLLABLES = ["ka", "lo", "mi", "ru", "te", "na", "so", "vi", "é"]


def made_text(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + [made_text(rng, rng.randint(3, 60)) for _ in range(150)]
    texts += texts[20:40]  # exact copies, so that scores tie
    rows = [(i, t, "term", 5) for i, t in enumerate(texts)]
    # Extra columns whose names the operations use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, term string, n int").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark, docs):
    return spark.createDataFrame([], docs.schema)


def ranked_by_sql(docs, items):
    con = duckdb.connect()
    for name, df in (("documents", docs), ("benchmark", items)):
        table = df.toArrow()
        con.register(name, table)
    return sorted(con.execute(lexical_search.RANKED_DOCUMENTS_SQL).fetchall())


@pytest.mark.parametrize("segment_docs", [4_096, 7])
def test_ranking_equals_sql(spark, docs, segment_docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCS", segment_docs)
    rng = random.Random(4)
    items = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*ODD_TEXTS, *(made_text(rng, 25) for _ in range(20))])], "item_id int, text string, doc_id int")
    got = lexical_search.rank_documents(docs, items)
    assert sorted(map(tuple, got.collect())) == ranked_by_sql(docs, items)


def test_items_in_several_blocks_rank_alike(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, made_text(random.Random(i), 12)) for i in range(6)], "item_id int, text string")
    whole = sorted(map(tuple, lexical_search.rank_documents(docs, items).collect()))
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 20)
    assert sorted(map(tuple, lexical_search.rank_documents(docs, items).collect())) == whole


def test_ranking_of_empty_tables_and_null_ids(spark, docs, empty):
    items = spark.createDataFrame([(None, "kalo mi"), (1, None)], "item_id int, text string")
    for d, i in ((empty, items), (docs, items.where("false"))):
        assert lexical_search.rank_documents(d, i).collect() == []
    rows = spark.createDataFrame([(None, "kalo"), (None, "kalo"), (7, "kalo x"), (8, "y"), (9, "z"), (10, "z")], "doc_id long, text string")
    got = lexical_search.rank_documents(rows, items).orderBy("rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in got] == [(None, 1, None), (None, 2, None), (None, 3, 7)]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_by_brute_force(counts):
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("block_words, product_words", [(2_048, 256), (16, 8)])
def test_spelling_variants_equal_brute_force(spark, block_words, product_words, monkeypatch):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(spelling_variants, "PRODUCT_WORDS", product_words)
    rng = random.Random(5)
    counts = {"".join(rng.choices("abé", k=rng.randint(1, 6))): rng.choice([1, 2, 30, 500, 9_000]) for _ in range(400)}
    counts |= {"ab" * 4_000: 3, "ab" * 4_000 + "c": 90, "ab" * 3_999 + "c" * 2: 5}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, block string")
    got = spelling_variants.spelling_variants(words).collect()
    assert len(got) == len(counts)
    assert {tuple(r) for r in got} == variants_by_brute_force(counts)


def test_spelling_variants_of_odd_rows(spark):
    words = spark.createDataFrame([("kalomi", 30), ("kalomi", 10), ("kalom", 4), ("", 5), (None, 5)], "word string, n long")
    got = {tuple(r) for r in spelling_variants.spelling_variants(words).collect()}
    assert got == {("kalomi", None, "kalomi", 40, 1, None), ("kalom", "kalomi", "kalomi", 4, 1, 40)}
    assert spelling_variants.spelling_variants(words.where("false")).collect() == []


def test_word_counts_equal_brute_force(docs, empty):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = [w for r in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", (r.text or "").translate(lower))]
    expected = {w: n for w, n in Counter(runs).items() if len(w) >= 7 and n >= 2}
    assert dict(map(tuple, spelling_variants.word_counts(docs).collect())) == expected
    assert spelling_variants.word_counts(empty).collect() == []


def spoilt(rng, text):
    """A made-up text of low quality: shouted, stuck or full of marks."""
    kind, words = rng.randrange(3), text.split()
    if kind == 0:
        return " ".join(w.upper() + "!!" for w in words)
    return " ".join(words[i // 8 * 8] if kind == 1 else w + rng.choice(["###", "%%", "$$"]) for i, w in enumerate(words))


def test_quality_of_held_out_texts(spark):
    rng = random.Random(6)
    rows = [(i, made_text(rng, rng.randint(15, 200)), int(rng.random() < 0.8)) for i in range(600)]
    rows = [(i, t if good else spoilt(rng, t), good) for i, t, good in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = {r.doc_id: r.quality for r in quality.score_quality(table.select("doc_id", "text"), table.where("doc_id % 2 = 0")).collect()}
    unseen = [(got[i], good) for i, _, good in rows if i % 2]
    good, bad = ([s for s, g in unseen if g == kind] for kind in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.99
    assert np.mean([s >= quality.THRESHOLD for s in good]) > 0.95
    assert np.mean([s < quality.THRESHOLD for s in bad]) > 0.9


def test_quality_of_odd_rows(spark, docs, empty):
    labels = spark.createDataFrame([(12, 1), (12, 0), (None, 0), (13, None)], "doc_id long, quality int")
    twice = docs.unionByName(docs)
    got = quality.score_quality(twice, labels).collect()
    # One kind of label teaches nothing, so no text is of low quality.
    assert len(got) == twice.count() and {r.quality >= quality.THRESHOLD for r in got} == {True}
    assert len({r.quality for r in got}) == 1
    both = labels.unionByName(spark.createDataFrame([(11, 0)], labels.schema))
    assert all(0 <= r.quality <= 1 for r in quality.score_quality(docs, both).collect())
    assert quality.score_quality(empty, both).collect() == []
