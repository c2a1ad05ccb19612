"""Corpus operations against brute-force versions and exact round trips.

All texts, labels, identifiers and chat turns here are made up for the tests.
"""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skewkit.llm import arrays, bpe, decontamination, fingerprints, id_files, personal_data, sharding, simhash, toxicity, url_filter

SYLLABLES = ["ka", "lo", "mi", "ru", "te", "na", "so", "vi"]
ODD_TEXTS = [None, "", " ", "\n\n", "one", "ä ö ü", "<|endoftext|> x", "a" * 5000, "  two  spaces ", "é" * 300]


def words(rng, n):
    return [rng.choice(SYLLABLES) + rng.choice(SYLLABLES) + rng.choice(SYLLABLES) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    made = [" ".join(words(rng, rng.randint(12, 90))) for _ in range(60)]
    near = [m.replace(m.split()[5], "changed", 1) for m in made[:15]]
    return ODD_TEXTS + made + near + made[:3]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    # Extra columns whose names the operations use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, row string, ids int").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark, docs):
    return spark.createDataFrame([], docs.schema)


def test_bpe_equals_library_and_round_trips(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    source = bpe.read_tokenizer()
    library = tokenizers.Tokenizer.from_str(source)
    got = {r.doc_id: r for r in bpe.decode_texts(bpe.encode_texts(docs, source), source).collect()}
    for i, t in enumerate(texts):
        ids = np.frombuffer(got[i].ids, "<u4").tolist()
        assert ids == library.encode(t or "", add_special_tokens=False).ids
        assert got[i].decoded == (t or "")


def test_id_files_round_trip(spark, docs, texts, tmp_out, empty):
    source = bpe.read_tokenizer()
    encoder = bpe.Encoder(bpe.Vocabulary(source))
    id_files.write_id_files(docs, source, f"{tmp_out}/a", end_id=2)
    got = id_files.read_id_files(spark, f"{tmp_out}/a").orderBy("doc_id").collect()
    start = 0
    for r, t in zip(got, texts, strict=True):
        assert r.start == start and bytes(r.ids) == encoder.encode([t])[0] + (2).to_bytes(4, "little")
        start += len(r.ids) // 4
    id_files.write_id_files(empty, source, f"{tmp_out}/b")
    assert id_files.read_id_files(spark, f"{tmp_out}/b").count() == 0


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34])
    free, tight = id_files.code_lengths(counts, 18), id_files.code_lengths(counts, 4)
    assert (counts * free).sum() == 220  # the unlimited Huffman cost of these counts
    assert tight.max() == 4 and abs((2.0 ** -tight[1:]).sum() - 1) < 1e-12


def brute_components(prints, max_bits):
    parent = list(range(len(prints)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= max_bits:
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return [top(i) for i in range(len(prints))]


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_find_every_component(spark, max_bits):
    rng = random.Random(max_bits)
    prints = []
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(6):
            prints.append(base)
            for b in rng.sample(range(64), rng.randint(1, 3)):
                base ^= 1 << b
    prints = list(dict.fromkeys(prints))
    nodes = spark.createDataFrame([(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(prints)], "node long, fingerprint long")
    from skewkit.llm.components import connected_components

    found = {r.node: r.component for r in connected_components(simhash.fingerprint_links(nodes, max_bits)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == brute_components(prints, max_bits)


def test_near_duplicates(docs, texts, empty):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [got[i].component for i in range(len(texts))] == brute_components([got[i].fingerprint for i in range(len(texts))], 3)
    assert got[0].fingerprint == got[1].fingerprint == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_contamination_equals_brute_force(spark, docs, texts, empty):
    base = texts[len(ODD_TEXTS) :]
    items = [(1, " ".join(base[2].split()[3:16])), (2, base[4].upper()), (3, "one"), (4, None), (5, "never seen here"), (6, " ".join(base[7].split()[:9]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    got = {r.doc_id: r for r in decontamination.contamination(docs, table).collect()}
    for i, t in enumerate(texts):
        own, hit, found = split((t or "").translate(lower)), set(), set()
        for item, x in items:
            w = split((x or "").translate(lower))
            for phrase in {tuple(w[k : k + 10]) for k in range(max(1, len(w) - 9))} if w else ():
                for a in range(len(own) - len(phrase) + 1):
                    if tuple(own[a : a + len(phrase)]) == phrase:
                        hit.update(range(a, a + len(phrase)))
                        found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(own), len(hit), sorted(found))
    assert decontamination.contamination(empty, table).count() == 0
    moved = spark.createDataFrame([(1, "q alpha beta x gamma delta z")], "doc_id long, text string")
    item = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    assert decontamination.contamination(moved, item).first().n_hit == 0
    assert decontamination.contamination(moved, item, slop=1).first().n_hit > 0


@pytest.mark.parametrize("slop", [0, 1])
def test_contamination_of_repeated_rows(spark, slop):
    passage = "alpha beta gamma delta epsilon"
    # Document 3 has the passage in neither text, only in both laid over each other.
    rows = [(1, f"so {passage} it goes")] * 2 + [(2, passage), (3, "alpha beta x x x"), (3, "x x gamma delta epsilon")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (8, "goes")], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r.item_ids) for r in decontamination.contamination(df, items, slop=slop).collect()}
    assert got == {1: (6, ["7", "8"]), 2: (5, ["7"]), 3: (0, [])}


def test_personal_data_by_pattern_and_context(spark, docs):
    made = [f"call me at +1 555 123 45{i:02d} today" for i in range(9)] + ["please call me at 555-0199 now", "a@b.c@d.e 1.2.3.4 999.1.1.1", "ä 4111 1111 1111 1111"]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(made)], "doc_id long, text string, spans string")
    got = {r.doc.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(df).collect()}
    assert got[9] == [("phone", 18, 26)]  # no fixed pattern knows this number
    assert got[10] == [("email", 0, 5), ("ip", 10, 17)] and got[11] == [("card", 2, 21)]
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(df).collect()}
    assert masked[9].text == "please call me at <PHONE> now" and masked[9].spans == "kept"
    assert personal_data.mask_personal_data(docs).count() == docs.count()


def test_personal_data_equals_plain_search(spark, empty):
    # Made-up identifiers, whole and damaged, joined at random.
    rng = random.Random(11)
    parts = ["ann@example.org", "b@x", "10.0.0.1", "300.1.1.1", "4111 1111 1111 1111", "4111 1111 1111 1112", "+1 (555) 123-4567", "+12", "é", "word", "7", "a1", "", "\n", "1.2.3.4.5.6.7.8"]
    made = [rng.choice([" ", ",", "  "]).join(rng.choices(parts, k=rng.randrange(90))) for _ in range(150)]

    def digits(v):
        return [int(c) for c in v if c.isdigit()]

    def luhn(v):
        return sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(digits(v)))) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(v)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    }
    df = spark.createDataFrame([*enumerate(made), (None, None)], "doc_id long, text string")
    found = personal_data.find_personal_data(df, ["doc_id", "text"])
    rows = found.withColumn("masked", personal_data.mask_spans(F.col("doc.text"), F.col("spans"))).collect()
    assert len(rows) == len(made) + 1
    for r in rows:
        text = r.doc.text or ""
        assert [tuple(s) for s in r.base] == [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m[0])]
        assert set(r.base) <= set(r.spans)
        out, at = "", 0
        for s in sorted(r.spans, key=lambda s: (s.start, s.end, s.kind)):
            out += "" if s.start < at else f"{text[at:s.start]}<{s.kind.upper()}>"
            at = max(at, s.end)
        assert r.masked == (None if r.doc.text is None else out + text[at:])
    assert personal_data.find_personal_data(empty).count() == 0


def test_context_reaches_over_long_words_and_spaces(spark):
    # Made-up membership numbers behind a long word or many spaces.
    far = "see " + "x" * 300 + " "
    made = [f"{far}10.0.0.{i} now" for i in range(9)] + [f"{far}host-7 now", f"see {'x' * 300}{' ' * 200}host-8"]
    df = spark.createDataFrame([*enumerate(made)], "doc_id long, text string")
    got = {r.doc.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(df).collect()}
    assert got[9] == [("ip", 305, 311)] and got[10] == [("ip", 504, 510)]


def test_running_folds_equal_definition(spark):
    rng = random.Random(2)
    rows = [([rng.randrange(100) for _ in range(n)],) for n in (0, 1, 63, 64, 65, 128, 1000)]
    df = spark.createDataFrame(rows, "x array<int>")
    for fold, plain in ((lambda a, b: a + b, sum), (lambda a, b: F.greatest(a, b), lambda v: max(v, default=0))):
        for r in df.select("x", arrays.running(F.col("x"), fold).alias("got")).collect():
            assert r.got == [plain(r.x[:i]) for i in range(len(r.x) + 1)]


def test_context_is_learnt_from_identifiers_in_prose(spark):
    # Made-up addresses and card numbers, followed by punctuation or written in groups.
    mails = [f"please write to ann{i}@example.org{end} thanks" for i, end in enumerate([",", ".", ";", ",", ".", ")"])]
    cards = [f"charged to card {c} today" for c in ("4111 1111 1111 1111", "5500 0000 0000 0004", "6011 0000 0000 0004", "3530 1113 3330 0000")]
    made = [*mails, *cards, "please write to ann(at)example2 thanks", "charged to card no-4417-x today"]
    df = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    got = {r.doc.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(df).collect()}
    assert got[10] == [("email", 16, 31)] and got[11] == [("card", 16, 25)]
    assert all(len(got[i]) == 1 for i in range(10))


def test_toxicity_on_unseen_texts(spark, empty):
    rng = random.Random(3)
    rows = [(i, words(rng, 60), int(i % 5 == 0)) for i in range(1500)]
    for _, w, bad in rows:
        if bad:
            w[rng.randrange(60)] = rng.choice(["vile", "nasty"])
    df = spark.createDataFrame([(i, " ".join(w), b) for i, w, b in rows], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df, df.where("doc_id < 1000"))
    seen = toxicity.score_toxicity(df.where("doc_id >= 1000"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.toxic) for r in seen]) > 0.97
    hit = next(r for r in seen if r.toxic and r.toxic_passages)
    assert any(x in hit.text[hit.toxic_passages[0].start : hit.toxic_passages[0].end] for x in ("vile", "nasty"))
    none = toxicity.fit_toxicity(empty, df.limit(0))
    assert 0 <= toxicity.score_toxicity(df.limit(1), none).first().toxicity <= 1


@pytest.mark.parametrize(("probability", "kept"), [(0.29, 1), (0.31, 0), (0.49, 0)])
def test_pipeline_rejects_from_the_toxicity_limit(spark, tmp_out, monkeypatch, probability, kept):
    model = toxicity.ToxicityModel(np.zeros(2 << toxicity.BUCKET_BITS), 1.0, 1.0, 0.0, float(np.log(probability / (1 - probability))))
    monkeypatch.setattr(corpus_pipeline, "fit_toxicity", lambda docs, labels: model)
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_out}/labels.parquet")
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert corpus_pipeline.reject_toxic(spark, one, tmp_out).count() == kept


def test_pipeline_tells_rows_apart_without_doc_ids(spark, tmp_out):
    rng = random.Random(5)
    a, b, c, d, e, passage = (" ".join(words(rng, 40)) for _ in range(6))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, d), (None, e), (None, e), (None, a), (3, passage), (None, passage + " more")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_out}/benchmark.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, df, tmp_out)
    assert sorted(map(str, clean.collect())) == sorted(map(str, df.where(~F.contains("text", F.lit(passage))).collect()))
    single = {(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, clean, tmp_out).collect()}
    assert single == {(1, a), (2, b), (3, c), (3, d), (None, e)}


def test_odd_struct_fields_are_kept(spark):
    df = spark.createDataFrame([(1, "some words")], "doc_id long, text string").withColumn("meta", F.struct(F.lit("x").alias("content-type")))
    model = toxicity.fit_toxicity(df, df.select("doc_id", F.lit(0).alias("toxic")))
    for out in (toxicity.score_toxicity(df, model), bpe.encode_texts(df, bpe.read_tokenizer())):
        assert out.first().meta["content-type"] == "x"


def test_segments_equal_definition():
    rng = np.random.default_rng(1)
    for _ in range(200):
        s = rng.integers(-5, 6, 14).astype(float)
        got = toxicity.maximal_segments(s)
        best = max((s[a:b].sum() for a in range(14) for b in range(a + 1, 15)), default=0)
        assert max((x for *_, x in got), default=0) == max(best, 0)
        assert all(a[1] <= b[0] for a, b in zip(got, got[1:]))


def test_fingerprints_estimate_likeness(docs, texts):
    df = docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("p"))
    pairs = df.alias("a").crossJoin(df.alias("b")).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), fingerprints.likeness(F.col("a.p"), F.col("b.p")).alias("s"))

    def shingles(t):
        w = re.findall(r"[^\W_]+", (t or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}

    sets = [shingles(t) for t in texts]
    errors = [r.s - len(sets[r.a] & sets[r.b]) / len(sets[r.a] | sets[r.b]) for r in pairs.collect()]
    assert np.sqrt(np.mean(np.square(errors))) < 0.05 and abs(np.mean(errors)) < 0.02


def test_shards_move_only_into_the_new_one(docs, texts):
    tree = sharding.even_tree(12)
    grown = sharding.shard_of(F.col("doc_id"), sharding.with_new_region(tree, 12))
    rows = sharding.assign_shards(docs, tree).withColumn("grown", grown).collect()
    assert len(rows) == len(texts) and all(r.grown in (r.shard, 12) for r in rows)
    for s in range(12):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))


def test_number_of_shards_decides_the_tree(docs):
    counts = range(40, 44)
    rows = docs.select(*[sharding.shard_of(F.col("doc_id"), sharding.even_tree(n)).alias(str(n)) for n in counts]).collect()
    assert all(r[str(n + 1)] in (r[str(n)], n) for r in rows for n in counts[:-1])


def test_url_rules_and_trees(spark):
    urls = ["http://A.example.org/es/1", "http://example.org/en/12?x=1", "https://b.org", "http://x.com/de/1", "http://x.com/fr/", "http://y.net/en", None, "no scheme", "u://h#f/q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [got[i].rule for i in range(9)] == ["example.org/es/", "example.org/en/1", None, "com/de/", "com/fr/", None, None, None, None]
    assert (got[0].host, got[0].path, got[8].host, got[8].path, got[6].host) == ("a.example.org", "/es/1", "h", "", "")
    assert [got[i].verdict for i in (0, 1, 3, 4)] == ["block", "block", "block", "allow"]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
