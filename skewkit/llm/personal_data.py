"""Personal data in texts: fixed patterns, and identifiers learnt from the words around them.

E-mail addresses, IP addresses, card and phone numbers are found by patterns and checks of their
own. They are then the seeds of a bootstrap (as in Riloff and Jones 1999): the two words before a
seed form a lexical pattern, a pattern is trusted by the share of known identifiers among the
distinct values it precedes, and values are trusted by the patterns that precede them. Spark
iterates over that graph of patterns and values; the values that trusted patterns precede are
reported as identifiers of the pattern's kind, such as a phone number in a format no fixed
pattern knows.

Everything is DataFrame expressions. Possessive quantifiers keep the search linear and free of
recursion on texts of any length.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.llm.arrays import bind, cut, running
from skewkit.session import job_dir

_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: By kind, in the order of reports. A match begins where a run of its characters begins or where
#: the last match ended, as no later start in the same run can match either.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
#: A word with a digit or @ that no fixed pattern has claimed may be an identifier.
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
#: The two words before the end of a text; the last may be the beginning of a word that goes on.
CONTEXT = r"(?<!\S)(\S++\s++\S++)\s*+$"
MIN_TRUST = 0.7
MIN_SUPPORT = 3.0
#: Patterns are final once a round neither adds one nor moves their mean trust by more than this.
SETTLED = 1e-3


def _matches(text: Column, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """Non-overlapping matches whose value passes ``keep``: ``array<struct<start, end, value, before>>``.

    ``before`` holds the two words before the match, looking back over no more than two earlier
    matches, so that the time grows with the length of the text however many matches it has.
    """
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def spans(pieces: Column, at: Column) -> Column:
        def span(p: Column, i: Column) -> Column:
            end = F.get(at, i + 1)
            return F.struct((end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value"), i.alias("i"))

        def with_context(s: Column) -> Column:
            i = s["i"]
            near = [F.get(pieces, i - 2)["value"], F.get(pieces, i - 1)["gap"], F.get(pieces, i - 1)["value"], F.get(pieces, i)["gap"]]
            before = F.lower(F.regexp_extract(F.concat_ws("", *near), CONTEXT, 1))
            return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), before.alias("before"))

        found = F.filter(F.transform(pieces, span), lambda s: s["value"].isNotNull() & keep(s["value"]))
        return F.transform(found, with_context)

    def placed(pieces: Column) -> Column:
        lengths = F.transform(pieces, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["value"]), F.lit(0)))
        return bind(running(lengths, lambda a, b: a + b), lambda at: spans(pieces, at))

    return bind(pieces, placed)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,end:int,kind:string,value:string,before:string>>")


def _tagged(kind: str | None, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).cast("string").alias("kind"), s["value"].alias("value"), s["before"].alias("before")))


def _found(text: Column) -> Column:
    """Spans of all fixed patterns, kind by kind."""
    has = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    digit = text.rlike("[0-9]")
    return F.concat(*[
        F.when(has.get(k, digit), _tagged(k, _matches(text, p, lambda v, k=k: _valid(k, v)))).otherwise(_no_spans()) for k, p in PATTERNS.items()
    ])


def _without_overlaps(candidates: Column, found: Column) -> Column:
    """The ``candidates`` that share no character with one of the spans ``found``.

    In order of start, a candidate overlaps if an earlier span reaches into it or if the next
    span begins inside it.
    """

    def free(spans: Column, reach: Column) -> Column:
        def alone(s: Column, i: Column) -> Column:
            after = F.get(spans, i + 1)
            entered = F.coalesce(after["kind"].isNotNull() & (after["start"] < s["end"]), F.lit(False))
            return s["kind"].isNull() & (F.get(reach, i) <= s["start"]) & ~entered

        return F.filter(spans, alone)

    def ordered(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: F.when(s["kind"].isNull(), 0).otherwise(s["end"]))
        return bind(running(ends, lambda a, b: F.greatest(a, b)), lambda reach: free(spans, reach))

    return bind(F.sort_array(F.concat(candidates, found)), ordered)


def _mentions(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``(doc, row, mentions)``: spans with the two words before each, written once.

    ``doc`` holds the columns to keep, so that their names cannot clash with those used here.
    """
    path = job_dir(docs.sparkSession, "mentions")
    kept = F.struct(*[docs[c] for c in keep]).alias("doc")
    text = F.col("text")
    others = F.when(text.rlike("[0-9@]"), _tagged(None, _matches(text, CANDIDATE, lambda v: F.lit(True)))).otherwise(_no_spans())
    # Parts of a known identifier are no values of their own, which would count against its pattern.
    mentions = bind(_found(text), lambda found: F.when(F.size(found) == 0, others).otherwise(F.concat(found, _without_overlaps(others, found))))
    out = docs.select(kept, F.coalesce("text", F.lit("")).alias("text")).select("doc", F.monotonically_increasing_id().alias("row"), mentions.alias("mentions"))
    out.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """``(before, kind)`` of the patterns that mostly precede identifiers of one kind.

    ``mentions`` has before, value and kind (null: not known). A pattern's trust is the summed
    trust of its distinct values over their number; a value's trust is the chance that one of its
    patterns is right. A pattern counts from a summed trust of three values. Trust only grows from
    round to round and is at most one, so the rounds end by themselves.
    """
    spark = mentions.sparkSession
    path = job_dir(spark, "patterns")
    graph = mentions.where("before <> ''").groupBy("before", "value").agg(F.max("kind").alias("kind"))
    graph.write.parquet(f"{path}/graph")
    graph = spark.read.parquet(f"{path}/graph")
    size = graph.groupBy("before").agg(F.count("*").alias("n_values"))
    seeds = graph.where("kind is not null").groupBy("value").agg(F.max("kind").alias("kind")).withColumn("trust", F.lit(1.0))
    known, edges = seeds, graph.select("before", "value")
    before = (0, 0.0)
    for i in itertools.count():
        trust = (
            edges.join(known, "value").groupBy("before", "kind").agg(F.sum("trust").alias("support"))
            .join(size, "before").withColumn("trust", F.col("support") / F.col("n_values"))
            .where((F.col("support") >= MIN_SUPPORT) & (F.col("trust") >= MIN_TRUST))
        )
        trust.select("before", "kind", "trust").write.parquet(f"{path}/{i}")
        trust = spark.read.parquet(f"{path}/{i}")
        now = tuple(trust.agg(F.count("*"), F.coalesce(F.sum("trust"), F.lit(0.0))).first())
        if now[0] == before[0] and now[1] - before[1] <= SETTLED * now[0]:
            break
        before = now
        missed = F.sum(F.log(F.greatest(F.lit(1e-6), 1 - F.col("trust"))))
        learnt = edges.join(trust, "before").groupBy("value", "kind").agg((1 - F.exp(missed)).alias("trust"))
        known = seeds.unionByName(learnt.join(seeds.select("value"), "value", "left_anti"))
    return trust.groupBy("before").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))


def find_personal_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(doc, base, spans)`` for every row of ``docs``; ``doc`` is a struct of the columns ``keep``.

    By default only doc_id is kept. The others are ``array<struct<kind, start, end>>`` in code points, end exclusive, ordered by kind
    (email, ip, card, phone) and start: ``base`` from the fixed patterns, ``spans`` with those
    that context adds. Null and empty texts have none. Repeated and null doc_ids keep their rows.
    """
    rows = _mentions(docs, keep or ["doc_id"])
    each = rows.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    patterns = trusted_patterns(each.select("before", "value", "kind"))
    base = F.transform(F.filter("mentions", lambda m: m["kind"].isNotNull()), lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    learnt = (
        each.where("kind is null").select("row", "before", "start", "end").join(patterns, "before")
        .groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("learnt"))
    )
    place = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    ranked = F.sort_array(F.transform(F.concat("base", "learnt"), lambda s: F.struct(place[s["kind"]].alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    ordered = F.transform(ranked, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    every = F.when(F.col("learnt").isNull(), F.col("base")).otherwise(ordered)
    return rows.select("doc", "row", base.alias("base")).join(learnt, "row", "left").select("doc", "base", every.alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; all columns and rows stay."""
    found = find_personal_data(docs, docs.columns)
    masked = F.when(F.size("spans") > 0, mask_spans(F.col("doc.text"), F.col("spans"))).otherwise(F.col("doc.text"))
    return found.select(*[(masked if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind, like ``<EMAIL>``; overlapping ones by the first."""

    def masked(spans: Column, reach: Column, piece: Callable[[Column, Column], Column]) -> Column:
        def part(s: Column, i: Column) -> Column:
            at = F.get(reach, i)
            return F.when(s["start"] < at, "").otherwise(F.concat(piece(at, s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">")))

        return F.concat(F.array_join(F.transform(spans, part), ""), piece(F.element_at(reach, -1), F.length(text)))

    def ordered(spans: Column) -> Column:
        reach = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        return bind(reach, lambda r: cut(text, lambda piece: masked(spans, r, piece)))

    return bind(F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))), ordered)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def corpus_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc.doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
