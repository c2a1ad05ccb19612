"""Near duplicates by SimHash fingerprints and meet-in-the-middle ball hashing.

A text's fingerprint has a bit set where more than half of its word shingles' 64-bit hashes have
it set. Two fingerprints within ``max_bits`` bits meet halfway: every fingerprint emits all its
variants within half that radius, the shuffle brings equal variants together, and fingerprints
that emitted the same variant are linked. For an odd radius the two halves differ by one bit, so
fingerprints with an even number of set bits take the larger ball and the others the smaller one;
of any three differing bits two lie in the same half of the fingerprint, so the larger ball needs
only such pairs of flips.

All fingerprints that share a variant lie in a small ball around it, so they are linked to one
member rather than to each other: links grow with the fingerprints, never with their pairs, and
components stay the same. Equal fingerprints are one node from the start. A fingerprint that
shares no half of its blocks with another has no neighbour and emits nothing.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skewkit.llm.components import connected_components
from skewkit.session import job_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
COUNTED_AT_ONCE = 100_000


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint; words are separated by ASCII white space, A-Z lower-cased.

    A text of fewer words than a shingle counts as one shingle; a text without words gives 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(b" ".join(words), HASH_SEED)
    hashes = np.array(
        [digest(b" ".join(s), HASH_SEED) for s in zip(*(words[i:] for i in range(shingle)))], dtype="<u8"
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[i : i + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_simhash(docs: DataFrame, id_col: str = "doc_id", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fingerprint)`` of every row, the fingerprint as a signed long."""

    def run(batches):
        for batch in batches:
            found = np.array([simhash(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=[id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, "text").mapInArrow(run, f"`{id_col}` {kind}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _long_array(masks: list[int]) -> Column:
    return F.array(*[F.lit(_signed(m)).cast("long") for m in masks])


def _balls(max_bits: int) -> tuple[list[int], list[int]]:
    """Flips emitted by fingerprints with an even and with an odd number of set bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    one = [1 << i for i in range(64)]
    same_half = [1 << a | 1 << b for half in (range(32), range(32, 64)) for a, b in combinations(half, 2)]
    small, large = [0], [0, *one]
    return {0: (small, small), 1: (large, small), 2: (large, large), 3: (large + same_half, large)}[max_bits]


def _with_neighbour(nodes: DataFrame) -> DataFrame:
    """Nodes that agree with another one in three of six blocks; all within 3 bits of another do."""
    edges = [0, 11, 22, 33, 44, 54, 64]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    keys = _long_array([a | b | c for a, b, c in combinations(blocks, 3)])
    shared = nodes.select("*", F.posexplode(keys).alias("which", "mask")).withColumn(
        "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    same = Window.partitionBy("which", "key")
    others = F.min("fingerprint").over(same) != F.max("fingerprint").over(same)
    return shared.withColumn("others", others).where("others").select("node", "fingerprint").distinct()


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(u, v)`` that connect all of ``nodes (node, fingerprint)`` within ``max_bits`` bits.

    Fingerprints must be distinct. At most 2,081 of them can emit the same variant.
    """
    even, odd = _balls(max_bits)
    flips = F.when(F.bit_count("fingerprint") % 2 == 0, _long_array(even)).otherwise(_long_array(odd))
    emitted = _with_neighbour(nodes).select("*", F.explode(flips).alias("flip")).select(
        "node", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"),
        (F.bit_count("flip") <= max_bits // 2).alias("near"),
    )
    # Whoever emitted a variant from its smaller ball is within reach of all others that emitted it.
    hub = F.min(F.when(F.col("near"), F.struct("node", "fingerprint"))).over(Window.partitionBy("variant"))
    pairs = emitted.withColumn("hub", hub).where("hub.node <> node")
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub.fingerprint"))) <= max_bits
    return pairs.where(close).select(F.col("node").alias("u"), F.col("hub.node").alias("v")).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(id, fingerprint, component)`` of every row of ``docs``.

    ``component`` is the smallest id reachable over links of at most ``max_bits`` differing bits,
    the row's own included. Null texts count as empty and share fingerprint 0. Rows with a null
    id keep it and belong to the component of their fingerprint; a component of null ids only is
    null. Repeated ids are kept as they are.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "simhash")
    with_simhash(docs, id_col, shingle).write.parquet(path)
    found = spark.read.parquet(path)
    nodes = found.groupBy("fingerprint").agg(F.min(id_col).alias("node"))
    groups = connected_components(fingerprint_links(nodes.where("node is not null"), max_bits))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return found.join(named, "fingerprint", "left").select(id_col, "fingerprint", "component")


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash (16 hex digits) and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id")
    )
