"""Assignment of documents to shards by a weighted hash tree.

Shards hang in racks, racks in regions. A document descends the tree: at each level every child
draws a hash of the document and its own name, scaled by its weight, and the lowest draw wins
(weighted rendezvous hashing). A draw depends on nothing but document, child and weight, so a
changed weight moves documents only into or out of the subtree it belongs to. A shard added as a
region of its own therefore takes documents from all others and moves none between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.operators.ranking import positions

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]

SHARDS = 40
SHARDS_PER_RACK = 5
RACKS_PER_REGION = 2


def even_tree(shards: int, per_rack: int = SHARDS_PER_RACK, racks: int = RACKS_PER_REGION) -> Tree:
    """Shards 0 to ``shards - 1`` of weight 1; their number alone decides the tree.

    The first ``SHARDS`` are filled rack by rack and region by region. Each further one is a region
    of its own, so from there on one more shard takes documents and moves none between the others.
    """
    tree: Tree = {}
    for s in range(min(shards, SHARDS)):
        rack = s // per_rack
        tree.setdefault(f"region-{rack // racks}", {}).setdefault(f"rack-{rack}", {})[s] = 1.0
    for s in range(SHARDS, shards):
        tree = with_new_region(tree, s)
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _nodes(tree: Tree) -> Column:
    """The tree as a constant: ``array<struct<name, weight, below>>``, three levels deep."""

    def node(name: str, weight: float, below: Column) -> Column:
        return F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), below.alias("below"))

    regions = []
    for region, racks in tree.items():
        inner = []
        for rack, shards in racks.items():
            leaves = F.array(*[node(f"shard-{s}", w, F.lit(s)) for s, w in shards.items() if w > 0])
            if any(w > 0 for w in shards.values()):
                inner.append(node(rack, sum(shards.values()), leaves))
        if inner:
            regions.append(node(region, sum(sum(r.values()) for r in racks.values()), F.array(*inner)))
    if not regions:
        raise ValueError("the tree has no shard with a positive weight")
    return F.array(*regions)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` descends to. Rows with a null key share one shard."""

    def lowest_draw(children: Column) -> Column:
        def draw(child: Column) -> Column:
            uniform = (F.shiftrightunsigned(F.xxhash64(child["name"], key), 11) + 1) / F.lit(float(2**53))
            return F.struct((-F.ln(uniform) / child["weight"]).alias("draw"), child["below"].alias("below"))

        return F.array_min(F.transform(children, draw))["below"]

    return lowest_draw(lowest_draw(lowest_draw(_nodes(tree))))


def assign_shards(docs: DataFrame, tree: Tree, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the gapless place from 0 within the shard by key.

    Columns of these names are replaced. Places are numbered from per-task counts, so no task
    gets a whole shard; equal keys get different slots in no fixed order.
    """
    placed = docs.drop("slot").withColumn("shard", shard_of(F.col(key), tree))
    return positions(placed, ["shard"], [F.col(key)], "slot")


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document over 40 shards, and its shard if there were one more."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    grown = shard_of(F.col("doc_id"), even_tree(SHARDS + 1))
    return assign_shards(docs, even_tree(SHARDS)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), grown.alias("grown_shard")
    )
