"""Files of token ids, compressed by one Huffman code for the whole corpus.

Ids are counted over all documents and get canonical Huffman codes of at most 18 bits, so that
only the code lengths are stored and one table lookup decodes an id. Documents lie in ascending
order of their ids, in independent blocks of about a million token ids. Every 256th token's bit
offset is kept, and a block is decoded at all of these places at once.

A folder of such files holds two Parquet tables: ``code (id, bits)`` and ``blocks`` with the
documents of a block, where it starts in the whole, its bit offsets and its bits.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skewkit.llm.bpe import BATCH_BYTES, Encoder, Vocabulary, read_tokenizer
from skewkit.session import job_dir

CODE_BITS = 18
BLOCK_IDS = 1 << 20
STRIDE = 256
END_OF_DOCUMENT = 2


def code_lengths(counts: np.ndarray, limit: int = CODE_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits, 0 for ids that never occur (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids need codes of more than {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    single, packages = [], np.zeros(0)
    for _ in range(limit):
        both = np.concatenate((weights, packages))
        rank = np.argsort(both, kind="stable")
        single.append(rank < len(weights))
        pairs = both[rank][: len(both) // 2 * 2]
        packages = pairs[::2] + pairs[1::2]
    taken = 2 * len(order) - 2
    for is_single in reversed(single):
        leaves = int(is_single[:taken].sum())
        lengths[order[:leaves]] += 1
        taken = 2 * (taken - leaves)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    top = np.cumsum(2.0 ** -lengths[order]) - 2.0 ** -lengths[order]  # exact: sums of powers of two
    codes[order] = (top * 2.0 ** lengths[order]).astype(np.uint64)
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' bits as big-endian 32-bit words, and the bit offset of every 256th id."""
    size = lengths[ids]
    start = np.cumsum(size) - size
    word, shift = start >> 5, (64 - (start & 31) - size).astype(np.uint64)
    wide = codes[ids] << shift
    n = int((start[-1] + size[-1]) >> 5) + 2 if len(ids) else 0
    # Codes do not overlap, so adding their parts of a word sets its bits; doubles hold 32 bits exactly.
    high = np.bincount(word, (wide >> np.uint64(32)).astype(np.float64), n)
    low = np.bincount(word + 1, (wide & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
    return (high + low).astype(">u4").tobytes(), start[::STRIDE]


class Decoder:
    """Table-driven decoding: the next 18 bits give the id and the length of its code."""

    def __init__(self, lengths: np.ndarray, limit: int = CODE_BITS):
        self.limit = limit
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        ids = np.repeat(order, 1 << (limit - lengths[order]))
        self.ids = np.resize(ids, 1 << limit) if len(ids) else np.zeros(1 << limit, np.int64)
        self.size = np.maximum(lengths[self.ids], 1)

    def unpack(self, bits: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        words = np.concatenate((np.frombuffer(bits, ">u4").astype(np.uint64), np.zeros(STRIDE * self.limit // 32 + 2, np.uint64)))
        at, out = offsets.astype(np.int64), np.empty((len(offsets), min(STRIDE, max(n, 1))), np.uint32)
        mask = np.uint64((1 << self.limit) - 1)
        for i in range(out.shape[1]):
            w = at >> 5
            wide = words[w] << np.uint64(32) | words[w + 1]
            code = (wide >> (64 - self.limit - (at & 31)).astype(np.uint64) & mask).astype(np.int64)
            out[:, i] = self.ids[code]
            at = at + self.size[code]
        return out.ravel()[:n]


class LibraryEncoder(Encoder):
    """Encodes with the tokenizers library, each distinct word once while it is remembered."""

    memo_pieces = 1_500_000

    def __init__(self, source: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        from tokenizers import Tokenizer

        super().__init__(Vocabulary(source))
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode_words(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in found)]


@lru_cache(maxsize=1)
def library_encoder(source: str) -> LibraryEncoder:
    """One encoder for all tasks of a Python worker, so that later ones find its words known."""
    return LibraryEncoder(source)


BLOCK = "part int, before long, n long, doc_ids array<long>, lengths array<long>"


def _block(part: int, before: int, docs: list[int | None], ids: list[bytes]) -> pa.RecordBatch:
    # Ids are kept as two rows of bytes, low and high ones, which compress better than mixed.
    every = np.frombuffer(b"".join(ids), "<u4")
    planes = every.view(np.uint8).reshape(-1, 4).T[: 3 if every.max(initial=0) >> 16 else 2]
    return pa.RecordBatch.from_pydict({
        "part": pa.array([part], pa.int32()), "before": [before], "n": [len(every)],
        "doc_ids": pa.array([docs], pa.list_(pa.int64())), "lengths": pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int64())),
        "planes": pa.array([planes.tobytes()], pa.binary()),
    })


def _ids_of(planes: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, np.int64)
    rows = np.frombuffer(planes, np.uint8).reshape(-1, n).astype(np.int64)
    return sum(row << (8 * i) for i, row in enumerate(rows))


def _encode_sorted(source: str, end_id: int):
    def run(batches):
        encoder, part, before = library_encoder(source), TaskContext.get().partitionId(), 0
        end = end_id.to_bytes(4, "little")
        docs, ids, held = [], [], 0
        for batch in batches:
            texts, keys, a = batch.column(1).to_pylist(), batch.column(0).to_pylist(), 0
            while a < len(texts):
                b, size = a, 0
                while b < len(texts) and (b == a or size < BATCH_BYTES):
                    size += len(texts[b] or "")
                    b += 1
                for key, found in zip(keys[a:b], encoder.encode(texts[a:b])):
                    docs.append(key)
                    ids.append(found + end)
                    held += len(found) // 4 + 1
                    if held >= BLOCK_IDS:
                        yield _block(part, before, docs, ids)
                        before, docs, ids, held = before + held, [], [], 0
                a = b
        if docs:
            yield _block(part, before, docs, ids)

    return run


def _count_ids(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        for planes, n in zip(batch.column("planes").to_pylist(), batch.column("n").to_pylist()):
            more = np.bincount(_ids_of(planes, n))
            total = np.pad(total, (0, max(0, len(more) - len(total))))
            total[: len(more)] += more
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"id": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})


def write_id_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode ``docs (doc_id, text)`` and write the id files to the new folder ``path``.

    Every document ends with ``end_id``; null texts are empty. Null doc_ids come first; equal
    ones follow each other in no fixed order. Only counts by id (at most the vocabulary's size)
    reach the driver.
    """
    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    interim = job_dir(spark, "token-ids")
    encoded = ordered.mapInArrow(_encode_sorted(tokenizer, end_id), f"{BLOCK}, planes binary")
    encoded.write.option("compression", "zstd").parquet(interim)
    encoded = spark.read.parquet(interim)
    counted = encoded.select("n", "planes").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    lengths = code_lengths(counts)
    used = np.flatnonzero(lengths)
    spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist())), "id long, bits int").coalesce(1).write.parquet(f"{path}/code")

    def compress(batches):
        codes = canonical_codes(lengths)
        for batch in batches:
            packed = [pack(_ids_of(p, n), codes, lengths) for p, n in zip(batch.column("planes").to_pylist(), batch.column("n").to_pylist())]
            at = batch.schema.names.index("planes")
            columns = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([o.tolist() for _, o in packed], pa.list_(pa.int64())), pa.array([b for b, _ in packed], pa.binary())],
                names=[*(n for n in batch.schema.names if n != "planes"), "offsets", "bits"],
            )

    # One row for each task, so the running total over them stays small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = encoded.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    coded = encoded.mapInArrow(compress, f"{BLOCK}, offsets array<long>, bits binary").join(F.broadcast(parts), "part")
    coded.select((F.col("base") + F.col("before")).alias("start"), "n", "doc_ids", "lengths", "offsets", "bits").write.option("compression", "none").parquet(f"{path}/blocks")


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` is binary, little-endian unsigned
    32-bit integers.
    """
    code = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.int64)
    lengths[code["id"].to_numpy(np.int64)] = code["bits"].to_numpy(np.int64)

    def run(batches):
        decoder = Decoder(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                ids = decoder.unpack(row["bits"], np.array(row["offsets"], np.int64), row["n"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(begins + row["start"], pa.int64()),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist())], pa.binary()),
                })

    return spark.read.parquet(f"{path}/blocks").mapInArrow(run, "doc_id long, start long, ids binary")


def corpus_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' ids to files and report every document as read back from them."""
    path = job_dir(spark, "id-files")
    write_id_files(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer(), path)
    return read_id_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
