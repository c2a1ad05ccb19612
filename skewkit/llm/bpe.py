"""Byte-level BPE encoding and decoding with a pair occurrence index.

The distinct words of a partition are laid out as one long row of symbols. An index maps every
mergeable pair to all its positions in that row. The ranks that occur are applied in ascending
order: a merge happens at all positions of its pair at once, and the pairs it creates join the
index, so a rank costs a few array operations however many words hold its pair. A merge only
creates pairs of later ranks, which makes this equal to merging word by word.

Token ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: How byte-level BPE splits a text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A single space between two other characters always begins a word.
ALONE = re.compile(r"(?<=\S) (?=\S)")
RARE_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
BESIDE_SPACE = [x for c in " \n\t\r" for x in (f" {c}", f"{c} ")]
MEMO_PIECES = 200_000
BATCH_BYTES = 3 << 20
#: Marks the first piece of a text; no valid text holds this character.
FIRST = "\ud800"


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """Merges, token bytes and added tokens of a byte-level BPE tokenizer file's JSON."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model, split = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only byte-level BPE without normalisation or prefix space is supported")
        ids, letters = model["vocab"], _byte_letters()
        as_byte = {c: bytes([b]) for b, c in enumerate(letters)}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.left = np.array([ids[a] for a, _ in pairs], np.int64)
        self.right = np.array([ids[b] for _, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        made = np.full(max(ids.values()) + 1, -1)
        made[self.merged] = np.arange(len(pairs))
        if len(np.unique(self.merged)) < len(pairs) or (np.maximum(made[self.left], made[self.right]) >= np.arange(len(pairs))).any():
            raise ValueError("a merge must use tokens of earlier merges and make a new one")
        self.of_byte = np.array([ids[c] for c in letters], np.int64)
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.size = max([*ids.values(), *self.added.values()]) + 1
        self.token_bytes = [b""] * self.size
        for token, i in ids.items():
            self.token_bytes[i] = b"".join(as_byte.get(c, c.encode()) for c in token)
        for token, i in self.added.items():
            self.token_bytes[i] = token.encode()
        keys = self.left * self.size + self.right
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.by_key[at], -1) if len(self.keys) else np.full(len(wanted), -1)


class PairIndex:
    """Positions of every mergeable pair in a row of symbols, by rank."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.positions, self.active = vocabulary, {}, []

    def add(self, at: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        ranks = self.vocabulary.ranks(left, right)
        at, ranks = at[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        first = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for r, a, b in zip(ranks[first].tolist(), first, [*first[1:], len(ranks)]):
            if r not in self.positions:
                self.positions[r] = []
                heappush(self.active, r)
            self.positions[r].append(at[a:b])

    def lowest(self) -> tuple[int, np.ndarray]:
        r = heappop(self.active)
        at = np.sort(np.concatenate(self.positions.pop(r)))
        return r, at[np.diff(at, prepend=-1) > 0]


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Token ids of every word, as little-endian unsigned 32-bit integers."""
    if not words:
        return []
    v, lengths = vocabulary, np.fromiter(map(len, words), np.int64, len(words))
    symbols = v.of_byte[np.frombuffer(b"".join(words), np.uint8)]
    ends, n = np.cumsum(lengths), len(symbols)
    after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
    after[ends[lengths > 0] - 1] = -1
    before[(ends - lengths)[lengths > 0]] = -1
    index, here = PairIndex(v), np.flatnonzero(after >= 0)
    index.add(here, symbols[here], symbols[here + 1])
    while index.active:
        rank, at = index.lowest()
        left, right, merged = v.left[rank], v.right[rank], v.merged[rank]
        at = at[(symbols[at] == left) & (after[at] >= 0)]
        at = at[symbols[after[at]] == right]
        if left == right and len(at) > 1:  # of a run like "aaa", every second position from its start
            begins = np.concatenate(([True], after[at[:-1]] != at[1:]))
            place = np.arange(len(at)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]
            at = at[place % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        then = after[gone]
        symbols[at], symbols[gone] = merged, -1
        after[at] = then
        inner = then >= 0
        before[then[inner]] = at[inner]
        prior = before[at]
        prior = prior[prior >= 0]
        starts = np.concatenate((prior, at[inner]))
        index.add(starts, symbols[starts], symbols[after[starts]])
    kept = symbols >= 0
    ids, total = symbols[kept].astype("<u4").tobytes(), np.concatenate(([0], np.cumsum(kept)))
    stops = (total[ends] * 4).tolist()
    return [ids[a:b] for a, b in zip([0, *stops[:-1]], stops)]


class Encoder:
    """Encodes texts, remembering the ids of the pieces between single spaces."""

    memo_pieces = MEMO_PIECES

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.added = {t: i.to_bytes(4, "little") for t, i in vocabulary.added.items()}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True))) + ")") if vocabulary.added else None

    def encode_words(self, words: list[str]) -> list[bytes]:
        return merge_words([w.encode("utf-8", "replace") for w in words], self.vocabulary)

    def pieces(self, text: str) -> list[str]:
        """The text cut before single spaces; all pieces but the marked first stand without theirs."""
        if any(x in text for x in BESIDE_SPACE) or text[:1] == " " or text[-1:] == " " or RARE_SPACE.search(text):
            found = ALONE.split(text)
        else:
            found = text.split(" ")
        found[0] = FIRST + found[0]
        return found

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode new pieces, all at once. A piece of letters only is one word with its space."""
        words, ended, mixed = [], [], []
        for p in pieces:
            (words if p.isalpha() else ended if p[:-1].isalpha() else mixed).append(p)
        # Letters and one other character, like "end." or "so,", are two words. A word without a space
        # before it is remembered as the marked piece that holds only this word.
        words += [p[:-1] for p in ended]
        words += [FIRST + c for c in {p[-1] for p in ended}]
        cut = [[w[1:] if w[0] == " " else FIRST + w for w in WORDS.findall(p[1:] if p[0] == FIRST else " " + p)] for p in mixed]
        new = set(words).union(*cut).difference(self.known)
        self.known.update(zip(new, self.encode_words([p[1:] if p[:1] == FIRST else " " + p for p in new])))
        ids = self.known.__getitem__
        self.known.update([(p, ids(p[:-1]) + ids(FIRST + p[-1])) for p in ended])
        self.known.update([(p, b"".join(map(ids, ws))) for p, ws in zip(mixed, cut)])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > self.memo_pieces:
            # Frequent pieces were met early, so the older half is the one to keep.
            self.known = dict(islice(self.known.items(), self.memo_pieces // 2))
        # Per text: lists of pieces, with the ids of added tokens between them.
        parts: list[list[list[str] | bytes]] = []
        for text in texts:
            cut = self.special.split(text) if text and self.special and self.special.search(text) else [text or ""]
            parts.append([self.added[p] if i % 2 else self.pieces(p) for i, p in enumerate(cut) if p])
        self.learn(set().union(*(p for ps in parts for p in ps if type(p) is list)).difference(self.known))
        get = self.known.__getitem__
        return [b"".join([b"".join(map(get, p)) if type(p) is list else p for p in ps]) for ps in parts]


def decode_ids(ids: bytes | None, vocabulary: Vocabulary) -> str | None:
    """The text of token ids; bytes that are not UTF-8 become replacement characters."""
    if ids is None:
        return None
    table = vocabulary.token_bytes
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _slices(column: pa.Array) -> Iterable[tuple[int, int]]:
    """Row ranges of a column whose values take some 3 MB each, so that memory stays bounded."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(sizes // BATCH_BYTES, prepend=0)).tolist()
    bounds = sorted({0, *cuts, len(column)})
    return zip(bounds, bounds[1:])


def _replace(df: DataFrame, source: str, target: str, kind: str, make) -> DataFrame:
    """``df`` with column ``target`` made from ``source`` batch by batch; ``make()`` gives the function."""
    kept = df.drop(target) if target != source else df
    at = kept.columns.index(source)

    def run(batches):
        convert = make()
        for batch in batches:
            for a, b in _slices(batch.column(at)):
                part = batch.slice(a, b - a)
                made = pa.array(convert(part.column(at).to_pylist()), pa.binary() if kind == "binary" else pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*part.schema.names, target])

    made = StructType.fromDDL(f"`{target}` {kind}")
    return kept.mapInArrow(run, StructType([*kept.schema.fields, *made.fields]))


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's JSON; by default byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(df: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``df`` with the binary column ``ids_col``; null texts encode like empty ones, to no ids.

    ``tokenizer`` is the JSON of a tokenizer file. A column named ``ids_col`` is replaced. Added
    tokens in a text, like an end-of-text mark, become their own ids.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)
    return _replace(df, text_col, ids_col, "binary", lambda: Encoder(Vocabulary(shared.value)).encode)


def decode_texts(df: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``df`` with the text of the ids in ``ids_col``; null ids give null."""
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def make():
        vocabulary = Vocabulary(shared.value)
        return lambda column: [decode_ids(x, vocabulary) for x in column]

    return _replace(df, ids_col, text_col, "string", make)


def n_tokens(ids_col: str = "ids"):
    return (F.octet_length(ids_col) / 4).cast("long")


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, hash of the ids and hash of the decoded text of every document."""
    tokenizer = read_tokenizer()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ids = encode_texts(docs, tokenizer).select("doc_id", "ids")
    return decode_texts(ids, tokenizer).select(
        "doc_id", n_tokens().alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
