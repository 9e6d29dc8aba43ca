"""Byte-level BPE encoding and decoding of text columns.

A text is cut into segments at places that no match of the split pattern reaches
over, mostly at spaces.  Each distinct segment of a slice is encoded once, and the ids of all segments are put together in NumPy.  Texts
are always encoded whole.
"""

from __future__ import annotations

import base64
import os
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import textbytes as tb

# Contractions, letters, digits and other marks with the space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 2 << 20
# Segments whose ids a worker remembers, the first it meets; others are encoded again in each slice.
REMEMBERED = 250_000
# Bytes of words that are merged side by side, and the number of words from which on that is faster than one by one.
MERGE_CELLS = 1 << 19
SIDE_BY_SIDE = 24

_NONE = np.iinfo(np.int64).max
_PLAIN, _LETTER, _MARK = np.zeros((3, 256), bool)
_PLAIN[33:127] = True
_LETTER[65:91] = _LETTER[97:123] = True
_MARK[list(b",.;:!?")] = True


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The rank file of a tokenizer: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (r.value.split() for r in spark.read.text(path).collect() if r.value)}


class MergeTable:
    """Encodes words by merging their lowest-ranked pair, leftmost first, until no pair has a rank.

    Many words are merged at once.  For each, a segment tree over byte positions
    holds the smallest ``(rank, position)`` of all live pairs; a merge changes
    two leaves and their ancestors.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        table = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.pairs, self.merged = np.r_[table[:, 0], _NONE], np.r_[table[:, 1], _NONE]

    @cached_property
    def by_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.merged.tolist(), strict=True))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the joined token, or none; a missing neighbour is negative."""
        key = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.merged[at], _NONE)

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word; words are taken together by size."""
        out: list[list[int]] = [[self.ranks[w]] if w in self.ranks else [] for w in words]
        rest = sorted((len(w), i) for i, w in enumerate(words) if w and not out[i])
        at = 0
        while at < len(rest):
            width = 1 << max(1, (rest[at][0] - 1).bit_length())
            end = at
            while end < len(rest) and rest[end][0] <= width and (end - at) * width < MERGE_CELLS:
                end += 1
            chosen = [i for _, i in rest[at:end]]
            for i, ids in zip(chosen, self._merge([words[i] for i in chosen], width), strict=True):
                out[i] = ids
            at = end
        return out

    def _merge(self, words: list[bytes], width: int) -> list[list[int]]:
        n, places = len(words), np.arange(width)
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        size = np.array([len(w) for w in words])[:, None]
        token = np.where(places < size, self.single[raw], -1)
        after = np.broadcast_to(places + 1, (n, width)).copy()
        before = np.broadcast_to(places - 1, (n, width)).copy()
        tree = np.full((n, 2 * width), _NONE)
        rank = self._rank(token[:, :-1], token[:, 1:])
        tree[:, width:-1] = np.where(rank == _NONE, _NONE, rank * width + places[:-1])
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        live = np.flatnonzero(tree[:, 1] != _NONE)
        while len(live) >= SIDE_BY_SIDE:
            least = tree[live, 1]
            at = least % width
            gone = after[live, at]
            token[live, at], token[live, gone] = least // width, -1
            right = after[live, gone]
            after[live, at] = right
            inner = right < width
            before[live[inner], right[inner]] = at[inner]
            left = before[live, at]
            new = self._rank(token[live, at], np.where(inner, token[live, np.minimum(right, width - 1)], -1))
            old = self._rank(np.where(left >= 0, token[live, np.maximum(left, 0)], -1), token[live, at])
            for place, value in ((gone, _NONE), (at, np.where(new == _NONE, _NONE, new * width + at)),
                                 (np.where(left >= 0, left, gone), np.where((old == _NONE) | (left < 0), _NONE, old * width + left))):
                tree[live, width + place] = value
                node = (width + place) // 2
                while node[0]:
                    tree[live, node] = np.minimum(tree[live, 2 * node], tree[live, 2 * node + 1])
                    node //= 2
            live = live[tree[live, 1] != _NONE]
        for row in live.tolist():
            token[row] = self._finish(*[array("q", x[row].tobytes()) for x in (token, after, before, tree)])
        live = token >= 0
        return tb.pieces(token[live].tolist(), live.sum(axis=1))

    def _finish(self, token: array, after: array, before: array, tree: array) -> array:
        """The remaining merges of one word."""
        width, known = len(token), self.by_pair

        def pair(left: int, right: int) -> int:
            rank = known.get(token[left] << 32 | token[right]) if right < width and token[right] >= 0 else None
            return _NONE if rank is None else rank * width + left

        def update(place: int, value: int) -> None:
            node = width + place
            tree[node] = value
            while node > 1:
                node //= 2
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    return
                tree[node] = least

        while tree[1] != _NONE:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            right, left = after[gone], before[at]
            token[at], token[gone], after[at] = rank, -1, right
            if right < width:
                before[right] = at
            update(gone, _NONE)
            update(at, pair(at, right))
            if left >= 0:
                update(left, pair(left, at))
        return token


def split_encoder(ranks: dict[bytes, int]) -> Callable[[list[bytes]], list[list[int]]]:
    """Encodes texts by the split pattern and the merges of a rank file."""
    table, pattern = MergeTable(ranks), regex.compile(SPLIT)

    def encode(texts: list[bytes]) -> list[list[int]]:
        pieces = [[p.encode() for p in pattern.findall(t.decode())] for t in texts]
        distinct = list({p for found in pieces for p in found})
        ids = dict(zip(distinct, table.encode(distinct), strict=True))
        return [[i for p in found for i in ids[p]] for found in pieces]

    return encode


def _segments(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where segments begin: places that no match of the split pattern reaches over.

    These are the first byte of each text, a space or line break after a visible
    character, the character after a single line break, and a mark after a letter.
    """
    one, two = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    one[1:], two[2:] = data[:-1], data[:-2]
    # The last two bytes of white space beyond ASCII, with some marks that share them.
    wide = (two == 0x80) | ((two == 0xC2) & ((one == 0x85) | (one == 0xA0))) | ((two == 0x9A) & (one == 0x80)) | ((two == 0x81) & (one == 0x9F))
    begins = ((data == 32) | (data == 10)) & (one > 32) & ((one < 0x80) | ~wide)
    begins |= (one == 10) & _PLAIN[two] & _PLAIN[data]
    begins |= _MARK[data] & (_LETTER[one] | ((two == 0xC3) & (one >= 0x80) & (one != 0x97) & (one != 0xB7)))
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(begins)


class SliceEncoder:
    """Ids of whole slices of texts, with a bounded memory of segments seen before."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]]):
        self.encode, self.known = encode, {}

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and their number for each text."""
        starts = _segments(data, offsets)
        ends = np.r_[starts, len(data)].astype(np.int32)
        found = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
        distinct = tb.pieces(found.dictionary.buffers()[2].to_pybytes(), pc.binary_length(found.dictionary).to_numpy()) if len(starts) else []
        known = self.known
        new = [x for x in distinct if x not in known]
        fresh = {x: array("i", ids).tobytes() for x, ids in zip(new, self.encode(new), strict=True)}
        ids = [known.get(x) or fresh[x] for x in distinct]
        if len(known) < REMEMBERED:
            known.update(fresh)
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        code = found.indices.to_numpy()
        taken = np.r_[0, np.cumsum(size[code])] if len(code) else np.zeros(1, np.int64)
        flat = np.frombuffer(b"".join(ids), np.int32)
        first = np.searchsorted(starts, offsets)
        return flat[tb.ranges((np.cumsum(size) - size)[code], size[code])], np.diff(taken[first])


_encoders: dict[str, SliceEncoder] = {}


def worker_encoder(name: str, build: Callable[[], Callable[[list[bytes]], list[list[int]]]]) -> SliceEncoder:
    """The encoder of this name, kept by the Python worker for its next tasks; the last one only."""
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = SliceEncoder(build())
    return _encoders[name]


class Decoder:
    """The bytes that ids stand for."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = dict(sorted((r, t) for t, r in ranks.items()))
        self.size = np.zeros(max(tokens) + 1, np.int64)
        self.size[list(tokens)] = [len(t) for t in tokens.values()]
        self.at, self.flat = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(tokens.values()), np.uint8)

    def __call__(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """One value for each row of ``counts`` ids."""
        size = self.size[ids]
        ends = np.r_[0, np.cumsum(size)]
        return tb.binary_rows(self.flat[tb.ranges(self.at[ids], size)], ends[np.r_[0, np.cumsum(counts)]])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", decoded: bool = False) -> DataFrame:
    """Encodes each text without special tokens.

    Returns all columns but ``text`` in the struct ``document`` and ``ids``.  A
    null text is empty and has no ids.  If wanted, ``decoded`` holds the bytes that
    the ids stand for; this takes less memory than ``decode_texts`` behind it.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(ranks), uuid.uuid4().hex
    rows = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("document"), F.coalesce(text, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(name, lambda: split_encoder(shared.value))
        decode = Decoder(shared.value) if decoded else None
        for batch in batches:
            for first, last, data, offsets in tb.text_slices(batch, size=SLICE_BYTES):
                ids, counts = encoder(data, offsets)
                found = {"document": batch["document"][first:last], "ids": pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), pa.array(ids))}
                yield pa.RecordBatch.from_pydict(found | ({"decoded": decode(ids, counts)} if decode else {}))

    return rows.mapInArrow(run, f"document {rows.schema['document'].dataType.simpleString()}, ids array<int>{', decoded binary' if decoded else ''}")


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for; null ids give none."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = Decoder(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                part = batch.slice(first, 1024)
                decoded = decode(part["ids"].flatten().to_numpy(), part["ids"].value_lengths().fill_null(0).to_numpy())
                yield pa.record_batch([*part.columns, decoded], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")


def default_ranks(spark: SparkSession) -> dict[bytes, int]:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return read_ranks(spark, f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and what they decode to, as digests."""
    ranks = default_ranks(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, ranks, decoded=True).select(
        "document.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
