"""Near-duplicate documents by HyperMinHash registers and exact confirmation.

1. A document's set of word shingles is hashed once.  The top eight bits of a
   hash choose one of 256 buckets; each bucket keeps its smallest hash as a
   16-bit register: the number of leading zeros and ten bits of mantissa.  Empty
   buckets borrow from others in a fixed order.
2. Documents with equal sets become one.
3. Bands of five registers are compared.  Every row of a band carries two bits of
   all registers, so similarities are estimated where documents meet: each is
   compared with all that aren't connected with it yet, and linked unless the
   estimate is clearly below the threshold.  Where too many unlike documents meet, as in texts made of the same
   frequent lines, further registers split the band first.  Linked documents form
   clusters.
4. Inside each cluster, links are confirmed on the full sets.  Large clusters are
   dealt over tasks as pairs of blocks, so no task holds more than two blocks.

Links can be missed in two ways.  Two documents at the threshold of 80 % share no
band with a probability of about 2e-9, at 85 % of 1e-13; and an estimate is five
standard deviations too low.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm import textbytes as tb
from eventloom.operators.components import components

REGISTERS = 256
BAND_ROWS = 5
BANDS = REGISTERS // BAND_ROWS
MANTISSA_BITS = 10
# Two bits of each register, 32 registers a word.
MARK_WORDS = REGISTERS // 32
CHANCE = 1 / 4
# Five standard deviations of an estimate at 80 %, and what texts of few shingles add.
ESTIMATE_ERROR = 0.18
FEW_SHINGLES = 20
FEW_ERROR = 0.17
# Documents this much alike are close to the same others.
SAME_ESTIMATE = 0.99
# A band that needs more comparisons is split, so many times by so many registers.
COMPARISONS = 1 << 20
SPLITS = 25
SPLIT_ROWS = 10
BLOCK_SHINGLES = 2 << 20
BUCKET_DOCUMENTS = 8_000

_HASH_BITS = 50
_VALUE_BITS = _HASH_BITS - 8
_BORROW = np.stack([np.random.default_rng(i).permutation(REGISTERS) for i in range(REGISTERS)], axis=1)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (whether
    that is the document itself).  Words are separated by white space, and A to Z
    count as lower case.  A text of fewer than ``width`` words is one shingle; a
    null text or one without words has none and is linked with nothing.  A row
    without an id is kept and belongs to no component.
    """
    sketches = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        lambda b: _sketch(b, width), "doc_id long, n_shingles long, low long, high long, registers binary").checkpoint()
    same = ["n_shingles", "low", "high"]
    sets = (sketches.where("doc_id is not null and n_shingles > 0").groupBy(*same)
            .agg(F.min_by("registers", "doc_id").alias("registers"), F.min("doc_id").alias("doc_id")).checkpoint())

    # A set this small has no different set close enough to it.
    comparable = sets.where(F.col("n_shingles") * (100 - percent) >= percent)
    buckets = 1 + comparable.count() // BUCKET_DOCUMENTS
    clusters = components(comparable.select("doc_id", "n_shingles", "registers")
                          .mapInArrow(lambda b: _bands(b, buckets), "bucket long, keys binary, docs binary, marks binary, known boolean")
                          .groupBy("bucket").applyInArrow(lambda t: _meetings(t, percent / 100 - ESTIMATE_ERROR), "a long, b long"))

    links = _confirmed(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")),
                       clusters.join(comparable.select(F.col("doc_id").alias("node"), "n_shingles"), "node"), width, percent)
    found = components(links).withColumnRenamed("node", "doc_id")
    named = sets.join(found, "doc_id", "left").select(*same, F.coalesce("component", "doc_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (sketches.drop("registers").join(named, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row, sorted, with the row in the top bits; and their number by row."""
    starts, ends, first = tb.word_spans(data, offsets)
    words = tb.span_hashes(tb.LOWER[data], starts, ends)
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    joined, place = np.zeros(len(words), np.uint64), np.arange(len(words))
    left = first[1:][row] - place  # words up to the end of the row
    for k in range(width):
        more = np.flatnonzero(left > k)
        joined[more] = joined[more] * np.uint64(0x9FB21C651E98DF25) + words[more + k]
    whole = (left >= width) | ((counts[row] < width) & (place == first[:-1][row]))
    short = np.uint64(0xD6E8FEB86659FD93) * np.minimum(left, width).astype(np.uint64)
    keys = tb.mix(joined[whole] + short[whole]) >> np.uint64(64 - _HASH_BITS)
    keys = np.sort(keys | row[whole].astype(np.uint64) << np.uint64(_HASH_BITS))
    keys = keys[np.r_[True, keys[1:] != keys[:-1]][:len(keys)]]
    return keys, np.bincount((keys >> np.uint64(_HASH_BITS)).astype(np.int64), minlength=len(counts))


def _registers(keys: np.ndarray, rows: int) -> np.ndarray:
    """Leading zeros and mantissa of the smallest hash of each bucket, empty buckets filled from others."""
    bucket = keys >> np.uint64(_VALUE_BITS)
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][:len(keys)])
    value = (keys[first] & np.uint64((1 << _VALUE_BITS) - 1)) | np.uint64(1)
    zeros = (_VALUE_BITS - np.frexp(value.astype(np.float64))[1]).astype(np.uint64)
    mantissa = (value << zeros >> np.uint64(_VALUE_BITS - 1 - MANTISSA_BITS)) & np.uint64((1 << MANTISSA_BITS) - 1)
    out = np.zeros(rows * REGISTERS, np.uint16)
    out[bucket[first].astype(np.int64)] = (zeros << np.uint64(MANTISSA_BITS) | mantissa) + np.uint64(1)
    own = out.copy()
    empty = np.flatnonzero(out == 0)
    for step in _BORROW:
        if not len(empty):
            break
        out[empty] = own[empty - empty % REGISTERS + step[empty % REGISTERS]]
        empty = empty[out[empty] == 0]
    return out.reshape(rows, REGISTERS)


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in tb.text_slices(batch):
            keys, counts = _shingles(data, offsets, width)
            some = np.flatnonzero(counts)
            at = np.r_[0, np.cumsum(counts[some])][:-1]
            plain = keys & np.uint64((1 << _HASH_BITS) - 1)
            sums = np.zeros((2, len(counts)), np.uint64)
            for k, salt in enumerate((0x2545F4914F6CDD1D, 0x5851F42D4C957F2D)):
                if len(some):
                    sums[k, some] = np.add.reduceat(tb.mix(plain ^ np.uint64(salt)), at)
            registers = _registers(keys, len(counts)).reshape(-1)
            yield pa.record_batch(
                [batch["doc_id"][first:last], pa.array(counts), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                 tb.binary_rows(registers, np.arange(len(counts) + 1) * REGISTERS)],
                ["doc_id", "n_shingles", "low", "high", "registers"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _marks(registers: np.ndarray, few: np.ndarray) -> np.ndarray:
    """The lowest two bits of all registers but the last, which tells whether the text has few shingles."""
    registers = np.column_stack([registers[:, :-1], few])
    low = (registers & 3).astype(np.uint64).reshape(-1, MARK_WORDS, 32)
    return np.bitwise_or.reduce(low << np.arange(0, 64, 2, dtype=np.uint64), axis=2)


def _alike(marks: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity, corrected for marks that agree by chance."""
    differ = marks ^ others
    differ = (differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)
    agree = 1 - np.bitwise_count(differ).sum(axis=1, dtype=np.int64) / REGISTERS
    return (agree - CHANCE) / (1 - CHANCE)


def _close(marks: np.ndarray, others: np.ndarray, least: float) -> np.ndarray:
    few = (marks | others)[..., -1] >> np.uint64(62)
    return _alike(marks, others) >= least - FEW_ERROR * few


def _bands(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Band keys by bucket.  Of documents that are nearly the same in this batch, only the smallest goes on."""
    for batch in batches:
        registers = _matrix(batch["registers"])
        if not len(registers):
            continue
        keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None, :], len(registers), axis=0)
        for k in range(BAND_ROWS):
            keys = tb.mix(keys * np.uint64(0x9E3779B97F4A7C15) + registers[:, k:BANDS * BAND_ROWS:BAND_ROWS])
        marks = _marks(registers, batch["n_shingles"].to_numpy() < FEW_SHINGLES)
        ids = batch["doc_id"].to_numpy()
        keys, rows = keys.reshape(-1), np.repeat(np.arange(len(ids)), BANDS)
        order = np.lexsort((ids[rows], keys))
        keys, rows = keys[order], rows[order]
        edges = tb.stretches(keys)
        smallest = np.repeat(rows[edges[:-1]], np.diff(edges))
        met = np.flatnonzero(rows != smallest)
        met = met[_alike(marks[rows[met]], marks[smallest[met]]) >= SAME_ESTIMATE]
        out = []
        if len(met):
            pairs = np.unique(np.stack([ids[rows[met]], ids[smallest[met]]]), axis=1)
            out.append((int(pairs[0, 0]) % buckets, tb.pack(pairs[0]), tb.pack(pairs[1]), b"", True))
        keys, rows = np.delete(keys, met), np.delete(rows, met)
        places = tb.bucket_of(keys, buckets)
        cuts = tb.stretches(places)
        out += [(int(places[a]), tb.pack(keys[a:b]), tb.pack(ids[rows[a:b]]), marks[rows[a:b]].tobytes(), False)
                for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield tb.bucket_rows(out, ["bucket", "keys", "docs", "marks", "known"])


def _meetings(group: pa.Table, least: float) -> pa.Table:
    """Links that connect the similar documents of each band."""
    known = group.filter(group["known"])
    asked = group.filter(pc.invert(group["known"]))
    keys, docs = tb.unpack_all(asked["keys"], np.uint64), tb.unpack_all(asked["docs"], np.int64)
    marks = np.frombuffer(b"".join(asked["marks"].to_pylist()), np.uint64).reshape(-1, MARK_WORDS)
    order = np.lexsort((docs, keys))
    sizes = np.diff(tb.stretches(keys[order]))
    order, sizes = order[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
    keys, docs, marks = keys[order], docs[order], marks[order]
    starts = np.cumsum(sizes) - sizes
    smallest = np.repeat(starts, sizes)
    close = _close(marks, marks[smallest], least)
    links = [np.stack([tb.unpack_all(known["keys"], np.int64), tb.unpack_all(known["docs"], np.int64)]),
             np.stack([docs[close], docs[smallest[close]]])]
    mixed = np.unique(smallest[~close])
    for first, size in zip(mixed, sizes[np.searchsorted(starts, mixed)], strict=True):
        found = _similar(marks[first:first + size], least, np.random.default_rng(int(keys[first])))
        links.append(docs[first + found])
    pairs = np.unique(np.concatenate(links, axis=1), axis=1)
    pairs = pairs[:, pairs[0] != pairs[1]]
    return pa.table({"a": pairs[0], "b": pairs[1]})


def _similar(marks: np.ndarray, least: float, rng: np.random.Generator) -> np.ndarray:
    """Pairs of rows, in two lines, that connect what similar marks connect."""
    links = [np.zeros((2, 0), np.int64)]
    apart = np.count_nonzero(~_close(marks, marks[0], least))
    if len(marks) * apart > COMPARISONS:
        for _ in range(SPLITS):
            chosen = rng.choice(REGISTERS, SPLIT_ROWS, replace=False).astype(np.uint64)
            parts = np.zeros(len(marks), np.uint64)
            for k in chosen:
                parts = parts << np.uint64(2) | marks[:, k // np.uint64(32)] >> k % np.uint64(32) * np.uint64(2) & np.uint64(3)
            order = np.argsort(parts, kind="stable")
            edges = tb.stretches(parts[order])
            for k in np.flatnonzero(np.diff(edges) > 1):
                rows = order[edges[k]:edges[k + 1]]
                links.append(rows[_similar(marks[rows], least, rng)])
        return np.unique(np.concatenate(links, axis=1), axis=1)
    rest = np.arange(len(marks))
    while len(rest) > 1:
        root, waiting, rest = rest[0], [rest[0]], rest[1:]
        while waiting and len(rest):
            close = _close(marks[rest], marks[waiting.pop()], least)
            if close.any():
                found, rest = rest[close], rest[~close]
                links.append(np.stack([found, np.full(len(found), root)]))
                waiting += found.tolist()
    return np.concatenate(links, axis=1)


def _confirmed(docs: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect what full sets connect inside each cluster."""
    sizes = clusters.groupBy("component").agg(F.sum("n_shingles").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK_SHINGLES)
    members = (clusters.join(sizes, "component").withColumn("blocks", blocks)
               .withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
               .select(F.col("node").alias("doc_id"), "component", "own", "size", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
               .select("doc_id", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("pair"))
               .groupBy("doc_id").agg(F.collect_list("pair").alias("pairs")))
    tasks = 1 + (clusters.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_SHINGLES
    sets = docs.join(members, "doc_id").mapInArrow(lambda b: _full_sets(b, width), "doc_id long, pairs array<long>, shingles binary")
    return (sets.select("doc_id", F.explode("pairs").alias("pair"), "shingles")
            .groupBy(F.pmod("pair", F.lit(tasks)).alias("task"))
            .applyInArrow(lambda t: _closure(t, percent), "a long, b long"))


def _full_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in tb.text_slices(batch):
            keys, counts = _shingles(data, offsets, width)
            plain = keys & np.uint64((1 << _HASH_BITS) - 1)
            yield pa.record_batch([batch["doc_id"][first:last], batch["pairs"][first:last],
                                   tb.binary_rows(plain, np.r_[0, np.cumsum(counts)])], ["doc_id", "pairs", "shingles"])


def _closure(group: pa.Table, percent: int) -> pa.Table:
    """Connects the documents of each pair of blocks: everyone is compared with whoever isn't connected yet."""
    group = group.combine_chunks().sort_by([("pair", "ascending"), ("doc_id", "ascending")])
    docs, pair = group["doc_id"].to_numpy(), group["pair"].to_numpy()
    links = []
    edges = tb.stretches(pair)
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"][first:last].to_pylist()]
        links += [(docs[first + a], docs[first + b]) for a, b in _connect(sets, percent)]
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _connect(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of a set and the first set that it is connected with."""
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    size = np.array([len(s) for s in sets])
    at = np.cumsum(size) - size
    mine = np.zeros(len(names), bool)
    rest, links = np.arange(len(sets)), []
    while len(rest):
        root, waiting, rest = int(rest[0]), [rest[0]], rest[1:]
        held = flat[tb.ranges(at[rest], size[rest])]
        while waiting and len(rest):
            one = waiting.pop()
            own = flat[at[one]:at[one] + size[one]]
            mine[own] = True
            common = np.add.reduceat(mine[held], np.cumsum(size[rest]) - size[rest], dtype=np.int64)
            mine[own] = False
            close = 100 * common >= percent * (size[one] + size[rest] - common)
            if close.any():
                links += [(int(x), root) for x in rest[close]]
                waiting += rest[close].tolist()
                held, rest = held[np.repeat(~close, size[rest])], rest[~close]
    return links


def shingle_components(spark, root: str) -> DataFrame:
    """Documents that share 85 % of their three-word shingles, directly or over others."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), width=3, percent=85)
