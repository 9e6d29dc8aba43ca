"""Removal of long passages that an earlier document already holds.

Every suffix of every text is sorted only as deep as ``length`` bytes, by
most-significant-digit passes, and suffixes that end up in one group start with
the same ``length`` bytes: they are the repeated windows.  Sorting every suffix
of a corpus across a cluster would move each text many times over, so the first
digit is chosen to be rare and to be shared by neighbouring suffixes: the
``length * 2 / 5`` byte string inside the window whose hash is smallest.  Equal
windows have equal digits, and about fifteen suffixes in a row share one.

1. First pass: digits are dealt over the cluster.  A digit that only one
   document holds leaves, with all its suffixes.
2. Second pass: the suffixes that remain are grouped by their full ``length``
   bytes (as 64-bit hashes).  A window is removed where a smaller document id
   is in its group.

Both passes first settle what can be settled inside a slice of documents, so a
passage that a third of the corpus shares sends one copy per slice and not one
per document.  Nothing is capped or sampled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm import textbytes as tb

BUCKET_BYTES = 2 << 20
# What a task gathers before it sorts it by bucket and sends it on.
FLUSH_DIGITS = 1 << 18
FLUSH_BYTES = 2 << 20
_NO_REPLY = np.iinfo(np.int64).min


def remove_repeats(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text",
                   whole_characters: bool = False) -> DataFrame:
    """Removes every byte covered by a ``length``-byte string that also starts in a smaller document.

    Returns all columns of ``docs`` but ``text`` in a struct ``document``, and
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``,
    the remaining bytes.  Windows are judged on the input and never cross
    documents.  With ``whole_characters`` a character goes when any of its bytes
    goes, so ``kept`` stays valid UTF-8.

    A null text is empty.  Rows that repeat a document id are treated alike and
    never remove from each other; a row without an id is kept whole.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"),
                       F.struct(*[c for c in docs.columns if c != text]).alias("document"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES

    asked = rows.select("doc_id", "text").mapInArrow(lambda b: _first_digits(b, length, buckets),
                                                     "bucket long, keys binary, docs binary, known boolean")
    shared = (asked.groupBy("bucket").applyInArrow(_shared_digits, "doc_id long, key long")
              .groupBy("doc_id").agg(F.collect_list("key").alias("found")))
    windows = rows.join(shared, "doc_id", "left").mapInArrow(
        lambda b: _open_windows(b, length, buckets),
        "bucket long, data binary, counts binary, docs binary, starts binary, known boolean")
    removed = (windows.groupBy("bucket").applyInArrow(lambda t: _repeated_windows(t, length), "doc_id long, span long")
               .groupBy("doc_id").agg(F.collect_list("span").alias("found")))
    fields = rows.join(removed, "doc_id", "left").select("document", "text", "found")
    schema = f"document {fields.schema['document'].dataType.simpleString()}, " \
             "n_bytes long, n_removed long, n_spans long, kept binary"
    return fields.mapInArrow(lambda b: _cut(b, whole_characters), schema)


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same first digit: first window, number, digit, row."""
    size = max(1, length * 2 // 5)
    digits = tb.window_hashes(data, size)
    place = np.uint64((1 << max(1, len(data).bit_length())) - 1)
    least = (digits & ~place) | np.arange(len(digits), dtype=np.uint64)
    reach, width = 1, length - size + 1
    while reach < width and len(least):
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        reach += step
    whole = np.zeros(len(data) + 1, np.int8)
    long = np.flatnonzero(np.diff(offsets) >= length)
    whole[offsets[long]] += 1
    whole[offsets[long + 1] - length + 1] -= 1
    at = np.flatnonzero(np.cumsum(whole, dtype=np.int8))
    if not len(at):
        return at, at, digits[:0], at
    chosen = (least[at] & place).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (at[1:] != at[:-1] + 1)])
    # The smallest hashes crowd near zero; mixed again, they spread over the buckets.
    keys = tb.mix(~digits[chosen[new]])
    return at[new], np.diff(np.r_[new, len(at)]), keys, np.searchsorted(offsets, at[new], "right") - 1


def _gathered(parts: Iterator[tuple[np.ndarray, ...]], limit: int) -> Iterator[list[np.ndarray]]:
    """Joins small tuples of arrays into larger ones, each filled until its first array exceeds ``limit``."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > limit:
            yield [np.concatenate(x) for x in zip(*held, strict=True)]
            held, size = [], 0
    if held:
        yield [np.concatenate(x) for x in zip(*held, strict=True)]


def _aside(number: np.uint64) -> int:
    """A bucket of their own for answers that need no others: below zero, and different from task to task."""
    return -1 - int(number >> np.uint64(2))


def _digits(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        batch = batch.filter(batch["doc_id"].is_valid())
        ids = batch["doc_id"].to_numpy()
        for first, last, data, offsets in tb.text_slices(batch):
            _, _, keys, row = _runs(data, offsets, length)
            yield keys, ids[first:last][row]


def _first_digits(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The digits to ask about by bucket, and those already found in two documents of this task."""
    for keys, docs in _gathered(_digits(batches, length), FLUSH_DIGITS):
        order = np.lexsort((docs, keys))
        keys, docs = keys[order], docs[order]
        one = np.r_[True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])]
        keys, docs = keys[one], docs[one]
        edges = tb.stretches(keys)
        several = np.repeat(np.diff(edges) > 1, np.diff(edges))
        out = []
        if several.any():
            out.append((_aside(keys[0]), tb.pack(keys[several]), tb.pack(docs[several]), True))
        docs, keys = np.where(several, _NO_REPLY, docs)[edges[:-1]], keys[edges[:-1]]
        places = tb.bucket_of(keys, buckets)
        cuts = tb.stretches(places)
        out += [(int(places[a]), tb.pack(keys[a:b]), tb.pack(docs[a:b]), False) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield tb.bucket_rows(out, ["bucket", "keys", "docs", "known"])


def _by_document(docs: np.ndarray, values: np.ndarray, name: str) -> pa.Table:
    """A row for each value; those of a document stand together, which compresses well."""
    order = np.argsort(docs, kind="stable")
    return pa.table({"doc_id": docs[order], name: values[order].view(np.int64)})


def _shared_digits(group: pa.Table) -> pa.Table:
    """The digits that at least two documents hold, for each document that asked."""
    known = group.filter(group["known"])
    asked = group.filter(pc.invert(group["known"]))
    keys, docs = tb.unpack_all(asked["keys"], np.uint64), tb.unpack_all(asked["docs"], np.int64)
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    sizes = np.diff(tb.stretches(keys))
    answer = np.repeat(sizes > 1, sizes) & (docs != _NO_REPLY)
    return _by_document(np.concatenate([docs[answer], tb.unpack_all(known["docs"], np.int64)]),
                        np.concatenate([keys[answer], tb.unpack_all(known["keys"], np.uint64)]), "key")


def _in_smaller(windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document holds the same window."""
    order = np.argsort(windows, kind="stable")
    edges = tb.stretches(windows[order])
    out = np.zeros(len(windows), bool)
    if len(windows):
        smallest = np.minimum.reduceat(docs[order], edges[:-1])
        out[order] = docs[order] > np.repeat(smallest, np.diff(edges))
    return out


def _spans(at: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of neighbouring windows of one document as ``[start, end)`` byte pairs packed into one number."""
    if not len(at):
        return docs, np.zeros(0, np.int64)
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | (docs[1:] != docs[:-1])])
    last = np.r_[new[1:], len(at)] - 1
    return docs[new], at[new] << 32 | (at[last] + length)


def _segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Windows with a shared first digit, slice by slice.

    Yields bytes, then for each stretch of windows its digit, number of windows,
    document and place.  Windows that a smaller document of the slice holds are
    settled: their stretches have no bytes and the span to remove as place.
    """
    for batch in batches:
        batch = batch.filter(pc.and_(batch["doc_id"].is_valid(), batch["found"].is_valid()))
        ids = batch["doc_id"].to_numpy()
        for first, last, data, offsets in tb.text_slices(batch):
            starts, counts, keys, row = _runs(data, offsets, length)
            shared = np.isin(keys, batch["found"][first:last].flatten().to_numpy().view(np.uint64))
            starts, counts, keys, row = starts[shared], counts[shared], keys[shared], row[shared]
            at, run = tb.ranges(starts, counts), np.repeat(np.arange(len(starts)), counts)
            docs = ids[first:last][row[run]]
            settled = _in_smaller(tb.window_hashes(data, length)[at], docs)
            held, spans = _spans((at - offsets[row[run]])[settled], docs[settled], length)
            at, run = at[~settled], run[~settled]
            new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | (run[1:] != run[:-1])][:len(at)])
            begin, count, run = at[new], np.diff(np.r_[new, len(at)]), run[new]
            none = np.zeros(len(held), np.int64)
            yield (data[tb.ranges(begin, count + length - 1)], np.concatenate([keys[run], none.view(np.uint64)]), np.concatenate([count, none]),
                   np.concatenate([ids[first:last][row[run]], held]), np.concatenate([begin - offsets[row[run]], spans]))


def _open_windows(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """By bucket, the bytes of windows that other tasks may hold too; and the spans that are settled."""
    for data, keys, count, docs, starts in _gathered(_segments(batches, length), FLUSH_BYTES):
        known = count == 0
        out = []
        if known.any():
            out.append((_aside(keys[~known][:1].sum() ^ docs.astype(np.uint64).sum()), b"", b"", tb.pack(docs[known]), tb.pack(starts[known]), True))
        keys, count, docs, starts = keys[~known], count[~known], docs[~known], starts[~known]
        size = count + length - 1
        begin = np.cumsum(size) - size
        order = np.argsort(keys, kind="stable")
        places = tb.bucket_of(keys[order], buckets)
        cuts = tb.stretches(places)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            o = order[a:b]
            out.append((int(places[a]), tb.pack(data[tb.ranges(begin[o], size[o])]), tb.pack(count[o]), tb.pack(docs[o]), tb.pack(starts[o]), False))
        yield tb.bucket_rows(out, ["bucket", "data", "counts", "docs", "starts", "known"])


def _repeated_windows(group: pa.Table, length: int) -> pa.Table:
    """Byte spans of windows that a smaller document holds."""
    known = group.filter(group["known"])
    asked = group.filter(pc.invert(group["known"]))
    data, counts = tb.unpack_all(asked["data"], np.uint8), tb.unpack_all(asked["counts"], np.int64)
    docs, starts = tb.unpack_all(asked["docs"], np.int64), tb.unpack_all(asked["starts"], np.int64)
    sizes = counts + length - 1
    held = np.repeat(docs, counts)
    windows = tb.window_hashes(data, length)[tb.ranges(np.cumsum(sizes) - sizes, counts)]
    repeated = _in_smaller(windows, held)
    held, spans = _spans(tb.ranges(starts, counts)[repeated], held[repeated], length)
    return _by_document(np.concatenate([held, tb.unpack_all(known["docs"], np.int64)]),
                        np.concatenate([spans, tb.unpack_all(known["starts"], np.int64)]), "span")


def _cut(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    """Cuts the spans out of the texts."""
    for batch in batches:
        for first, last, data, offsets in tb.text_slices(batch):
            found = batch["found"][first:last]
            depth = np.zeros(len(data) + 1, np.int64)
            spans = found.flatten().to_numpy()
            base = np.repeat(offsets[:-1], found.value_lengths().fill_null(0).to_numpy())
            np.add.at(depth, base + (spans >> 32), 1)
            np.add.at(depth, base + (spans & 0xFFFFFFFF), -1)
            gone = np.cumsum(depth)[:-1] > 0
            if whole_characters and len(data):
                heads = np.flatnonzero((data & 0xC0) != 0x80)
                gone = np.repeat(np.logical_or.reduceat(gone, heads), np.diff(np.r_[heads, len(data)]))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edges = offsets[:-1][offsets[:-1] < len(data)]
            begins[edges] = gone[edges]
            total, runs = np.r_[0, np.cumsum(gone)], np.r_[0, np.cumsum(begins)]
            removed = np.diff(total[offsets])
            yield pa.record_batch(
                [batch["document"][first:last], pa.array(np.diff(offsets)), pa.array(removed), pa.array(np.diff(runs[offsets])),
                 tb.binary_rows(data[~gone], offsets - total[offsets])],
                ["document", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_passages(spark, root: str) -> DataFrame:
    """What is left of every document once 50-byte passages of earlier documents are gone."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("document.doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
