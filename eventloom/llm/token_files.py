"""Token ids of a corpus in compressed binary files.

Each file holds documents in ascending order of their ids, as independent
blocks.  A field is its size in eight bytes and its content.  Fields: the code
length of every symbol; then for each block the document ids, their numbers of
tokens, the checkpoints and the bits.  File names follow the order of the
documents.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventloom.llm import textbytes as tb
from eventloom.llm.huffman import Codebook, code_lengths
from eventloom.llm.tokens import SLICE_BYTES, worker_encoder
from eventloom.session import checkpoint_dir

LONGEST_CODE = 18
JOINED_TEXTS = 1 << 14
NO_ID = -1 << 63


def tokenizer_encoder(definition: str):
    """Encodes texts with a byte-level tokenizer given as JSON; strings of special tokens are ordinary text.

    The library takes one long text faster than many short ones, so texts that end
    with a visible ASCII character are joined.  No match of the split pattern
    reaches from one into the next if that begins with a space or line break, or
    with such a character after a line break put between.  The sizes of the
    tokens then say which ids belong to which text.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    size = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
    size[list(vocabulary.values())] = [len(token) for token in vocabulary]  # a character for each byte

    def library(texts: list[bytes]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]

    def encode(texts: list[bytes]) -> list[list[int]]:
        out: list[list[int]] = [[]] * len(texts)
        joined, alone = [], []
        for i, t in enumerate(texts):
            fits = t and 32 < t[-1] < 127 and (t[0] in (10, 32) or 32 < t[0] < 127)
            (joined if fits else alone).append(i)
        for i, ids in zip(alone, library([texts[i] for i in alone]), strict=True):
            out[i] = ids
        for at in range(0, len(joined), JOINED_TEXTS):
            some = joined[at:at + JOINED_TEXTS]
            parts = [texts[i] if texts[i][0] in (10, 32) else b"\n" + texts[i] for i in some]
            ids = library([b"".join(parts)])[0]
            ends = np.searchsorted(np.cumsum(size[ids]), np.cumsum([len(x) for x in parts])) + 1
            for i, part, own in zip(some, parts, tb.pieces(ids, np.diff(ends, prepend=0)), strict=True):
                out[i] = own[len(part) > len(texts[i]):]
        return out

    return encode


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encodes each whole text, appends ``end_id`` and writes files to ``folder``.

    ``folder`` is a URI that every executor can write.  A null text is empty; a
    row without an id comes first.  Each file is written under another name and
    then moved, so a task that runs again replaces its own file by an equal one.
    """
    spark = docs.sparkSession
    shared, name = spark.sparkContext.broadcast(definition), uuid.uuid4().hex
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    blocks = (ordered.withColumn("part", F.spark_partition_id())
              .mapInArrow(lambda b: _encode(b, name, shared.value, end_id), "part int, place int, docs binary, counts binary, ids binary, used binary"))
    stored = f"{folder}/blocks"
    blocks.write.option("compression", "none").parquet(stored)

    used = spark.read.parquet(stored).select("used").mapInArrow(_count, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses"))
    found = np.array(used.collect(), np.int64).reshape(-1, 2)  # a row for each id of the vocabulary at most
    counts = np.zeros(int(found[:, 0].max(initial=0)) + 1, np.int64)
    counts[found[:, 0]] = found[:, 1]
    lengths = spark.sparkContext.broadcast(code_lengths(counts, LONGEST_CODE))
    target = f"{folder}/files"
    (spark.read.parquet(stored).drop("used").mapInArrow(lambda b: _write(b, lengths.value, target), "file string")
     .write.format("noop").mode("append").save())


def _encode(batches: Iterator[pa.RecordBatch], name: str, definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder, place = worker_encoder(name, lambda: tokenizer_encoder(definition)), 0
    for batch in batches:
        for first, last, data, offsets in tb.text_slices(batch, size=SLICE_BYTES):
            ids, counts = encoder(data, offsets)
            ids = np.insert(ids, np.cumsum(counts), end_id)  # after each document
            uses = np.bincount(ids)
            kind = np.uint16 if len(uses) <= 1 << 16 else np.uint32
            row = [batch["part"][first].as_py(), place, tb.pack(batch["doc_id"].to_numpy()[first:last]), tb.pack(counts + 1),
                   bytes([np.dtype(kind).itemsize]) + tb.pack(ids.astype(kind)), tb.pack(uses)]
            place += 1
            yield pa.record_batch([pa.array([v], t) for v, t in zip(row, [pa.int32()] * 2 + [pa.binary()] * 4, strict=True)],
                                  ["part", "place", "docs", "counts", "ids", "used"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for packed in batch["used"].to_pylist():
            uses = tb.unpack(packed, np.int64)
            total = np.pad(total, (0, max(0, len(uses) - len(total))))
            total[:len(uses)] += uses
    ids = np.flatnonzero(total)
    yield pa.record_batch([pa.array(ids), pa.array(total[ids])], ["id", "uses"])


def _field(content: bytes) -> bytes:
    return len(content).to_bytes(8, "little") + content


def _write(batches: Iterator[pa.RecordBatch], lengths: np.ndarray, folder: str) -> Iterator[pa.RecordBatch]:
    """A file for every run of blocks of one part."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    book, part, out, name = Codebook(lengths), None, None, ""
    moved = f"{path}/.{uuid.uuid4().hex}"
    names = []

    def close() -> None:
        if out is not None:
            out.close()
            store.move(moved, f"{path}/{name}")
            names.append(name)

    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part:
                close()
                part, name = row["part"], f"part-{row['part']:06d}-{row['place']:06d}.ids"
                out = store.open_output_stream(moved)
                out.write(_field(tb.pack(lengths)))
            ids = tb.unpack(row["ids"][1:], {2: np.uint16, 4: np.uint32}[row["ids"][0]])
            words, checkpoints = book.encode(ids)
            for content in (row["docs"], row["counts"], tb.pack(checkpoints), words.tobytes()):
                out.write(_field(content))
    close()
    yield pa.record_batch([pa.array(names, pa.string())], ["file"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file``, ``place`` (order in the file), ``doc_id`` and ``ids`` of every document in the files."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.ids").load(f"{folder}/files")
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").mapInArrow(
        _read, "file string, place long, doc_id long, ids array<int>")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(batch["file"].to_pylist(), batch["content"], strict=True):
            view, at, place, fields = memoryview(content.as_buffer()), 0, 0, []
            book = None
            while at < len(view):
                size = int.from_bytes(view[at:at + 8], "little")
                fields.append(view[at + 8:at + 8 + size])
                at += 8 + size
                if book is None:
                    book = Codebook(tb.unpack(fields.pop(), np.uint8))
                elif len(fields) == 4:
                    docs, counts, checkpoints = (tb.unpack(f, np.int64) for f in fields[:3])
                    ids = book.decode(np.frombuffer(fields[3], np.uint32), checkpoints, int(counts.sum()))
                    lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), pa.array(ids.astype(np.int32)))
                    yield pa.record_batch([pa.array([file] * len(docs)), pa.array(np.arange(place, place + len(docs))),
                                           pa.array(docs, mask=docs == NO_ID), lists], ["file", "place", "doc_id", "ids"])
                    place, fields = place + len(docs), []


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["ids"]
        raw, ends = lists.flatten().to_numpy().astype("<u4").tobytes(), np.r_[0, np.cumsum(lists.value_lengths().to_numpy())] * 4
        sums = [zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.record_batch([batch["file"], batch["place"], batch["doc_id"], pa.array(np.diff(ends) // 4), pa.array(sums, pa.int64())],
                              ["file", "place", "doc_id", "n_tokens", "ids_crc32"])


def positions(read: DataFrame) -> DataFrame:
    """Where each document begins in the whole sequence of ids, with their number and checksum.

    Running sums go over the parts, over the files of a part and over the
    documents of a file, so none needs all documents in one place.
    """
    rows = read.mapInArrow(_digest, "file string, place long, doc_id long, n_tokens long, ids_crc32 long").checkpoint()
    before = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("tokens")).withColumn("part", F.substring("file", 1, 11))
    parts = files.groupBy("part").agg(F.sum("tokens").alias("all")).withColumn("part_start", before("all", Window.orderBy("part")))
    files = files.withColumn("file_start", before("tokens", Window.partitionBy("part").orderBy("file"))).join(parts, "part")
    return rows.join(files, "file").select(
        "doc_id", (F.col("part_start") + F.col("file_start") + before("n_tokens", Window.partitionBy("file").orderBy("place"))).alias("start"),
        "n_tokens", "ids_crc32")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes the ids of all documents to files in the checkpoint folder and says what the files hold."""
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as f:
        definition = f.read()
    base = checkpoint_dir(spark)
    folder = f"{base if '://' in base else 'file://' + base}/tokens-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), definition, folder)
    return positions(read_token_files(spark, folder))
