"""WARC archives of stored pages, and an audit of replicas by Merkle trees.

An archive is a folder of ``.warc.gz`` files, each record compressed on its own,
with a table ``index`` of where records stand.  For each replica the records of a
file are hashed, then ranges of offsets are hashed from the hashes inside them, up
to one hash for the file.  Two replicas are compared from the top, and only the
branches that differ are followed down to records.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 32 << 20
# Bytes that a node of each level spans, from the file down; level 3 are the records.
SPANS = (1 << 62, 1 << 20, 1 << 16)
RECORDS = len(SPANS)


def _record(page: dict, date: str) -> bytes:
    body = (page["body"] or "").encode()
    target = " ".join((page["url"] or "").split())
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page['id']} {target}")
    head = (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nWARC-Date: {date}\r\nWARC-Target-URI: {target}\r\n"
            f"WARC-Block-Digest: sha256:{hashlib.sha256(body).hexdigest()}\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n")
    return gzip.compress(head.encode() + body + b"\r\n\r\n", compresslevel=6, mtime=0)


def write_archive(pages: DataFrame, folder: str, date: str, page_id: str = "page_id", url: str = "url", body: str = "html") -> None:
    """Writes each page as a record to files in ``folder`` (a URI) and the index beside them.

    Null bodies and URLs are empty.  Files have unique names, and only those of
    tasks that succeeded are in the index.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        out, name, at = None, "", 0
        names, kinds = ["file", "offset", "length", "page_id"], [pa.string(), pa.int64(), pa.int64(), pa.int64()]
        for part in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            rows = []
            for page in part.to_pylist():
                if out is None or at > FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                record = _record(page, date)
                out.write(record)
                rows.append((name, at, len(record), page["id"]))
                at += len(record)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        if out is not None:
            out.close()

    columns = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).alias("url"), F.col(body).alias("body"))
    columns.mapInArrow(run, "file string, offset long, length long, page_id long").write.parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id``, ``url`` and ``html`` of every record in the index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, data in _files(batches, folder):
            pages = []
            for r in row["records"]:
                head, _, rest = gzip.decompress(data[r["offset"]:r["offset"] + r["length"]]).partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                pages.append((r["page_id"], fields["WARC-Target-URI"], rest[:int(fields["Content-Length"])].decode()))
            yield pa.record_batch([pa.array(c) for c in zip(*pages, strict=True)], ["page_id", "url", "html"])

    return _by_file(spark.read.parquet(f"{folder}/index")).mapInArrow(run, "page_id long, url string, html string")


def _by_file(index: DataFrame) -> DataFrame:
    """The records of each file in order; their number is bounded by the size of a file."""
    return index.groupBy("file").agg(F.array_sort(F.collect_list(F.struct("offset", "length", "page_id"))).alias("records"))


def _files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[tuple[dict, bytes | None]]:
    """Each row of files with the content of its file, or None if the file is missing."""
    store, path = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for row in batch.to_pylist():
            place = f"{path}/{row['file']}"
            if store.get_file_info(place).type == fs.FileType.NotFound:
                yield row, None
            else:
                with store.open_input_stream(place, compression=None) as f:
                    yield row, f.read()


def hash_tree(index: DataFrame, folder: str) -> DataFrame:
    """``file``, ``level``, ``number`` and ``hash`` of every node of the replica in ``folder``.

    A node's number is its first possible offset over the span of its level, and
    that of a record its offset.  Whatever follows the last record counts as one more.
    Records beyond the end of a file, or of a missing file, hash to nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, data in _files(batches, folder):
            nodes = []
            for r in row["records"]:
                content = (data or b"")[r["offset"]:r["offset"] + r["length"]]
                nodes.append((RECORDS, r["offset"], r["offset"], hashlib.sha256(content).digest() if content else b""))
            end = row["records"][-1]["offset"] + row["records"][-1]["length"]
            rest = (data or b"")[end:]
            nodes.append((RECORDS, end, end, hashlib.sha256(rest).digest() if rest else b""))
            below = nodes
            for level in reversed(range(RECORDS)):
                spans: dict[int, list] = {}
                for node in below:
                    spans.setdefault(node[2] // SPANS[level], []).append(node)
                below = [(level, n, inner[0][2], hashlib.sha256(b"".join(x[3] for x in inner)).digest()) for n, inner in spans.items()]
                nodes = nodes + below
            levels, numbers, _, hashes = zip(*nodes, strict=True)
            yield pa.record_batch([pa.array([row["file"]] * len(nodes)), pa.array(levels, pa.int32()), pa.array(numbers), pa.array(hashes, pa.binary())],
                                  ["file", "level", "number", "hash"])

    return _by_file(index).mapInArrow(run, "file string, level int, number long, hash binary")


def audit(spark: SparkSession, primary: str, replica: str) -> DataFrame:
    """Records that differ between two replicas of an archive.

    Returns ``file``, ``offset``, ``length``, ``page_id`` and the SHA-256 of the
    record in either place (``primary_sha256``, ``replica_sha256``; null where it
    is missing).  The index is that of ``primary``.  Bytes after a file's last record
    have neither length nor page; a file that only the replica has is a row with
    nothing but its name.
    """
    index = spark.read.parquet(f"{primary}/index")
    trees = [hash_tree(index, folder).checkpoint() for folder in (primary, replica)]
    open_nodes = None
    for level in range(RECORDS + 1):
        left, right = (t.where(F.col("level") == level).select("file", "number", F.col("hash").alias(name))
                       for t, name in zip(trees, ("primary", "replica"), strict=True))
        if open_nodes is not None:
            start = F.col("number") * (SPANS[level] if level < RECORDS else 1)
            parent = F.floor(start / SPANS[level - 1]) if level > 1 else F.lit(0)
            left = left.withColumn("parent", parent.cast("long")).join(open_nodes, ["file", "parent"], "left_semi").drop("parent")
        different = left.join(right, ["file", "number"]).where("primary <> replica")
        open_nodes = different.select("file", F.col("number").alias("parent"))
    digest = lambda name: F.when(F.length(name) > 0, F.lower(F.hex(name))).alias(f"{name}_sha256")
    found = different.select("file", F.col("number").alias("offset"), digest("primary"), digest("replica"))
    damaged = found.join(index, ["file", "offset"], "left").select("file", "offset", "length", "page_id", "primary_sha256", "replica_sha256")
    added = _names(spark, replica).join(_names(spark, primary), "file", "left_anti")
    return damaged.unionByName(added, allowMissingColumns=True)


def _names(spark: SparkSession, folder: str) -> DataFrame:
    """The archive files in a folder; their content isn't read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select(F.substring_index("path", "/", -1).alias("file"))
