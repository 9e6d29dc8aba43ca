"""Clusters vectors around centroids, with exact whole numbers throughout.

The dimensions are cut into blocks.  Every stored chunk of vectors holds, for each
block, a dictionary of its distinct subvectors and one code per vector, from which
the vectors can be restored.  A round computes the distance of each distinct
subvector to the centroids once; a vector's distance is the sum over its codes.
Sums for new centroids come from counts of the codes alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import textbytes as tb

# Dimensions of a block, and vectors of a chunk at most.
BLOCK = 2
CHUNK_ROWS = 16384
# Up to this size, squared distances of thousands of dimensions stay below 2**63.
SAFE = 1 << 24
LARGEST = (1 << 63) - 1


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, length: int = 64, scale: int = 64, seed: int = 1,
                    vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Assigns each vector to the nearest of ``k`` centroids after some rounds of averaging.

    Vectors of another ``length``, null ones and those with a null or non-finite
    component are left out.  Components become ``floor(scale * x)``.  The first
    centroids are the vectors whose ids, with ``seed`` before them, have the
    smallest SHA-256; ties in distance go to the smaller centroid number, and an
    empty cluster keeps its centroid.

    Returns ``vec_id``, ``cluster``, squared ``distance``, ``cluster_inertia``,
    ``inertia`` and ``centroid_sha256``.  Rows that repeat an id are vectors of
    their own; one without an id is assigned but never a first centroid.  Numbers
    beyond 64 bits appear as the largest such number.
    """
    finite = F.forall(embedding, lambda x: (x > float("-inf")) & (x < float("inf")))
    kept = vectors.where((F.size(embedding) == length) & F.coalesce(finite, F.lit(False))).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.transform(embedding, lambda x: F.floor(scale * x.cast("double"))).alias("parts"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.where("vec_id is not null").orderBy(order, "vec_id", "parts").limit(k).collect()
    centroids = [list(r["parts"]) for r in first]
    chunks = kept.mapInArrow(_encode, "vec_ids binary, values array<binary>, codes array<binary>").checkpoint()
    for _ in range(rounds):
        found = _totals(chunks, centroids)
        centroids = [[total // found[c][0] for total in found[c][1:-1]] if c in found else old for c, old in enumerate(centroids)]
    inertia = {c: found[-1] for c, found in _totals(chunks, centroids).items()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = min(sum(inertia.values()), LARGEST)
        for vec_ids, values, codes in _chunks(batches):
            cluster, distance = _nearest(values, codes, centroids)
            yield pa.record_batch([vec_ids, pa.array(cluster, pa.int32()), pa.array(np.minimum(distance, LARGEST).astype(np.int64)),
                                   pa.array([min(inertia[c], LARGEST) for c in cluster.tolist()], pa.int64()),
                                   pa.array(np.full(len(cluster), whole)), pa.array(digests).take(pa.array(cluster))],
                                  ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    assigned = chunks if centroids else chunks.limit(0)
    return assigned.mapInArrow(rows, "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of vectors as distinct subvectors and codes."""
    for batch in batches:
        for at in range(0, batch.num_rows, CHUNK_ROWS):
            part = batch.slice(at, CHUNK_ROWS)
            vectors = part["parts"].flatten().to_numpy().reshape(part.num_rows, -1)
            values, codes = [], []
            for first in range(0, vectors.shape[1], BLOCK):
                block = np.ascontiguousarray(vectors[:, first:first + BLOCK])
                found = tb.binary_rows(block.ravel(), np.arange(len(block) + 1) * block.shape[1]).dictionary_encode()
                values.append(tb.pack(np.frombuffer(b"".join(found.dictionary.to_pylist()), np.int64)))
                codes.append(tb.pack(found.indices.to_numpy()))
            # Ids as a serialized column, since one may be null.
            ids = pa.record_batch([part["vec_id"]], ["vec_id"]).serialize().to_pybytes()
            yield pa.record_batch([pa.array([x], t) for x, t in ((ids, pa.binary()), (values, pa.list_(pa.binary())), (codes, pa.list_(pa.binary())))],
                                  ["vec_ids", "values", "codes"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray], list[np.ndarray]]]:
    schema = pa.schema([("vec_id", pa.int64())])
    for batch in batches:
        for row in range(batch.num_rows):
            ids = pa.ipc.read_record_batch(pa.py_buffer(batch["vec_ids"][row].as_py()), schema)["vec_id"]
            codes = [tb.unpack(x, np.int32) for x in batch["codes"][row].as_py()]
            values = [tb.unpack(x, np.int64).reshape(code.max() + 1, -1) for x, code in zip(batch["values"][row].as_py(), codes, strict=True)]
            yield ids, values, codes


def _number_type(block: np.ndarray) -> type:
    """Python's unbounded whole numbers where 64 bits might not do."""
    return np.int64 if -SAFE < block.min() and block.max() < SAFE else object


def _nearest(values: list[np.ndarray], codes: list[np.ndarray], centroids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector and the squared distance to it."""
    small = all(_number_type(v) is np.int64 for v in values) and all(abs(x) < SAFE for c in centroids for x in c)
    centers = np.array(centroids, np.int64 if small else object)
    sums, first = 0, 0
    for block, code in zip(values, codes, strict=True):
        part = centers[:, first:first + block.shape[1]]
        apart = ((block.astype(centers.dtype)[:, None] - part) ** 2).sum(axis=2)
        sums, first = sums + apart[code], first + block.shape[1]
    cluster = sums.argmin(axis=1)
    return cluster, sums[np.arange(len(cluster)), cluster]


def _totals(chunks: DataFrame, centroids: list[list[int]]) -> dict[int, list[int]]:
    """For each cluster that isn't empty: its number of vectors, their componentwise sum and the sum of their distances."""
    if not centroids:
        return {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, values, codes in _chunks(batches):
            cluster, distance = _nearest(values, codes, centroids)
            rows = []
            for c in np.unique(cluster).tolist():
                chosen = np.flatnonzero(cluster == c)
                sums = [np.bincount(code[chosen], minlength=len(block)).astype(_number_type(block)) @ block.astype(_number_type(block))
                        for block, code in zip(values, codes, strict=True)]
                numbers = [len(chosen), *[x for block in sums for x in block.tolist()], sum(min(x, LARGEST) for x in distance[chosen].tolist())]
                rows += [{"cluster": c, "place": place, "total": Decimal(x)} for place, x in enumerate(numbers)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("cluster", pa.int32()), ("place", pa.int32()), ("total", pa.decimal128(38))]))

    found: dict[int, list[int]] = {}
    for r in chunks.mapInArrow(run, "cluster int, place int, total decimal(38, 0)").groupBy("cluster", "place").agg(F.sum("total").alias("total")).orderBy("cluster", "place").collect():
        found.setdefault(r["cluster"], []).append(int(r["total"]))
    return found


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All stored vectors in 16 clusters."""
    return cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
