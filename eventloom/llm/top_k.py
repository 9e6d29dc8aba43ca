"""Exact top-k search by inner product with a three-phase uniform threshold.

The dimensions of the vectors are cut into lists; a vector's score is the sum of
its partial scores over the lists.

1. Every task hands in the vectors that lead one of its lists, with their scores.
   The k-th best of all is a safe cutoff for each query.
2. The cutoff goes to all tasks.  A sum can only reach it if some list gives at
   least an equal share of it, so each task keeps the entries that do.
3. The remaining scores are computed in full, and each task hands in its k best.

Queries are taken in blocks of bounded size, so nothing that is broadcast grows
with the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
LISTS = 4
TILE_ROWS = 512
# Sums of up to 8,192 products of numbers of this many bits are exact in double precision.
LIMB_BITS = 20
SCORES = "query_id long, vec_id long, score long"


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row where ``is_query`` holds.

    Components are turned into ``floor(scale * x)``, so scores are exact integers.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id, and a query is never its own result.  Rows without an id, null
    vectors and those with a null or non-finite component take no part.  Components
    and scores beyond 64 bits count as the largest number of 64 bits.  Only vectors
    of equal length are compared.  A row that repeats an id as a candidate counts
    again; as a query it counts once.
    """
    parts = F.transform(embedding, lambda x: F.floor(scale * x.cast("double")))
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.coalesce(usable, F.lit(False)))
    queries = rows.where(is_query).select(F.col(vec_id).cast("long").alias("vec_id"), parts.alias("parts"))
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), parts.alias("parts"))
    blocks = 1 + queries.count() // (QUERY_BLOCK // 2)
    found = [_search(rows, queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b), k) for b in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def _best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    spark = rows.sparkSession
    by_length: dict[int, dict[int, list[int]]] = {}
    for q in queries.collect():  # one block
        by_length.setdefault(len(q["parts"]), {})[q["vec_id"]] = q["parts"]
    block = spark.sparkContext.broadcast({n: (np.array(list(found)), np.array(list(found.values()), np.int64).reshape(len(found), n)) for n, found in by_length.items()})
    leaders = _best(rows.mapInArrow(lambda b: _scan(b, block.value, None, k), SCORES), k).where(F.col("rank") == k)
    cutoffs = spark.sparkContext.broadcast({r["query_id"]: r["score"] for r in leaders.select("query_id", "score").collect()})
    return _best(rows.mapInArrow(lambda b: _scan(b, block.value, cutoffs.value, k), SCORES), k).select("query_id", "rank", "vec_id", "score")


def _scan(batches: Iterator[pa.RecordBatch], block: dict, cutoffs: dict | None, k: int) -> Iterator[pa.RecordBatch]:
    """Leaders of each list if there are no cutoffs yet; else the best of what can reach them."""
    held = np.zeros((0, 3), np.int64)
    for batch in batches:
        sizes = batch["parts"].value_lengths().to_numpy()
        for length, (query_ids, queries) in block.items():
            chosen = np.flatnonzero(sizes == length)
            if not len(chosen):
                continue
            part = batch.take(pa.array(chosen))
            vec_ids = part["vec_id"].to_numpy()
            vectors = part["parts"].flatten().to_numpy().reshape(len(chosen), length)
            for first in range(0, len(vec_ids), TILE_ROWS):
                tile = slice(first, first + TILE_ROWS)
                found = _tile(query_ids, queries, vec_ids[tile], vectors[tile], cutoffs, k)
                held = _keep(np.concatenate([held, found]), k)
    yield pa.record_batch([pa.array(held[:, i]) for i in range(3)], ["query_id", "vec_id", "score"])


def _limbs(numbers: np.ndarray) -> list[np.ndarray]:
    """Parts of ``LIMB_BITS`` bits, lowest first; only the last has a sign."""
    parts = []
    while numbers.size and (numbers.max() >= 1 << LIMB_BITS or numbers.min() < -(1 << LIMB_BITS)):
        parts.append((numbers & ((1 << LIMB_BITS) - 1)).astype(np.float64))
        numbers = numbers >> LIMB_BITS
    return [*parts, numbers.astype(np.float64)]


def _large_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact scores of numbers that double precision can't hold."""
    total = np.zeros((len(queries), len(vectors)), np.int64)
    for i, a in enumerate(_limbs(queries)):
        for j, b in enumerate(_limbs(vectors)):
            if (i + j) * LIMB_BITS < 64:  # sums wrap at 64 bits, and what lies above them changes nothing
                total += (a @ b.T).astype(np.int64) << ((i + j) * LIMB_BITS)
    beyond = np.abs(queries.astype(np.float64)) @ np.abs(vectors.astype(np.float64)).T >= 2.0 ** 62
    ends = np.iinfo(np.int64)
    for q, v in np.argwhere(beyond):
        score = sum(x * y for x, y in zip(queries[q].tolist(), vectors[v].tolist(), strict=True))
        total[q, v] = min(max(score, ends.min), ends.max)
    return total


def _tile(query_ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, cutoffs: dict | None, k: int) -> np.ndarray:
    lists = [x for x in np.array_split(np.arange(queries.shape[1]), LISTS) if len(x)]
    short = all(len(_limbs(x)) == 1 for x in (queries, vectors))
    wide_queries, wide_vectors = queries.astype(np.float64), vectors.astype(np.float64)
    partial = np.stack([wide_queries[:, x] @ wide_vectors[:, x].T for x in lists]) if lists else np.zeros((1, len(query_ids), len(vec_ids)))
    total = None if short else _large_scores(queries, vectors)
    other = query_ids[:, None] != vec_ids
    if cutoffs is None:
        kept = np.zeros(other.shape, bool)
        for scores in np.where(other, partial, -np.inf):
            lead = np.argpartition(-scores, min(k, len(vec_ids)) - 1, axis=1)[:, :k]
            np.put_along_axis(kept, lead, True, axis=1)
    elif short:
        least = np.array([cutoffs.get(q, -np.inf) for q in query_ids.tolist()])[:, None]
        kept = partial.max(axis=0) * len(partial) >= least
    else:  # rounded partial scores can't rule anything out
        kept = total >= np.array([cutoffs.get(q, np.iinfo(np.int64).min) for q in query_ids.tolist()])[:, None]
    q, v = np.nonzero(kept & other)
    # Short partial scores stay below 2**53, so their sum as integers is exact.
    scores = partial[:, q, v].astype(np.int64).sum(axis=0) if short else total[q, v]
    return np.stack([query_ids[q], vec_ids[v], scores], axis=1)


def _keep(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best entries of each query."""
    found = found[np.lexsort((found[:, 1], ~found[:, 2], found[:, 0]))]
    if not len(found):
        return found
    heads = np.flatnonzero(np.r_[True, found[1:, 0] != found[:-1, 0]])
    place = np.arange(len(found)) - np.repeat(heads, np.diff(np.r_[heads, len(found)]))
    return found[place < k]


def nearest_vectors(spark, root: str) -> DataFrame:
    """The five best matches of every 50th vector."""
    return top_k(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
