"""Balanced shards by vector bin packing.

Documents with equal texts are a group.  Groups are dealt into bundles by hash,
so that the number of things to pack doesn't grow with the corpus; a group that is
large beside a shard is cut into pieces that are packed on their own.  A bundle
is a vector of bytes, tokens and rows.  Bundles are placed one by one, the
largest first, in the shard whose remaining capacity has the highest dot product
with the vector.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.words import words

BUNDLES_PER_SHARD = 256
# Bytes that a stored row takes besides its text.
ROW_BYTES = 16


def pack_vectors(vectors: np.ndarray, bins: int) -> np.ndarray:
    """The bin of each row of ``vectors``, so that every dimension is nearly equal over the bins."""
    share = vectors / np.maximum(vectors.sum(axis=0), 1)
    left = np.full((bins, vectors.shape[1]), 1 / bins)
    out = np.zeros(len(vectors), np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        out[i] = np.argmax(left @ share[i])
        left[out[i]] -= share[i]
    return out


def shard_documents(docs: DataFrame, shards: int = 40, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Deals documents to ``shards`` shards of nearly equal bytes, tokens and rows.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 16), ``text_crc32``,
    ``shard`` and ``slot``, the place of the document in its shard, from 0 without
    gaps.  A null text has no bytes.  Copies share a shard unless their group
    alone exceeds a 256th of one.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"), F.size(words(text)).cast("long").alias("tokens"),
        F.xxhash64(content).alias("group")).checkpoint()
    bundles = shards * BUNDLES_PER_SHARD
    whole = rows.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
    part = [max(1, (x or 0) // bundles) for x in whole]
    # At most three groups for each bundle are large, whatever the corpus.
    pieces = F.greatest(*[F.ceil(F.col(c) / n) for c, n in zip(("bytes", "words", "rows"), part, strict=True)])
    large = (rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.sum("tokens").alias("words"), F.count("*").alias("rows"))
             .where(pieces > 1).select("group", pieces.alias("pieces")))
    spread = F.pmod(F.xxhash64("doc_id", "size"), "pieces")
    bundle = F.when(F.col("pieces").isNull(), F.pmod("group", F.lit(bundles))).otherwise(F.xxhash64("group", spread))
    rows = rows.join(F.broadcast(large), "group", "left").select(
        "doc_id", "size", "text_crc32", "tokens", F.struct(F.col("pieces").isNotNull().alias("cut"), bundle.alias("key")).alias("bundle"))

    totals = rows.groupBy("bundle").agg(F.sum("size"), F.sum("tokens"), F.count("*")).orderBy("bundle").collect()
    placed = pack_vectors(np.array([r[1:] for r in totals], np.float64).reshape(-1, 3), shards)
    filled, plan = [0] * shards, []
    for row, shard in zip(totals, placed.tolist(), strict=True):
        plan.append((row[0], shard, filled[shard]))
        filled[shard] += row[3]
    plan = docs.sparkSession.createDataFrame(plan, "bundle struct<cut: boolean, key: long>, shard int, first long")
    inside = F.row_number().over(Window.partitionBy("bundle").orderBy("doc_id", "size", "text_crc32")) - 1
    return (rows.withColumn("place", inside).join(F.broadcast(plan), "bundle")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot")))


def balanced_shards(spark, root: str) -> DataFrame:
    """Shard and slot of every document, 40 shards of nearly equal size."""
    return shard_documents(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
