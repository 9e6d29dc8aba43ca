"""Prepares a training corpus from the documents table.

Low-quality text goes, one document of each near-duplicate group stays, passages
that earlier documents hold are cut, sources are mixed to target weights, and the
result is encoded.  Every stage takes the session, the documents that its
predecessor left and the folder of stored tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import mixing, near_duplicates, quality, repeats, tokens
from eventloom.session import checkpoint_dir

# Exact repeats shorter than this, about thirty words, may be common phrases.
PASSAGE_BYTES = 150


def _with_text(rows: DataFrame, columns: list[str], text) -> DataFrame:
    """The input columns with another text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[new[c].alias(c) if c in new else F.col("document")[c].alias(c) for c in columns])


def clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops failing lines, and documents that fail or lose too much."""
    return _with_text(quality.clean_lines(docs).where("kept"), docs.columns, F.col("cleaned"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts long passages that an earlier document holds; a document of which nothing is left goes."""
    cut = repeats.remove_repeats(docs, PASSAGE_BYTES, whole_characters=True).where("n_removed = 0 or n_removed < n_bytes")
    return _with_text(cut, docs.columns, F.col("kept").cast("string"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their weights."""
    mixed = mixing.mix_sources(docs)
    return mixed.select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text, and whether they decode to exactly that text."""
    ranks = tokens.default_ranks(spark)
    encoded = tokens.encode_texts(docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"),
                                              F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")), ranks, decoded=True)
    return encoded.select(
        "document.doc_id", "document.lang", "document.source", "ids", F.size("ids").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("document.digest")).alias("exact"))


STAGES = [("quality", clean), ("near_duplicates", drop_near_duplicates), ("repeated_passages", cut_repeats), ("source_mix", mix), ("token_ids", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table, with the result of each but the last written to the checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
