"""Byte-level BPE against an independent library, on hand-made texts and on stored ones."""

from __future__ import annotations

import os
import random
import time

import tiktoken
from pyspark.sql import functions as F

from conftest import table_dir
from eventloom.llm import tokens

ODD = [None, "", " ", "  ", "a  b", "a   b \n c\n\n", "  x  y 　z", "it's they'll  I'd", "<|endoftext|> x", "日本語 текст ñandú",
       "x\x1c y\x85 z  w", "tab\t here \r\n", "a" * 5000, "ab" * 700 + " " + "7" * 90, "🙂 👩‍👩‍👧 é ", "!!! ... ?!"]


def library(ranks):
    return tiktoken.Encoding("own", pat_str=tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_bytes_equal_those_of_the_library(spark):
    for name in ("byte_bpe_multi_50k", "byte_bpe_50k"):
        ranks = tokens.read_ranks(spark, f"file://{os.environ['TOKENIZER_DIR']}/{name}.tiktoken")
        rng = random.Random(1)
        mixed = ["".join(rng.choice(" \n\t'sabcéß,.7日  ") for _ in range(60)) for _ in range(300)]
        df = spark.createDataFrame(list(enumerate(ODD + mixed)), "ids int, text string").repartition(3)
        rows = tokens.decode_texts(tokens.encode_texts(df, ranks), ranks).collect()
        known = library(ranks)
        for r in rows:
            text = (ODD + mixed)[r["document"]["ids"]] or ""
            assert r["ids"] == known.encode_ordinary(text), repr(text)
            assert bytes(r["decoded"]) == text.encode()


def test_long_words_take_little_time(spark):
    ranks = tokens.default_ranks(spark)
    rng, known = random.Random(3), library(ranks)
    table = tokens.MergeTable(ranks)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(n)) for n in [300] * 40 + [30_000]]
    assert table.encode([w.encode() for w in words]) == [known.encode_ordinary(w) for w in words]
    started = time.monotonic()
    ids = table.encode(["".join(rng.choice("etaoinshrdlu") for _ in range(1_000_000)).encode()])[0]
    assert time.monotonic() - started < 60 and len(ids) < 700_000


def test_stored_documents(spark):
    ranks = tokens.default_ranks(spark)
    docs = spark.read.parquet(table_dir("odd") + "/documents.parquet").select("doc_id", "text")
    known = library(ranks)
    want = sorted((r["doc_id"], known.encode_ordinary(r["text"] or "")) for r in docs.collect())
    assert sorted((r["document"]["doc_id"], r["ids"]) for r in tokens.encode_texts(docs, ranks).collect()) == want
    both = tokens.encode_texts(docs, ranks, decoded=True).join(docs, F.col("document.doc_id") == F.col("doc_id"))
    assert both.count() >= len(want) and both.where(F.col("decoded").cast("string") != F.coalesce("text", F.lit(""))).count() == 0
    assert tokens.encode_texts(docs.limit(0), ranks).count() == 0
