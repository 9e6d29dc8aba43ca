"""Shards are balanced, complete and without gaps, also when one text fills most of the table."""

from __future__ import annotations

import zlib
from collections import Counter

from eventloom.llm.sharding import shard_documents


def test_shards_are_balanced_and_slots_have_no_gaps(spark):
    texts = [f"text {i} " * (i % 37 + 1) for i in range(6000)] + ["the same text again and again"] * 4000 + [None, "", "é"]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, shard int").repartition(4)
    rows = shard_documents(df, 8).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    bytes_, count = Counter(), Counter()
    for r in rows:
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 16, zlib.crc32(raw))
        bytes_[r["shard"]] += r["size"]
        count[r["shard"]] += 1
    assert set(count) == set(range(8))
    assert max(bytes_.values()) < 1.02 * min(bytes_.values()) and max(count.values()) < 1.05 * min(count.values())
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, i) for s in range(8) for i in range(count[s])]


def test_empty_table_and_repeated_rows(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = shard_documents(spark.createDataFrame([(1, "a")] * 5 + [(None, None)] * 2, "doc_id long, text string"), 2).collect()
    assert len(rows) == 7 and len({(r["shard"], r["slot"]) for r in rows}) == 7
