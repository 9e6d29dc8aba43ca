"""Passages removed because a smaller document holds them, against a direct search of every window."""

from __future__ import annotations

import random

from eventloom.llm import repeats


def brute_force(rows, length):
    holders = {}
    for doc, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - length + 1):
            w = raw[i:i + length]
            holders[w] = min(doc, holders.get(w, doc))
    out = {}
    for doc, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            if holders[raw[i:i + length]] < doc:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone, strict=True) if not g))
    return out


def test_every_repeated_window_goes(spark):
    rng = random.Random(5)
    words = ["lorem", "été", "dolor", "sit", "amet", "größe", "ad", "minim", "veniam", "quis"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(n))
    passage, longer = prose(12), prose(400)
    rows = [(3, passage), (1, prose(30) + passage + prose(5)), (7, longer), (4, longer), (9, longer[:700] + "x" + longer[701:]),
            (2, None), (5, ""), (6, "ab " * 60), (8, "ab " * 25), (10, "short"), (11, prose(3) + passage[3:60] + passage[:55]),
            (12, "é" * 40), (13, "é" * 30)]
    rows += [(20 + i, prose(4) + passage) for i in range(40)]
    df = spark.createDataFrame([(d, t, d % 3, "x") for d, t in rows], "doc_id long, text string, bucket int, kept string")
    got = {r["document"]["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in repeats.remove_repeats(df.repartition(5)).collect()}
    assert got == brute_force(rows, 50)
    for r in repeats.remove_repeats(df, whole_characters=True).collect():
        bytes(r["kept"]).decode()


def test_empty_table_and_rows_without_id(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(df).count() == 0
    text = "a passage of well over fifty bytes that stands in both rows of this table"
    df = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    got = sorted((r["document"]["doc_id"] or -1, r["n_removed"]) for r in repeats.remove_repeats(df).collect())
    assert got == [(-1, 0), (1, 0), (1, 0), (2, len(text))]
