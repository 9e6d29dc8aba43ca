"""Formatted windows hold every turn once, stay within their budget and mask what they repeat."""

from __future__ import annotations

import random
from collections import defaultdict

from eventloom.llm import chat

# Made-up turns whose texts hold markers of the template and its escapes.
TRICKY = ["<|im_end|>", "\\", "\\<|", "<\\|im_sep|>", "a<", "|im_start|>", "\\\\<|im_end|>\\", "</s>[INST] ok [/INST]", "", None, "two\nlines"]


def test_windows(spark):
    rng = random.Random(9)
    text = lambda: rng.choice(TRICKY) if rng.random() < 0.3 else "word " * rng.randint(1, 60)
    rows = []
    for conv in range(60):
        if conv % 3 == 0:
            rows.append((conv, 0, "system", "be brief"))
        rows += [(conv, i + 1, ("user", "assistant", None)[i % 2 if rng.random() < 0.95 else 2], text()) for i in range(rng.randint(0, 60))]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, window int").repartition(4)
    windows = defaultdict(list)
    for r in chat.format_windows(df, budget=200, history=40).withColumn("turns", chat.parse(chat.F.col("formatted"))).orderBy("conv_id", "window").collect():
        windows[r["conv_id"]].append(r)
    source = defaultdict(list)
    for conv, turn, role, content in sorted(rows, key=lambda r: r[:2]):
        source[conv].append((role or "", content or ""))
    assert set(windows) == set(source)
    size = lambda t: len(t[1].split()) + chat.TURN_OVERHEAD
    plain = lambda s: s.replace("\\\\", "\0").replace("\\", "").replace("\0", "\\")
    for conv, turns in source.items():
        read, loss = [], []
        for n, w in enumerate(windows[conv]):
            found = [tuple(t) for t in w["turns"]]
            assert w["window"] == n and (n == 0 or w["n_repeated"] >= (turns[0][0] == "system"))
            assert sum(map(size, found)) <= 200
            if n and turns[0][0] == "system":
                assert found[0] == turns[0] and found[1:w["n_repeated"]] == read[len(read) - w["n_repeated"] + 1:]
            read += found[w["n_repeated"]:]
            loss += [plain(w["formatted"][s["start"]:s["start"] + s["length"]]) for s in w["loss"]]
        assert read == turns
        assert loss == [t for r, t in turns if r == "assistant"]


def test_digests_of_an_empty_table(spark):
    assert chat.read_back(chat.format_windows(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
