"""Targets against a plain search for the common level, and what the mix takes of them."""

from __future__ import annotations

import math
import random
import struct
from collections import Counter

import pytest
import xxhash

from eventloom.llm.mixing import mix_sources


def targets(sizes, most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        level = left / max(1, sum(weight[s] for s in names if s not in capped))
        over = {s for s in names if s not in capped and level * weight[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in capped else level * weight[s] for s in names}
        capped |= over


def sample(docs, target, seed=17):
    """Copies of each document ``{id: size}`` of one source, by going down the order of the odds."""
    whole = int(target // sum(docs.values()))
    left = target - whole * sum(docs.values())
    tasted = sum(math.sqrt(n) * n for n in docs.values())

    def rank(i):
        first = xxhash.xxh64_intdigest(struct.pack("<q", i), seed=42)
        chance = (xxhash.xxh64_intdigest(struct.pack("<i", seed), seed=first) % (1 << 52) + 0.5) / (1 << 52)
        odds = min(max(left / tasted * math.sqrt(docs[i]), 1e-9), 1 - 1e-9)
        return chance / (1 - chance) / (odds / (1 - odds))

    copies = dict.fromkeys(docs, whole)
    for i in sorted(docs, key=rank):
        if docs[i] <= left:
            copies[i] += 1
            left -= docs[i]
    rest = [(abs(left - n), rank(i), i) for i, n in docs.items() if copies[i] == whole and abs(left - n) < left]
    if rest:
        copies[min(rest)[2]] += 1
    return copies


@pytest.mark.parametrize("equal", [6, 8])
def test_equal_sources_share_all_words(spark, equal):
    rows = [(100 * s + i, "word " * 100, f"source {s}") for s in range(equal) for i in range(10)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    want = targets({f"source {s}": 1000 for s in range(equal)})
    assert all(abs(r["target"] - want[r["document"]["source"]]) < 1e-6 for r in found)
    assert abs(sum(r["target"] for r in found) / 10 - 1000 * equal) < 1e-6


def test_random_tables_against_a_plain_search(spark):
    rng = random.Random(3)
    for _ in range(3):
        sizes = {s: {1000 * k + i: rng.choice((1, 5, 40, 41, 300)) for i in range(rng.choice((1, 1, 20, 60)))} for k, s in enumerate("abcdefghij")}
        rows = [(i, "word " * n, s) for s, docs in sizes.items() for i, n in docs.items()]
        found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
        want = targets({s: sum(docs.values()) for s, docs in sizes.items()})
        assert all(abs(r["target"] - want[r["document"]["source"]]) < 1e-6 for r in found)
        copies = {i: n for s, docs in sizes.items() for i, n in sample(docs, want[s]).items()}
        assert {r["document"]["doc_id"]: r["copies"] for r in found} == copies


def test_sources_reach_their_targets(spark):
    rng = random.Random(8)
    rows = []
    for source, n in (("b", 3000), ("a", 200), ("Z", 40), (None, 90), ("é", 300), ("empty", 2), ("tiny", 5)):
        rows += [(len(rows) + i, None if source == "empty" else "word " * rng.randint(1, 200), source, 1.0 if i % 2 else 9.0) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, target double").repartition(4)
    found = mix_sources(df).collect()
    assert len(found) == len(rows)
    sizes, taken = Counter({r[2]: 0 for r in rows}), Counter()
    for r in found:
        assert 0 <= r["copies"] <= 3
        sizes[r["document"]["source"]] += r["size"]
        taken[r["document"]["source"]] += r["size"] * r["copies"]
    want = targets(sizes)
    for r in found:
        s = r["document"]["source"]
        assert r["source_size"] == sizes[s] and abs(r["target"] - want[s]) < 1e-6 * sum(sizes.values())
    assert all(abs(taken[s] - want[s]) <= 10 for s in want)
    copies = lambda rows: sorted((r["document"]["doc_id"], r["copies"]) for r in rows)
    assert copies(mix_sources(df.repartition(7)).collect()) == copies(found)
    preferred = [r for r in mix_sources(df, preference="target").collect() if r["document"]["source"] == "b"]
    mean = lambda t: sum(r["copies"] for r in preferred if r["document"]["target"] == t)
    assert mean(9.0) > 2 * mean(1.0)


def test_long_documents_leave_room_for_others(spark):
    sizes = {s: [5000] + [10] * (400 + i) for i, s in enumerate("abcdefgh")}
    rows = [(1000 * ord(s) + i, "word " * n, s) for s in sizes for i, n in enumerate(sizes[s])]
    missing = {}
    for r in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1,), share=0.4).collect():
        source = r["document"]["source"]
        missing[source] = missing.get(source, r["target"]) - r["size"] * r["copies"]
    assert len(missing) == len(sizes) and all(abs(x) <= 5 for x in missing.values())


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    assert mix_sources(spark.createDataFrame([(None, "a b", "x"), (None, "a b", "x"), (1, None, None)], schema)).count() == 3
