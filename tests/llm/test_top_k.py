"""Top-k results against scores of all pairs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from eventloom.llm import top_k


def brute_force(rows, k):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in usable:
        if q % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in usable if i != q and len(a) == len(b))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_results_equal_those_of_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    vector = lambda n: [rng.uniform(-1, 1) for _ in range(n)]
    rows = [(i, vector(13)) for i in range(1200)] + [(2000 + i, [0.5] * 13) for i in range(300)] + [(5000, vector(3)), (5001, vector(3)), (5050, [])]
    rows += [(6000, None), (6050, [0.5, None] + vector(11)), (6100, [math.nan] + vector(12)), (6150, [math.inf] + vector(12)), (None, vector(13))]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, rank int").repartition(5)
    for block in (4096, 16):
        monkeypatch.setattr(top_k, "QUERY_BLOCK", block)
        assert sorted(tuple(r) for r in top_k.top_k(df, F.col("vec_id") % 50 == 0).collect()) == brute_force(rows, 5)


def test_large_components_are_scored_exactly(spark):
    rng = random.Random(9)
    size = lambda: 10.0 ** rng.choice([0, 0, 0, 3, 5.6, 6, 7])
    rows = [(i, [rng.uniform(-1, 1) * size() for _ in range(9)]) for i in range(400)] + [(1000, [300_000.0] * 9), (1001, [300_000.0] * 8 + [299_999.99])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    assert sorted(tuple(r) for r in top_k.top_k(df, F.col("vec_id") % 50 == 0).collect()) == brute_force(rows, 5)
    huge = spark.createDataFrame([(0, [1e300, 0.0]), (1, [1.0, 1.0]), (2, [-1e300, 5.0]), (3, [0.0, 7.0])], "vec_id long, embedding array<double>")
    assert [tuple(r)[2:] for r in top_k.top_k(huge, F.col("vec_id") == 0).orderBy("rank").collect()] == [(1, 2**63 - 1), (3, 0), (2, -(2**63))]


def test_empty_table(spark):
    assert top_k.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
