"""Clusters against a plain search for the nearest centroid."""

from __future__ import annotations

import hashlib
import math
import random

from eventloom.llm import clusters


def brute_force(rows, k=16, rounds=3, length=6):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    centers = [v for _, v in sorted(((sha(f"1:{i}"), v) for i, v in kept if i is not None))[:k]]
    apart = lambda v: [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centers]
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(min(enumerate(apart(v)), key=lambda x: (x[1], x[0]))[0], []).append(v)
        centers = [[sum(x) // len(members[c]) for x in zip(*members[c], strict=True)] if c in members else old for c, old in enumerate(centers)]
    found = [(i, *min(enumerate(apart(v)), key=lambda x: (x[1], x[0]))) for i, v in kept]
    total = lambda c: sum(d for _, b, d in found if c in (b, None))
    return sorted(((i, c, d, total(c), total(None), sha(",".join(map(str, centers[c])))) for i, c, d in found), key=str)


def test_clusters_equal_those_of_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(clusters, "CHUNK_ROWS", 100)
    rng = random.Random(9)
    vector = lambda: [rng.choice((-0.7, 0.1, 0.5)) + rng.randint(0, 3) / 64 for _ in range(6)]
    rows = [(i, vector()) for i in range(900)] + [(1000 + i, [0.25] * 6) for i in range(400)] + [(7, vector()), (7, [0.25] * 6), (None, vector())]
    rows += [(2000, None), (2001, [0.5, None] + [0.1] * 4), (2002, [math.nan] * 6), (2003, [math.inf] + [0.0] * 5), (2004, [0.5] * 5), (2005, [])]
    for more in ([], [(3000, [3e5, -4e6, 0.0, 1.0, 2.0, 3.0]), (3001, [2.0 ** 30] * 5 + [0.0])]):
        df = spark.createDataFrame([(i, v, 1) for i, v in rows + more], "vec_id long, embedding array<double>, cluster int").repartition(3)
        found = [(*r[:3], *r[3:]) for r in clusters.cluster_vectors(df, length=6).collect()]
        cut = lambda r: tuple(min(x, clusters.LARGEST) if isinstance(x, int) else x for x in r)
        assert sorted(map(tuple, found), key=str) == [cut(r) for r in brute_force(rows + more)]


def test_few_vectors_and_enormous_components(spark):
    schema = "vec_id long, embedding array<double>"
    assert clusters.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    found = clusters.cluster_vectors(spark.createDataFrame([(1, [1e300, -1e300]), (2, [0.0, 0.0])], schema), k=1, length=2).collect()
    assert {r["cluster"] for r in found} == {0} and clusters.LARGEST in {r["distance"] for r in found}
