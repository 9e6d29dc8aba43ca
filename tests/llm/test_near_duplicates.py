"""Near-duplicate groups against all pairs of shingle sets, and graph components against a plain search."""

from __future__ import annotations

import random
import re

import numpy as np

from eventloom.llm.near_duplicates import REGISTERS, _marks, _similar, near_duplicates
from eventloom.operators.components import components


def groups(nodes, linked):
    """The smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def brute_force(rows, width, percent):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    linked = [(a, b) for a in sets for b in sets
              if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return sets, groups(sets, linked)


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()}
    nodes = {n for pair in links[:-1] for n in pair}
    assert got == groups(nodes, links[:-1])
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [a + b for a in ("ka", "lo", "mé", "nü", "Po") for b in ("ra", "si", "tu", "ve", "x,")]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "one  Two\n"), (7, "É two three"), (8, "é two three")]
    for size in (6, 9, 20, 60, 300):
        for _ in range(3):
            base = prose(size)
            for _ in range(12):
                rows.append((len(rows), " ".join(base)))
                if rng.random() < 0.8:
                    base = list(base)
                    base[rng.randrange(size)] = rng.choice(vocabulary)
    rng.shuffle(rows)
    for width, percent in ((3, 85), (5, 80)):
        sets, root = brute_force(rows, width, percent)
        df = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, component_id int").repartition(3)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(df, width, percent).collect()}
        assert got == {d: (len(sets[d]), root[d], root[d] == d) for d in sets}


def test_copies_among_many_texts_of_the_same_lines(spark):
    rng = random.Random(5)
    lines = [" ".join(f"w{i}x{k}" for k in range(2)) for i in range(200)]
    # Most bands hold unlike texts with smaller ids than those of the copies.
    texts = [rng.sample(range(200), 100) for _ in range(20_000)]
    for _ in range(100):
        base = rng.sample(range(200), 110)
        texts += [base[:100], base[10:]]
    df = spark.createDataFrame([(i, "\n".join(lines[k] for k in t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(df.repartition(4), width=1).where("doc_id >= 20000").collect()}
    assert got == {i: i - i % 2 for i in range(20_000, 20_200)}


def test_large_bands_are_split():
    rng = np.random.default_rng(4)
    registers = rng.integers(0, 1 << 16, (6000, REGISTERS), np.uint16)
    registers[:, :60] = registers[0, :60]
    registers[3000:3200, 90:] = registers[5000:5200, 90:]
    links = _similar(_marks(registers, np.zeros(6000, bool)), 0.62, np.random.default_rng(1))
    assert {tuple(sorted(x)) for x in links.T.tolist()} >= {(i, i + 2000) for i in range(3000, 3200)}
    assert links.shape[1] < 300


def test_empty_table_and_rows_without_id(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    df = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(df).collect()} == {(None, 2, None, True), (1, 2, 1, True), (2, 2, 1, False)}
