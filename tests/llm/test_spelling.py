"""Near words, forms and roots against a search over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from eventloom.llm import spelling


def edits(word, letters):
    cuts = range(len(word) + 1)
    return ({word[:i] + word[i + 1:] for i in cuts[:-1]} | {word[:i] + c + word[i:] for i in cuts for c in letters}
            | {word[:i] + c + word[i + 1:] for i in cuts[:-1] for c in letters}) - {word}


def brute_force(n):
    letters = sorted({c for w in n for c in w})
    near = {w: [x for x in edits(w, letters) if x in n] for w in n}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(out)


@pytest.mark.parametrize(("block", "bucket"), [(1 << 16, 50_000), (16, 40)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block, bucket):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "BUCKET_WORDS", bucket)
    rng = random.Random(5)
    n = {}
    for letters, size, count in (("abcé", 7, 1200), ("aq", 9, 300), ("etaoinshrdluñÿ", 8, 500)):
        for _ in range(count):
            word = "".join(rng.choice(letters) for _ in range(size + rng.randint(-1, 1)))
            n[word] = 10 ** rng.randint(0, 6) * rng.randint(1, 9)
    n |= {"x" * 3000: 5, "x" * 2999: 70, "x" * 2998 + "y": 700}
    df = spark.createDataFrame([(w, c, "extra") for w, c in n.items()] + [(None, 3, None)], "word string, n long, form string")
    assert sorted((tuple(r) for r in spelling.group_spellings(df.repartition(5)).collect()), key=lambda r: r[0]) == brute_force(n)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Wonderful WONDERFUL, wonder-ful Écoles écoles", None, "", "wonderful " * 5000, "écolesÉ abcdefg1abcdefg", "wonderful"]
    found = spelling.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), least=1)
    want = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) if len(w) >= 7)
    assert {r["word"]: r["n"] for r in found.collect()} == want


def test_empty_table(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0
