"""Tags found by joining words with rule terms, against plain searches."""

from __future__ import annotations

import random
import re

from eventloom.operators import enrich
from eventloom.operators.tags import match_tags, with_tags
from eventloom.sources.tables import read_table
from tests.conftest import table_dir


def test_ten_thousand_rules_equal_a_plain_search(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcé1_") for _ in range(rng.randint(1, 3)))
    phrase = lambda: rng.choice([" ", "-", "  "]).join(word() for _ in range(rng.randint(1, 3)))
    rules = [(i, f"t{i}", [phrase() for _ in range(rng.randint(0, 3))]) for i in range(10_000)]
    rules += [(10_000, "again", ["ha ha", "ha"]), (10_001, "marks", ["$5", "c++", "", "+", "(a"]), (10_002, "none", None)]
    texts = ["ha ha ha ha", "ha ha ha", "$5 c++ (a) $55 c+++", "", None, "a\nb a", "é"] + [" ".join(phrase() for _ in range(12)) for _ in range(60)]

    patterns = [(o, name, [re.compile(rf"(?<!\w){re.escape(t)}(?!\w)") for t in terms or [] if t]) for o, name, terms in rules]
    def find(text):
        scores = [(-sum(len(p.findall(text or "")) for p in found), o, name) for o, name, found in patterns]
        return [name for score, _, name in sorted(scores)[:5] if score < 0]

    table = spark.createDataFrame([("tag", o, n, t and [(x, 1) for x in t]) for o, n, t in rules],
                                  "rule_set string, ordinal int, name string, terms array<struct<term string, weight int>>")
    events = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)],
                                   "row_id long, title string, description string, location string, category array<string>")
    found = {r["row_id"]: r["tag_list"] for r in match_tags(events, table).collect()}
    assert {i: found.get(i, []) for i in range(len(texts))} == {i: find(t) for i, t in enumerate(texts)}
    assert {r["tags"] for r in with_tags(events, table.limit(0)).collect()} == {""}


def test_join_and_projection_agree_on_stored_events(spark):
    for folder in ("odd", "sf0.001"):
        raw, rules = (read_table(spark, table_dir(folder), name) for name in ("raw_events", "keyword_rules"))
        rows = lambda df: sorted(map(tuple, df.select("row_id", "tags").collect()))
        assert rows(with_tags(raw, rules)) == rows(enrich.infer_tags(raw, rules))


def test_few_rules_are_matched_without_moving_events(spark):
    events = spark.createDataFrame([(1, "Ha ha ha", "r&b, live music", None, None), (2, None, None, None, None)], "row_id long, title string, description string, location string, category array<string>")
    rules = spark.createDataFrame([("tag", 1, "laugh", [("ha ha", 1)]), ("tag", 2, "music", [("r&b", 1), ("music", 1)])],
                                  "rule_set string, ordinal int, name string, terms array<struct<term: string, weight: int>>")
    tagged = with_tags(events, rules)
    assert {r["row_id"]: r["tags"] for r in tagged.collect()} == {1: "music,laugh", 2: ""}
    assert "Exchange" not in tagged._jdf.queryExecution().executedPlan().toString()
