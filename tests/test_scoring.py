"""TF-IDF and scores against a plain Python computation of the same definitions."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from eventloom.functions.text import strip_boilerplate
from eventloom.operators import scoring
from eventloom.operators.features import fit_vocabulary, with_tfidf
from eventloom.plans import curation, enrichment
from eventloom.sources.tables import read_table
from tests.conftest import table_dir

ROOT = table_dir("sf0.001")


def clean(title, description):
    text = (title or "") + " " + (description or "")
    text = re.sub(r"(?i)(?<![^\W])this is a virtual event[^\n]*", " ", text)
    text = re.sub(r"(?is)(?<![^\W])(?:for more information contact|visit our website|register online here)(?![^\W]).*$",
                  " ", text)
    for phrase in ("room", "limited", "will be", "1st"):
        text = re.sub(r"(?<![^\W])" + re.escape(phrase) + r"(?![^\W])", " ", text)
    return " ".join(text.split())


def terms(text):
    folded = "".join(c for c in unicodedata.normalize("NFKD", text.lower()) if not unicodedata.combining(c))
    toks = re.findall(r"[^\W]{2,}", folded)
    return toks + [a + " " + b for a, b in zip(toks, toks[1:])]


def test_clean_text_matches_python(spark):
    got = {r["row_id"]: r["clean_text"] for r in
           __import__("eventloom.plans.events", fromlist=["x"]).strip_boilerplate(spark, ROOT).collect()}
    rows = read_table(spark, ROOT, "raw_events").select("row_id", "title", "description").collect()
    assert {r["row_id"]: clean(r["title"], r["description"]) for r in rows} == got


def test_tfidf_matches_python(spark):
    model = scoring.load_model(read_table(spark, ROOT, "model_terms"))
    idf = dict(zip(model.terms, model.idfs))
    got = {}
    for r in enrichment.tfidf_transform(spark, ROOT).collect():
        got.setdefault(r["row_id"], {})[r["term"]] = r["weight"]
    rows = read_table(spark, ROOT, "raw_events").select("row_id", "title", "description").collect()
    for r in rows:
        counts = {}
        for t in terms(clean(r["title"], r["description"])):
            if t in idf:
                counts[t] = counts.get(t, 0) + 1
        raw = {t: (1 + math.log(n)) * idf[t] for t, n in counts.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        expect = {t: v / norm for t, v in raw.items()}
        mine = got.get(r["row_id"], {})
        assert mine.keys() == expect.keys(), r["row_id"]
        assert all(abs(mine[t] - expect[t]) < 1e-9 for t in expect)


def test_score_is_weights_times_features_plus_intercept(spark):
    model = scoring.load_model(read_table(spark, ROOT, "model_terms"))
    coef = dict(zip(model.terms, model.term_weights))
    text_part = {}
    for r in enrichment.tfidf_transform(spark, ROOT).collect():
        text_part[r["row_id"]] = text_part.get(r["row_id"], 0.0) + r["weight"] * coef[r["term"]]
    feats = {r["row_id"]: r for r in enrichment.build_features(spark, ROOT).collect()}
    for r in enrichment.score_events(spark, ROOT).collect():
        f = feats[r["row_id"]]
        num = sum((f[c] / (s if s else 1.0)) * w for c, (s, w) in model.numeric.items())
        assert abs(r["decision_score"] - (text_part.get(r["row_id"], 0.0) + num + model.intercept)) < 1e-9


def test_flagship_rows_are_selected_scored_rows(spark):
    out = curation.curate_events(spark, ROOT)
    scores = {r["row_id"]: r["decision_score"] for r in enrichment.score_events(spark, ROOT).collect()}
    rows = out.collect()
    assert rows and all(abs(scores[r["row_id"]] - r["decision_score"]) < 1e-12 for r in rows)
    assert all(r["decision_score"] >= -0.25 for r in rows)
    funnel = curation.run_funnel(spark, ROOT)
    assert funnel.agg(F.sum("selected")).first()[0] == len(rows)
    digest = curation.review_digest(spark, ROOT)
    assert digest.count() == len(rows)


def test_scores_with_a_million_terms_equal_the_projection(spark):
    """The saved model with a million unused terms more."""
    stored = read_table(spark, ROOT, "model_terms")
    more = spark.range(1_000_000).select(F.lit(scoring.DEFAULT_VERSION).alias("model_version"), F.lit("term").alias("kind"),
                                         F.concat(F.lit("unused"), "id").alias("feature"), F.lit(2.0).alias("idf"), F.lit(5.0).alias("weight"))
    events = read_table(spark, ROOT, "raw_events")
    found = {r["row_id"]: r["decision_score"] for r in scoring.score_by_terms(events, stored.unionByName(more, allowMissingColumns=True)).collect()}
    want = {r["row_id"]: r["decision_score"] for r in scoring.score_events(events, scoring.load_model(stored)).collect()}
    assert found.keys() == want.keys() and all(abs(found[i] - want[i]) < 1e-9 for i in want)


def test_top_terms_and_feature_space_follow_the_weights(spark):
    weights = {}
    for r in enrichment.tfidf_transform(spark, ROOT).collect():
        weights.setdefault(r["row_id"], []).append((-r["weight"], r["term"]))
    top = {}
    for r in enrichment.top_terms_per_document(spark, ROOT, n=3).collect():
        top.setdefault(r["row_id"], {})[r["rank"]] = (-r["weight"], r["term"])
    assert {i: [t for _, t in sorted(v.items())] for i, v in top.items()} == {i: sorted(v)[:3] for i, v in weights.items()}
    df = {}
    for found in weights.values():
        for _, t in found:
            df[t] = df.get(t, 0) + 1
    stats = enrichment.feature_space_stats(spark, ROOT).orderBy("rank").collect()
    assert [(r["term"], r["df"]) for r in stats] == sorted(df.items(), key=lambda x: (-x[1], x[0]))[:25]
    assert {r["nnz"] for r in stats} == {sum(df.values())}
    assert {r["n_terms"] for r in stats} == {len(scoring.load_model(read_table(spark, ROOT, "model_terms")).terms)}


def test_digest_reads_scored_events_from_one_copy(spark):
    plan = curation.review_digest(spark, ROOT)._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" in plan and "parquet" not in plan


def test_boilerplate_goes_between_neighbours_and_in_any_script(spark):
    rows = [("room room room", "limited seats"), ("\u00c9room room", "THIS is a Virtual Event today\nbring x"), ("A", "fun. Visit our WEBSITE\nnow")]
    df = spark.createDataFrame(rows, "title string, description string")
    found = [r[0] for r in df.select(strip_boilerplate("title", "description")).collect()]
    assert found == ["seats", "\u00c9room bring x", "A fun."]


def test_terms_are_weighed_without_a_list_of_tokens(spark):
    df = with_tfidf(spark.createDataFrame([("a Caf\u00e9\u2014bar x bar",), (None,), ("\u00e9 bar",)], "text string"), "text", ["bar", "cafe bar", "bar bar"], [1.0] * 3, [1.0] * 3)
    assert [r["tfidf_ids"] for r in df.collect()] == [[0, 1, 2], [], [0]]
    assert "regexp_extract_all" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_vocabulary_counts_documents_without_a_row_per_term(spark):
    texts = ["Caf\u00e9 bar\u2014bar x bar", "cafe BAR", None, "", "x y", "bar", "\u6771\u4eac bar", "\u6771\u4eac"]
    found = fit_vocabulary(spark.createDataFrame([(t,) for t in texts], "text string"), "text", min_df=1)
    counts = Counter(t for text in texts for t in set(terms(text or "")))
    assert {r["term"]: r["df"] for r in found.collect()} == counts
    assert all(abs(r["idf"] - math.log(9 / (1 + r["df"])) - 1) < 1e-12 for r in found.collect())
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_weights_are_the_same_with_a_joined_vocabulary(spark, monkeypatch):
    """Also for events whose id repeats, whose terms count together."""
    events = read_table(spark, ROOT, "raw_events").limit(200)
    events = events.unionByName(events.limit(20))
    known = scoring.vocabulary(read_table(spark, ROOT, "model_terms"))
    weights = lambda df: {(r["row_id"], r["term"]): r["weight"] for r in df.collect()}
    carried = scoring.long_tfidf(events, known)
    assert "Join" not in carried._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(scoring, "MAX_VOCABULARY", 10)
    joined = scoring.long_tfidf(events, known)
    assert "Join" in joined._jdf.queryExecution().optimizedPlan().toString()
    found, want = weights(carried), weights(joined)
    assert found.keys() == want.keys() and all(abs(found[k] - want[k]) < 1e-9 for k in want)
