"""Scoring events with a saved linear model and applying the decision policy.

A saved model is a small table (``model_terms``): one row per vocabulary term
(idf and weight), per numeric feature (scale and weight), the intercept and
the policy values (threshold, margin, min_confidence).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.operators.features import (
    MAX_VOCABULARY,
    NUMERIC_FEATURES,
    build_features,
    known_terms,
    with_terms,
    with_tfidf,
)
from eventloom.functions.text import spaced_words, without_boilerplate
from eventloom.sources.tables import collect_bounded, deal

DEFAULT_VERSION = "v2026_05"
DEFAULT_POLICY = {"threshold": 0.0, "margin": 0.35, "min_confidence": 0.75}


@dataclass
class LinearModel:
    version: str
    terms: list[str] = field(default_factory=list)
    idfs: list[float] = field(default_factory=list)
    term_weights: list[float] = field(default_factory=list)
    numeric: dict[str, tuple[float | None, float]] = field(default_factory=dict)
    intercept: float = 0.0
    policy: dict[str, float] = field(default_factory=lambda: dict(DEFAULT_POLICY))

    def vocabulary(self, spark) -> DataFrame:
        return spark.createDataFrame(list(zip(self.terms, self.idfs, self.term_weights)),
                                     "term string, idf double, weight double")


def load_model(model_terms: DataFrame, version: str = DEFAULT_VERSION) -> LinearModel:
    """Collect one model version (a bounded artifact) to build scoring expressions."""
    rows = collect_bounded(model_terms.filter(F.col("model_version") == version).dropDuplicates(),
                           MAX_VOCABULARY + 100, f"model {version}")
    if not rows:
        raise ValueError(f"model version {version} not found")
    m = LinearModel(version)
    for r in sorted(rows, key=lambda r: (r["kind"], r["feature"])):
        kind, feat = r["kind"], r["feature"]
        if kind == "term":
            m.terms.append(feat)
            m.idfs.append(float(r["idf"]) if r["idf"] is not None else 1.0)
            m.term_weights.append(float(r["weight"]))
        elif kind == "numeric":
            m.numeric[feat] = (r["scale"], float(r["weight"]))
        elif kind == "intercept":
            m.intercept = float(r["weight"])
        elif kind == "policy":
            m.policy[feat] = float(r["weight"])
    return m


def numeric_score(model: LinearModel) -> Column:
    """Sum of (value / scale) * weight over the numeric features (scale 0 or NULL: unscaled)."""
    total = F.lit(0.0)
    for name in NUMERIC_FEATURES:
        if name not in model.numeric:
            continue
        scale, w = model.numeric[name]
        value = F.col(name).cast("double")
        if scale is not None and scale != 0:
            value = value / F.lit(float(scale))
        total = total + value * F.lit(w)
    return total


def score_events(events: DataFrame, model: LinearModel, keep_features: bool = False) -> DataFrame:
    """Adds ``decision_score`` = w . x + b; rows without a known term are still scored.

    TF-IDF is computed on each row against the model's bounded vocabulary, so
    scoring is a projection: no shuffle and no join back to the events.
    """
    df = with_tfidf(build_features(events), without_boilerplate("title", "description"), model.terms, model.idfs, model.term_weights, prefix="_tf")
    df = df.withColumn("decision_score", F.col("_tf_dot") + numeric_score(model) + F.lit(model.intercept))
    df = df.drop("_tf_ids", "_tf_weights", "_tf_dot")
    return df if keep_features else df.drop("text", *NUMERIC_FEATURES)


def confidence_col(score: str | Column = "decision_score") -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return 1.0 / (1.0 + F.exp(-F.abs(s)))


def policy_cols(score: Column, threshold: Column, margin: Column, min_conf: Column) -> dict[str, Column]:
    conf = confidence_col(score)
    return {
        "predicted": F.when(score >= threshold, F.lit(1)).otherwise(F.lit(0)),
        "confidence": conf,
        "needs_review": (conf < min_conf) | (F.abs(score - threshold) < margin),
    }


def apply_decision_policy(scored: DataFrame, model: LinearModel | None = None,
                          threshold: float | None = None) -> DataFrame:
    """Adds ``predicted``, ``confidence`` and ``needs_review``.

    The threshold is the override when given, else the model's policy, else 0.
    """
    pol = dict(DEFAULT_POLICY)
    if model is not None:
        pol.update(model.policy)
    t = threshold if threshold is not None else pol["threshold"]
    for name, c in policy_cols(F.col("decision_score"), F.lit(t), F.lit(pol["margin"]),
                               F.lit(pol["min_confidence"])).items():
        scored = scored.withColumn(name, c)
    return scored


def policy_table(model_terms: DataFrame) -> DataFrame:
    """One row per model version: threshold, margin, min_confidence (defaults filled)."""
    pol = (model_terms.filter(F.col("kind") == "policy")
           .groupBy("model_version")
           .pivot("feature", ["threshold", "margin", "min_confidence"])
           .agg(F.first("weight")))
    versions = model_terms.select("model_version").distinct()
    return (versions.join(pol, "model_version", "left")
            .select("model_version",
                    F.coalesce("threshold", F.lit(DEFAULT_POLICY["threshold"])).alias("threshold"),
                    F.coalesce("margin", F.lit(DEFAULT_POLICY["margin"])).alias("margin"),
                    F.coalesce("min_confidence", F.lit(DEFAULT_POLICY["min_confidence"])).alias("min_confidence")))


def apply_version_policy(scores: DataFrame, model_terms: DataFrame, threshold: float | None = None) -> DataFrame:
    """Policy per row from its own ``model_version`` (a broadcast one-row-per-version table)."""
    pol = policy_table(model_terms)
    df = scores.join(F.broadcast(pol), "model_version", "left")
    t = F.lit(threshold) if threshold is not None else F.coalesce("threshold", F.lit(0.0))
    for name, c in policy_cols(F.col("decision_score"), t,
                               F.coalesce("margin", F.lit(DEFAULT_POLICY["margin"])),
                               F.coalesce("min_confidence", F.lit(DEFAULT_POLICY["min_confidence"]))).items():
        df = df.withColumn(name, c)
    return df.withColumn("threshold", t)


def vocabulary(model_terms: DataFrame, version: str = DEFAULT_VERSION) -> DataFrame:
    """``(term, idf, coef)`` of one model version, as a table of any size."""
    chosen = model_terms.where((F.col("model_version") == version) & (F.col("kind") == "term"))
    return chosen.select(F.col("feature").alias("term"), F.coalesce("idf", F.lit(1.0)).alias("idf"), F.col("weight").alias("coef")).distinct()


def _known_terms(events: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """``(key, term, coef, raw)`` for each event and known term, ``raw`` before normalization.

    A vocabulary that fits in the plan travels to the events, so only known terms become
    rows; terms meet a larger one in a join.  All terms of an event stay in the partition
    that the event is dealt to, so the sums behind need no further shuffle.
    """
    texts = deal(events.select(key, "title", "description"), key).select(key, without_boilerplate("title", "description").alias("text"))
    rows = known.where("term is not null").limit(MAX_VOCABULARY + 1).collect()
    if len({r["term"] for r in rows}) == len(rows) <= MAX_VOCABULARY:
        # A plain inline would filter out events without terms first, and so search all texts twice.
        terms = texts.select(key, F.inline_outer(known_terms([r["term"] for r in rows], [r["idf"] for r in rows], [r["coef"] for r in rows])(spaced_words("text"))))
        counted = terms.where("term is not null").groupBy(key, "term", "idf", "coef").agg(F.sum("n").alias("n"))
    else:
        # For the same reason no plain explode.
        terms = with_terms(texts, "text", "_terms").select(key, F.explode_outer("_terms").alias("term"))
        counted = terms.join(known, "term").groupBy(key, "term", "idf", "coef").agg(F.count("*").alias("n"))
    return counted.select(key, "term", "coef", ((1 + F.log(F.col("n").cast("double"))) * F.col("idf")).alias("raw"))


def long_tfidf(events: DataFrame, known: DataFrame, key: str = "row_id") -> DataFrame:
    """(key, term, weight) rows for each event and term of a ``vocabulary`` table."""
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return _known_terms(events, known, key).select(key, "term", (F.col("raw") / norm).alias("weight"))


def score_by_terms(events: DataFrame, model_terms: DataFrame, version: str = DEFAULT_VERSION, key: str = "row_id") -> DataFrame:
    """``(key, decision_score)`` for a model whose vocabulary may have any size.

    Terms meet their weights in a join.  ``score_events`` gives the same scores as
    a projection, which a stream needs, for vocabularies that fit in the plan.
    """
    model = load_model(model_terms.where("kind <> 'term'"), version)
    raw, coef = F.col("raw"), F.col("coef")
    texts = (_known_terms(events, vocabulary(model_terms, version), key).groupBy(key)
             .agg((F.sum(raw * coef) / F.sqrt(F.sum(raw * raw))).alias("_text")))
    numbers = build_features(deal(events, key)).select(key, numeric_score(model).alias("_numbers"))
    return numbers.join(texts, key, "left").select(
        key, (F.coalesce("_text", F.lit(0.0)) + F.col("_numbers") + F.lit(model.intercept)).alias("decision_score"))


def sigmoid(x: float) -> float:
    return 1.0 / (1.0 + math.exp(-abs(x)))
