"""Jobs over scored evaluation rows (``event_scores``) and saved model weights.

Decision policies come from each model version's policy rows (a table with
one row per version, broadcast).  Threshold metrics are computed from counts
per distinct score and running sums over them (``cumulative.running_sums``),
never by rescanning the rows once per threshold; scores that differ at all are
different thresholds, and distances to a margin are exact decimals.  Top-n lists are windows partitioned by
version and kind with a row limit, which Spark plans as group-limited windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.functions import sqltext as Q
from eventloom.functions.text import is_blank
from eventloom.operators.cumulative import exact, running_sums
from eventloom.operators.ordering import with_positions
from eventloom.operators.scoring import confidence_col, policy_table
from eventloom.sources.tables import read_table

BUCKET = 0.001  # width of the running-sum buckets in score units
STOP_WORDS = ("the", "and", "for", "with", "from", "your", "this", "that", "you", "our", "are", "at", "in",
              "on", "to", "of", "a")


def scores_with_policy(spark: SparkSession, root: str, threshold: float | None = None) -> DataFrame:
    """event_scores rows with their version's threshold, margin and min_confidence,
    ``predicted``, ``confidence`` and ``needs_review``."""
    pol = policy_table(read_table(spark, root, "model_terms"))
    df = read_table(spark, root, "event_scores").join(F.broadcast(pol), "model_version", "left")
    t = F.lit(threshold) if threshold is not None else F.coalesce("threshold", F.lit(0.0))
    df = df.withColumn("threshold", t)
    conf = confidence_col("decision_score")
    return (df.withColumn("predicted", F.when(F.col("decision_score") >= F.col("threshold"), 1).otherwise(0))
            .withColumn("confidence", conf)
            .withColumn("needs_review", (conf < F.col("min_confidence"))
                        | (F.abs(F.col("decision_score") - F.col("threshold")) < F.col("margin"))))


def evaluated(df: DataFrame) -> DataFrame:
    """Rows with a label in the evaluation split."""
    return df.filter(F.col("label").isNotNull() & (F.col("split") == "eval"))


_POLICY_CTE = """
WITH pol AS (
  SELECT model_version,
    coalesce(max(CASE WHEN kind = 'policy' AND feature = 'threshold' THEN weight END), 0.0) AS t,
    coalesce(max(CASE WHEN kind = 'policy' AND feature = 'margin' THEN weight END), 0.35) AS m,
    coalesce(max(CASE WHEN kind = 'policy' AND feature = 'min_confidence' THEN weight END), 0.75) AS c
  FROM model_terms GROUP BY model_version
), s AS (
  SELECT e.*, p.t, p.m, p.c, CASE WHEN e.decision_score >= p.t THEN 1 ELSE 0 END AS predicted,
         1.0 / (1.0 + exp(-abs(e.decision_score))) AS confidence
  FROM event_scores e LEFT JOIN pol p USING (model_version)
), ev AS (SELECT * FROM s WHERE label IS NOT NULL AND split = 'eval')
"""


# --------------------------------------------------------------------------
# Policy
# --------------------------------------------------------------------------

def apply_decision_policy(spark: SparkSession, root: str, threshold: float | None = None) -> DataFrame:
    return scores_with_policy(spark, root, threshold).select("row_id", "predicted", "confidence", "needs_review")


APPLY_DECISION_POLICY_SQL = _POLICY_CTE + """
SELECT row_id, predicted, confidence,
       confidence < c OR abs(decision_score - t) < m AS needs_review
FROM s
"""


def pseudo_label(spark: SparkSession, root: str, min_confidence: float = 0.75) -> DataFrame:
    """Confident predictions become labels for unlabelled rows; the rest go to review.

    When the accepted rows of a version hold only one predicted class, every
    row of that version counts as accepted.
    """
    df = scores_with_policy(spark, root).filter(F.col("label").isNull())
    df = df.withColumn("_ok", F.col("confidence") >= min_confidence)
    classes = (df.filter("_ok").groupBy("model_version")
               .agg(F.count_distinct("predicted").alias("_classes")))
    df = df.join(classes, "model_version", "left")
    accepted = F.col("_ok") | (F.col("_classes") == 1)
    return df.select("row_id",
                     F.when(accepted, F.col("predicted")).alias("label"),
                     F.when(accepted, F.lit("model_prediction")).otherwise(F.col("label_source")).alias("label_source"),
                     (~accepted).alias("needs_review"))


PSEUDO_LABEL_SQL = _POLICY_CTE + """
, u AS (SELECT *, confidence >= 0.75 AS ok FROM s WHERE label IS NULL)
, k AS (SELECT model_version, count(DISTINCT predicted) AS classes FROM u WHERE ok GROUP BY model_version)
SELECT row_id, CASE WHEN ok OR classes = 1 THEN predicted END AS label,
       CASE WHEN ok OR classes = 1 THEN 'model_prediction' ELSE label_source END AS label_source,
       NOT (ok OR coalesce(classes = 1, false)) AS needs_review
FROM u LEFT JOIN k USING (model_version)
"""


# --------------------------------------------------------------------------
# Confusion matrix and classification report
# --------------------------------------------------------------------------

def confusion_cells(df: DataFrame, versions: DataFrame) -> DataFrame:
    """(model_version, actual, predicted, n) for all four cells of every version."""
    counts = df.groupBy("model_version", F.col("label").alias("actual"), "predicted").agg(F.count(F.lit(1)).alias("n"))
    cells = versions.crossJoin(F.broadcast(
        df.sparkSession.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")))
    return (cells.join(counts, ["model_version", "actual", "predicted"], "left")
            .select("model_version", "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    df = scores_with_policy(spark, root)
    return confusion_cells(evaluated(df), df.select("model_version").distinct())


CONFUSION_MATRIX_SQL = _POLICY_CTE + """
, v AS (SELECT DISTINCT model_version FROM event_scores)
, c AS (SELECT * FROM v, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS x(actual, predicted))
SELECT c.model_version, c.actual, c.predicted, count(ev.row_id) AS n
FROM c LEFT JOIN ev ON ev.model_version = c.model_version AND ev.label = c.actual AND ev.predicted = c.predicted
GROUP BY ALL
"""


def _div(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def report_from_counts(df: DataFrame) -> DataFrame:
    """Per version: tp, fp, fn, tn columns → rows per class, macro, weighted, with accuracy."""
    p1, r1 = _div(F.col("tp"), F.col("tp") + F.col("fp")), _div(F.col("tp"), F.col("tp") + F.col("fn"))
    p0, r0 = _div(F.col("tn"), F.col("tn") + F.col("fn")), _div(F.col("tn"), F.col("tn") + F.col("fp"))
    df = (df.withColumn("p1", p1).withColumn("r1", r1).withColumn("p0", p0).withColumn("r0", r0)
          .withColumn("f1", _div(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")))
          .withColumn("f0", _div(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")))
          .withColumn("s1", F.col("tp") + F.col("fn")).withColumn("s0", F.col("tn") + F.col("fp"))
          .withColumn("total", F.col("s0") + F.col("s1"))
          .withColumn("accuracy", _div(F.col("tp") + F.col("tn"), F.col("total"))))
    def w(a, b):
        return _div(a * F.col("s0") + b * F.col("s1"), F.col("total"))

    def row(name, p, r, f, sup):
        return F.struct(F.lit(name).alias("class_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"), sup.cast("long").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("macro", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("total")),
        row("weighted", w(F.col("p0"), F.col("p1")), w(F.col("r0"), F.col("r1")), w(F.col("f0"), F.col("f1")),
            F.col("total")))
    return (df.select("model_version", "accuracy", F.inline(rows))
            .select("model_version", "class_name", "precision", "recall", "f1",
                    F.col("support").cast("long").alias("support"), "accuracy"))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    df = scores_with_policy(spark, root)
    ev = evaluated(df)
    counts = ev.groupBy("model_version").agg(
        F.count_if((F.col("label") == 1) & (F.col("predicted") == 1)).alias("tp"),
        F.count_if((F.col("label") == 0) & (F.col("predicted") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("predicted") == 0)).alias("fn"),
        F.count_if((F.col("label") == 0) & (F.col("predicted") == 0)).alias("tn"))
    versions = df.select("model_version").distinct()
    counts = versions.join(counts, "model_version", "left").na.fill(0, ["tp", "fp", "fn", "tn"])
    return report_from_counts(counts)


CLASSIFICATION_REPORT_SQL = _POLICY_CTE + """
, k AS (
  SELECT v.model_version,
    count_if(label = 1 AND predicted = 1) AS tp, count_if(label = 0 AND predicted = 1) AS fp,
    count_if(label = 1 AND predicted = 0) AS fn, count_if(label = 0 AND predicted = 0) AS tn
  FROM (SELECT DISTINCT model_version FROM event_scores) v LEFT JOIN ev USING (model_version) GROUP BY 1
), m AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
            coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
            tp + fn AS s1, tn + fp AS s0, tp + fn + tn + fp AS total
  FROM k
), f AS (
  SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
         coalesce((tp + tn) / nullif(total, 0), 0) AS accuracy
  FROM m
)
SELECT model_version, '0' AS class_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support, accuracy FROM f
UNION ALL SELECT model_version, '1', p1, r1, f1, s1, accuracy FROM f
UNION ALL SELECT model_version, 'macro', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total, accuracy FROM f
UNION ALL SELECT model_version, 'weighted', coalesce((p0 * s0 + p1 * s1) / nullif(total, 0), 0),
  coalesce((r0 * s0 + r1 * s1) / nullif(total, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(total, 0), 0),
  total, accuracy FROM f
"""


# --------------------------------------------------------------------------
# Threshold sweep and curves
# --------------------------------------------------------------------------

def score_counts(ev: DataFrame) -> DataFrame:
    """Per (version, distinct score): positives, negatives and confident rows."""
    return (ev.withColumn("_hc", confidence_col("decision_score") >= F.col("min_confidence"))
            .groupBy("model_version", F.col("decision_score").alias("score"))
            .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"),
                 F.count_if("_hc").alias("hc")))


def sweep(ev: DataFrame) -> DataFrame:
    """Class counts and review counts at every candidate threshold (distinct scores and 0).

    Probe rows at t + margin (before equal scores) and t - margin (after them)
    join the per-score rows in one running sum, which yields the positives and
    negatives below t and the confident rows strictly inside (t - margin, t + margin).
    """
    totals = (ev.withColumn("_hc", confidence_col("decision_score") >= F.col("min_confidence"))
              .groupBy("model_version")
              .agg(F.count_if(F.col("label") == 1).alias("n_pos"), F.count_if(F.col("label") == 0).alias("n_neg"),
                   F.count(F.lit(1)).alias("n"), F.count_if(~F.col("_hc")).alias("L"),
                   F.first(exact("margin")).alias("m")))
    none = F.lit(0).cast("long")
    at_zero = totals.select("model_version", F.lit(0.0).alias("score"), none.alias("pos"), none.alias("neg"), none.alias("hc"))
    per = (score_counts(ev).unionByName(at_zero).groupBy("model_version", "score")
           .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum("hc").alias("hc"))
           .join(F.broadcast(totals.select("model_version", "m")), "model_version"))
    key = exact("score")

    def place(at: Column, tie: int, kind: str, counts: bool = False) -> Column:
        return F.struct(at.cast("decimal(38,18)").alias("key"), F.lit(tie).alias("tie"), F.lit(kind).alias("kind"),
                        *[(F.col(c) if counts else none).alias(c) for c in ("pos", "neg", "hc")])

    rows = per.select("model_version", "score", F.inline(F.array(
        place(key, 1, "at", counts=True), place(key + F.col("m"), 0, "hi"), place(key - F.col("m"), 2, "lo"))))
    cum = running_sums(rows, ["model_version"], ["key", "tie", "score"], ["pos", "neg", "hc"], BUCKET)

    def found(kind: str, value: Column) -> Column:
        return F.max(F.when(F.col("kind") == kind, value))

    at = cum.groupBy("model_version", "score").agg(
        found("at", F.col("cum_pos") - F.col("pos")).alias("pos_lt"), found("at", F.col("cum_neg") - F.col("neg")).alias("neg_lt"),
        found("hi", F.col("cum_hc")).alias("hc_hi"), found("lo", F.col("cum_hc")).alias("hc_lo"))
    return (at.join(F.broadcast(totals), "model_version")
            .select("model_version", F.col("score").alias("threshold"),
                    (F.col("n_pos") - F.col("pos_lt")).alias("tp"), (F.col("n_neg") - F.col("neg_lt")).alias("fp"),
                    F.col("pos_lt").alias("fn"), F.col("neg_lt").alias("tn"), "n",
                    (F.col("L") + F.col("hc_hi") - F.col("hc_lo")).alias("review_n")))


def sweep_metrics(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    df = (counts.withColumn("precision_1", _div(tp, tp + fp)).withColumn("recall_1", _div(tp, tp + fn))
          .withColumn("precision_0", _div(tn, tn + fn)).withColumn("recall_0", _div(tn, tn + fp)))
    return df.select(
        "model_version", "threshold", _div(tp + tn, F.col("n")).alias("accuracy"), "precision_1", "recall_1",
        _div(2 * F.col("precision_1") * F.col("recall_1"), F.col("precision_1") + F.col("recall_1")).alias("f1_1"),
        "precision_0", "recall_0",
        _div(2 * F.col("precision_0") * F.col("recall_0"), F.col("precision_0") + F.col("recall_0")).alias("f1_0"),
        _div(F.col("review_n"), F.col("n")).alias("review_rate"))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return sweep_metrics(sweep(evaluated(scores_with_policy(spark, root))))


THRESHOLD_SWEEP_SQL = _POLICY_CTE + """
, th AS (SELECT DISTINCT model_version, decision_score AS thr FROM ev
         UNION SELECT DISTINCT model_version, 0.0 FROM ev)
, k AS (
  SELECT th.model_version, th.thr,
    count_if(label = 1 AND decision_score >= thr) AS tp, count_if(label = 0 AND decision_score >= thr) AS fp,
    count_if(label = 1 AND decision_score < thr) AS fn, count_if(label = 0 AND decision_score < thr) AS tn,
    count(*) AS n,
    count_if(confidence < c OR abs(CAST(decision_score AS DECIMAL(18, 6)) - CAST(thr AS DECIMAL(18, 6)))
             < CAST(m AS DECIMAL(18, 6))) AS review_n
  FROM th JOIN ev USING (model_version) GROUP BY ALL
), p AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
            coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0 FROM k
)
SELECT model_version, thr AS threshold, (tp + tn) / n AS accuracy, p1 AS precision_1, r1 AS recall_1,
  coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1_1, p0 AS precision_0, r0 AS recall_0,
  coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f1_0, review_n / n AS review_rate
FROM p
"""


def choose_threshold(sweep_df: DataFrame, recall: float = 0.9, precision: float = 0.7) -> DataFrame:
    """Highest threshold meeting both targets; else highest meeting precision; else best F1
    (highest threshold among ties).  One ``max_by`` per version."""
    both = (F.col("recall_1") >= recall) & (F.col("precision_1") >= precision)
    prec = F.col("precision_1") >= precision
    tier = F.when(both, F.lit(3)).when(prec, F.lit(2)).otherwise(F.lit(1))
    key = F.struct(tier.alias("tier"), F.when(tier == 1, F.col("f1_1")).otherwise(F.lit(0.0)).alias("f"),
                   F.col("threshold").alias("t"))
    best = sweep_df.groupBy("model_version").agg(
        F.max_by(F.struct("threshold", "precision_1", "recall_1", "f1_1", tier.alias("tier")), key).alias("b"))
    mode = (F.when(F.col("b.tier") == 3, F.lit("recall_and_precision"))
            .when(F.col("b.tier") == 2, F.lit("precision_only_fallback")).otherwise(F.lit("best_f1_fallback")))
    return best.select("model_version", F.col("b.threshold").alias("threshold"), mode.alias("mode"),
                       F.col("b.precision_1").alias("precision"), F.col("b.recall_1").alias("recall"),
                       F.col("b.f1_1").alias("f1"))


def select_threshold(spark: SparkSession, root: str, recall: float = 0.9, precision: float = 0.7) -> DataFrame:
    return choose_threshold(threshold_sweep(spark, root), recall, precision)


SELECT_THRESHOLD_SQL = """
WITH sw AS ({sweep}),
r AS (
  SELECT *, CASE WHEN recall_1 >= 0.9 AND precision_1 >= 0.7 THEN 3 WHEN precision_1 >= 0.7 THEN 2 ELSE 1 END AS tier
  FROM sw
), b AS (
  SELECT *, row_number() OVER (PARTITION BY model_version
    ORDER BY tier DESC, CASE WHEN tier = 1 THEN f1_1 ELSE 0 END DESC, threshold DESC) AS rn FROM r
)
SELECT model_version, threshold,
  CASE tier WHEN 3 THEN 'recall_and_precision' WHEN 2 THEN 'precision_only_fallback' ELSE 'best_f1_fallback' END
    AS mode, precision_1 AS precision, recall_1 AS recall, f1_1 AS f1
FROM b WHERE rn = 1
""".replace("{sweep}", THRESHOLD_SWEEP_SQL)


def score_points(ev: DataFrame) -> DataFrame:
    """Per version and distinct score t: tp and fp at 'score >= t', with P and N.

    ``tp_above`` and ``fp_above`` are those of the next higher threshold, zero above all scores.
    """
    per = score_counts(ev)
    cum = running_sums(per, ["model_version"], ["score"], ["pos", "neg"], BUCKET)
    totals = per.groupBy("model_version").agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    tp_above, fp_above = F.col("n_pos") - F.col("cum_pos"), F.col("n_neg") - F.col("cum_neg")
    return (cum.join(F.broadcast(totals), "model_version")
            .select("model_version", F.col("score").alias("threshold"), tp_above.alias("tp_above"), fp_above.alias("fp_above"),
                    (tp_above + F.col("pos")).alias("tp"), (fp_above + F.col("neg")).alias("fp"), "n_pos", "n_neg"))


def _curve(points: DataFrame, x: tuple[str, Column, Column], y: tuple[str, Column, Column], start: tuple[float, float],
           area: str) -> DataFrame:
    """The curve of each version with its start and the area below it.

    ``x`` and ``y`` are a name, the value at a threshold and the value at the next
    higher one.  As every row knows both ends of its segment, the area is a plain
    sum for each version.
    """
    segments = points.select("model_version", "threshold", x[1].alias(x[0]), y[1].alias(y[0]),
                             ((x[1] - x[2]) * (y[1] + y[2]) / 2).alias("_segment"))
    areas = segments.groupBy("model_version").agg(F.sum("_segment").alias(area))
    ends = areas.select("model_version", F.lit(None).cast("double").alias("threshold"), F.lit(start[0]).alias(x[0]),
                        F.lit(start[1]).alias(y[0]))
    return segments.drop("_segment").unionByName(ends).join(F.broadcast(areas), "model_version")


def precision_recall_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall at every distinct score, from (recall 0, precision 1) on, and the area below."""
    pts = score_points(evaluated(scores_with_policy(spark, root)))
    tp, fp, tp_above, fp_above, positives = (F.col(c) for c in ("tp", "fp", "tp_above", "fp_above", "n_pos"))
    before = F.when(tp_above + fp_above == 0, F.lit(1.0)).otherwise(_div(tp_above, tp_above + fp_above))
    out = _curve(pts, ("recall", _div(tp, positives), _div(tp_above, positives)),
                 ("precision", _div(tp, tp + fp), before), (0.0, 1.0), "area")
    return out.select("model_version", "threshold", "precision", "recall", "area")


PRECISION_RECALL_CURVE_SQL = _POLICY_CTE + """
, th AS (SELECT DISTINCT model_version, decision_score AS thr FROM ev)
, k AS (
  SELECT th.model_version, th.thr, count_if(label = 1 AND decision_score >= thr) AS tp,
         count_if(label = 0 AND decision_score >= thr) AS fp, count_if(label = 1) AS p
  FROM th JOIN ev USING (model_version) GROUP BY ALL
), pts AS (
  SELECT model_version, thr AS threshold, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
         coalesce(tp / nullif(p, 0), 0) AS recall FROM k
  UNION ALL SELECT DISTINCT model_version, NULL, 1.0, 0.0 FROM ev
), seg AS (
  SELECT *, coalesce((recall - lag(recall) OVER w) * (precision + lag(precision) OVER w) / 2, 0) AS s
  FROM pts WINDOW w AS (PARTITION BY model_version ORDER BY recall, precision DESC, threshold DESC NULLS FIRST)
)
SELECT model_version, threshold, precision, recall, sum(s) OVER (PARTITION BY model_version) AS area FROM seg
"""


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """False and true positive rates at every distinct score, from (0, 0) on, and the area below."""
    pts = score_points(evaluated(scores_with_policy(spark, root)))
    out = _curve(pts, ("fpr", _div(F.col("fp"), F.col("n_neg")), _div(F.col("fp_above"), F.col("n_neg"))),
                 ("tpr", _div(F.col("tp"), F.col("n_pos")), _div(F.col("tp_above"), F.col("n_pos"))), (0.0, 0.0), "auc")
    return out.select("model_version", "threshold", "fpr", "tpr", "auc")


ROC_CURVE_SQL = _POLICY_CTE + """
, th AS (SELECT DISTINCT model_version, decision_score AS thr FROM ev)
, k AS (
  SELECT th.model_version, th.thr, count_if(label = 1 AND decision_score >= thr) AS tp,
         count_if(label = 0 AND decision_score >= thr) AS fp, count_if(label = 1) AS p, count_if(label = 0) AS nn
  FROM th JOIN ev USING (model_version) GROUP BY ALL
), pts AS (
  SELECT model_version, thr AS threshold, coalesce(fp / nullif(nn, 0), 0) AS fpr, coalesce(tp / nullif(p, 0), 0) AS tpr
  FROM k
  UNION ALL SELECT DISTINCT model_version, NULL, 0.0, 0.0 FROM ev
), seg AS (
  SELECT *, coalesce((fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2, 0) AS s
  FROM pts WINDOW w AS (PARTITION BY model_version ORDER BY fpr, tpr, threshold DESC NULLS FIRST)
)
SELECT model_version, threshold, fpr, tpr, sum(s) OVER (PARTITION BY model_version) AS auc FROM seg
"""


def calibration_curve(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    ev = evaluated(scores_with_policy(spark, root))
    rng = ev.groupBy("model_version").agg(F.min("decision_score").alias("lo"), F.max("decision_score").alias("hi"))
    p = F.when(F.col("hi") == F.col("lo"), F.lit(0.5)).otherwise(
        (F.col("decision_score") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    df = ev.join(rng, "model_version").withColumn("p", p)
    df = df.withColumn("bin", F.greatest(F.ceil(F.lit(float(bins)) * F.col("p")) - 1, F.lit(0)).cast("int"))
    per = df.groupBy("model_version", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_p"), F.avg((F.col("label") == 1).cast("double"))
        .alias("positive_rate"))
    err = per.groupBy("model_version").agg(F.avg(F.abs(F.col("mean_p") - F.col("positive_rate"))).alias("error"))
    return per.join(err, "model_version").select("model_version", "bin", "n", "mean_p", "positive_rate", "error")


CALIBRATION_CURVE_SQL = _POLICY_CTE + """
, r AS (SELECT model_version, min(decision_score) AS lo, max(decision_score) AS hi FROM ev GROUP BY 1)
, p AS (SELECT ev.model_version, label,
          CASE WHEN hi = lo THEN 0.5 ELSE (decision_score - lo) / (hi - lo) END AS p FROM ev JOIN r USING (model_version))
, b AS (SELECT model_version, CAST(greatest(ceil(10.0 * p) - 1, 0) AS INT) AS bin, count(*) AS n, avg(p) AS mean_p,
               avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate FROM p GROUP BY 1, 2)
SELECT model_version, bin, n, mean_p, positive_rate,
       avg(abs(mean_p - positive_rate)) OVER (PARTITION BY model_version) AS error
FROM b
"""


def distribution_histogram(spark: SparkSession, root: str, bins: int = 35) -> DataFrame:
    df = read_table(spark, root, "event_scores").filter(F.col("label").isNotNull())
    stats = df.groupBy("model_version", "label").agg(
        F.min("decision_score").alias("lo"), F.max("decision_score").alias("hi"),
        F.avg("decision_score").alias("class_mean"))
    j = df.join(stats, ["model_version", "label"])
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(
        F.floor(F.lit(float(bins)) * (F.col("decision_score") - F.col("lo")) / (F.col("hi") - F.col("lo"))),
        F.lit(bins - 1)))
    return (j.withColumn("bin", b.cast("int"))
            .groupBy("model_version", "label", "bin", "lo", "hi", "class_mean").agg(F.count(F.lit(1)).alias("n"))
            .select("model_version", "label", "bin",
                    (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("lo"),
                    "n", "class_mean"))


DISTRIBUTION_HISTOGRAM_SQL = """
WITH r AS (SELECT model_version, label, min(decision_score) AS lo, max(decision_score) AS hi,
                  avg(decision_score) AS class_mean
           FROM event_scores WHERE label IS NOT NULL GROUP BY 1, 2),
b AS (SELECT e.model_version, e.label, r.lo, r.hi, r.class_mean,
        CAST(CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor(35.0 * (decision_score - r.lo) / (r.hi - r.lo)), 34) END
             AS INT) AS bin
      FROM event_scores e JOIN r USING (model_version, label))
SELECT model_version, label, bin, lo + bin * (hi - lo) / 35.0 AS lo, count(*) AS n, class_mean
FROM b GROUP BY model_version, label, bin, lo, hi, class_mean
"""


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Run summary per version; the exact median comes from a distributed sort."""
    df = scores_with_policy(spark, root)
    zero_pred = F.col("decision_score") >= 0
    agg = df.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == 1).alias("positive_t"),
        F.count_if(zero_pred).alias("positive_0"),
        F.count_if((F.col("predicted") == 1) != zero_pred).alias("flips"),
        F.min("decision_score").alias("score_min"), F.max("decision_score").alias("score_max"),
        F.avg("decision_score").alias("score_mean"), F.avg("confidence").alias("conf_mean"),
        F.min("confidence").alias("conf_min"), F.max("confidence").alias("conf_max"),
        F.stddev_samp("confidence").alias("conf_std"), F.count_if("needs_review").alias("review_n"))
    ranked = with_positions(df.select("model_version", "confidence", "row_id"),
                            [F.col("model_version"), F.col("confidence"), F.col("row_id")], "_pos")
    first = ranked.groupBy("model_version").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    local = ranked.join(first, "model_version").withColumn("_i", F.col("_pos") - F.col("_first") + 1)
    mid = (local.filter((F.col("_i") == F.floor((F.col("_n") + 1) / 2)) | (F.col("_i") == F.ceil((F.col("_n") + 1) / 2)))
           .groupBy("model_version").agg(F.avg("confidence").alias("conf_median")))
    return (agg.join(mid, "model_version", "left")
            .select("model_version", "n", "positive_t", "positive_0", "flips", "score_min", "score_max", "score_mean",
                    "conf_mean", "conf_median", "conf_min", "conf_max", "conf_std", "review_n",
                    (F.col("review_n") / F.col("n")).alias("review_rate")))


SCORE_SUMMARY_SQL = _POLICY_CTE + """
SELECT model_version, count(*) AS n, count_if(predicted = 1) AS positive_t, count_if(decision_score >= 0) AS positive_0,
  count_if((predicted = 1) <> (decision_score >= 0)) AS flips, min(decision_score) AS score_min,
  max(decision_score) AS score_max, avg(decision_score) AS score_mean, avg(confidence) AS conf_mean,
  median(confidence) AS conf_median, min(confidence) AS conf_min, max(confidence) AS conf_max,
  stddev_samp(confidence) AS conf_std, count_if(confidence < c OR abs(decision_score - t) < m) AS review_n,
  count_if(confidence < c OR abs(decision_score - t) < m) / count(*) AS review_rate
FROM s GROUP BY model_version
"""


# --------------------------------------------------------------------------
# Source balance and hard negatives
# --------------------------------------------------------------------------

def balance_table(df: DataFrame, max_unknown: float = 0.2, max_delta: float = 0.2, min_rows: int = 10) -> DataFrame:
    rows = df.filter(F.col("label").isNotNull() & F.col("split").isNotNull()
                     & (F.col("label_source") != "hard_negative_mining"))
    tr, ev = F.col("split") == "train", F.col("split") == "eval"
    per = rows.groupBy("model_version", "source").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(tr).alias("n_train"), F.count_if(ev).alias("n_eval"),
        F.count_if(tr & (F.col("label") == 1)).alias("_p_train"), F.count_if(ev & (F.col("label") == 1)).alias("_p_eval"))
    per = (per.withColumn("pos_train", F.try_divide(F.col("_p_train"), F.col("n_train")))
           .withColumn("pos_eval", F.try_divide(F.col("_p_eval"), F.col("n_eval"))))
    fails = (F.col("n") >= min_rows) & ((F.col("n_train") == 0) | (F.col("n_eval") == 0)
                                        | (F.abs(F.col("pos_train") - F.col("pos_eval")) > max_delta))
    per = per.withColumn("source_ok", ~F.coalesce(fails, F.lit(False)))
    ver = per.groupBy("model_version").agg(
        (F.sum(F.when(F.col("source") == "unknown", F.col("n")).otherwise(0)) / F.sum("n")).alias("unknown_share"),
        F.bool_and("source_ok").alias("_all_ok"))
    return (per.join(ver, "model_version")
            .withColumn("passed", (F.col("unknown_share") <= max_unknown) & F.col("_all_ok"))
            .select("model_version", "source", "n", "n_train", "n_eval", "pos_train", "pos_eval", "source_ok",
                    "unknown_share", "passed"))


def source_balance(spark: SparkSession, root: str, max_unknown: float = 0.2, max_delta: float = 0.2) -> DataFrame:
    return balance_table(read_table(spark, root, "event_scores"), max_unknown, max_delta)


SOURCE_BALANCE_SQL = """
WITH r AS (SELECT * FROM event_scores WHERE label IS NOT NULL AND split IS NOT NULL
           AND label_source <> 'hard_negative_mining'),
p AS (SELECT model_version, source, count(*) AS n, count_if(split = 'train') AS n_train,
        count_if(split = 'eval') AS n_eval,
        count_if(split = 'train' AND label = 1) / nullif(count_if(split = 'train'), 0) AS pos_train,
        count_if(split = 'eval' AND label = 1) / nullif(count_if(split = 'eval'), 0) AS pos_eval
      FROM r GROUP BY 1, 2),
q AS (SELECT *, NOT coalesce(n >= 10 AND (n_train = 0 OR n_eval = 0 OR abs(pos_train - pos_eval) > 0.2), false)
        AS source_ok FROM p),
v AS (SELECT model_version, sum(CASE WHEN source = 'unknown' THEN n ELSE 0 END) / sum(n) AS unknown_share,
        bool_and(source_ok) AS all_ok FROM q GROUP BY 1)
SELECT q.model_version, source, n, n_train, n_eval, pos_train, pos_eval, source_ok, unknown_share,
       unknown_share <= 0.2 AND all_ok AS passed
FROM q JOIN v USING (model_version)
"""


def top_per_group(df: DataFrame, group: list[str], order: list, n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1 (a group-limited window)."""
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w).cast("int"))
    return out.filter(F.col(name) <= n) if n else out


def mine_hard_negatives(spark: SparkSession, root: str, top_n: int = 25, copies: int = 3) -> DataFrame:
    df = scores_with_policy(spark, root)
    cand = df.filter((F.col("label") == 0) & (F.col("split") == "eval")
                     & (F.col("label_source") != "model_prediction") & (F.col("predicted") == 1))
    top = top_per_group(cand, ["model_version"], [F.abs("decision_score").desc(), F.col("row_id")], top_n)
    return top.select("model_version", "row_id", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"),
                      F.lit(0).alias("label"), F.lit("hard_negative_mining").alias("label_source"))


MINE_HARD_NEGATIVES_SQL = _POLICY_CTE + """
, c AS (SELECT model_version, row_id, row_number() OVER (PARTITION BY model_version
          ORDER BY abs(decision_score) DESC, row_id) AS rk
        FROM s WHERE label = 0 AND split = 'eval' AND label_source <> 'model_prediction' AND predicted = 1)
SELECT model_version, row_id, CAST(copy AS INT) AS copy, 0 AS label, 'hard_negative_mining' AS label_source
FROM c, range(1, 4) AS x(copy) WHERE rk <= 25
"""


def top_misclassifications(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    ev = evaluated(scores_with_policy(spark, root))
    err = F.when((F.col("label") == 0) & (F.col("predicted") == 1), F.lit("false_positive")).when(
        (F.col("label") == 1) & (F.col("predicted") == 0), F.lit("false_negative"))
    errs = ev.withColumn("error", err).filter(F.col("error").isNotNull())
    totals = errs.groupBy("model_version", "error").agg(F.count(F.lit(1)).alias("total"))
    top = top_per_group(errs, ["model_version", "error"], [F.abs("decision_score").desc(), F.col("row_id")], n)
    return top.join(totals, ["model_version", "error"]).select(
        "model_version", "error", "rank", "row_id", "decision_score", "title", "total")


TOP_MISCLASSIFICATIONS_SQL = _POLICY_CTE + """
, e AS (SELECT *, CASE WHEN label = 0 AND predicted = 1 THEN 'false_positive'
                       WHEN label = 1 AND predicted = 0 THEN 'false_negative' END AS error FROM ev)
, r AS (SELECT *, row_number() OVER (PARTITION BY model_version, error ORDER BY abs(decision_score) DESC, row_id) AS rk,
               count(*) OVER (PARTITION BY model_version, error) AS total FROM e WHERE error IS NOT NULL)
SELECT model_version, error, CAST(rk AS INT) AS rank, row_id, decision_score, title, total FROM r WHERE rk <= 20
"""


def margin_extremes(spark: SparkSession, root: str, n: int = 20, errors_only: bool = False) -> DataFrame:
    ev = evaluated(scores_with_policy(spark, root))
    if errors_only:
        ev = ev.filter(F.col("label") != F.col("predicted"))
    near = top_per_group(ev, ["model_version"], [F.abs("decision_score"), F.col("row_id")], n).withColumn(
        "kind", F.lit("nearest"))
    far = top_per_group(ev, ["model_version"], [F.abs("decision_score").desc(), F.col("row_id")], n).withColumn(
        "kind", F.lit("farthest"))
    cols = ["model_version", "kind", "rank", "row_id", "decision_score", "label"]
    return near.select(*cols).unionByName(far.select(*cols))


MARGIN_EXTREMES_SQL = _POLICY_CTE + """
, r AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY abs(decision_score), row_id) AS rn,
               row_number() OVER (PARTITION BY model_version ORDER BY abs(decision_score) DESC, row_id) AS rf FROM ev)
SELECT model_version, 'nearest' AS kind, CAST(rn AS INT) AS rank, row_id, decision_score, label FROM r WHERE rn <= 20
UNION ALL
SELECT model_version, 'farthest', CAST(rf AS INT), row_id, decision_score, label FROM r WHERE rf <= 20
"""


def top_coefficients(spark: SparkSession, root: str, n: int = 20, magnitude: bool = False) -> DataFrame:
    w = (read_table(spark, root, "model_terms").filter(F.col("kind").isin("term", "numeric"))
         .select("model_version", "feature", "weight"))
    cols = ["model_version", "direction", "rank", "feature", "weight"]
    if magnitude:
        top = top_per_group(w, ["model_version"], [F.abs("weight").desc(), F.col("feature")], n)
        return top.withColumn("direction", F.when(F.col("weight") >= 0, F.lit("positive"))
                              .otherwise(F.lit("negative"))).select(*cols)
    pos = top_per_group(w, ["model_version"], [F.col("weight").desc(), F.col("feature")], n).withColumn(
        "direction", F.lit("positive"))
    neg = top_per_group(w, ["model_version"], [F.col("weight"), F.col("feature")], n).withColumn(
        "direction", F.lit("negative"))
    return pos.select(*cols).unionByName(neg.select(*cols))


TOP_COEFFICIENTS_SQL = """
WITH w AS (SELECT DISTINCT model_version, feature, weight FROM model_terms WHERE kind IN ('term', 'numeric')),
r AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY weight DESC, feature) AS rp,
             row_number() OVER (PARTITION BY model_version ORDER BY weight, feature) AS rn FROM w)
SELECT model_version, 'positive' AS direction, CAST(rp AS INT) AS rank, feature, weight FROM r WHERE rp <= 20
UNION ALL SELECT model_version, 'negative', CAST(rn AS INT), feature, weight FROM r WHERE rn <= 20
"""


def false_positive_tokens(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    ev = evaluated(scores_with_policy(spark, root))
    fp = ev.filter((F.col("label") == 0) & (F.col("predicted") == 1))
    text = F.lower(F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit(""))))
    toks = (fp.select("model_version", F.explode(F.split(text, r"\s+")).alias("token"))
            .filter((F.length("token") > 0) & ~F.col("token").isin(*STOP_WORDS)))
    counts = toks.groupBy("model_version", "token").agg(F.count(F.lit(1)).alias("n"))
    return top_per_group(counts, ["model_version"], [F.col("n").desc(), F.col("token")], n).select(
        "model_version", "rank", "token", "n")


FALSE_POSITIVE_TOKENS_SQL = _POLICY_CTE + """
, t AS (SELECT model_version, unnest(regexp_split_to_array(lower(coalesce(title, '') || ' ' || coalesce(description, '')),
          '\\s+')) AS token FROM ev WHERE label = 0 AND predicted = 1)
, c AS (SELECT model_version, token, count(*) AS n FROM t
        WHERE token <> '' AND token NOT IN ('the', 'and', 'for', 'with', 'from', 'your', 'this', 'that', 'you', 'our',
          'are', 'at', 'in', 'on', 'to', 'of', 'a') GROUP BY 1, 2)
, r AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY n DESC, token) AS rk FROM c)
SELECT model_version, CAST(rk AS INT) AS rank, token, n FROM r WHERE rk <= 25
"""


def select_rewrite_candidates(spark: SparkSession, root: str, top_n: int = 100,
                              min_confidence: float = 0.75) -> DataFrame:
    df = read_table(spark, root, "event_scores").withColumn("confidence", confidence_col("decision_score"))
    cand = df.filter(~is_blank("description") & (F.col("confidence") >= min_confidence))
    return top_per_group(cand, ["model_version"], [F.col("confidence").desc(), F.col("row_id")], top_n).select(
        "model_version", "rank", "row_id", "confidence")


SELECT_REWRITE_CANDIDATES_SQL = """
WITH c AS (SELECT model_version, row_id, 1.0 / (1.0 + exp(-abs(decision_score))) AS confidence FROM event_scores
           WHERE trim(coalesce(description, '')) <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY confidence DESC, row_id) AS rk
      FROM c WHERE confidence >= 0.75)
SELECT model_version, CAST(rk AS INT) AS rank, row_id, confidence FROM r WHERE rk <= 100
"""


# --------------------------------------------------------------------------
# Evaluation report
# --------------------------------------------------------------------------

def evaluation_tables(spark: SparkSession, root: str, recall: float = 0.9, precision: float = 0.7):
    """(report, sweep, confusion matrix) for every model version."""
    scored = scores_with_policy(spark, root)
    sw = sweep_metrics(sweep(evaluated(scored)))
    chosen = choose_threshold(sw, recall, precision)
    at_t = sw.alias("a").join(chosen.alias("c"), (F.col("a.model_version") == F.col("c.model_version"))
                              & (F.col("a.threshold") == F.col("c.threshold")))
    at_0 = sw.filter(F.col("threshold") == 0.0).select(
        "model_version", F.col("accuracy").alias("accuracy_0"), F.col("precision_1").alias("precision_0"),
        F.col("recall_1").alias("recall_0"))
    balance = (balance_table(read_table(spark, root, "event_scores")).groupBy("model_version")
               .agg(F.first("passed").alias("balance_passed")))
    report = (at_t.select(F.col("a.model_version").alias("model_version"), F.col("c.threshold").alias("threshold"),
                          "c.mode", F.col("a.accuracy").alias("accuracy"), F.col("a.precision_1").alias("precision"),
                          F.col("a.recall_1").alias("recall"), F.col("a.review_rate").alias("review_rate"))
              .join(at_0, "model_version").join(balance, "model_version", "left")
              .select("model_version", "threshold", "mode", "accuracy", "precision", "recall", "accuracy_0",
                      "precision_0", "recall_0", "review_rate",
                      F.coalesce("balance_passed", F.lit(False)).alias("balance_passed")))
    matrix = confusion_cells(evaluated(scored), scored.select("model_version").distinct())
    return report, sw, matrix


def evaluate_model(spark: SparkSession, root: str) -> DataFrame:
    return evaluation_tables(spark, root)[0]


def write_evaluation(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    report, sw, matrix = evaluation_tables(spark, root)
    base = out.rstrip("/")
    paths = {"sweep": f"{base}/threshold_sweep", "report": f"{base}/evaluation_report",
             "confusion_matrix": f"{base}/confusion_matrix"}
    sw.write.mode("overwrite").parquet(paths["sweep"])
    report.write.mode("overwrite").parquet(paths["report"])
    matrix.write.mode("overwrite").parquet(paths["confusion_matrix"])
    return paths
