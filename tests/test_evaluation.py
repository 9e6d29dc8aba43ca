"""Evaluation jobs compared with their reference SQL, and the sweep with a brute-force count."""

from __future__ import annotations

import pytest

from eventloom.plans import evaluation as ev
from tests.conftest import table_dir
from tests.oracle import assert_same_rows

CASES = [
    (ev.apply_decision_policy, ev.APPLY_DECISION_POLICY_SQL),
    (ev.pseudo_label, ev.PSEUDO_LABEL_SQL),
    (ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    (ev.classification_report, ev.CLASSIFICATION_REPORT_SQL),
    (ev.threshold_sweep, ev.THRESHOLD_SWEEP_SQL),
    (ev.select_threshold, ev.SELECT_THRESHOLD_SQL),
    (ev.precision_recall_curve, ev.PRECISION_RECALL_CURVE_SQL),
    (ev.roc_curve, ev.ROC_CURVE_SQL),
    (ev.calibration_curve, ev.CALIBRATION_CURVE_SQL),
    (ev.distribution_histogram, ev.DISTRIBUTION_HISTOGRAM_SQL),
    (ev.score_summary, ev.SCORE_SUMMARY_SQL),
    (ev.source_balance, ev.SOURCE_BALANCE_SQL),
    (ev.mine_hard_negatives, ev.MINE_HARD_NEGATIVES_SQL),
    (ev.top_misclassifications, ev.TOP_MISCLASSIFICATIONS_SQL),
    (ev.margin_extremes, ev.MARGIN_EXTREMES_SQL),
    (ev.top_coefficients, ev.TOP_COEFFICIENTS_SQL),
    (ev.false_positive_tokens, ev.FALSE_POSITIVE_TOKENS_SQL),
    (ev.select_rewrite_candidates, ev.SELECT_REWRITE_CANDIDATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = table_dir(folder)
    assert_same_rows(job(spark, root), sql, root)


def _scored(spark, labels, scores, version="v", margin=0.35, min_conf=0.75, threshold=0.0):
    rows = [(i, version, lab, "eval", s, threshold, margin, min_conf) for i, (lab, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "row_id long, model_version string, label int, split string, "
                                       "decision_score double, threshold double, margin double, min_confidence double")


def test_threshold_choice_example(spark):
    df = _scored(spark, [1, 1, 1, 0, 0, 0], [0.9, 0.8, 0.3, 0.2, 0.1, -0.4])
    got = ev.choose_threshold(ev.sweep_metrics(ev.sweep(df)), recall=0.95, precision=0.75).collect()[0]
    assert got["threshold"] == pytest.approx(0.3) and got["mode"] == "recall_and_precision"
    assert got["precision"] == 1.0 and got["recall"] == 1.0


def test_sweep_review_counts_equal_brute_force_with_ties(spark):
    import math
    # made-up scores in thousandths with ties and values exactly one margin apart
    scores = [round(x / 1000, 3) for x in (-1500, -1150, -800, -450, -450, -100, 0, 250, 250, 600, 950, 1300, 1650)]
    labels = [i % 2 for i in range(len(scores))]
    got = {round(r["threshold"], 6): r for r in ev.sweep(_scored(spark, labels, scores)).collect()}
    for t in set(scores) | {0.0}:
        review = sum(1 for s in scores
                     if 1 / (1 + math.exp(-abs(s))) < 0.75 or abs(round(s * 1000) - round(t * 1000)) < 350)
        tp = sum(1 for s, lab in zip(scores, labels) if s >= t and lab == 1)
        assert got[round(t, 6)]["review_n"] == review
        assert got[round(t, 6)]["tp"] == tp


def test_scores_that_differ_in_the_ninth_decimal_are_different_thresholds(spark):
    scores = [0.500000001, 0.500000002, 0.5, -0.25]
    got = {r["threshold"]: (r["tp"], r["fp"]) for r in ev.sweep(_scored(spark, [1, 0, 1, 0], scores)).collect()}
    assert got == {0.500000002: (0, 1), 0.500000001: (1, 1), 0.5: (2, 1), 0.0: (2, 1), -0.25: (2, 2)}
    points = {r["threshold"]: (r["tp_above"], r["fp_above"]) for r in ev.score_points(_scored(spark, [1, 0, 1, 0], scores)).collect()}
    assert points == {0.500000002: (0, 0), 0.500000001: (0, 1), 0.5: (1, 1), -0.25: (2, 1)}


def test_report_shows_the_sweep_at_the_chosen_threshold(spark):
    root = table_dir("sf0.01")
    report = {r["model_version"]: r for r in ev.evaluate_model(spark, root).collect()}
    chosen = {r["model_version"]: r for r in ev.select_threshold(spark, root).collect()}
    rows = {(r["model_version"], r["threshold"]): r for r in ev.threshold_sweep(spark, root).collect()}
    assert report.keys() == chosen.keys() and report
    for version, r in report.items():
        at, zero = rows[version, chosen[version]["threshold"]], rows[version, 0.0]
        assert (r["threshold"], r["mode"]) == (chosen[version]["threshold"], chosen[version]["mode"])
        assert (r["accuracy"], r["precision"], r["recall"], r["review_rate"]) == (
            at["accuracy"], at["precision_1"], at["recall_1"], at["review_rate"])
        assert (r["accuracy_0"], r["precision_0"], r["recall_0"]) == (zero["accuracy"], zero["precision_1"], zero["recall_1"])
