"""Label-file jobs compared with their reference SQL, plus split and queue properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventloom.plans import labels as lb
from tests.conftest import table_dir
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (lb.coerce_labels, lb.COERCE_LABELS_SQL),
    (lb.backfill_source, lb.BACKFILL_SOURCE_SQL),
    (lb.assign_series_ids, lb.ASSIGN_SERIES_IDS_SQL),
    (lb.dedupe_label_rows, lb.DEDUPE_LABEL_ROWS_SQL),
    (lb.merge_label_sets, lb.MERGE_LABEL_SETS_SQL),
    (lb.propagate_unanimous, lb.PROPAGATE_UNANIMOUS_SQL),
    (lb.propagate_majority, lb.PROPAGATE_MAJORITY_SQL),
    (lb.collapse_series, lb.COLLAPSE_SERIES_SQL),
    (lb.build_review_queue, lb.BUILD_REVIEW_QUEUE_SQL),
    (lb.prepare_retraining_dataset, lb.PREPARE_RETRAINING_DATASET_SQL),
    (lb.consolidate_training_data, lb.CONSOLIDATE_TRAINING_DATA_SQL),
    (lb.label_coverage, lb.LABEL_COVERAGE_SQL),
    (lb.class_source_crosstab, lb.CLASS_SOURCE_CROSSTAB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = table_dir(folder)
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_keeps_series_whole_and_sizes_exact(spark, folder):
    import math
    root = table_dir(folder)
    df = lb.split_rows(lb.labelled_rows(spark, root))
    rows = df.select("row_id", "series_id", "split", "mode").collect()
    mode = rows[0]["mode"]
    if mode == "series":
        by_series = {}
        for r in rows:
            by_series.setdefault(r["series_id"], set()).add(r["split"])
        assert all(len(v) == 1 for v in by_series.values())
        n_eval = sum(1 for v in by_series.values() if v == {"eval"})
        assert n_eval == math.ceil(0.2 * len(by_series))
    # the same seed gives the same split
    again = {r["row_id"]: r["split"] for r in lb.split_rows(lb.labelled_rows(spark, root)).collect()}
    assert again == {r["row_id"]: r["split"] for r in rows}


def test_split_is_stable_under_repartitioning(spark):
    root = table_dir("sf0.01")
    base = lb.labelled_rows(spark, root)
    a = {r["row_id"]: r["split"] for r in lb.split_rows(base).collect()}
    b = {r["row_id"]: r["split"] for r in lb.split_rows(base.repartition(7, "title")).collect()}
    assert a == b


def test_profile_counts_repeated_rows(spark):
    # made-up label rows: two exact repeats apart from row_id, with NULLs comparing equal
    df = spark.createDataFrame(
        [(1, "a", None), (2, "a", None), (3, "a", None), (4, "b", "x")], "row_id long, title string, label string")
    out = {r["column"]: r for r in lb.profile_table(df).collect()}
    assert out["title"]["nulls"] == 0 and out["label"]["nulls"] == 3
    assert out["label"]["null_pct"] == 75.0
    assert out["title"]["duplicate_rows"] == 2


def test_profile_dataset_matches_duckdb(spark):
    root = table_dir("odd")
    got = {r["column"]: (r["nulls"], r["duplicate_rows"]) for r in lb.profile_dataset(spark, root).collect()}
    cols, rows = duck_rows("SELECT * EXCLUDE (row_id) FROM label_rows", root)
    n_distinct = len(set(rows))
    for i, c in enumerate(cols):
        assert got[c] == (sum(1 for r in rows if r[i] is None), len(rows) - n_distinct)


def test_consolidated_table_is_written_with_its_report_and_replaced_on_a_rerun(spark, scratch_dir):
    root = table_dir("odd")
    for _ in range(2):
        paths = lb.write_consolidated(spark, root, scratch_dir)
    stored = spark.read.parquet(paths["consolidated"])
    assert_same_rows(stored, lb.CONSOLIDATE_TRAINING_DATA_SQL, root)
    report = spark.read.parquet(paths["readiness"]).collect()
    assert [(r["rows"], r["labelled"]) for r in report] == [(stored.count(), stored.where("label is not null").count())]
