"""Import of label files with different headers."""

from __future__ import annotations

from eventloom.plans import label_files as lf
from tests.conftest import table_dir


def _files(spark, *files):
    return spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(files)], "file_id long, filename string, content string")


def test_headers_unite_by_name(spark):
    # made-up label files
    parsed = lf.parse_files(_files(
        spark,
        ("a.CSV", '\ufefflabel,name,venue\r\n1.0,"Fish, ""fry""\nnight",Pier\r\n\r\n,,\r\n'),
        ("b.json", '[{"title": "Parade", "label": 1.50, "id": 7}, {"uid": null, "title": "", "weak_label": true}]'),
        ("c.json", '{"events": [{"place": "Park", "address": "1 Main St", "url": "u"}]}')))
    got = {(r["file_id"], r["ordinal"]): r for r in lf.label_records(parsed).collect()}
    assert set(got) == {(0, 0), (0, 1), (1, 0), (1, 1), (2, 0)}
    assert (got[0, 0]["title"], got[0, 0]["label"], got[0, 0]["location"]) == ('Fish, "fry"\nnight', "1.0", "Pier")
    assert got[0, 1]["title"] is None
    # the second record has a uid field, so ids of the whole file come from there
    assert (got[1, 0]["event_id"], got[1, 0]["label"], got[1, 1]["weak_label"]) == (None, "1.50", "true")
    assert (got[2, 0]["location"], got[2, 0]["event_id"]) == ("Park", "u")
    assert lf.skipped_files(parsed).count() == 0


def test_unreadable_files_give_no_rows_and_are_reported(spark):
    # made-up broken files, and two readable ones without records
    parsed = lf.parse_files(_files(
        spark, ("a.txt", "title\nx"), ("b.csv", ""), ("c.csv", "title\nfine\none,two"), ("d.csv", 'title\n"open'),
        ("e.json", '[{"title": "x"'), ("f.json", '{"rows": [{"title": "x"}]}'), ("g.json", "[1]"), ("h.json", None), (None, "x"),
        ("i.csv", "title\n"), ("j.json", '{"events": []}')))
    assert lf.label_records(parsed).count() == 0
    assert {r["file_id"] for r in lf.skipped_files(parsed).collect()} == set(range(9))


def test_long_fields_and_lone_surrogates(spark):
    # made-up odd texts
    parsed = lf.parse_files(_files(spark, ("a.csv", f"title\n{'x' * 300_000}"), ("b.json", '[{"title": "a\\ud800"}]')))
    got = {r["file_id"]: r["title"] for r in lf.label_records(parsed).collect()}
    assert len(got[0]) == 300_000 and got[1] == "a?"


def test_written_run_covers_every_file(spark, scratch_dir):
    root = table_dir("sf0.01")
    labels, skipped = (spark.read.parquet(path) for path in lf.run_import(spark, root, scratch_dir, "r1"))
    assert labels.count() == lf.import_label_files(spark, root).count() > 0
    assert skipped.join(labels, "file_id", "left_semi").count() == 0
    assert labels.groupBy("file_id", "ordinal").count().where("count > 1").count() == 0
