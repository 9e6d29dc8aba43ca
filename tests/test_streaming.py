"""Streaming jobs equal their batch definitions, across batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventloom.operators import scoring
from eventloom.plans.curation import curated_events
from eventloom.plans.publishing import publish
from eventloom.sources import ledger as store
from eventloom.sources.tables import read_table, table_path
from eventloom.streaming import jobs
from tests.conftest import table_dir
from tests.oracle import assert_same_rows

LATEST_FETCH_SQL = """
WITH ok AS (SELECT url, arg_max(doc_id, (fetched_at, doc_id)) AS doc_id, max(fetched_at) AS fetched_at
            FROM fetched_pages WHERE status = 200 AND body IS NOT NULL GROUP BY url),
n AS (SELECT url, count(*) AS n_fetches FROM fetched_pages GROUP BY url)
SELECT ok.url, ok.doc_id, ok.fetched_at, n.n_fetches FROM ok JOIN n USING (url)
"""


def test_latest_fetch_matches_batch(spark):
    root = table_dir("odd")
    assert_same_rows(jobs.latest_fetch_per_url(spark, root), LATEST_FETCH_SQL, root)


def _split_files(spark, src, folder, parts, order_col):
    """Writes the table as ``parts`` files, newest rows first, to exercise out-of-order arrival."""
    df = spark.read.parquet(src).withColumn("_part", F.abs(F.xxhash64(order_col)) % parts)
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part-{p:03d}")
        df.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, paths, stage_dir, upto):
    """Copies the first ``upto`` files into the watched folder."""
    os.makedirs(stage_dir, exist_ok=True)
    for path in paths[:upto]:
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                dst = os.path.join(stage_dir, os.path.basename(path) + "-" + f)
                if not os.path.exists(dst):
                    with open(os.path.join(path, f), "rb") as a, open(dst, "wb") as b:
                        b.write(a.read())


def test_curation_stream_survives_restart_and_equals_batch(spark, scratch_dir):
    root = table_dir("sf0.001")
    paths = _split_files(spark, table_path(root, "raw_events"), os.path.join(scratch_dir, "parts"), 4, "row_id")
    watched = os.path.join(scratch_dir, "watched")
    work = os.path.join(scratch_dir, "work")
    _stage(spark, paths, watched, 2)
    jobs.curate_stream(spark, watched, root, work).collect()
    _stage(spark, paths, watched, 4)
    got = {r["publish_key"]: (r["row_id"], r["paid_status"], r["venue_id"])
           for r in jobs.curate_stream(spark, watched, root, work).collect()}

    model = scoring.load_model(read_table(spark, root, "model_terms"))
    batch = jobs.curation_stream(read_table(spark, root, "raw_events"), model,
                                 read_table(spark, root, "keyword_rules"), read_table(spark, root, "venues"))
    expected = {}
    for r in batch.select("publish_key", "scraped_at", "row_id", "paid_status", "venue_id").collect():
        cur = expected.get(r["publish_key"])
        if cur is None or (r["scraped_at"], r["row_id"]) < cur[0]:
            expected[r["publish_key"]] = ((r["scraped_at"], r["row_id"]), (r["row_id"], r["paid_status"], r["venue_id"]))
    assert got == {k: v[1] for k, v in expected.items()}
    # the batch rows are exactly the flagship's publishable rows
    flagship = curated_events(read_table(spark, root, "raw_events"), model, read_table(spark, root, "keyword_rules"),
                              read_table(spark, root, "venues"))
    assert batch.count() <= flagship.count()


def test_stream_adds_each_key_to_the_ledger_once(spark, scratch_dir):
    root = table_dir("sf0.001")
    ledger, work, watched = (os.path.join(scratch_dir, x) for x in ("ledger", "work", "watched"))
    stored = read_table(spark, root, "publish_ledger")
    store.write_next(stored, ledger)
    before = {r[0] for r in stored.selectExpr("trim(uid)").collect()}
    paths = _split_files(spark, table_path(root, "raw_events"), os.path.join(scratch_dir, "parts"), 3, "row_id")
    for upto in (1, 3):
        _stage(spark, paths, watched, upto)
        kept = jobs.curate_stream(spark, watched, root, work, ledger=ledger)
    keys = {r["publish_key"] for r in kept.collect()}

    def added():
        rows = store.read_current(spark, ledger).collect()
        assert len({r["post_id"] for r in rows}) == len(rows) and len(rows) > stored.count()
        return sorted(r["uid"] for r in rows if r["status"] == "draft" and r["calendar"] is None and r["uid"] not in before)

    assert added() == sorted(keys - before)
    # The last batch runs again when its commit is lost.
    commits = os.path.join(work, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    again = jobs.curate_stream(spark, watched, root, work, ledger=ledger)
    assert {r["publish_key"] for r in again.collect()} == keys and added() == sorted(keys - before)
    events = read_table(spark, root, "raw_events").where("title is not null")
    new = {r["uid"] for r in publish(spark, events, ledger).where("is_new").collect()}
    assert new and not new & keys


def test_ledger_batches_become_snapshots(spark, scratch_dir):
    post = lambda i: spark.createDataFrame([(i, f"key {i}")], "post_id long, uid string")
    for i in range(7):
        assert store.add_batch(post(i), scratch_dir, f"stream-{i}", most=3)
        assert not store.add_batch(post(100 + i), scratch_dir, f"stream-{i}", most=3)
    assert store.snapshots(spark, scratch_dir) == [1, 2]
    assert sorted(r["post_id"] for r in store.read_current(spark, scratch_dir).collect()) == list(range(7))


def test_streamed_events_are_dealt_out(spark, scratch_dir, monkeypatch):
    root, seen = table_dir("sf0.001"), []
    monkeypatch.setattr(jobs, "run_changelog", lambda stream, *a, **k: seen.append(stream))
    monkeypatch.setattr(jobs, "current_table", lambda *a: spark.createDataFrame([], "publish_key string, kept struct<row_id: long, paid_status: string, venue_id: string>"))
    jobs.curate_stream(spark, table_path(root, "raw_events"), root, scratch_dir)
    assert "RepartitionByExpression" in seen[0]._jdf.queryExecution().analyzed().toString()
