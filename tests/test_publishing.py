"""Ledger, media and rewrite jobs: reference SQL, snapshots, reruns and dry runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventloom.plans import publishing as pb
from eventloom.sources import ledger as store
from eventloom.sources.tables import read_table
from tests.conftest import table_dir
from tests.oracle import assert_same_rows

CASES = [
    (pb.select_unpublished, pb.SELECT_UNPUBLISHED_SQL),
    (pb.retract_events, pb.RETRACT_EVENTS_SQL),
    (pb.validate_event_epochs, pb.VALIDATE_EVENT_EPOCHS_SQL),
    (pb.calendar_health, pb.CALENDAR_HEALTH_SQL),
    (pb.dedupe_media, pb.DEDUPE_MEDIA_SQL),
    (pb.audit_image_mapping, pb.AUDIT_IMAGE_MAPPING_SQL),
    (pb.rewrite_descriptions, pb.REWRITE_DESCRIPTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = table_dir(folder)
    assert_same_rows(job(spark, root), sql, root)


def test_publish_adds_each_key_once_and_rerun_adds_nothing(spark, scratch_dir):
    root = table_dir("sf0.01")
    events = read_table(spark, root, "raw_events")
    ledger = read_table(spark, root, "publish_ledger").select("post_id", "uid", "title", "status")
    base = f"{scratch_dir}/ledger"
    dry = pb.publish(spark, events, base, initial=ledger, dry_run=True)
    assert store.snapshots(spark, base) == []
    new = dry.filter("is_new")
    assert new.count() == new.select("uid").distinct().count() > 0
    existing_ids = {r[0] for r in ledger.select("post_id").collect()}
    assert not existing_ids & {r[0] for r in new.select("post_id").collect()}
    first = pb.publish(spark, events, base, initial=ledger, dry_run=False)
    assert store.snapshots(spark, base) == [1]
    again = pb.publish(spark, events, base, dry_run=False)
    assert store.snapshots(spark, base) == [1, 2]
    assert again.count() == first.count() == dry.count()


def test_repair_epochs_examples(spark):
    # made-up ledger rows: a correct UTC epoch, a wall-clock epoch, 12 am, a repeated hour and bad parts
    rows = [(1, "2025-09-15", "10", "00", "am", "1757948400"), (2, "2025-09-15", "10", "00", "am", "1757930400"),
            (3, "2025-01-01", "12", "30", "AM", "x"), (4, "2025-11-02", "01", "30", "am", "1"),
            (5, "2025-01-01", "13", "00", "pm", "1"), (6, None, "01", "00", "am", "1")]
    df = spark.createDataFrame(rows, "post_id long, start_date string, start_hour string, start_minute string, "
                                     "start_ampm string, srow string")
    got = {r["post_id"]: r["new_srow"] for r in pb.repaired_epochs(df).collect()}
    assert 1 not in got and got[2] == 1757948400
    assert got[3] == 1735713000  # 2025-01-01 00:30 CST
    assert got[4] == 1762065000  # earlier 01:30 (CDT) on 2025-11-02
    assert 5 not in got and 6 not in got


def test_media_match_order(spark):
    import hashlib
    lib = spark.createDataFrame(
        [(1, hashlib.sha256(b"abc").hexdigest(), "market", "https://m.example/u/market.png"),
         (2, None, "parade", "https://m.example/u/other.jpg?x=1")],
        "media_id long, sha256 string, slug string, source_url string")
    files = spark.createDataFrame(
        [(10, "x.png", b"abc"), (11, "other.jpg", b"zzz"), (12, "Parade.png", b""), (13, "new.png", b"q")],
        "file_id long, filename string, content binary")
    got = {r["file_id"]: (r["media_id"], r["match"]) for r in pb.match_media(files, lib).collect()}
    assert got == {10: (1, "hash"), 11: (2, "filename"), 12: (2, "slug"), 13: (None, "new")}


def test_rewriter_runs_once_per_key_and_failures_keep_text(spark, scratch_dir):
    root = table_dir("sf0.001")

    def shout(batch):
        out = batch["description"].str.upper()
        out[batch["cache_key"].str.startswith("0")] = None  # pretend these calls failed
        return out

    got = pb.rewrite_descriptions(spark, root, shout, cache_out=f"{scratch_dir}/cache")
    rows = got.join(read_table(spark, root, "raw_events").select("row_id", F.col("description").alias("orig")),
                    "row_id").collect()
    for r in rows:
        if not r["hit"]:
            expect = r["orig"] if r["cache_key"].startswith("0") else r["orig"].upper()
            assert r["description"] == expect
    stored = read_table(spark, root, "rewrite_cache")
    cached = store.read_current(spark, f"{scratch_dir}/cache")
    new = cached.filter("writer = 'rewriter'")
    assert cached.count() - stored.count() == new.count() > 0
    assert new.filter(F.col("cache_key").startswith("0")).count() == 0
    again = pb.rewrite_descriptions(spark, root, shout, cache_out=f"{scratch_dir}/cache")
    assert again.filter(~F.col("hit") & ~F.col("cache_key").startswith("0")).count() == 0


def test_request_table_has_each_uncached_text_once(spark, scratch_dir):
    root = table_dir("sf0.01")
    written = spark.read.parquet(pb.write_rewrite_requests(spark, root, scratch_dir, "r1"))
    misses = pb.rewrite_descriptions(spark, root).where("not hit")
    assert written.count() == misses.select("cache_key").distinct().count() > 0
    assert written.agg(F.sum("n_rows")).first()[0] == misses.count()


def test_every_new_key_gets_one_id_at_size(spark):
    """Partitions are merged by adaptive execution here, which must not lose or repeat keys."""
    n = 300_000
    events = spark.range(n).select(F.concat(F.lit("uid-"), "id").alias("uid"), F.lit(None).cast("string").alias("event_id"),
                                   F.lit("t").alias("title"), F.col("id").alias("row_id"), F.current_timestamp().alias("scraped_at"))
    ledger = spark.createDataFrame([(7, "main", "uid-5", "t", "publish")], "post_id long, calendar string, uid string, title string, status string")
    new = pb.new_ledger(events, ledger)
    assert new.agg(F.count("*"), F.countDistinct("uid"), F.countDistinct("post_id"), F.count("calendar")).first() == (n, n, n, 1)
    assert pb.new_ledger(events, new.drop("is_new")).filter("is_new").count() == 0
    ids = pb.assign_dimension_ids(events.select(F.col("uid").alias("name")))
    assert ids.agg(F.count("*"), F.countDistinct("id"), F.max("id")).first() == (n, n, n)


def test_outdated_posts(spark):
    for folder in ("odd", "sf0.001", "sf0.01"):
        assert_same_rows(pb.find_outdated_posts(spark, table_dir(folder)), pb.FIND_OUTDATED_POSTS_SQL, table_dir(folder))
