"""Enrichment operators on hand-built rows (representative cases) and against reference SQL."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from eventloom.operators import enrich
from eventloom.plans import enrichment as en
from eventloom.sources.tables import read_table
from tests.conftest import table_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(en.weak_label, en.WEAK_LABEL_SQL), (en.assign_images, en.ASSIGN_IMAGES_SQL)],
                         ids=["weak_label", "assign_images"])
def test_matches_reference_sql(spark, folder, job, sql):
    root = table_dir(folder)
    assert_same_rows(job(spark, root), sql, root)


def _events(spark, rows):
    return spark.createDataFrame(rows, "title string, description string, cost string")


@pytest.mark.parametrize("text,status", [
    ("Free admission for all", "FREE"), ("No cover tonight", "FREE"), ("Complimentary snacks", "FREE"),
    ("Tickets $0.00", "FREE"), ("Free with RSVP. Tickets $10", "FREE"), ("$25 at the door", "PAID"),
    ("$10 cover", "PAID"), ("Presale now", "PAID"), ("Ticket required", "PAID"), ("VIP tickets available", "PAID"),
    ("Call 555-1234 for details", "UNKNOWN"), ("Fun for all", "UNKNOWN"), ("Only $0.50 donation", "FREE"),
    ("Gluten-free snacks, $5 entry", "PAID")])
def test_price_cases(spark, text, status):
    got = enrich.classify_price(_events(spark, [(None, text, None)])).first()
    assert got["paid_status"] == status
    assert got["is_free"] == {"FREE": True, "PAID": False, "UNKNOWN": None}[status]


def test_cost_sentence(spark):
    df = spark.createDataFrame([("Join us. Tickets are $25 at the door! Bring friends.", None),
                                ("Nothing here", None), ("x", " $5 ")], "description string, cost string")
    got = [r["cost_text"] for r in enrich.extract_cost_text(df).collect()]
    assert got == ["Tickets are $25 at the door", None, "$5"]


def test_exclusion_rule(spark):
    rows = [("Live Band Night", "The Rusty Anchor", ""), ("Live band", "Main St, Oyster Ridge, FL", ""),
            ("Live band", "Elsewhere", ""), ("Quiz", "Rusty Anchor", "")]
    df = spark.createDataFrame(rows, "title string, location string, description string")
    assert [r["should_filter"] for r in enrich.apply_exclusion_rules(df).collect()] == [True, True, False, False]


def test_tags_and_display_names(spark):
    rules = read_table(spark, table_dir("sf0.01"), "keyword_rules")
    df = spark.createDataFrame([("Fishing Rodeo", "A fishing competition and tournament", None, None),
                                ("Christmas Parade", "Holiday lights on Main St", None, ["Holiday", "live-music", "x"])],
                               "title string, description string, location string, category array<string>")
    tagged = enrich.normalize_tags(enrich.infer_tags(df, rules).withColumnRenamed("tags", "inferred"), rules).collect()
    assert {"fishing", "sports_event"} <= set(tagged[0]["inferred"].split(","))
    assert {"holiday", "parade"} <= set(tagged[1]["inferred"].split(","))
    assert tagged[1]["tags"] == "holiday,live_music" and tagged[1]["display_names"] == "Holiday,Live Music"


def test_venue_matching(spark):
    venues = read_table(spark, table_dir("sf0.01"), "venues")
    df = spark.createDataFrame([("Driftwood Pk",), ("driftwood park pavilion, 400 shoreline",), ("!!!",), (None,),
                                ("The Civic Center",)], "location string")
    got = [r["venue_id"] for r in enrich.resolve_venues(df, venues).collect()]
    assert got == ["driftwood_park", "driftwood_park", None, None, "marlow_cc"]


def test_curation_does_not_depend_on_session_zone(spark):
    root = table_dir("sf0.001")
    before = {tuple(r) for r in en.build_calendar_payload(spark, root).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = {tuple(r) for r in en.build_calendar_payload(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_payload_epoch_example(spark):
    df = spark.createDataFrame([(1, "t", "2025-11-01T09:00:00-05:00", None, "u ", None, None)],
                               "row_id long, title string, start string, end string, uid string, description string, "
                               "cost string")
    r = en.calendar_payload(df).first()
    assert r["start_epoch"] == 1761987600 and r["start_hour"] == "09" and r["start_ampm"] == "am" and r["uid"] == "u"


def test_price_of_a_long_text_takes_time_by_its_length(spark):
    """Made-up text that names tickets very often but no price."""
    text = "ticket " * 60_000
    rows = spark.createDataFrame([("a", text, None), ("b", text + "fee", None)], "title string, description string, cost string")
    start = time.monotonic()
    assert [r["paid_status"] for r in enrich.classify_price(rows).orderBy("title").collect()] == ["UNKNOWN", "PAID"]
    assert time.monotonic() - start < 15


def test_price_cues_in_any_script(spark):
    rows = [("Free\u2014with\u00a0RSVP", None), ("carefree caf\u00e9free", None), ("call 555-1234 555-123-4567 usd", None), ("Nice. Cover is&nbsp;$5! Bye", None), ("no cover", "$0")]
    df = enrich.extract_cost_text(enrich.classify_price(spark.createDataFrame([("", *r) for r in rows], "title string, description string, cost string")))
    assert [(r["paid_status"], r["cost_text"]) for r in df.collect()] == [
        ("FREE", "Free\u2014with\u00a0RSVP".replace("\u00a0", " ")), ("UNKNOWN", None), ("UNKNOWN", "call 555-1234 555-123-4567 usd"), ("PAID", "Cover is $5!".rstrip("!")), ("FREE", "$0")]
