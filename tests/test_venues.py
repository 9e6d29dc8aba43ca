"""Venue matches against a search through all names, and the job that enriches events in one pass."""

from __future__ import annotations

import random
import re
from collections import Counter
from eventloom.plans import curation, enrichment, events
from eventloom.plans.events import event_key_col
from eventloom.sources.tables import read_table
from tests.conftest import table_dir


def test_enriched_events_equal_the_single_jobs(spark):
    root = table_dir("odd")
    found = {r["row_id"]: r for r in enrichment.enrich_events(spark, root).collect()}
    assert len(found) == read_table(spark, root, "raw_events").count()
    for job in (enrichment.classify_price, enrichment.extract_cost_text, enrichment.infer_tags, enrichment.apply_exclusion_rules):
        for r in job(spark, root).collect():
            assert all(found[r["row_id"]][c] == r[c] for c in r.asDict())
    for r in enrichment.resolve_venues(spark, root).collect():
        assert (found[r["row_id"]]["venue_id"], found[r["row_id"]]["normalized_location"]) == (r["venue_id"], r["canonical_name"])
    types = {"FREE": "free_event", "PAID": "paid_event", "UNKNOWN": "event"}
    assert all(r["event_type"] == types[r["paid_status"]] for r in found.values())


def test_monthly_trends_equal_a_plain_count(spark):
    root = table_dir("odd")
    rows = read_table(spark, root, "raw_events").where("trim(title) <> ''").withColumn("event_key", event_key_col())
    starts = {r["row_id"]: r["start_local"] for r in events.normalize_event_times(spark, root).collect()}
    tags = {r["row_id"]: r["tags"].split(",") if r["tags"] else ["(none)"] for r in enrichment.infer_tags(spark, root).collect()}
    venue = {r["row_id"]: r["venue_id"] or "(none)" for r in enrichment.resolve_venues(spark, root).collect()}
    latest = {}
    for r in rows.select("row_id", "event_key", "scraped_at").collect():
        if starts[r["row_id"]]:
            key = r["event_key"], starts[r["row_id"]]
            latest[key] = max(latest.get(key, (r["scraped_at"], r["row_id"])), (r["scraped_at"], r["row_id"]))
    counts, totals = Counter(), Counter()
    for (_, start), (_, row_id) in latest.items():
        month = start.year * 12 + start.month - 1
        totals[month] += 1
        counts.update((month, *x) for x in [("venue", venue[row_id]), *(("tag", t) for t in tags[row_id])])
    want = {(f"{m // 12:04d}-{m % 12 + 1:02d}", d, name): (n, n / totals[m], counts[m - 1, d, name]) for (m, d, name), n in list(counts.items())}
    found = curation.venue_tag_trends(spark, root).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == want and len(found) == len(want)


def test_monthly_trends_read_events_once(spark):
    plan = curation.venue_tag_trends(spark, table_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" in plan and "parquet" not in plan and "ArrowEvalPython" not in plan
