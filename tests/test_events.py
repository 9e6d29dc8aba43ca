"""Jobs over scraped event rows, compared with their reference SQL and with hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from eventloom.plans import events as ev
from tests.conftest import table_dir
from tests.oracle import assert_same_rows

CASES = [
    (ev.latest_snapshot, ev.LATEST_SNAPSHOT_SQL),
    (ev.strip_markup, ev.STRIP_MARKUP_SQL),
    (ev.normalize_event_times, ev.NORMALIZE_EVENT_TIMES_SQL),
    (ev.filter_date_range, ev.FILTER_DATE_RANGE_SQL),
    (ev.select_publishable, ev.SELECT_PUBLISHABLE_SQL),
    (ev.assign_event_ids, ev.ASSIGN_EVENT_IDS_SQL),
    (ev.ingest_scraped_events, ev.INGEST_SCRAPED_EVENTS_SQL),
    (ev.filter_allowed_domains, ev.FILTER_ALLOWED_DOMAINS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = table_dir(folder)
    assert_same_rows(job(spark, root), sql, root)
