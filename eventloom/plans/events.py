"""Jobs over scraped event rows (``raw_events``): cleaning, times, ids and keys.

Each job reads the stored tables under ``root`` and returns a lazy DataFrame.
Most are projections of the event row, which Spark runs as one scan with no
shuffle; deduplication and snapshots aggregate by key with map-side partial
aggregation, so a key holding a large share of rows (a weekly series) is
pre-combined in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import sqltext as Q
from eventloom.functions.text import (
    blank_to_null,
    is_blank,
    slug,
    strip_boilerplate as boilerplate_col,
    strip_markup as markup_col,
    trim_ws,
    url_host,
    url_without_query,
)
from eventloom.functions.times import SITE_ZONE, local_epoch, ntz_epoch, parse_time, with_time
from eventloom.sources.sinks import write_run_table
from eventloom.sources.tables import read_table


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_events")


# --------------------------------------------------------------------------
# Newest run
# --------------------------------------------------------------------------

def newest_run(events: DataFrame) -> DataFrame:
    """Rows of the greatest ``run_id`` (run_YYYYMMDD sorts by date).

    The maximum is a one-row aggregate that is broadcast back to the scan;
    with the table partitioned by run the filter prunes partitions.
    """
    top = events.agg(F.max("run_id").alias("_newest"))
    return events.join(F.broadcast(top), F.col("run_id") == F.col("_newest"), "left_semi")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return newest_run(raw_events(spark, root).select("row_id", "run_id")).select("row_id", "run_id")


LATEST_SNAPSHOT_SQL = """
SELECT row_id, run_id FROM raw_events
WHERE run_id = (SELECT max(run_id) FROM raw_events)
"""


# --------------------------------------------------------------------------
# Text cleaning
# --------------------------------------------------------------------------

def strip_markup(spark: SparkSession, root: str) -> DataFrame:
    return raw_events(spark, root).select("row_id", markup_col("description").alias("plain_description"))


STRIP_MARKUP_SQL = r"""
SELECT row_id,
       trim(regexp_replace(
         replace(replace(replace(replace(regexp_replace(description, '<[^>]+>', ' ', 'g'),
           '&nbsp;', ' '), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'),
         '\s+', ' ', 'g')) AS plain_description
FROM raw_events
"""


def strip_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    return raw_events(spark, root).select("row_id", boilerplate_col("title", "description").alias("clean_text"))


# --------------------------------------------------------------------------
# Times
# --------------------------------------------------------------------------

def normalize_times(df: DataFrame, zone: str = SITE_ZONE) -> DataFrame:
    """Adds ``start_local``, ``end_local`` (site wall clock) and ``start_utc`` (instant)."""
    df = with_time(df, "start", "_s", zone, utc=True)
    df = with_time(df, "end", "_e", zone)
    return (df.withColumn("start_local", F.col("_s_local"))
            .withColumn("end_local", F.col("_e_local"))
            .withColumn("start_utc", F.timestamp_seconds(ntz_epoch(F.col("_s_utcwall"))))
            .drop(*[c for c in df.columns if c.startswith("_s_") or c.startswith("_e_")]))


def normalize_event_times(spark: SparkSession, root: str, zone: str = SITE_ZONE) -> DataFrame:
    df = raw_events(spark, root).select("row_id", "start", "end")
    return normalize_times(df, zone).select("row_id", "start_local", "end_local", "start_utc")


NORMALIZE_EVENT_TIMES_SQL = f"""
SELECT row_id, {Q.local('start')} AS start_local, {Q.local('"end"')} AS end_local,
       timezone('UTC', {Q.utc_wall('start')}) AS start_utc
FROM raw_events
"""


def filter_date_range(spark: SparkSession, root: str, lo: str | None = None, hi: str | None = None,
                      month: str | None = None) -> DataFrame:
    """Events whose written start clock lies in [lo, hi] (or in the month 'YYYY-MM').

    Offsets are ignored: the clock time as written counts.  With any bound,
    unparseable starts are dropped.
    """
    df = raw_events(spark, root).select("row_id", parse_time("start").wall.alias("start_wall"))
    if month is not None:
        y, m = int(month[:4]), int(month[5:7])
        nxt = f"{y + m // 12:04d}-{m % 12 + 1:02d}"
        return df.filter((F.col("start_wall") >= F.to_timestamp_ntz(F.lit(month + "-01 00:00:00")))
                         & (F.col("start_wall") < F.to_timestamp_ntz(F.lit(nxt + "-01 00:00:00"))))
    if lo is not None:
        df = df.filter(F.col("start_wall") >= F.to_timestamp_ntz(F.lit(lo)))
    if hi is not None:
        df = df.filter(F.col("start_wall") <= F.to_timestamp_ntz(F.lit(hi)))
    return df


FILTER_DATE_RANGE_SQL = f"""
SELECT row_id, {Q.wall('start')} AS start_wall FROM raw_events
"""


def with_duration(df: DataFrame, start: str = "start", end: str = "end", zone: str = SITE_ZONE) -> DataFrame:
    """Adds ``duration_days``: whole days from start to end (site wall clock), floored;
    NULL if either is missing or unparseable."""
    days = F.floor((local_epoch(end, zone) - local_epoch(start, zone)) / F.lit(86400)).cast("long")
    return df.withColumn("duration_days", days)


def keep_publishable_duration(df: DataFrame, max_days: int = 60) -> DataFrame:
    """Rows lasting at most ``max_days`` whole days; unknown or negative durations pass."""
    return df.filter(F.col("duration_days").isNull() | (F.col("duration_days") <= max_days))


def select_publishable(spark: SparkSession, root: str, max_days: int = 60) -> DataFrame:
    df = with_duration(raw_events(spark, root).select("row_id", "start", "end")).select("row_id", "duration_days")
    return keep_publishable_duration(df, max_days)


SELECT_PUBLISHABLE_SQL = f"""
SELECT row_id, duration_days FROM (
  SELECT row_id, CAST(floor((epoch({Q.local('"end"')}) - epoch({Q.local('start')})) / 86400) AS BIGINT)
         AS duration_days
  FROM raw_events)
WHERE duration_days IS NULL OR duration_days <= 60
"""


# --------------------------------------------------------------------------
# Ids and keys
# --------------------------------------------------------------------------

def event_id_col():
    """Trimmed event_id, else source::hyphenated-title::trimmed-start."""
    generated = F.concat_ws("::", F.coalesce(F.col("source"), F.lit("")),
                            F.coalesce(slug(trim_ws("title"), "-"), F.lit("")),
                            F.coalesce(trim_ws("start"), F.lit("")))
    return F.coalesce(blank_to_null("event_id"), generated)


def assign_event_ids(spark: SparkSession, root: str) -> DataFrame:
    return raw_events(spark, root).select("row_id", event_id_col().alias("event_id"))


ASSIGN_EVENT_IDS_SQL = f"""
SELECT row_id, coalesce({Q.blank_to_null('event_id')},
  coalesce(source, '') || '::' || coalesce({Q.slug('trim(title)', '-')}, '') || '::' || coalesce(trim(start), ''))
  AS event_id
FROM raw_events
"""


def event_key_col():
    """Trimmed uid; else the URL without query, fragment and trailing slashes; else
    lowercased trimmed title, raw start and source joined by '|'."""
    url_key = F.when(~is_blank("url"), url_without_query("url"))
    fallback = F.concat_ws("|", F.lower(trim_ws("title")), F.coalesce(F.col("start"), F.lit("")),
                           F.coalesce(F.col("source"), F.lit("")))
    return F.coalesce(blank_to_null("uid"), F.when(F.length(url_key) > 0, url_key), fallback)


def ingest(events: DataFrame, zone: str = SITE_ZONE) -> tuple[DataFrame, DataFrame]:
    """(event table, quarantine): one row per event key, the latest scrape winning.

    The kept row is chosen with ``max_by`` over (scraped_at, row_id), a
    partial aggregate: each task reduces its share of a hot key to one row
    before the shuffle.  Times are parsed only for the kept rows.
    """
    quarantine = events.filter(is_blank("title"))
    titled = events.filter(~is_blank("title")).withColumn("event_key", event_key_col())
    kept = (titled.groupBy("event_key")
            .agg(F.max_by(F.struct("row_id", "title", "uid", "url", "start", "source"),
                          F.struct("scraped_at", "row_id")).alias("k"),
                 F.count(F.lit(1)).alias("n_copies")))
    table = with_time(kept.withColumn("_start", F.col("k.start")), "_start", "_k", zone).select(
        "event_key", F.col("k.row_id").alias("row_id"), trim_ws("k.title").alias("title"),
        blank_to_null("k.uid").alias("uid"), F.col("k.url").alias("url"),
        F.col("_k_local").alias("start_local"),
        F.col("k.source").alias("source"), "n_copies")
    return table, quarantine


def ingest_scraped_events(spark: SparkSession, root: str) -> DataFrame:
    return ingest(raw_events(spark, root))[0]


def run_ingest(spark: SparkSession, root: str, out: str, run_id: str) -> tuple[str, str]:
    """Writes one run's event table and the quarantined rows without a title; returns their folders."""
    table, quarantine = ingest(raw_events(spark, root))
    return (write_run_table(table, out, "events", run_id), write_run_table(quarantine, out, "quarantined_events", run_id))


_EVENT_KEY_SQL = (f"coalesce({Q.blank_to_null('uid')}, "
                  f"CASE WHEN trim(url) <> '' AND {Q.url_without_query('url')} <> '' "
                  f"THEN {Q.url_without_query('url')} END, "
                  f"lower(trim(title)) || '|' || coalesce(start, '') || '|' || coalesce(source, ''))")

INGEST_SCRAPED_EVENTS_SQL = f"""
WITH t AS (
  SELECT *, {_EVENT_KEY_SQL} AS event_key FROM raw_events WHERE trim(title) <> ''
), r AS (
  SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY scraped_at DESC, row_id DESC) AS rn,
         count(*) OVER (PARTITION BY event_key) AS n_copies
  FROM t
)
SELECT event_key, row_id, trim(title) AS title, {Q.blank_to_null('uid')} AS uid, url,
       {Q.local('start')} AS start_local, source, n_copies
FROM r WHERE rn = 1
"""


# --------------------------------------------------------------------------
# Allowed domains
# --------------------------------------------------------------------------

def allowed_domains(events: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds ``host`` and ``allowed``: the host equals an allowed domain of the
    row's source or ends with '.' plus it; an empty list allows every host.

    ``sources`` is a small configuration table joined by broadcast.
    """
    cfg = sources.select(F.col("source_id").alias("_src"),
                         F.transform("allowed_domains", lambda d: F.lower(d)).alias("_domains"))
    df = events.withColumn("host", F.when(F.col("url").isNotNull(), url_host("url")))
    df = df.join(F.broadcast(cfg), F.col("source") == F.col("_src"), "left")
    matches = F.zip_with("_domains", F.array_repeat(F.col("host"), F.size("_domains")),
                         lambda d, h: (h == d) | h.endswith(F.concat(F.lit("."), d)))
    ok = (F.col("_src").isNotNull() & F.col("host").isNotNull()
          & ((F.size("_domains") == 0) | F.array_contains(matches, True)))
    return df.withColumn("allowed", F.coalesce(ok, F.lit(False))).drop("_src", "_domains")


def filter_allowed_domains(spark: SparkSession, root: str) -> DataFrame:
    ev = raw_events(spark, root).select("row_id", "url", "source")
    return allowed_domains(ev, read_table(spark, root, "sources")).select("row_id", "host", "allowed")


_HOST_SQL = ("lower(regexp_replace(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1),"
             " '^.*@', ''), ':[0-9]*$', ''))")

FILTER_ALLOWED_DOMAINS_SQL = f"""
WITH s AS (SELECT DISTINCT source_id, allowed_domains FROM sources),
e AS (SELECT row_id, source, CASE WHEN url IS NOT NULL THEN {_HOST_SQL} END AS host FROM raw_events)
SELECT e.row_id, e.host,
  coalesce(s.source_id IS NOT NULL AND e.host IS NOT NULL AND (
    len(s.allowed_domains) = 0 OR
    len(list_filter(s.allowed_domains, lambda d: e.host = lower(d) OR ends_with(e.host, '.' || lower(d)))) > 0), false)
  AS allowed
FROM e LEFT JOIN s ON e.source = s.source_id
"""
