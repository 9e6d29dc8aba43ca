"""Publishing jobs: the publish ledger, its dimensions, media reuse and description rewrites.

Ledger lookups are anti/semi joins on the trimmed uid.  The ledger grows with
the data, so no side is forced to broadcast; adaptive execution broadcasts it
when it is small at run time.  New post ids continue after the largest
existing id, numbered by a distributed sort (``with_positions``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.functions import sqltext as Q
from eventloom.functions.text import blank_to_null, is_blank, trim_ws
from eventloom.functions.times import SITE_ZONE, ntz_epoch
from eventloom.operators import enrich
from eventloom.operators.ordering import with_positions
from eventloom.plans.curation import publish_key_col
from eventloom.plans.events import normalize_times
from eventloom.sources import ledger as store
from eventloom.sources.sinks import write_run_table
from eventloom.sources.tables import collect_bounded, read_table

INT32_MAX = 2_147_483_647


def _ledger_keys(ledger: DataFrame) -> DataFrame:
    return ledger.select(blank_to_null("uid").alias("_key")).filter(F.col("_key").isNotNull()).distinct()


def unpublished(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Events whose trimmed uid is blank or absent from the ledger (exact, case-sensitive)."""
    keyed = events.withColumn("_key", blank_to_null("uid"))
    fresh = keyed.join(_ledger_keys(ledger), "_key", "left_anti")
    return fresh.drop("_key")


def select_unpublished(spark: SparkSession, root: str) -> DataFrame:
    ev = read_table(spark, root, "raw_events").select("row_id", "uid")
    return unpublished(ev, read_table(spark, root, "publish_ledger")).select("row_id", "uid")


SELECT_UNPUBLISHED_SQL = """
SELECT row_id, uid FROM raw_events
WHERE nullif(trim(uid), '') IS NULL
   OR trim(uid) NOT IN (SELECT trim(uid) FROM publish_ledger WHERE nullif(trim(uid), '') IS NOT NULL)
"""


def new_ledger(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger with all its columns and ``is_new``, plus one draft row per unpublished publish key.

    The first candidate by (scraped_at, row_id) represents a key; new post ids
    follow the largest existing id in key order.
    """
    cand = (events.filter(~is_blank("title")).withColumn("_key", publish_key_col())
            .filter(F.col("_key").isNotNull()))
    firsts = (cand.groupBy("_key")
              .agg(F.min_by(trim_ws("title"), F.struct("scraped_at", "row_id")).alias("title")))
    added = new_posts(firsts, ledger).withColumn("is_new", F.lit(True))
    return ledger.withColumn("is_new", F.lit(False)).unionByName(added, allowMissingColumns=True)


def new_posts(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Draft posts for the events ``(_key, title)`` whose publish key no ledger row has."""
    fresh = events.join(_ledger_keys(ledger), "_key", "left_anti")
    top = ledger.agg(F.coalesce(F.max("post_id"), F.lit(-1)).alias("_max"))
    numbered = with_positions(fresh, [F.col("_key")], "_pos").crossJoin(F.broadcast(top))
    return numbered.select((F.col("_max") + F.col("_pos")).alias("post_id"), F.col("_key").alias("uid"), "title",
                           F.lit("draft").alias("status"))


def publish_events(spark: SparkSession, root: str) -> DataFrame:
    ledger = new_ledger(read_table(spark, root, "raw_events"), read_table(spark, root, "publish_ledger"))
    return ledger.select("post_id", "uid", "title", "status", "is_new")


def publish(spark: SparkSession, events: DataFrame, ledger_base: str, initial: DataFrame | None = None,
            dry_run: bool = True) -> DataFrame:
    """Publishes unseen events into the snapshot ledger at ``ledger_base``.

    Reads the newest snapshot (or ``initial`` when there is none), and unless
    ``dry_run`` writes the result as the next snapshot.  A rerun finds every
    key already present and writes an identical ledger with no new rows.
    """
    current = store.read_current(spark, ledger_base)
    if current is None:
        current = initial if initial is not None else spark.createDataFrame(
            [], "post_id long, uid string, title string, status string")
    result = new_ledger(events, current)
    if dry_run:
        return result
    path = store.write_next(result.drop("is_new"), ledger_base)
    return spark.read.parquet(path)


def retract_events(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Marks posts with ids in [lo, hi] (both None: all posts) for removal."""
    ledger = read_table(spark, root, "publish_ledger")
    if lo is None and hi is None:
        removed = F.lit(True)
    else:
        removed = F.lit(True)
        if lo is not None:
            removed = removed & (F.col("post_id") >= lo)
        if hi is not None:
            removed = removed & (F.col("post_id") <= hi)
    return ledger.select("post_id", "uid", removed.alias("removed"))


RETRACT_EVENTS_SQL = "SELECT post_id, uid, true AS removed FROM publish_ledger"


def retract(spark: SparkSession, ledger_base: str, lo: int | None, hi: int | None, dry_run: bool = True) -> DataFrame:
    """Removes the posts in [lo, hi] from the snapshot ledger; returns the remaining ledger."""
    current = store.read_current(spark, ledger_base)
    if current is None:
        raise ValueError(f"no ledger snapshot under {ledger_base}")
    keep = F.lit(False)
    if lo is not None or hi is not None:
        inside = F.lit(True)
        if lo is not None:
            inside = inside & (F.col("post_id") >= lo)
        if hi is not None:
            inside = inside & (F.col("post_id") <= hi)
        keep = ~inside
    remaining = current.filter(keep)
    if dry_run:
        return remaining
    return spark.read.parquet(store.write_next(remaining, ledger_base))


# --------------------------------------------------------------------------
# Epochs
# --------------------------------------------------------------------------

def _int_text(c) -> F.Column:
    """Trimmed text that is an optionally signed integer, as decimal(38,0); else NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(r"^[+-]?[0-9]{1,30}$"), t.cast("decimal(38,0)"))


def posted_start() -> F.Column:
    """Wall-clock start of a post by its date and 12-hour clock; null unless all parts are valid."""
    d = trim_ws("start_date")
    hour = F.when(trim_ws("start_hour").rlike(r"^[0-9]{1,2}$"), trim_ws("start_hour").cast("int"))
    minute = F.when(trim_ws("start_minute").rlike(r"^[0-9]{1,2}$"), trim_ws("start_minute").cast("int"))
    ampm = F.lower(trim_ws("start_ampm"))
    ok = (d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & hour.between(1, 12) & minute.between(0, 59)
          & ampm.isin("am", "pm"))
    h24 = F.when(ampm == "am", hour % 12).otherwise(F.when(hour == 12, 12).otherwise(hour + 12))
    return F.when(ok, F.try_make_timestamp_ntz(F.substring(d, 1, 4).cast("int"), F.substring(d, 6, 2).cast("int"),
                                               F.substring(d, 9, 2).cast("int"), h24, minute, F.lit(0).cast("decimal(8,6)")))


def repaired_epochs(ledger: DataFrame, zone: str = SITE_ZONE) -> DataFrame:
    new = ntz_epoch(F.convert_timezone(F.lit(zone), F.lit("UTC"), posted_start()))
    df = ledger.withColumn("new_srow", new).filter(F.col("new_srow").isNotNull())
    old = _int_text("srow")
    return df.filter(old.isNull() | (old != F.col("new_srow").cast("decimal(38,0)"))).select(
        "post_id", F.col("srow").alias("old_srow"), "new_srow")


def repair_event_epochs(spark: SparkSession, root: str) -> DataFrame:
    return repaired_epochs(read_table(spark, root, "publish_ledger"))


def outdated_posts(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Posts whose start differs from that of their event's newest listing.

    Posts and listings meet by uid.  A uid with several starts in one run is a
    recurring series, which has no start of its own, and is left out.
    """
    listed = normalize_times(events.select("row_id", "run_id", "scraped_at", "start", "end", blank_to_null("uid").alias("uid")))
    newest = F.max_by(F.struct("start_local", "row_id"), F.struct("scraped_at", "row_id"))
    # Each run is summed up first, so that a series with very many rows is small before it meets in one task.
    runs = (listed.where(F.col("uid").isNotNull() & F.col("start_local").isNotNull() & (F.length("start") > 10)).groupBy("uid", "run_id")
            .agg((F.min("start_local") != F.max("start_local")).alias("series"), newest.alias("newest"),
                 F.max(F.struct("scraped_at", "row_id")).alias("at")))
    current = runs.groupBy("uid").agg(F.bool_or("series").alias("series"), F.max_by("newest", "at").alias("newest")).where("not series")
    posts = ledger.where("status <> 'trash'").select("post_id", blank_to_null("uid").alias("uid"), posted_start().alias("posted_start"))
    minute = lambda c: F.floor(ntz_epoch(F.col(c)) / 60)
    return (posts.where("posted_start is not null").join(current, "uid")
            .select("post_id", "uid", "posted_start", F.col("newest.start_local").alias("current_start"), "newest.row_id")
            .where(minute("posted_start") != minute("current_start")))


def find_outdated_posts(spark: SparkSession, root: str) -> DataFrame:
    return outdated_posts(read_table(spark, root, "publish_ledger"), read_table(spark, root, "raw_events"))


FIND_OUTDATED_POSTS_SQL = f"""
WITH listed AS (
  SELECT row_id, run_id, scraped_at, {Q.blank_to_null('uid')} AS uid, {Q.local('start')} AS start_local
  FROM raw_events WHERE length(start) > 10
), series AS (
  SELECT uid FROM listed WHERE start_local IS NOT NULL GROUP BY uid, run_id HAVING count(DISTINCT start_local) > 1
), newest AS (
  SELECT uid, arg_max(start_local, (scraped_at, row_id)) AS current_start, arg_max(row_id, (scraped_at, row_id)) AS row_id
  FROM listed WHERE start_local IS NOT NULL AND uid IS NOT NULL GROUP BY uid
), posts AS (
  SELECT post_id, {Q.blank_to_null('uid')} AS uid,
         try_strptime(trim(start_date) || ' ' || trim(start_hour) || ':' || trim(start_minute) || ' ' || trim(start_ampm),
                      '%Y-%m-%d %I:%M %p') AS posted_start
  FROM publish_ledger WHERE status <> 'trash'
)
SELECT post_id, uid, posted_start, current_start, row_id FROM posts JOIN newest USING (uid)
WHERE uid NOT IN (SELECT uid FROM series WHERE uid IS NOT NULL)
  AND date_trunc('minute', posted_start) <> date_trunc('minute', current_start)
"""


def validate_event_epochs(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_table(spark, root, "publish_ledger")
    empty = F.coalesce(F.length(trim_ws("srow")) == 0, F.lit(True))
    v = _int_text("srow")
    bad = v.isNull() | (v < 0) | (v > INT32_MAX)
    return ledger.agg(F.count_if(~empty).alias("checked"), F.count_if(~empty & bad).alias("failed"),
                      F.count_if(empty).alias("skipped"))


VALIDATE_EVENT_EPOCHS_SQL = """
WITH t AS (SELECT trim(coalesce(srow, '')) AS s FROM publish_ledger),
v AS (SELECT s, CASE WHEN regexp_matches(s, '^[+-]?[0-9]{1,30}$') THEN CAST(s AS DECIMAL(38, 0)) END AS x FROM t)
SELECT count_if(s <> '') AS checked,
       count_if(s <> '' AND (x IS NULL OR x < 0 OR x > 2147483647)) AS failed,
       count_if(s = '') AS skipped
FROM v
"""

DEFAULT_AS_OF = int(dt.datetime(2026, 6, 15, tzinfo=dt.timezone.utc).timestamp())


def calendar_health(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF, min_upcoming: int = 5,
                    newest: int = 100) -> DataFrame:
    """Per calendar: upcoming starts among the ``newest`` published posts."""
    posts = read_table(spark, root, "publish_ledger").filter(F.col("status") == "publish")
    w = Window.partitionBy("calendar").orderBy(F.col("post_id").desc())
    top = posts.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= newest)
    up = F.coalesce(_int_text("srow") >= as_of, F.lit(False))
    return (top.groupBy("calendar").agg(F.count(F.lit(1)).alias("considered"), F.count_if(up).alias("upcoming"))
            .withColumn("healthy", F.col("upcoming") >= min_upcoming))


CALENDAR_HEALTH_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY calendar ORDER BY post_id DESC) AS rn
           FROM publish_ledger WHERE status = 'publish'),
t AS (SELECT calendar, CASE WHEN regexp_matches(trim(srow), '^[+-]?[0-9]{{1,30}}$')
                            THEN CAST(trim(srow) AS DECIMAL(38, 0)) END AS x FROM p WHERE rn <= 100)
SELECT calendar, count(*) AS considered, count_if(coalesce(x >= {DEFAULT_AS_OF}, false)) AS upcoming,
       count_if(coalesce(x >= {DEFAULT_AS_OF}, false)) >= 5 AS healthy
FROM t GROUP BY calendar
"""


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------

MAX_TAGS_IN_DIMENSION = 100_000


def assign_dimension_ids(names: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """(name, id) for every distinct name: existing ids kept, new names numbered after the largest id."""
    distinct = names.filter(F.col("name").isNotNull()).distinct()
    if existing is None:
        existing = names.sparkSession.createDataFrame([], "name string, id long")
    new = distinct.join(existing.select("name"), "name", "left_anti")
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    added = with_positions(new, [F.col("name")], "_pos").crossJoin(F.broadcast(top)).select(
        "name", (F.col("_max") + F.col("_pos")).alias("id"))
    return existing.select("name", "id").unionByName(added)


def dimensions(events: DataFrame, venues: DataFrame, rules: DataFrame,
               locations: DataFrame | None = None, tags: DataFrame | None = None):
    """(events with location_name, location_id and tag_ids, location dimension, tag dimension)."""
    df = enrich.resolve_venues(events, venues)
    df = enrich.infer_tags(df, rules)
    df = df.withColumn("location_name", F.coalesce(F.col("canonical_name"), blank_to_null("location")))
    loc_dim = assign_dimension_ids(df.select(F.col("location_name").alias("name")), locations)
    # Tags come from the bounded tag taxonomy, so their dimension is built from the rules.
    tag_names = rules.filter(F.col("rule_set") == "tag").select(F.col("name")).distinct()
    tag_dim = assign_dimension_ids(tag_names, tags)
    tag_rows = collect_bounded(tag_dim, MAX_TAGS_IN_DIMENSION, "tag dimension")
    if tag_rows:
        tag_map = F.map_from_arrays(F.array(*[F.lit(r["name"]) for r in tag_rows]),
                                    F.array(*[F.lit(r["id"]).cast("long") for r in tag_rows]))
        tag_ids = F.transform("tag_list", lambda t: F.element_at(tag_map, t))
    else:
        tag_ids = F.array().cast("array<bigint>")
    out = (df.join(loc_dim.withColumnRenamed("name", "location_name").withColumnRenamed("id", "location_id"),
                   "location_name", "left")
           .withColumn("tag_ids", tag_ids))
    return out, loc_dim, tag_dim


def upsert_dimensions(spark: SparkSession, root: str) -> DataFrame:
    out, _, _ = dimensions(read_table(spark, root, "raw_events"), read_table(spark, root, "venues"),
                           read_table(spark, root, "keyword_rules"))
    return out.select("row_id", "location_name", "location_id", "tag_ids")


def write_dimensions(spark: SparkSession, root: str, base: str) -> dict[str, str]:
    """Extends the location and tag dimension snapshots under ``base``; a rerun adds no ids."""
    loc_base, tag_base = f"{base.rstrip('/')}/locations", f"{base.rstrip('/')}/tags"
    _, loc, tag = dimensions(read_table(spark, root, "raw_events"), read_table(spark, root, "venues"),
                             read_table(spark, root, "keyword_rules"),
                             store.read_current(spark, loc_base), store.read_current(spark, tag_base))
    return {"locations": store.write_next(loc, loc_base), "tags": store.write_next(tag, tag_base)}


# --------------------------------------------------------------------------
# Media
# --------------------------------------------------------------------------

def match_media(files: DataFrame, library: DataFrame) -> DataFrame:
    """Reuses library media by content hash, then file name in the stored URL, then slug."""
    f = files.withColumn("sha", F.sha2(F.col("content"), 256)).withColumn(
        "_stem", F.lower(F.regexp_replace("filename", r"\.[^.]*$", "")))
    by_sha = (library.filter(F.col("sha256").isNotNull()).groupBy(F.col("sha256").alias("sha"))
              .agg(F.min("media_id").alias("_m_hash")))
    by_name = (library.select(F.regexp_extract(F.regexp_replace("source_url", r"[?#].*$", ""), r"([^/]*)$", 1)
                              .alias("filename"), "media_id")
               .groupBy("filename").agg(F.min("media_id").alias("_m_name")))
    by_slug = (library.filter(F.col("slug").isNotNull()).groupBy(F.col("slug").alias("_stem"))
               .agg(F.min("media_id").alias("_m_slug")))
    j = f.join(by_sha, "sha", "left").join(by_name, "filename", "left").join(by_slug, "_stem", "left")
    match = (F.when(F.col("_m_hash").isNotNull(), F.lit("hash")).when(F.col("_m_name").isNotNull(), F.lit("filename"))
             .when(F.col("_m_slug").isNotNull(), F.lit("slug")).otherwise(F.lit("new")))
    return j.select("file_id", "filename", "sha", F.coalesce("_m_hash", "_m_name", "_m_slug").alias("media_id"),
                    match.alias("match"))


def dedupe_media(spark: SparkSession, root: str) -> DataFrame:
    out = match_media(read_table(spark, root, "media_files"), read_table(spark, root, "media_library"))
    return out.select("file_id", "sha", "media_id", "match")


DEDUPE_MEDIA_SQL = """
WITH f AS (SELECT file_id, filename, sha256(content) AS sha,
                  lower(regexp_replace(filename, '\\.[^.]*$', '')) AS stem FROM media_files),
h AS (SELECT sha256 AS sha, min(media_id) AS m FROM media_library WHERE sha256 IS NOT NULL GROUP BY 1),
n AS (SELECT regexp_extract(regexp_replace(source_url, '[?#].*$', ''), '([^/]*)$', 1) AS filename,
             min(media_id) AS m FROM media_library GROUP BY 1),
s AS (SELECT slug, min(media_id) AS m FROM media_library WHERE slug IS NOT NULL GROUP BY 1)
SELECT f.file_id, f.sha, coalesce(h.m, n.m, s.m) AS media_id,
  CASE WHEN h.m IS NOT NULL THEN 'hash' WHEN n.m IS NOT NULL THEN 'filename' WHEN s.m IS NOT NULL THEN 'slug'
       ELSE 'new' END AS match
FROM f LEFT JOIN h ON f.sha = h.sha LEFT JOIN n ON f.filename = n.filename LEFT JOIN s ON f.stem = s.slug
"""


def record_media_hashes(spark: SparkSession, root: str, base: str) -> str:
    """Writes (sha, media_id, match) of every offered file as the next hash-cache snapshot."""
    out = dedupe_media(spark, root)
    return store.write_next(out.select("sha", "media_id", "match", "file_id"), base)


def audit_image_mapping(spark: SparkSession, root: str) -> DataFrame:
    titles = (read_table(spark, root, "raw_events").select(trim_ws("title").alias("title"))
              .filter(F.length("title") > 0).distinct())
    files = read_table(spark, root, "media_files").select(
        trim_ws("event_title").alias("title"), (F.length("content") > 0).alias("_present"))
    per = files.groupBy("title").agg(F.count(F.lit(1)).alias("n_files"), F.bool_or("_present").alias("_any"))
    j = titles.join(per, "title", "left")
    status = (F.when(F.col("_any"), F.lit("found")).when(F.col("n_files") > 0, F.lit("missing_file"))
              .otherwise(F.lit("unmapped")))
    return j.select("title", F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"), status.alias("status"))


AUDIT_IMAGE_MAPPING_SQL = """
WITH t AS (SELECT DISTINCT trim(title) AS title FROM raw_events WHERE trim(title) <> ''),
f AS (SELECT trim(event_title) AS title, count(*) AS n, bool_or(octet_length(content) > 0) AS present
      FROM media_files GROUP BY 1)
SELECT t.title, coalesce(f.n, 0) AS n_files,
  CASE WHEN f.present THEN 'found' WHEN f.n > 0 THEN 'missing_file' ELSE 'unmapped' END AS status
FROM t LEFT JOIN f USING (title)
"""


# --------------------------------------------------------------------------
# Description rewrites
# --------------------------------------------------------------------------

def cache_key_col() -> F.Column:
    """MD5 hex of the original title, description and location joined by '|' (NULL as empty)."""
    return F.md5(F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in ("title", "description", "location")]))


def cache_hits(cache: DataFrame) -> DataFrame:
    """The latest non-NULL cached description per key."""
    return (cache.filter(F.col("description").isNotNull()).groupBy("cache_key")
            .agg(F.max_by("description", F.struct("created_at", "description")).alias("_cached")))


def rewrite_candidates(events: DataFrame, cache: DataFrame) -> DataFrame:
    cand = events.filter(~is_blank("description")).withColumn("cache_key", cache_key_col())
    return cand.join(cache_hits(cache), "cache_key", "left").withColumn("hit", F.col("_cached").isNotNull())


Rewriter = Callable[[pd.DataFrame], pd.Series]


def run_rewriter(misses: DataFrame, rewriter: Rewriter) -> DataFrame:
    """Applies ``rewriter`` to Arrow batches of (cache_key, title, description, location).

    Returns (cache_key, rewritten) with NULL where the rewriter failed.
    """

    def apply(batches):
        for b in batches:
            try:
                text = rewriter(b)
            except Exception:  # a failed batch keeps its originals
                text = pd.Series([None] * len(b), dtype="object")
            yield pd.DataFrame({"cache_key": b["cache_key"], "rewritten": text.values})

    return misses.mapInPandas(apply, "cache_key string, rewritten string")


def rewrite_descriptions(spark: SparkSession, root: str, rewriter: Rewriter | None = None,
                         cache_out: str | None = None) -> DataFrame:
    """Cached rewrites for hits; misses go to ``rewriter`` once per distinct key,
    or keep their text where there is none.

    ``cache_out`` holds the cache as numbered snapshots and starts from the stored
    ``rewrite_cache``.  Successful new rewrites are written as its next snapshot and
    read back, so the rewriter runs exactly once even if the plan is evaluated
    again, and the next run finds them; failures are never cached.
    """
    cache = store.read_current(spark, cache_out) if cache_out is not None else None
    if cache is None:
        cache = read_table(spark, root, "rewrite_cache")
    cand = rewrite_candidates(read_table(spark, root, "raw_events"), cache)
    if rewriter is None:
        return cand.select("row_id", "cache_key", "hit", F.coalesce("_cached", "description").alias("description"))
    misses = (cand.filter(~F.col("hit")).groupBy("cache_key")
              .agg(F.min_by(F.struct("title", "description", "location"), F.col("row_id")).alias("m"))
              .select("cache_key", "m.*"))
    fresh = run_rewriter(misses, rewriter)
    if cache_out is not None:
        new = fresh.filter(F.col("rewritten").isNotNull()).select(
            "cache_key", F.col("rewritten").alias("description"), F.lit("rewriter").alias("writer"),
            F.current_timestamp().cast(cache.schema["created_at"].dataType).alias("created_at"))
        snapshot = store.write_next(cache.unionByName(new, allowMissingColumns=True), cache_out)
        fresh = cache_hits(spark.read.parquet(snapshot)).select("cache_key", F.col("_cached").alias("rewritten"))
    out = cand.join(fresh, "cache_key", "left")
    text = F.when(F.col("hit"), F.col("_cached")).otherwise(F.coalesce("rewritten", "description"))
    return out.select("row_id", "cache_key", "hit", text.alias("description"))


def changed_rows(rewritten: DataFrame, events: DataFrame) -> int:
    """Number of candidates whose description changed."""
    j = rewritten.alias("r").join(events.select("row_id", F.col("description").alias("_orig")), "row_id")
    return j.filter(~F.col("description").eqNullSafe(F.col("_orig"))).count()


REWRITE_DESCRIPTIONS_SQL = """
WITH c AS (SELECT row_id, md5(coalesce(title, '') || '|' || coalesce(description, '') || '|' || coalesce(location, ''))
                  AS cache_key, description FROM raw_events WHERE trim(coalesce(description, '')) <> ''),
h AS (SELECT cache_key, arg_max(description, (created_at, description)) AS cached FROM rewrite_cache
      WHERE description IS NOT NULL GROUP BY 1)
SELECT c.row_id, c.cache_key, h.cached IS NOT NULL AS hit, coalesce(h.cached, c.description) AS description
FROM c LEFT JOIN h USING (cache_key)
"""


def batch_rewrite_requests(spark: SparkSession, root: str) -> DataFrame:
    cand = rewrite_candidates(read_table(spark, root, "raw_events"), read_table(spark, root, "rewrite_cache"))
    misses = (cand.filter(~F.col("hit")).groupBy("cache_key")
              .agg(F.min_by(F.struct("title", "description", "location"), F.col("row_id")).alias("m"),
                   F.count(F.lit(1)).alias("n_rows")))
    req = F.to_json(F.struct(F.col("cache_key").alias("custom_id"), F.col("m.title").alias("title"),
                             F.col("m.description").alias("description"), F.col("m.location").alias("location")))
    return misses.select(F.col("cache_key").alias("custom_id"), "m.title", "m.description", "m.location",
                         req.alias("request"), "n_rows")


def write_rewrite_requests(spark: SparkSession, root: str, out: str, run_id: str) -> str:
    """Writes one run's request table for a batch rewriting service; returns its folder."""
    return write_run_table(batch_rewrite_requests(spark, root), out, "rewrite_requests", run_id)


def join_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Successful, trimmed responses (custom_id, text) joined back to their requests."""
    ok = responses.select("custom_id", trim_ws("text").alias("rewritten")).filter(F.length("rewritten") > 0)
    return requests.join(ok, "custom_id", "left")
