"""The curation job: score, enrich, exclude and select publishable events.

``curated_events`` is one lazy plan over scraped event rows: every step is a
projection of the event row (scoring, price, tags, venue, image, exclusion,
duration).  The one shuffle deals the events out over the cluster first.  The run
reports (funnel and reviewer digest) aggregate that plan by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.text import blank_to_null, is_blank, trim_ws
from eventloom.operators import enrich, scoring
from eventloom.operators.venues import match_venues
from eventloom.session import checkpoint_dir
from eventloom.plans.events import event_key_col, keep_publishable_duration, normalize_times, with_duration
from eventloom.sources import sinks
from eventloom.sources.tables import deal, read_table

MAX_DAYS = 60

CURATE_COLUMNS = ("row_id", "decision_score", "confidence", "needs_review", "paid_status", "tags",
                  "venue_id", "image")


def scored_events(events: DataFrame, model: scoring.LinearModel) -> DataFrame:
    """All titled events with score, policy columns and ``duration_days``, each computed once.

    The new columns pass through a generator.  Without it the optimizer copies
    the scoring expression into every later filter on a score or duration.
    """
    scored = scoring.apply_decision_policy(scoring.score_events(events.filter(~is_blank("title")), model), model)
    scored = with_duration(scored)
    new = [c for c in scored.columns if c not in events.columns]
    return scored.select(*events.columns, F.inline(F.array(F.struct(*new))))


def enriched_events(df: DataFrame, rules: DataFrame, venues: DataFrame, min_image_score: int = 3, max_tags: int = 5) -> DataFrame:
    """Adds price status, cost text, topic tags, venue, image and exclusion flag."""
    df = enrich.extract_cost_text(enrich.classify_price(df))
    text = enrich.event_text()
    df = enrich.infer_tags(df, rules, max_tags=max_tags, text=text)
    df = enrich.resolve_venues(df, venues)
    df = enrich.assign_images(df, rules, min_score=min_image_score, text=text)
    return enrich.apply_exclusion_rules(df)


def curated_events(events: DataFrame, model: scoring.LinearModel, rules: DataFrame, venues: DataFrame) -> DataFrame:
    """All titled events, scored and enriched (no selection yet)."""
    return enriched_events(scored_events(events, model), rules, venues)


def select_publishable(df: DataFrame, max_days: int = MAX_DAYS, hold_for_review: bool = False) -> DataFrame:
    """Predicted positives lasting at most ``max_days`` whole days (unknown or negative pass).

    ``hold_for_review`` also keeps back rows flagged for review.
    """
    df = keep_publishable_duration(df.filter(F.col("predicted") == 1), max_days)
    return df.filter(~F.col("needs_review")) if hold_for_review else df


def load_inputs(spark: SparkSession, root: str, version: str = scoring.DEFAULT_VERSION):
    model = scoring.load_model(read_table(spark, root, "model_terms"), version)
    # Scoring and enriching an event takes about a millisecond, far more than moving it, and
    # a compressed file is read by one task however many events it holds.
    return (deal(read_table(spark, root, "raw_events")), model,
            read_table(spark, root, "keyword_rules"), read_table(spark, root, "venues"))


def curate_events(spark: SparkSession, root: str, version: str = scoring.DEFAULT_VERSION) -> DataFrame:
    """Publishable events with score, confidence, review flag, price status, tags, venue and image."""
    events, model, rules, venues = load_inputs(spark, root, version)
    return enriched_events(select_publishable(scored_events(events, model)), rules, venues).select(*CURATE_COLUMNS)


def run_curation(spark: SparkSession, root: str, out: str, run_id: str,
                 version: str = scoring.DEFAULT_VERSION) -> dict[str, str]:
    """Writes the curated snapshot of a run and the export of its publishable rows.

    The curated snapshot is written once and the export is read back from it,
    so scoring runs a single time.  Returns the written folders.
    """
    events, model, rules, venues = load_inputs(spark, root, version)
    curated = curated_events(events, model, rules, venues).drop("tag_list")
    snap = sinks.write_run_table(curated, out, "curated", run_id)
    publishable = select_publishable(spark.read.parquet(snap))
    export = sinks.write_run_table(publishable.select(*CURATE_COLUMNS), out, "publishable", run_id)
    return {"curated": snap, "publishable": export}


# --------------------------------------------------------------------------
# Run reports
# --------------------------------------------------------------------------

def publish_key_col():
    """Trimmed uid, else trimmed event_id; NULL when neither is set."""
    return F.coalesce(blank_to_null("uid"), blank_to_null("event_id"))


def monthly_trends(events: DataFrame, rules: DataFrame, venues: DataFrame) -> DataFrame:
    """Monthly counts of event occurrences per venue and per tag, with those of the month before.

    An occurrence is an event at one start; its latest scrape gives venue and tags.
    """
    checkpoint_dir(events.sparkSession)
    fields = ["title", "description", "location", "category"]
    timed = normalize_times(events.where(~is_blank("title")).withColumn("event_key", event_key_col()))
    # The generator keeps the filter on the start from copying its whole parsing.
    timed = timed.select("event_key", *fields, "scraped_at", "row_id", F.inline(F.array(F.struct("start_local")))).where("start_local is not null")
    latest = (timed.groupBy("event_key", "start_local").agg(F.max_by(F.struct(*fields), F.struct("scraped_at", "row_id")).alias("row"))
              .select(F.substring(F.col("start_local").cast("string"), 1, 7).alias("month"), "row.*"))
    tags = F.when(F.size("tag_list") > 0, F.array_distinct("tag_list")).otherwise(F.array(F.lit("(none)")))
    named = F.concat(F.array(F.struct(F.lit("venue").alias("dimension"), F.col("location").alias("name"))),
                     F.transform(tags, lambda t: F.struct(F.lit("tag").alias("dimension"), t.alias("name"))))
    keys = ["month", "dimension", "name"]
    # Events are read and tagged once: what follows starts from their counts by location and tag.
    found = enrich.infer_tags(latest, rules).select("month", F.inline(named)).groupBy(*keys).agg(F.count("*").alias("events")).checkpoint()
    hosts = match_venues(found.where("dimension = 'venue'"), venues, "name").withColumn("name", F.coalesce("venue_id", F.lit("(none)")))
    counts = (hosts.groupBy(*keys).agg(F.sum("events").alias("events"))
              .unionByName(found.where("dimension = 'tag'")).checkpoint())
    totals = counts.where("dimension = 'venue'").groupBy("month").agg(F.sum("events").alias("total"))
    before = counts.select(F.substring(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1).cast("string"), 1, 7).alias("month"),
                           "dimension", "name", F.col("events").alias("previous_events"))
    return (counts.join(totals, "month").join(before, ["month", "dimension", "name"], "left")
            .select("month", "dimension", "name", "events", (F.col("events") / F.col("total")).alias("share"),
                    F.coalesce("previous_events", F.lit(0)).alias("previous_events")))


def venue_tag_trends(spark: SparkSession, root: str) -> DataFrame:
    return monthly_trends(read_table(spark, root, "raw_events"), read_table(spark, root, "keyword_rules"), read_table(spark, root, "venues"))


def run_funnel(spark: SparkSession, root: str, version: str = scoring.DEFAULT_VERSION) -> DataFrame:
    """Stage counts and rates per run: scraped, errors, classified, review, duplicates,
    selected and uploaded (selected rows whose publish key is not yet in the ledger)."""
    events, model, rules, venues = load_inputs(spark, root, version)
    scored = scoring.apply_decision_policy(scoring.score_events(events.filter(~is_blank("title")), model), model)
    scored = (with_duration(scored)
              .withColumn("_selected", (F.col("predicted") == 1)
                          & (F.col("duration_days").isNull() | (F.col("duration_days") <= MAX_DAYS)))
              .withColumn("event_key", event_key_col())
              .withColumn("publish_key", publish_key_col()))
    ledger_keys = (read_table(spark, root, "publish_ledger").select(blank_to_null("uid").alias("publish_key"))
                   .filter(F.col("publish_key").isNotNull()).distinct().withColumn("_known", F.lit(True)))
    scored = scored.join(ledger_keys, "publish_key", "left")
    per_run = scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("classified"),
        F.count_if(F.col("needs_review")).alias("needs_review"),
        F.count_distinct("event_key").alias("_keys"),
        F.count_if(F.col("_selected")).alias("selected"),
        F.count_if(F.col("_selected") & F.col("publish_key").isNotNull() & F.col("_known").isNull())
        .alias("uploaded"))
    totals = events.groupBy("run_id").agg(F.count(F.lit(1)).alias("scraped"),
                                          F.count_if(is_blank("title")).alias("errors"))
    df = totals.join(per_run, "run_id", "left").na.fill(0, ["classified", "needs_review", "_keys", "selected",
                                                             "uploaded"])

    def rate(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))

    return df.select("run_id", "scraped", "errors", "classified", "needs_review",
                     (F.col("classified") - F.col("_keys")).alias("duplicates"), "selected", "uploaded",
                     rate("classified", "scraped").alias("classified_rate"),
                     rate("selected", "classified").alias("selected_rate"),
                     rate("uploaded", "classified").alias("uploaded_rate"))


def review_digest(spark: SparkSession, root: str, version: str = scoring.DEFAULT_VERSION) -> DataFrame:
    """Display rows of each run's selected events, with the run's totals repeated."""
    from eventloom.functions.times import clock_text, with_time

    events, model, _, _ = load_inputs(spark, root, version)
    columns = ["run_id", "row_id", "title", "start", "location", "confidence", "needs_review"]
    selected = (F.col("predicted") == 1) & (F.col("duration_days").isNull() | (F.col("duration_days") <= MAX_DAYS))
    checkpoint_dir(spark)
    # Both the totals and the rows are read from one copy, so each event is scored once.
    scored = scored_events(events.select("run_id", "row_id", "title", "description", "start", "end", "location"), model)
    scored = scored.select(*columns, selected.alias("_selected")).checkpoint()
    totals = scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_all"), F.count_if("_selected").alias("n_selected"),
        F.count_if(F.col("_selected") & F.col("needs_review")).alias("n_selected_review"))
    rows = with_time(scored.filter("_selected"), "start", "_st").select(
        "run_id", "row_id", trim_ws("title").alias("title"),
        F.coalesce(clock_text(F.col("_st_local"), "datetime"), F.lit("N/A")).alias("start_text"),
        "location", F.round(F.col("confidence") * 100, 1).alias("confidence_pct"), "needs_review")
    return rows.join(totals, "run_id").select(
        "run_id", "row_id", "title", "start_text", "location", "confidence_pct", "needs_review",
        "n_all", "n_selected", (F.col("n_all") - F.col("n_selected")).alias("n_rest"), "n_selected_review")


# --------------------------------------------------------------------------
# Export
# --------------------------------------------------------------------------

def export_rows(events: DataFrame, rules: DataFrame, max_tags: int = 5) -> DataFrame:
    """Titled events with categories as ';'-joined text and tags as a JSON array."""
    df = enrich.infer_tags(events.filter(~is_blank("title")), rules, max_tags)
    return df.select("row_id", "run_id", F.array_join("category", ";").alias("category_text"),
                     F.to_json("tag_list").alias("tags_json"))


def export_events(spark: SparkSession, root: str) -> DataFrame:
    return export_rows(read_table(spark, root, "raw_events"), read_table(spark, root, "keyword_rules"))


def write_exports(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Writes one folder per run of the export, and a labelling export with a blank label."""
    events = read_table(spark, root, "raw_events")
    rows = export_rows(events, read_table(spark, root, "keyword_rules"))
    by_run = sinks.write_partitioned(rows, f"{out.rstrip('/')}/events_export", "run_id")
    labelling = (enrich.weak_label(events.filter(~is_blank("title")), read_table(spark, root, "keyword_rules"))
                 .select("row_id", "event_id", trim_ws("title").alias("title"), "description", "start",
                         "location", "url", "source", "weak_label", F.lit(None).cast("int").alias("label")))
    lab = sinks.write_table(labelling, f"{out.rstrip('/')}/labelling_export", fmt="json")
    return {"events_export": by_run, "labelling_export": lab}
