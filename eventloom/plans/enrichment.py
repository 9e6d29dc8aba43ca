"""Jobs that enrich scraped events: price status, cost sentence, tags, venues,
images, exclusions, weak labels, classifier features, TF-IDF and scores.

Most are projections of the event row, with small rule tables compiled into column
expressions.  Enriching an event takes far longer than moving it, and a compressed
file is read by one task however many events it holds, so the costly jobs deal the
events out over the cluster first.  Terms meet a model's vocabulary in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.functions import sqltext as Q
from eventloom.functions.text import is_blank, trim_ws
from eventloom.functions.times import clock_text, ntz_epoch, parse_time
from eventloom.operators import enrich, scoring
from eventloom.operators.features import NUMERIC_FEATURES, build_features as features_of, scale_features as scales_of
from eventloom.operators.tags import with_tags
from eventloom.operators.venues import match_venues
from eventloom.session import checkpoint_dir
from eventloom.sources.tables import deal, read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_events")


def _dealt(spark: SparkSession, root: str) -> DataFrame:
    return deal(_events(spark, root))


def classify_price(spark: SparkSession, root: str) -> DataFrame:
    return enrich.classify_price(_dealt(spark, root)).select("row_id", "paid_status", "is_free")


def extract_cost_text(spark: SparkSession, root: str) -> DataFrame:
    return enrich.extract_cost_text(_dealt(spark, root)).select("row_id", "cost_text")


def infer_tags(spark: SparkSession, root: str, max_tags: int = 5) -> DataFrame:
    return with_tags(_dealt(spark, root), read_table(spark, root, "keyword_rules"), max_tags).select("row_id", "tags")


def normalize_tags(spark: SparkSession, root: str) -> DataFrame:
    df = enrich.normalize_tags(_events(spark, root), read_table(spark, root, "keyword_rules"))
    return df.select("row_id", "tags", "display_names")


def resolve_venues(spark: SparkSession, root: str) -> DataFrame:
    df = match_venues(_events(spark, root).select("row_id", "location"), read_table(spark, root, "venues"))
    return df.select("row_id", "venue_id", "canonical_name")


def attach_venue_details(spark: SparkSession, root: str) -> DataFrame:
    venues = read_table(spark, root, "venues")
    df = match_venues(_events(spark, root).select("row_id", "location"), venues).select("row_id", "venue_id")
    return enrich.attach_venue_details(df, venues).select(
        "row_id", "venue_id", "venue_name", "city", "state", "address")


def enrich_events(spark: SparkSession, root: str, max_tags: int = 5) -> DataFrame:
    """Price status, event type, cost sentence, tags, venue and exclusion flag of every event.

    Each comes from the event's original fields, as in the job of its own.
    """
    df = enrich.extract_cost_text(enrich.classify_price(_dealt(spark, root)))
    df = with_tags(df, read_table(spark, root, "keyword_rules"), max_tags)
    df = match_venues(enrich.apply_exclusion_rules(df), read_table(spark, root, "venues"))
    kind = F.when(F.col("paid_status") == "FREE", "free_event").when(F.col("paid_status") == "PAID", "paid_event").otherwise("event")
    return df.select("row_id", "is_free", "paid_status", kind.alias("event_type"), "cost_text", "tags", "venue_id",
                     F.col("canonical_name").alias("normalized_location"), "should_filter", "filter_reason")


def assign_images(spark: SparkSession, root: str, min_score: int = 3) -> DataFrame:
    df = enrich.assign_images(_dealt(spark, root), read_table(spark, root, "keyword_rules"), min_score)
    return df.select("row_id", "image", "image_score")


def apply_exclusion_rules(spark: SparkSession, root: str) -> DataFrame:
    return enrich.apply_exclusion_rules(_dealt(spark, root)).select("row_id", "should_filter", "filter_reason")


def weak_label(spark: SparkSession, root: str) -> DataFrame:
    rules = read_table(spark, root, "keyword_rules")
    return enrich.weak_label(_events(spark, root), rules).select("row_id", "weak_label")


WEAK_LABEL_SQL = """
WITH terms AS (
  SELECT DISTINCT rule_set, unnest(terms).term AS term FROM keyword_rules
  WHERE rule_set IN ('weak_negative', 'weak_positive')
), t AS (
  SELECT row_id, lower(coalesce(title, '') || ' ' || coalesce(description, '')) AS txt FROM raw_events
)
SELECT row_id,
  CASE WHEN EXISTS (SELECT 1 FROM terms WHERE rule_set = 'weak_negative' AND contains(txt, term)) THEN 0
       WHEN EXISTS (SELECT 1 FROM terms WHERE rule_set = 'weak_positive' AND contains(txt, term)) THEN 1
  END AS weak_label
FROM t
"""

ASSIGN_IMAGES_SQL = """
WITH rules AS (
  SELECT DISTINCT ordinal, name, terms FROM keyword_rules WHERE rule_set = 'image'
), terms AS (
  SELECT ordinal, name, t.term AS term, t.weight AS weight
  FROM (SELECT ordinal, name, unnest(terms) AS t FROM rules)
), txt AS (
  SELECT row_id, lower(concat_ws(' ', nullif(title, ''), nullif(description, ''), nullif(location, ''),
                                 nullif(array_to_string(category, ' '), ''))) AS txt
  FROM raw_events
), scores AS (
  SELECT x.row_id, r.ordinal, r.name,
         coalesce((SELECT sum(weight) FROM (SELECT DISTINCT term, weight FROM terms
                   WHERE terms.ordinal = r.ordinal AND contains(coalesce(x.txt, ''), term))), 0) AS score
  FROM txt x CROSS JOIN rules r
), best AS (
  SELECT row_id, arg_min(name, (-score, ordinal)) AS name, max(score) AS score FROM scores GROUP BY row_id
)
SELECT row_id, CASE WHEN score >= 3 AND score > 0 THEN name END AS image, CAST(score AS INT) AS image_score
FROM best
"""


# --------------------------------------------------------------------------
# Classifier features, TF-IDF and scores
# --------------------------------------------------------------------------

def build_features(spark: SparkSession, root: str) -> DataFrame:
    return features_of(_dealt(spark, root)).select("row_id", "text", *NUMERIC_FEATURES)


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    return scales_of(features_of(_events(spark, root)).select(*NUMERIC_FEATURES))


def _vocabulary(spark: SparkSession, root: str, version: str) -> DataFrame:
    return scoring.vocabulary(read_table(spark, root, "model_terms"), version)


def score_events(spark: SparkSession, root: str, version: str = scoring.DEFAULT_VERSION) -> DataFrame:
    return scoring.score_by_terms(_events(spark, root), read_table(spark, root, "model_terms"), version)


def tfidf_transform(spark: SparkSession, root: str, version: str = scoring.DEFAULT_VERSION) -> DataFrame:
    return scoring.long_tfidf(_events(spark, root), _vocabulary(spark, root, version))


def top_terms_per_document(spark: SparkSession, root: str, n: int = 12,
                           version: str = scoring.DEFAULT_VERSION) -> DataFrame:
    """The ``n`` heaviest terms of each event.

    The window is partitioned by event, so each partition is one event's few
    terms; Spark plans it as a group-limited window (no global sort).
    """
    long = scoring.long_tfidf(_events(spark, root), _vocabulary(spark, root, version))
    w = Window.partitionBy("row_id").orderBy(F.col("weight").desc(), F.col("term"))
    return (long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("row_id", F.col("rank").cast("int").alias("rank"), "term", "weight"))


def feature_space_stats(spark: SparkSession, root: str, top: int = 25,
                        version: str = scoring.DEFAULT_VERSION) -> DataFrame:
    """Shape and density of the TF-IDF space and its ``top`` most common terms."""
    events = _events(spark, root)
    known = _vocabulary(spark, root, version)
    checkpoint_dir(spark)
    dfs = scoring.long_tfidf(events, known).groupBy("term").agg(F.count(F.lit(1)).alias("df")).checkpoint()
    totals = (events.agg(F.count(F.lit(1)).alias("n_docs"))
              .crossJoin(dfs.agg(F.coalesce(F.sum("df"), F.lit(0)).alias("nnz")))
              .crossJoin(known.agg(F.count(F.lit(1)).alias("n_terms"))))
    ranked = (dfs.orderBy(F.col("df").desc(), F.col("term")).limit(top)
              .withColumn("rank", F.row_number().over(Window.orderBy(F.col("df").desc(), F.col("term")))))
    dens = F.try_divide(F.col("nnz").cast("double"), F.col("n_docs") * F.col("n_terms"))
    return (ranked.crossJoin(F.broadcast(totals))
            .select(F.col("rank").cast("int").alias("rank"), "term", "df", "n_docs", "n_terms", "nnz",
                    F.coalesce(dens, F.lit(0.0)).alias("density"),
                    F.coalesce(F.try_divide(F.col("nnz").cast("double"), F.col("n_docs")), F.lit(0.0))
                    .alias("nnz_per_doc")))


# --------------------------------------------------------------------------
# Calendar post fields
# --------------------------------------------------------------------------

def clock_parts(wall, prefix: str) -> list:
    """Local epoch (wall clock read as UTC), date, 12-hour hour, minute and am/pm."""
    return [
        ntz_epoch(wall).alias(f"{prefix}_epoch"),
        clock_text(wall, "date").alias(f"{prefix}_date"),
        clock_text(wall, "hh").alias(f"{prefix}_hour"),
        clock_text(wall, "mm").alias(f"{prefix}_minute"),
        clock_text(wall, "ampm").alias(f"{prefix}_ampm"),
    ]


def calendar_payload(events: DataFrame) -> DataFrame:
    """Calendar post fields of titled events (see ``build_calendar_payload``)."""
    df = events.filter(~is_blank("title"))
    df = enrich.classify_price(df)
    df = df.withColumn("_sw", parse_time("start").wall).withColumn("_ew", parse_time("end").wall)
    s, e = F.col("_sw"), F.col("_ew")
    return df.select("row_id", F.when(~is_blank("uid"), trim_ws("uid")).alias("uid"),
                     *clock_parts(s, "start")[:5], clock_parts(e, "end")[0],
                     F.when(F.col("paid_status") == "FREE", F.lit("yes")).otherwise(F.lit("no")).alias("free_flag"))


def build_calendar_payload(spark: SparkSession, root: str) -> DataFrame:
    return calendar_payload(_dealt(spark, root)).select(
        "row_id", "uid", "start_epoch", "start_date", "start_hour", "start_minute", "start_ampm",
        "end_epoch", "free_flag")
