"""Jobs over label files (``label_rows``): coercion, sources, series, dedup,
merging, propagation, review queues, training sets, splits and profiles.

Per-series and per-key work is ``groupBy`` with partial aggregation followed
by a join back on the key, never a window over a whole series, so a series
that holds a large share of the rows is pre-combined in every task and the
join back is left to adaptive execution (skew splitting, or a broadcast of the
small per-series side when it is small at run time).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.functions import sqltext as Q
from eventloom.functions.labels import coerce_label, dedupe_key_col, label_col, series_id_col, source_slug_col
from eventloom.functions.text import blank_to_null, is_blank, strip_boilerplate, trim_ws
from eventloom.operators.features import fit_vocabulary as fit_terms
from eventloom.operators.ordering import with_positions
from eventloom.sources.tables import read_table


def label_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "label_rows")


def with_labels(df: DataFrame) -> DataFrame:
    """Adds ``label_value`` (clean 0/1 or NULL) and ``series_id``."""
    return df.withColumn("label_value", label_col()).withColumn("series_id", series_id_col())


# --------------------------------------------------------------------------
# Row-level cleaning
# --------------------------------------------------------------------------

def coerce_labels(spark: SparkSession, root: str) -> DataFrame:
    return label_rows(spark, root).select("row_id", label_col().alias("label"),
                                          label_col().isNotNull().alias("has_label"))


_LABEL = f"coalesce({Q.coerce_label('label')}, {Q.coerce_label('is_community_event')})"

COERCE_LABELS_SQL = f"""
SELECT row_id, {_LABEL} AS label, {_LABEL} IS NOT NULL AS has_label FROM label_rows
"""


def backfill_source(spark: SparkSession, root: str) -> DataFrame:
    return label_rows(spark, root).select("row_id", source_slug_col().alias("source_slug"))


def _nonblank_slug_sql(c: str) -> str:
    s = Q.slug(c)
    return f"CASE WHEN {s} <> '' AND {s} NOT IN ('nan', 'none') THEN {s} END"


_HOST = ("lower(regexp_replace(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1),"
         " '^.*@', ''), ':[0-9]*$', ''))")
_SOURCE_SLUG = (f"coalesce({_nonblank_slug_sql('source')}, "
                f"{_nonblank_slug_sql(chr(40) + 'regexp_replace(' + _HOST + ', ' + chr(39) + '^www[.]' + chr(39) + ', ' + chr(39) + chr(39) + ')' + chr(41))}, "
                f"{_nonblank_slug_sql(chr(40) + 'regexp_replace(regexp_replace(_source_file, ' + chr(39) + '^.*[/]' + chr(39) + ', ' + chr(39) + chr(39) + '), ' + chr(39) + '[.][^.]*$' + chr(39) + ', ' + chr(39) + chr(39) + ')' + chr(41))}, "
                f"'unknown')")

BACKFILL_SOURCE_SQL = f"""
SELECT row_id, {_SOURCE_SLUG} AS source_slug FROM label_rows
"""


def assign_series_ids(spark: SparkSession, root: str) -> DataFrame:
    return label_rows(spark, root).select("row_id", series_id_col().alias("series_id"))


def _plain_sql(c: str) -> str:
    return f"regexp_replace(trim(regexp_replace(lower(coalesce({c}, '')), '\\s+', ' ', 'g')), '[^a-z0-9 ]', '', 'g')"


_SERIES = (f"coalesce({Q.blank_to_null('uid')}, "
           f"CASE WHEN trim(url) <> '' AND trim({Q.url_without_query('url')}) <> '' THEN {Q.url_without_query('url')} END, "
           f"{_plain_sql('title')} || '|' || {_plain_sql('location')})")

ASSIGN_SERIES_IDS_SQL = f"""
SELECT row_id, {_SERIES} AS series_id FROM label_rows
"""


# --------------------------------------------------------------------------
# Deduplication and merging
# --------------------------------------------------------------------------

def first_per_key(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """The lowest-row_id row per key (``min_by``, partially aggregated), with ``n_rows``."""
    return (df.groupBy(key)
            .agg(F.min_by(F.struct(*cols), F.col("row_id")).alias("_k"), F.count(F.lit(1)).alias("n_rows"))
            .select(key, "_k.*", "n_rows"))


def dedupe_label_rows(spark: SparkSession, root: str) -> DataFrame:
    df = label_rows(spark, root).withColumn("event_key", dedupe_key_col())
    return first_per_key(df, "event_key", ["row_id"]).select("event_key", "row_id", "n_rows")


_DEDUPE_KEY = ("CASE WHEN trim(url) <> '' THEN 'url:' || lower(trim(url)) ELSE "
               "'tss:' || coalesce(lower(trim(title)), '') || '|' || coalesce(trim(start), '') || '|' || "
               "coalesce(lower(trim(source)), '') END")

DEDUPE_LABEL_ROWS_SQL = f"""
SELECT {_DEDUPE_KEY} AS event_key, min(row_id) AS row_id, count(*) AS n_rows
FROM label_rows GROUP BY 1
"""


def merge_label_sets(spark: SparkSession, root: str, existing_prefix: str = "events_") -> DataFrame:
    """One row per trimmed uid by label-source precedence; blank uids pass unmerged."""
    df = label_rows(spark, root)
    src = F.lower(trim_ws("label_source"))
    rank = (F.when(F.col("_source_file").startswith(existing_prefix) | is_blank("label_source")
                   | (src == "manual"), F.lit(1))
            .when(src == "model_prediction", F.lit(2))
            .when(src == "series_propagation", F.lit(3)).otherwise(F.lit(4)))
    keyed = df.withColumn("_uid", blank_to_null("uid")).withColumn("_rank", rank)
    merged = (keyed.filter(F.col("_uid").isNotNull()).groupBy("_uid")
              .agg(F.min_by(F.col("row_id"), F.struct("_rank", "row_id")).alias("row_id"))
              .select(F.col("_uid").alias("uid"), "row_id"))
    return merged.unionByName(keyed.filter(F.col("_uid").isNull()).select("uid", "row_id"))


MERGE_LABEL_SETS_SQL = """
WITH k AS (
  SELECT row_id, uid, nullif(trim(uid), '') AS tuid,
    CASE WHEN starts_with(_source_file, 'events_') OR trim(coalesce(label_source, '')) = ''
              OR lower(trim(label_source)) = 'manual' THEN 1
         WHEN lower(trim(label_source)) = 'model_prediction' THEN 2
         WHEN lower(trim(label_source)) = 'series_propagation' THEN 3 ELSE 4 END AS rnk
  FROM label_rows
)
SELECT tuid AS uid, arg_min(row_id, (rnk, row_id)) AS row_id FROM k WHERE tuid IS NOT NULL GROUP BY tuid
UNION ALL
SELECT uid, row_id FROM k WHERE tuid IS NULL
"""


# --------------------------------------------------------------------------
# Propagation by series
# --------------------------------------------------------------------------

def series_label_stats(df: DataFrame) -> DataFrame:
    """Per series: counts of label 0 and 1 among labelled rows (series with labels only)."""
    return (df.filter(F.col("label_value").isNotNull()).groupBy("series_id")
            .agg(F.count_if(F.col("label_value") == 0).alias("_n0"),
                 F.count_if(F.col("label_value") == 1).alias("_n1")))


def propagate_unanimous_labels(df: DataFrame) -> DataFrame:
    """Fills NULL labels in series whose labelled rows agree; adds ``filled``."""
    stats = series_label_stats(df)
    j = df.join(stats, "series_id", "left")
    unanimous = F.when((F.col("_n0") > 0) & (F.col("_n1") == 0), F.lit(0)).when(
        (F.col("_n1") > 0) & (F.col("_n0") == 0), F.lit(1))
    filled = F.col("label_value").isNull() & unanimous.isNotNull()
    return (j.withColumn("filled", filled)
            .withColumn("label_value", F.coalesce(F.col("label_value"), unanimous))
            .drop("_n0", "_n1"))


def propagate_unanimous(spark: SparkSession, root: str) -> DataFrame:
    df = propagate_unanimous_labels(with_labels(label_rows(spark, root)))
    return df.select("row_id", F.col("label_value").alias("label"), "filled")


_SERIES_LABELS_CTE = f"""
WITH l AS (SELECT row_id, label_source, {_LABEL} AS lv, {_SERIES} AS sid FROM label_rows),
s AS (SELECT sid, count_if(lv = 0) AS n0, count_if(lv = 1) AS n1 FROM l WHERE lv IS NOT NULL GROUP BY sid)
"""

PROPAGATE_UNANIMOUS_SQL = _SERIES_LABELS_CTE + """
SELECT l.row_id,
  coalesce(l.lv, CASE WHEN s.n0 > 0 AND s.n1 = 0 THEN 0 WHEN s.n1 > 0 AND s.n0 = 0 THEN 1 END) AS label,
  l.lv IS NULL AND (CASE WHEN s.n0 > 0 AND s.n1 = 0 THEN 0 WHEN s.n1 > 0 AND s.n0 = 0 THEN 1 END) IS NOT NULL
    AS filled
FROM l LEFT JOIN s USING (sid)
"""


def propagate_majority_labels(df: DataFrame) -> DataFrame:
    """Every row of a labelled series takes the series majority (ties give 0)."""
    stats = series_label_stats(df)
    j = df.join(stats, "series_id", "left")
    has = F.col("_n0").isNotNull()
    major = F.when(F.col("_n1") > F.col("_n0"), F.lit(1)).otherwise(F.lit(0))
    return (j.withColumn("label_value", F.when(has, major).otherwise(F.col("label_value")))
            .withColumn("label_source", F.when(has, F.lit("series_propagation")).otherwise(F.col("label_source")))
            .drop("_n0", "_n1"))


def propagate_majority(spark: SparkSession, root: str) -> DataFrame:
    df = propagate_majority_labels(with_labels(label_rows(spark, root)))
    return df.select("row_id", F.col("label_value").alias("label"), "label_source")


PROPAGATE_MAJORITY_SQL = _SERIES_LABELS_CTE + """
SELECT l.row_id,
  CASE WHEN s.sid IS NOT NULL THEN (CASE WHEN s.n1 > s.n0 THEN 1 ELSE 0 END) ELSE l.lv END AS label,
  CASE WHEN s.sid IS NOT NULL THEN 'series_propagation' ELSE l.label_source END AS label_source
FROM l LEFT JOIN s USING (sid)
"""


def collapse_series(spark: SparkSession, root: str) -> DataFrame:
    """Per series, the labelled row with the longest description (ties: lowest row_id)."""
    df = with_labels(label_rows(spark, root)).filter(F.col("label_value").isNotNull())
    longest = F.struct(F.coalesce(F.length("description"), F.lit(0)).alias("n"), (-F.col("row_id")).alias("r"))
    return (df.groupBy("series_id")
            .agg(F.max_by(F.struct("row_id", "label_value"), longest).alias("k"), F.count(F.lit(1)).alias("n_rows"))
            .select("series_id", "k.row_id", F.col("k.label_value").alias("label"), "n_rows"))


COLLAPSE_SERIES_SQL = f"""
WITH l AS (SELECT row_id, description, {_LABEL} AS lv, {_SERIES} AS sid FROM label_rows)
SELECT sid AS series_id, arg_max(row_id, (coalesce(length(description), 0), -row_id)) AS row_id,
       arg_max(lv, (coalesce(length(description), 0), -row_id)) AS label, count(*) AS n_rows
FROM l WHERE lv IS NOT NULL GROUP BY sid
"""


# --------------------------------------------------------------------------
# Review queue and training sets
# --------------------------------------------------------------------------

def review_priority_col() -> F.Column:
    """1 without label or weak label, 2 with a weak label only, 3 labelled."""
    return (F.when(F.col("label_value").isNotNull(), F.lit(3))
            .when(coerce_label("weak_label").isNotNull(), F.lit(2)).otherwise(F.lit(1)))


def review_order() -> list:
    return [F.col("review_priority"), F.col("source").asc_nulls_last(), F.col("start").asc_nulls_last(),
            F.col("title").asc_nulls_last(), F.col("row_id")]


def review_queue(df: DataFrame, limit: int = 0) -> DataFrame:
    """Rows without a valid label in review order, numbered from 1 (``limit`` 0: all)."""
    q = df.filter(F.col("label_value").isNull()).withColumn("review_priority", review_priority_col())
    if limit:
        top = q.orderBy(*review_order()).limit(limit)
        return top.withColumn("position", F.row_number().over(Window.orderBy(*review_order())).cast("long"))
    return with_positions(q, review_order())


def build_review_queue(spark: SparkSession, root: str, limit: int = 0) -> DataFrame:
    df = label_rows(spark, root).withColumn("label_value", label_col())
    return review_queue(df, limit).select("position", "row_id", "review_priority")


_PRIORITY = (f"CASE WHEN {_LABEL} IS NOT NULL THEN 3 WHEN {Q.coerce_label('weak_label')} IS NOT NULL THEN 2 "
             f"ELSE 1 END")

BUILD_REVIEW_QUEUE_SQL = f"""
WITH q AS (SELECT row_id, source, start, title, {_PRIORITY} AS review_priority
           FROM label_rows WHERE {_LABEL} IS NULL)
SELECT row_number() OVER (ORDER BY review_priority, source NULLS LAST, start NULLS LAST, title NULLS LAST, row_id)
       AS position, row_id, review_priority
FROM q
"""


def write_review_queue(df: DataFrame, path: str) -> str:
    """Writes the queue with a blank label column for reviewers to fill."""
    q = df.withColumn("label", F.lit(None).cast("int"))
    q.write.mode("overwrite").parquet(path)
    return path


def training_artifacts(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(training set, review queue, counts per file) from raw label rows."""
    df = (with_labels(rows).withColumn("source_slug", source_slug_col())
          .withColumn("event_key", dedupe_key_col()))
    kept = (df.groupBy("event_key")
            .agg(F.min_by(F.struct("row_id", "label_value", "source_slug", "series_id", "weak_label", "source",
                                   "start", "title"), F.col("row_id")).alias("k"))
            .select("event_key", "k.*"))
    training = kept.filter(F.col("label_value").isNotNull()).select(
        "row_id", "event_key", F.col("label_value").alias("label"), F.col("source_slug").alias("source"),
        "series_id")
    queue = review_queue(kept)
    per_file = rows.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(label_col().isNotNull()).alias("labelled"))
    return training, queue, per_file


def prepare_retraining_dataset(spark: SparkSession, root: str) -> DataFrame:
    return training_artifacts(label_rows(spark, root))[0]


def write_retraining_dataset(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    training, queue, per_file = training_artifacts(label_rows(spark, root))
    base = out.rstrip("/")
    training.write.mode("overwrite").parquet(f"{base}/training_set")
    write_review_queue(queue, f"{base}/review_queue")
    per_file.write.mode("overwrite").parquet(f"{base}/counts_per_file")
    return {"training_set": f"{base}/training_set", "review_queue": f"{base}/review_queue",
            "counts_per_file": f"{base}/counts_per_file"}


PREPARE_RETRAINING_DATASET_SQL = f"""
WITH k AS (
  SELECT {_DEDUPE_KEY} AS event_key, row_id, {_LABEL} AS label, {_SOURCE_SLUG} AS source,
         {_SERIES} AS series_id,
         row_number() OVER (PARTITION BY {_DEDUPE_KEY} ORDER BY row_id) AS rn
  FROM label_rows
)
SELECT row_id, event_key, label, source, series_id FROM k WHERE rn = 1 AND label IS NOT NULL
"""


def consolidate_training_data(spark: SparkSession, root: str) -> DataFrame:
    """One row per (title, start, location), preferring a labelled row, then the lowest row_id."""
    df = label_rows(spark, root).withColumn("label_value", label_col())
    keys = [F.lower(F.coalesce(trim_ws("title"), F.lit(""))).alias("title_key"),
            F.coalesce(trim_ws("start"), F.lit("")).alias("start_key"),
            F.lower(F.coalesce(trim_ws("location"), F.lit(""))).alias("location_key")]
    pref = F.struct(F.when(F.col("label_value").isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias("u"),
                    F.col("row_id").alias("r"))
    return (df.select(*keys, "row_id", "label_value")
            .groupBy("title_key", "start_key", "location_key")
            .agg(F.min_by(F.struct("row_id", "label_value"), pref).alias("k"))
            .select("title_key", "start_key", "location_key", "k.row_id", F.col("k.label_value").alias("label")))


def readiness_col(labelled: str = "labelled") -> F.Column:
    return (F.when(F.col(labelled) >= 500, F.lit("sufficient")).when(F.col(labelled) >= 300, F.lit("moderate"))
            .otherwise(F.lit("too_few"))).alias("readiness")


def consolidation_report(consolidated: DataFrame) -> DataFrame:
    return (consolidated.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label").isNotNull()).alias("labelled"))
            .withColumn("readiness", readiness_col()))


def write_consolidated(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Writes the consolidated table and, from what was written, its readiness report."""
    base = out.rstrip("/")
    paths = {"consolidated": f"{base}/consolidated", "readiness": f"{base}/readiness"}
    consolidate_training_data(spark, root).write.mode("overwrite").parquet(paths["consolidated"])
    consolidation_report(spark.read.parquet(paths["consolidated"])).write.mode("overwrite").parquet(paths["readiness"])
    return paths


CONSOLIDATE_TRAINING_DATA_SQL = f"""
SELECT lower(coalesce(trim(title), '')) AS title_key, coalesce(trim(start), '') AS start_key,
       lower(coalesce(trim(location), '')) AS location_key,
       arg_min(row_id, ({_LABEL} IS NULL, row_id)) AS row_id,
       arg_min({_LABEL}, ({_LABEL} IS NULL, row_id)) AS label
FROM label_rows GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------
# Profiles and coverage
# --------------------------------------------------------------------------

def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    df = label_rows(spark, root).withColumn("_has", label_col().isNotNull())
    agg = [F.count(F.lit(1)).alias("total"), F.count_if("_has").alias("labelled")]
    per_file = df.groupBy(F.col("_source_file").alias("file")).agg(*agg)
    overall = df.agg(*agg).select(F.lit("__all__").alias("file"), "total", "labelled")
    return (per_file.unionByName(overall)
            .select("file", "total", "labelled", (F.col("total") - F.col("labelled")).alias("unlabelled"),
                    readiness_col()))


LABEL_COVERAGE_SQL = f"""
WITH t AS (
  SELECT _source_file AS file, count(*) AS total, count_if({_LABEL} IS NOT NULL) AS labelled
  FROM label_rows GROUP BY 1
  UNION ALL
  SELECT '__all__', count(*), count_if({_LABEL} IS NOT NULL) FROM label_rows
)
SELECT file, total, labelled, total - labelled AS unlabelled,
  CASE WHEN labelled >= 500 THEN 'sufficient' WHEN labelled >= 300 THEN 'moderate' ELSE 'too_few' END AS readiness
FROM t
"""


def profile_table(df: DataFrame, key: str = "row_id") -> DataFrame:
    """NULLs per column and the count of rows repeating an earlier row (all columns but ``key``).

    One aggregate counts NULLs in every column; the repeated rows are the
    total minus the distinct rows (a distributed ``distinct`` count).
    """
    cols = [c for c in df.columns if c != key]
    nulls = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    distinct = df.select(*cols).distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    stack = F.expr("stack({n}, {args}) as (column, nulls)".format(
        n=len(cols), args=", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))))
    return (nulls.crossJoin(distinct)
            .select(stack, "_rows", "_distinct")
            .select("column", "nulls",
                    F.when(F.col("_rows") > 0, 100.0 * F.col("nulls") / F.col("_rows")).otherwise(F.lit(0.0))
                    .alias("null_pct"),
                    (F.col("_rows") - F.col("_distinct")).alias("duplicate_rows")))


def profile_dataset(spark: SparkSession, root: str) -> DataFrame:
    return profile_table(label_rows(spark, root))


def class_source_crosstab(spark: SparkSession, root: str) -> DataFrame:
    df = label_rows(spark, root).withColumn("label_value", label_col()).filter(F.col("label_value").isNotNull())
    return (df.groupBy(F.coalesce(F.col("source"), F.lit("missing")).alias("source"))
            .agg(F.count_if(F.col("label_value") == 0).alias("n0"), F.count_if(F.col("label_value") == 1).alias("n1"),
                 F.count(F.lit(1)).alias("total"))
            .withColumn("share_1", F.col("n1") / F.col("total")))


CLASS_SOURCE_CROSSTAB_SQL = f"""
SELECT coalesce(source, 'missing') AS source, count_if({_LABEL} = 0) AS n0, count_if({_LABEL} = 1) AS n1,
       count(*) AS total, count_if({_LABEL} = 1) / count(*) AS share_1
FROM label_rows WHERE {_LABEL} IS NOT NULL GROUP BY 1
"""


# --------------------------------------------------------------------------
# Train / evaluation split
# --------------------------------------------------------------------------

def split_rows(df: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` and ``mode`` to labelled rows (``label_value``, ``series_id``, ``row_id``).

    'series': exactly ceil(fraction * S) whole series go to eval, chosen by a
    seeded hash of the series id.  'stratified': ceil(fraction * n) rows of each
    class by a seeded hash of the row id.  'none': every row in both sets.
    The exact cut uses a distributed sort and global positions, not a
    single-partition window.
    """
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label_value").alias("classes"),
                   F.count_distinct("series_id").alias("s"),
                   F.count_if(F.col("label_value") == 0).alias("n0"),
                   F.count_if(F.col("label_value") == 1).alias("n1")).first()
    n, classes, s = stats["n"], stats["classes"], stats["s"]
    if n >= 20 and classes == 2 and s >= 3:
        k = math.ceil(fraction * s)
        series = (df.select("series_id").distinct()
                  .withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("series_id")))))
        ranked = with_positions(series, [F.col("_h"), F.col("series_id")], "_pos")
        chosen = ranked.select("series_id", (F.col("_pos") <= k).alias("_eval"))
        return (df.join(chosen, "series_id", "left")
                .withColumn("split", F.when(F.col("_eval"), F.lit("eval")).otherwise(F.lit("train")))
                .withColumn("mode", F.lit("series")).drop("_eval"))
    if n >= 20 and classes == 2:
        k0, k1 = math.ceil(fraction * stats["n0"]), math.ceil(fraction * stats["n1"])
        h = F.md5(F.concat(F.lit(f"{seed}:"), F.col("row_id").cast("string")))
        ranked = with_positions(df.withColumn("_h", h), [F.col("label_value"), F.col("_h"), F.col("row_id")], "_pos")
        # positions run through class 0 first, then class 1
        in_eval = F.when(F.col("label_value") == 0, F.col("_pos") <= k0).otherwise(
            F.col("_pos") - F.lit(stats["n0"]) <= k1)
        return (ranked.withColumn("split", F.when(in_eval, F.lit("eval")).otherwise(F.lit("train")))
                .withColumn("mode", F.lit("stratified")).drop("_h", "_pos"))
    return df.withColumn("split", F.lit("both")).withColumn("mode", F.lit("none"))


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    return with_labels(label_rows(spark, root)).filter(F.col("label_value").isNotNull())


def split_train_eval(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    return split_rows(labelled_rows(spark, root), fraction, seed).select("row_id", "split", "mode")


# --------------------------------------------------------------------------
# Vocabulary
# --------------------------------------------------------------------------

def fit_vocabulary(spark: SparkSession, root: str, min_df: int = 2, max_df: float = 0.9) -> DataFrame:
    docs = label_rows(spark, root).select(strip_boilerplate("title", "description").alias("text"))
    return fit_terms(docs, "text", min_df, max_df)
